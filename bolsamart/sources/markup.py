"""An `HTMLParser` subclass that tolerates malformed HTML as browsers do."""

import re
from html.parser import HTMLParser

_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


class LenientParser(HTMLParser):
    """A parser that never raises on malformed markup and drops a truncated final tag or comment."""

    # Elements whose content is raw text rather than markup.
    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "title",
        "textarea",
        "iframe",
        "noembed",
        "noframes",
        "xmp",
    )
    RCDATA_CONTENT_ELEMENTS = ()

    def read(self, page: str) -> None:
        """Parse a complete HTML page."""
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", page))
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, following HTML parsing rules."""
        return self.parse_bogus_comment(i, report)
