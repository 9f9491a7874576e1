"""Extract the visible text, title, meta tags and links from an HTML page."""

from __future__ import annotations

from html import unescape

from bolsamart.sources.markup import LenientParser

# Elements whose content browsers do not render, and block elements that start a new line.
_HIDDEN_TAGS = {
    "script",
    "style",
    "template",
    "noscript",
    "iframe",
    "noframes",
    "noembed",
    "title",
}
_BLOCK_TAGS = {
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "br",
        "caption",
        "dd",
        "details",
        "div",
        "dl",
    ),
    *(
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
    ),
    *(
        "h6",
        "header",
        "hr",
        "li",
        "main",
        "nav",
        "ol",
        "option",
        "p",
        "pre",
        "section",
        "summary",
    ),
    *("table", "td", "th", "tr", "ul"),
}
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "script": "src",
    "iframe": "src",
}


class Page(LenientParser):
    """A parsed HTML page. Malformed markup is parsed on a best-effort basis and never raises."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.title: str | None = None
        self.language: str | None = None
        self.metas: list[dict[str, str | None]] = []
        self.links: list[dict[str, str]] = []
        self._lines: list[list[str]] = [[]]
        self._hidden: list[str] = []
        self.read(html)

    @property
    def text(self) -> str:
        """The visible text, with one line per block and whitespace collapsed."""
        lines = (" ".join("".join(line).split()) for line in self._lines)
        return "\n".join(filter(None, lines))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif tag == "meta":
            self.metas.append(dict(attrs))
        elif tag == "html":
            self.language = self.language or dict(attrs).get("lang")
        elif tag in _LINK_ATTRIBUTES and (
            url := dict(attrs).get(_LINK_ATTRIBUTES[tag])
        ):
            self.links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if tag in _HIDDEN_TAGS:
            self._hidden.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif self._hidden and self._hidden[-1] == tag:
            self._hidden.pop()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._lines[-1].append(data)
        elif self._hidden == ["title"] and self.title is None:
            self.title = " ".join(unescape(data).split())

    def _end_line(self) -> None:
        if self._lines[-1] and not self._hidden:
            self._lines.append([])
