"""Extract cell text from a page's first table. Spark's XML functions can't parse malformed HTML."""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bolsamart.sources.markup import LenientParser
from bolsamart.workers import iter_with_memory_release

_ROW_TYPE = pa.list_(pa.string())
_ROWS_AT_ONCE, _PAGES_AT_ONCE = 500, 200

_CELL_TAGS = {"td", "th"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot", "caption", "colgroup"}
# Browsers do not render tables or text inside these tags.
_HIDDEN_TAGS = {"template", *LenientParser.CDATA_CONTENT_ELEMENTS} - {"xmp"}

# A plain row contains only cells, which in turn contain only text and inline formatting tags.
_FLAGS = re.ASCII | re.IGNORECASE
_ATTRIBUTES = r"""(?: [a-z-]++=(?:"[^"<>]*+"|'[^'<>]*+'|\w++))*+"""
_STYLE_TAGS = "(?:a|b|i|em|font|span|strong)"
_CONTENT = rf"(?:[^<]++|<{_STYLE_TAGS}{_ATTRIBUTES}>|</{_STYLE_TAGS}>)*+"
_ANY_CELL = "|".join(
    rf"<{tag}{_ATTRIBUTES}>{_CONTENT}(?:</{tag}>\s*+)?+" for tag in sorted(_CELL_TAGS)
)
# Most cells contain only text, so try this pattern first for speed.
_BARE_CELLS = "(?-i:<td>[^<]*+(?:</td>)?+(?=<td>))++"
_PLAIN_ROW = re.compile(
    rf"<tr{_ATTRIBUTES}>\s*+(?:{_BARE_CELLS}|{_ANY_CELL})*+(?:</tr>|(?=<tr>))", _FLAGS
)
# In a plain row, every tag ends at the next '>' and no formatting tag starts with 't'.
_TAG = re.compile("<[^>]*+>")
_PLAIN_CELL = re.compile("<[tT][dDhH][^>]*+>((?:[^<]++|<(?!/?[tT]))*+)")


def _plain_text(content: str) -> str:
    return (
        "".join(map(unescape, _TAG.split(content)))
        if "&" in content
        else _TAG.sub("", content)
    )


def _parse_plain_cells(row_html: str) -> list[str]:
    """Extract cell text from a plain row. Cells without tags or entities are returned as is."""
    prefix, *fragments = (
        row_html.replace("</td><td>", "<td>").removesuffix("</td></tr>").split("<td>")
    )
    cells = list(map(_plain_text, _PLAIN_CELL.findall(prefix)))
    for fragment in fragments:
        if "<" in fragment or "&" in fragment:
            cells += map(_plain_text, _PLAIN_CELL.findall(f"<td>{fragment}"))
        else:
            cells.append(fragment)
    return cells


class _StopParsing(Exception):
    """Raised to stop parsing once the first table ends."""


class _FirstTableParser(LenientParser):
    """Collect the first table's `rows`. As in a browser, a new row or cell closes the open one."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[str]] | None = None
        self._tables = self._unshown = 0
        self._is_row_open = False
        self._open_cell: str | None = None

    def parse_starttag(self, i: int) -> int:
        """Parse a plain row in one step, which is much faster than parsing tag by tag."""
        row_match = (
            self._tables == 1
            and not self._unshown
            and _PLAIN_ROW.match(self.rawdata, i)
        )
        if not row_match:
            return super().parse_starttag(i)
        self.rows.append(_parse_plain_cells(row_match[0]))
        self._is_row_open, self._open_cell = False, None
        return row_match.end()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _HIDDEN_TAGS:
            self._unshown += 1
        elif self._unshown:
            return
        elif tag == "table":
            if self._tables and not self._open_cell:
                raise _StopParsing
            self.rows, self._tables = self.rows or [], self._tables + 1
        elif self._tables != 1:
            return
        elif tag in _CELL_TAGS:
            if not self._is_row_open:
                self.rows.append([])
            self.rows[-1].append("")
            self._is_row_open, self._open_cell = True, tag
        elif tag == "tr":
            self.rows.append([])
            self._is_row_open, self._open_cell = True, None
        elif tag in _ROW_GROUP_TAGS:
            self._is_row_open, self._open_cell = False, None

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in _HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            self._unshown -= tag in _HIDDEN_TAGS
        elif tag == "table" and self._tables:
            self._tables -= 1
            if not self._tables:
                raise _StopParsing
        elif self._tables != 1:
            return
        elif tag == self._open_cell:
            self._open_cell = None
        elif tag == "tr" or tag in _ROW_GROUP_TAGS:
            self._is_row_open, self._open_cell = False, None

    def handle_data(self, data: str) -> None:
        if self._open_cell and not self._unshown:
            self.rows[-1][-1] += data


class _ArrowTableParser(_FirstTableParser):
    """Flush completed rows of a large table to Arrow arrays to reduce memory usage."""

    def __init__(self) -> None:
        super().__init__()
        self.packed: list[pa.Array] = []

    def parse_starttag(self, i: int) -> int:
        if self.rows and len(self.rows) > _ROWS_AT_ONCE:
            self.packed.append(pa.array(_strip_cells(self.rows[:-1]), _ROW_TYPE))
            del self.rows[:-1]
        return super().parse_starttag(i)


def _strip_cells(rows: list[list[str]]) -> list[list[str]]:
    return [list(map(str.strip, row)) for row in rows]


def _parse_rows(parser: _FirstTableParser, page: str | None) -> list[list[str]] | None:
    try:
        parser.read((page or "").replace("\r\n", "\n"))
    except _StopParsing:
        pass
    return None if parser.rows is None else _strip_cells(parser.rows)


def read_first_table(page: str | None) -> list[list[str]] | None:
    """Return the first table's rows, or None if absent. Nested tables are flattened to text."""
    return _parse_rows(_FirstTableParser(), page)


def _read_table_as_arrow(page: str | None) -> pa.Array:
    """Return the same result as `read_first_table`, as a single-element Arrow array."""
    parser = _ArrowTableParser()
    remaining_rows = _parse_rows(parser, page)
    if not parser.packed:
        return pa.array([remaining_rows], pa.list_(_ROW_TYPE))
    rows = pa.concat_arrays([*parser.packed, pa.array(remaining_rows, _ROW_TYPE)])
    return pa.ListArray.from_arrays([0, len(rows)], rows)


def read_first_tables(pages: pa.Array) -> pa.Array:
    """Parse each page's first table, holding only one chunk of rows as Python objects at a time."""
    tables = [_read_table_as_arrow(page.as_py()) for page in pages]
    return pa.chunked_array(tables, pa.list_(_ROW_TYPE)).combine_chunks()


def stream_first_tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Apply `read_first_tables` to a task's pages, yielding results in small chunks."""
    chunk_size = _PAGES_AT_ONCE
    chunks = (
        pages[i : i + chunk_size]
        for pages in batches
        for i in range(0, len(pages), chunk_size)
    )
    return iter_with_memory_release(map(read_first_tables, chunks))


def parse_first_table(page: Column) -> Column:
    """Parse the first table of each page in a column using an Arrow UDF."""
    parse_udf = arrow_udf(stream_first_tables, "array<array<string>>")
    # Mark the UDF nondeterministic, or the optimizer copies it into filters and parses pages twice.
    return parse_udf.asNondeterministic()(page)
