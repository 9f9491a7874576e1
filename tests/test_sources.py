"""Tests for parsing HTML tables, JSON quote payloads, CSV sheets and standalone files.

The malformed pages, response bodies and sheets are synthetic test data.
"""

import csv
import io
import random
from html import escape
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bolsamart.schemas import TRADE_FIELDS, columns
from bolsamart.sources import fetches
from bolsamart.sources.html_table import (
    _FirstTableParser,
    read_first_table,
    read_first_tables,
)
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.loose_files import read_dated_files, sheet_files
from bolsamart.sources.markup import LenientParser
from bolsamart.sources.pages import parse_pages
from bolsamart.sources.payloads import parse_payloads
from bolsamart.sources.sheets import parse_sheet_lines
from tests.support import (
    make_fetch,
    html_table,
    make_inputs,
    jan,
    get_physical_plan,
    to_sorted_tuples,
    measure_peak_memory,
)

PAGES = {
    "<p>no table</p>": None,
    "<!-- <table><tr><td>a</table> -->": None,
    "<script>'<table>'</script><tablet>": None,
    "<table></table>": [],
    "<TABLE><TR><TH>a<TH>b<TR><TD>1<TD>2": [["a", "b"], ["1", "2"]],
    "<table><td>a</td></tr><td>b": [["a"], ["b"]],
    "<table><tr><td>a</td>stray<td></td></tr><tr></tr></table>": [["a", ""], []],
    "<table><thead><tr><th>a<tbody><td>1</table><table><tr><td>second": [["a"], ["1"]],
    "<table><tr><td>a<!--<tr><td>gone--></td></tr></table>": [["a"]],
    "<table><tr><td title='x>y'>&nbsp;<b>A</b>&amp;<i>B</i>\r\n</td></table>": [
        ["A&B"]
    ],
    "<table><tr><td>1 < 2 &lt;b&gt; L&#237;q": [["1 < 2 <b> Líq"]],
    "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>": [["abc", "d"]],
    "<table><tr><td>cut o<a hr": [["cut o"]],
    "<table><tr><td/>a<template><tr><td>gone</template>b": [["ab"]],
    "<template><template></template><table><td>gone</table></template>": None,
    **{
        f"<{inert_tag}><table><td>gone</table></{inert_tag}><table><td>real": [["real"]]
        for inert_tag in ("template", "iframe", "xmp", "noframes", "textarea", "title")
    },
}


@pytest.mark.parametrize("page", PAGES)
def test_read_first_table_matches_browser_parsing(page):
    assert read_first_table(page) == PAGES[page]


@given(
    st.lists(st.lists(st.text("a<>&;\"' é\n").map(str.strip), max_size=4), max_size=4)
)
def test_html_tables_round_trip(rows):
    assert read_first_table(html_table(*(map(escape, row) for row in rows))) == rows


def test_simple_rows_use_fast_path():
    page = html_table(*[['<a href="?a=1&amp;b">A&amp;B</a>', "1,5"]] * 50)
    handler = _FirstTableParser.handle_starttag
    with mock.patch.object(
        _FirstTableParser, "handle_starttag", autospec=True, side_effect=handler
    ) as spy:
        assert read_first_table(page) == [["A&B", "1,5"]] * 50
    assert [call.args[1] for call in spy.call_args_list] == ["html", "body", "table"]


@pytest.mark.parametrize("end", ["</td>", ""])
def test_tag_stripping_skips_cells_without_markup(end):
    page = "<table><tr><td><b>A</b>" + f"{end}<td>1,5" * 20 + "</td></tr></table>"
    with mock.patch(
        "bolsamart.sources.html_table._plain_text", return_value="A"
    ) as mock_plain_text:
        assert read_first_table(page) == [["A", *["1,5"] * 20]]
    mock_plain_text.assert_called_once_with("<b>A</b>")


def test_fast_path_matches_tag_by_tag_parsing():
    common_tokens = [
        "<tr><td>",
        "</td><td>",
        "</td></tr>",
        "<td>",
        "</tr>",
        "<tr>",
        "x",
        " ",
        "\n",
    ]
    rare_tokens = """<TH>|</th>|</td>|<b>|</b>|<a href="x">|<a t='>'>|</A>|&am|p;|&amp;|&#23|7|&|<|>|<br>
        |<td n=2>|<tr class='odd'>|<td/>|<table>|</table>|<tbody>|<!--|-->|<script>|</script>
        |<template>|</template>|<xmp>|</xmp>|<a|"|é""".split(
        "|"
    )
    rng = random.Random(3)
    pages = [
        "<table>" + "".join(rng.choices(common_tokens * 8 + rare_tokens, k=25))
        for _ in range(5000)
    ]
    with mock.patch.object(
        _FirstTableParser, "parse_starttag", LenientParser.parse_starttag
    ):
        expected = list(map(read_first_table, pages))
    assert list(map(read_first_table, pages)) == expected


def test_page_batch_is_not_materialized_as_python_objects():
    rows = [["12,34"] * 20] * 20
    pages = pa.array([None, *[html_table(*rows)] * 300])
    tables, peak_bytes = measure_peak_memory(lambda: read_first_tables(pages))
    assert tables.to_pylist() == [None, *[rows] * 300]
    assert peak_bytes < pages.nbytes / 2


def test_page_columns_resolve_to_first_matching_header(spark, tmp_path):
    html = html_table(
        ["Obs", "ROIC", "COTAÇÃO", "Papel", "Cotação"],
        ["x", "12,5%", "1.234,50", "AAAA3", "9,99"],
        ["x", "", "-"],
    )
    pages = make_inputs(
        spark, tmp_path, fundamentals_pages=[make_fetch(1, jan(2), html=html)]
    ).pages
    assert to_sorted_tuples(
        parse_pages(pages), "row_no", "papel", "cotacao", "roic", "p_l"
    ) == [
        (1, "AAAA3", 1234.5, "12,5%", None),
        (2, None, None, None, None),
    ]


def test_selects_latest_usable_fetch_even_if_empty(spark, tmp_path):
    populated_html = html_table(["Papel"], ["AAAA3"])
    pages = [
        make_fetch(1, jan(2), hour=10, html=populated_html),
        make_fetch(2, jan(2), hour=10, html=html_table(["Papel"])),
        make_fetch(3, jan(2), hour=9, html=populated_html),
        make_fetch(4, jan(2), hour=11, html=populated_html, http_status=500),
        make_fetch(5, jan(2), hour=12, html=populated_html, http_status=None),
        make_fetch(6, jan(2), hour=13, html="<p>closed</p>"),
    ]
    parsed = parse_pages(make_inputs(spark, tmp_path, fundamentals_pages=pages).pages)
    assert to_sorted_tuples(fetches.newest_usable(parsed), "fetch_id", "row_no") == [
        (2, None)
    ]
    problems = dict(to_sorted_tuples(fetches.unusable(parsed), "fetch_id", "problem"))
    assert problems == {4: "failed_request", 5: "failed_request", 6: "no_table"}
    assert get_physical_plan(fetches.unusable(parsed)).count("ArrowEvalPython") == 1


def parse_quote_bodies(spark, tmp_path, bodies):
    payloads = [
        make_fetch(i, jan(2), page_no=i, body=body) for i, body in enumerate(bodies)
    ]
    return parse_payloads(
        make_inputs(spark, tmp_path, quote_payloads=payloads).payloads
    )


def test_payload_must_be_single_json_object_with_stocks_array(spark, tmp_path):
    valid = ['{"stocks": []}', ' {"a": 1, "a": 2, "stocks": [1]}\n']
    with_trailing_data = [
        f'{{"stocks": []}}{suffix}' for suffix in (" x", "]", ",1", "{}")
    ]
    invalid = [
        None,
        "",
        '{"stocks": [',
        '{"stocks": {}}',
        '{"stocks": "[]"}',
        '{"Stocks": []}',
    ]
    bodies = [
        *valid,
        *with_trailing_data,
        *invalid,
        '[{"stocks": []}]',
        "{'stocks': []}",
    ]
    parsed = parse_quote_bodies(spark, tmp_path, bodies)
    assert to_sorted_tuples(parsed.where("problem IS NULL"), "fetch_id") == [(0,), (1,)]
    assert parsed.count() == len(bodies)
    missing_array_ids = to_sorted_tuples(
        parsed.where("problem = 'no_stocks_array'"), "fetch_id"
    )
    assert [bodies[i] for (i,) in missing_array_ids] == [
        *invalid[3:],
        '[{"stocks": []}]',
    ]
    assert parsed.where("problem = 'unparsable_body'").count() == len(bodies) - 6


def test_parses_valid_json_unsupported_by_spark_without_changing_session_config(
    spark, tmp_path
):
    extra_fields = [
        '"stock": "first"',
        f'"x": "{"x" * 21_000_000}"',
        f'"x": {"[" * 1100}{"]" * 1100}',
    ]
    bodies = [
        f'{{"stocks": [{{{field}, "stock": "A", "close": 1.5}}]}}'
        for field in extra_fields
    ]
    original_conf = spark.conf.getAll
    assert (
        to_sorted_tuples(parse_quote_bodies(spark, tmp_path, bodies), "stock", "close")
        == [("A", 1.5)] * 3
    )
    assert spark.conf.getAll == original_conf


def test_json_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    body = r"""{"stocks": [
        {"stock": "AÇ\"", "close": 7, "volume": 2.5, "extra": {"stock": "no"}},
        {"stock": 12, "close": "7.5", "volume": 9223372036854775807},
        {"Stock": "B", "close": 1e2, "volume": 9223372036854775808},
        {"stock": "C", "close": true, "volume": 3.5e0},
        null, [{"stock": "D"}]]}"""
    assert to_sorted_tuples(
        parse_quote_bodies(spark, tmp_path, [body]),
        "row_no",
        "stock",
        "close",
        "volume",
    ) == [
        (1, 'AÇ"', 7.0, 2),
        (2, None, None, 2**63 - 1),
        (3, None, 100.0, None),
        (4, "C", None, 4),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_csv_sheets_round_trip_in_any_column_order(spark):
    rng = random.Random(1)
    column_names = list(columns(TRADE_FIELDS))
    sheets, expected = [], []
    for user_id in range(40):
        buffer = io.StringIO()
        header = rng.sample([*column_names, "obs"], rng.randint(2, 7))
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(buffer, header, quoting=quoting)
        writer.writeheader()
        for row_no in range(1, 9):
            cells = (
                "".join(rng.choices('a ",\n\rç', k=rng.randint(0, 4))) for _ in header
            )
            row = dict(zip(header, cells))
            writer.writerow(row)
            buffer.write(rng.choice(["", "\n", "\r\n"]))
            expected.append(
                (user_id, row_no, *(row.get(name) or None for name in column_names))
            )
        sheets.append((user_id, buffer.getvalue()))
    parsed = parse_sheet_lines(
        spark.createDataFrame(sheets, "usuario_id bigint, content string")
    )
    assert to_sorted_tuples(parsed) == expected


def test_parses_sheet_with_bom_and_large_cell(spark):
    content = '\N{BYTE ORDER MARK}ticker,obs\nAAAA3,"' + 'x"",\n' * 50_000 + '"\nBBBB3'
    parsed = parse_sheet_lines(
        spark.createDataFrame([(1, content)], "usuario_id bigint, content string")
    )
    assert to_sorted_tuples(parsed, "row_no", "ticker") == [(1, "AAAA3"), (2, "BBBB3")]


def test_date_filter_prunes_input_partitions(spark, tmp_path):
    for day in (jan(2), jan(3)):
        partition_dir = tmp_path / "bronze_quotes.parquet" / f"_extracted_date={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table({"stock": ["AAAA3"]}), partition_dir / "quotes.parquet")
    # Corrupt the later partition so the read fails unless it is pruned.
    (partition_dir / "quotes.parquet").write_text("not Parquet")
    quotes = Inputs(spark, str(tmp_path)).quotes
    assert to_sorted_tuples(quotes.where(quotes.day <= jan(2)), "ticker", "day") == [
        ("AAAA3", jan(2))
    ]


def test_sheet_files_parses_user_id_from_filename(spark, tmp_path):
    for name in ("12.csv", "99999999999.csv", "usuarios.csv", "7.txt"):
        (tmp_path / name).write_text("ticker\nAAAA3\n")
    assert to_sorted_tuples(sheet_files(spark, str(tmp_path))) == [
        (12, "ticker\nAAAA3\n"),
        (99999999999, "ticker\nAAAA3\n"),
    ]


def test_read_dated_files_parses_date_from_filename_and_preserves_row_order(
    spark, tmp_path
):
    for name in (jan(3), jan(2), "backup"):
        table = pa.table({"papel": ["BBBB3", "AAAA3"], "cotação": [1.5, 2.5]})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    rows = (
        read_dated_files(spark, str(tmp_path), "fundamentals")
        .orderBy("line_id")
        .collect()
    )
    assert [(row["_extracted_date"].day, row.papel, row.cotacao) for row in rows] == [
        (2, "BBBB3", 1.5),
        (2, "AAAA3", 2.5),
        (3, "BBBB3", 1.5),
        (3, "AAAA3", 2.5),
    ]
    assert (
        len(read_dated_files(spark, str(tmp_path), "fundamentals", jan(3)).inputFiles())
        == 1
    )
