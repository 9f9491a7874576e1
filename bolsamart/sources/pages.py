"""Parse fetched HTML pages of the fundamentals listing into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, flatten, get, transform

from bolsamart.functions.cells import cell_at, find_header_positions
from bolsamart.functions.parsing import header_name, locale_number
from bolsamart.schemas import FUNDAMENTAL_FIELDS, columns
from bolsamart.sources import fetches
from bolsamart.sources.html_table import parse_first_table

# Maps unaccented column names to their normalized page headers, which keep the accents.
ACCENTED_HEADERS = {
    "cotacao": "cotação",
    "mrg_liq": "mrg_líq",
    "patrim_liq": "patrim_líq",
    "divbrut__patrim": "dívbrut__patrim",
}
EXPECTED_HEADERS = [
    ACCENTED_HEADERS.get(name, name) for name in columns(FUNDAMENTAL_FIELDS)
]


def extract_page_tables(pages: DataFrame) -> DataFrame:
    """Extract each page's first table as `raw_headers`, normalized `headers` and cell `records`.

    All three are null if the request failed or the page has no table.
    """
    tables_df = fetches.select_responses(pages, "html").withColumn(
        "grid", parse_first_table(col("response"))
    )
    raw_headers = flatten(F.slice("grid", 1, 1))
    return tables_df.select(
        *fetches.FETCH_COLUMNS,
        raw_headers.alias("raw_headers"),
        transform(raw_headers, header_name).alias("headers"),
        F.slice("grid", 2, array_size("grid")).alias("records"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse fetched pages into fundamentals records, locating each field by its header."""
    dtypes = columns(FUNDAMENTAL_FIELDS)
    string_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    numeric_cols = [name for name in dtypes if name not in string_cols]
    fields = {name: get("texts", i) for i, name in enumerate(string_cols)}
    fields |= {name: get("numbers", i) for i, name in enumerate(numeric_cols)}

    def find_positions(names: list[str]) -> Column:
        return find_header_positions(
            "headers", [ACCENTED_HEADERS.get(name, name) for name in names]
        )

    def parse_number_at(position: Column) -> Column:
        return locale_number(get("record", position - 1))

    positions = {
        "text_places": find_positions(string_cols),
        "number_places": find_positions(numeric_cols),
    }
    return (
        fetches.explode_records(
            extract_page_tables(pages).withColumns(positions), "no_table"
        )
        .withColumn(
            "texts",
            transform("text_places", lambda position: cell_at("record", position)),
        )
        .withColumn("numbers", transform("number_places", parse_number_at))
        .select(*fetches.PARSED_COLUMNS, *(fields[name].alias(name) for name in dtypes))
    )
