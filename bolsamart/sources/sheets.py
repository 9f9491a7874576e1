"""Parse users' manually maintained CSV sheets into typed trade rows.

Each sheet has its own header and column order, so Spark's single-schema CSV reader cannot be used.
Records and cells are extracted with regular expressions instead, which keeps execution in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from bolsamart.functions.cells import cell_at, find_header_positions
from bolsamart.functions.parsing import iso_date, whole_number
from bolsamart.schemas import TRADE_FIELDS, columns

# RFC 4180: a quoted cell may contain commas, line breaks and doubled quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD = rf"(?!\A{_BYTE_ORDER_MARK})(?=[^\r\n]){_CELL}(?:,{_CELL})*+"

_FIELD_PARSERS = {"data_movimentacao": iso_date, "quantidade": whole_number}


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _split_cells(record: Column) -> Column:
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"))
    unquoted_cells = when(record.contains('"'), transform(raw_cells, _unquote))
    return unquoted_cells.otherwise(split(record, ","))


def filter_listed_sheets(sheets: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the sheets that have non-null content and belong to a user in the user list."""
    user_ids = users.select(col("id").alias("usuario_id")).distinct()
    return sheets.where("content IS NOT NULL").join(user_ids, "usuario_id", "left_semi")


def parse_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Return one row per data record, with `usuario_id`, `row_no` and the trade fields as strings.

    Records are rebalanced by size, so that parsing a large sheet is spread across several tasks.
    """
    names = list(columns(TRADE_FIELDS))
    fields = (
        cell_at("cells", col("places")[i]).alias(name) for i, name in enumerate(names)
    )
    return (
        sheets.withColumn("records", regexp_extract_all("content", lit(_RECORD), 0))
        .withColumn("headers", _split_cells(get("records", 0)))
        .withColumn("places", find_header_positions("headers", names))
        .select(
            "usuario_id",
            "places",
            posexplode_outer("records").alias("row_no", "record"),
        )
        .where("row_no > 0")
        .hint("rebalance", "usuario_id")
        .withColumn("cells", _split_cells(col("record")))
        .select("usuario_id", "row_no", *fields)
    )


def cast_trade_fields(lines: DataFrame) -> DataFrame:
    """Parse the date and quantity columns of sheet lines. Unparseable values become null."""
    return lines.withColumns(
        {name: parse(name) for name, parse in _FIELD_PARSERS.items()}
    )


def find_unparseable_cells(lines: DataFrame) -> DataFrame:
    """Return the non-null date and quantity cells that `cast_trade_fields` converts to null."""
    invalid_values = (
        when(parse(name).isNull(), col(name)).alias(name)
        for name, parse in _FIELD_PARSERS.items()
    )
    cells = lines.unpivot(
        ["usuario_id", "row_no"], list(invalid_values), "column_name", "raw_value"
    )
    return cells.where("raw_value IS NOT NULL")
