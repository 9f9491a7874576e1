"""Read standalone files, such as per-sheet workbook exports, into the input table schemas.

Each directory is read in a single scan regardless of file count, and each row's user or day is
derived from its file name. Files that do not match the naming pattern are ignored.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, unix_seconds

from bolsamart import filesystem
from bolsamart.functions.parsing import iso_date
from bolsamart.operators.conform import conform_to_schema
from bolsamart.operators.days import broadcast_daily
from bolsamart.operators.numbering import count_rows_per_day, with_dense_ids_by_day
from bolsamart.schemas import (
    FUNDAMENTAL_FIELDS,
    INPUT_SCHEMAS,
    QUOTE_FIELDS,
    USER_FIELDS,
    columns,
)
from bolsamart.sources.pages import ACCENTED_HEADERS

_SOURCE_FIELDS = {"fundamentals": FUNDAMENTAL_FIELDS, "quotes": QUOTE_FIELDS}
# A file's run number is its modification time in seconds, offset from this epoch to fit in 32 bits.
_RUN_EPOCH = int(datetime(2020, 1, 1, tzinfo=UTC).timestamp())


def _file_stem() -> Column:
    return regexp_replace("_metadata.file_name", r"\.\w+\z", "")


def user_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with header `id,nome,email` as `bronze_users` rows, dated by modification time."""
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}
    users = spark.read.schema(USER_FIELDS).csv(path, **options)
    modified_date = col("_metadata.file_modification_time").cast("date")
    return conform_to_schema(
        users.withColumn("_extracted_date", modified_date),
        INPUT_SCHEMAS["bronze_users"],
    )


def sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of `<user id>.csv` files as `workbook_sheets` rows."""
    raw_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    sheets = raw_df.select(_file_stem().try_cast("bigint"), "value").toDF(
        "usuario_id", "content"
    )
    return sheets.where("usuario_id IS NOT NULL")


def read_dated_files(
    spark: SparkSession,
    folder: str,
    source: str,
    day: date | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read a directory of `<yyyy-MM-dd>.parquet` files as bronze 'fundamentals' or 'quotes' rows.

    The files use the feed's column names, accents included. If `day` is given, only that file is
    read. A rewritten file counts as a later run for its day. If `table` is the path of the bronze
    table, only the rows to append are returned: runs not yet ingested, with line ids continuing
    from the table's maximum.
    """
    fields = columns(_SOURCE_FIELDS[source])
    bronze_schema = INPUT_SCHEMAS[f"bronze_{source}"]
    headers = (f"`{ACCENTED_HEADERS.get(name, name)}`" for name in fields)
    schema = ", ".join(
        f"{header} {dtype}" for header, dtype in zip(headers, fields.values())
    )
    raw_df = spark.read.schema(schema).parquet(
        folder, pathGlobFilter=f"{day or '*'}.parquet"
    )
    incoming_df = raw_df.select(
        *(
            raw_df[raw_name].alias(name)
            for raw_name, name in zip(raw_df.columns, fields)
        ),
        col("_metadata.row_index").alias("place"),
        (unix_seconds("_metadata.file_modification_time") - _RUN_EPOCH).alias("run_no"),
        iso_date(_file_stem()).alias("day"),
    ).where("day IS NOT NULL")
    max_line_id = 0
    if table and filesystem.exists(spark, table):
        bronze_df = spark.read.schema(bronze_schema).parquet(table)
        existing_runs = bronze_df.select(
            col("_extracted_date").cast("date").alias("day"), "run_no"
        )
        incoming_df = incoming_df.join(
            broadcast_daily(existing_runs.distinct()), ["day", "run_no"], "left_anti"
        )
        max_line_id = bronze_df.agg(F.max("line_id")).collect()[0][0] or 0
    numbered_df = with_dense_ids_by_day(
        incoming_df, count_rows_per_day(incoming_df), ["place"], max_line_id
    )
    return conform_to_schema(
        numbered_df.withColumnsRenamed({"id": "line_id", "day": "_extracted_date"}),
        bronze_schema,
    )
