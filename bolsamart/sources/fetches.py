"""Shared logic for both HTTP feeds: validating responses and selecting the latest usable fetch.

Parsed fetches have one row per record, containing `FETCH_COLUMNS`, a 1-based `row_no`, the record's
fields, and a `problem` column that is null if the fetch is usable. A fetch without records has a
single row with a null `row_no`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode_outer, when

from bolsamart.functions.logic import is_true
from bolsamart.operators.joins import lookup
from bolsamart.operators.pick import last_per_key
from bolsamart.schemas import columns

FETCH_SCHEMA = """
    fetch_id bigint, fetched_at timestamp_ntz, day date, page_no bigint, http_status int"""
FETCH_COLUMNS = list(columns(FETCH_SCHEMA))
PARSED_COLUMNS = [*FETCH_COLUMNS, "problem", "row_no"]
PAGE_KEY = ["day", "page_no"]
RECENCY_ORDER = ["fetched_at", "fetch_id"]


def _request_succeeded() -> Column:
    """Check for an HTTP status below 400. Timeouts have a null status and count as failures."""
    return is_true(col("http_status") < 400)


def select_responses(fetches: DataFrame, content_column: str) -> DataFrame:
    """Select the fetch metadata and `content_column` as `response` (null for failed requests).

    Parsing costs far more than reading, so inputs with few files are repartitioned across all cores.
    """
    parallelism = fetches.sparkSession.sparkContext.defaultParallelism
    df = fetches.select(
        *FETCH_COLUMNS,
        when(_request_succeeded(), col(content_column)).alias("response"),
    )
    return (
        df
        if len(fetches.inputFiles()) >= parallelism
        else df.repartition(parallelism, "fetch_id")
    )


def explode_records(fetches: DataFrame, null_records_reason: Column | str) -> DataFrame:
    """Explode the `records` array into one row per `record`, adding `row_no` and `problem`.

    If a request succeeded but `records` is null, `problem` is set to `null_records_reason`.
    """
    problem = when(~_request_succeeded(), "failed_request").when(
        isnull("records"), null_records_reason
    )
    return (
        fetches.withColumn("problem", problem)
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("row_no", col("position") + 1)
    )


def unusable(parsed_fetches: DataFrame) -> DataFrame:
    """Return the unusable fetches with their failure reasons."""
    return parsed_fetches.where("problem IS NOT NULL").select(*FETCH_COLUMNS, "problem")


def get_latest_usable_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch per day and page, with a `has_records` flag."""
    usable_fetches = parsed_fetches.where(
        "problem IS NULL AND (row_no IS NULL OR row_no = 1)"
    )
    fetch_metadata = usable_fetches.select(
        *PAGE_KEY, *RECENCY_ORDER, isnotnull("row_no").alias("has_records")
    )
    return last_per_key(fetch_metadata, PAGE_KEY, RECENCY_ORDER)


def newest_usable(parsed_fetches: DataFrame) -> DataFrame:
    """Return rows of the latest usable fetches, ignoring arrival order. Scans the input twice."""
    latest_fetch_ids = get_latest_usable_fetches(parsed_fetches).select("fetch_id")
    return lookup(parsed_fetches, latest_fetch_ids, ["fetch_id"], "left_semi")
