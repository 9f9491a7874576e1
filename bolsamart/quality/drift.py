"""Detect schema drift in the two feeds that extraction would silently turn into nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    col,
    count,
    explode,
    explode_outer,
    lit,
)

from bolsamart.schemas import QUOTE_FIELDS, columns
from bolsamart.sources.pages import EXPECTED_HEADERS, extract_page_tables
from bolsamart.sources.payloads import json_type, parse_payload_elements


def detect_header_drift(pages: DataFrame) -> DataFrame:
    """Find missing, unexpected or duplicate headers in each fetch that contains a table."""
    expected = lit(EXPECTED_HEADERS)
    duplicates = F.filter(
        "headers", lambda header, i: array_position("headers", header) <= i
    )
    drift_columns = [
        array_except(expected, "headers").alias("missing"),
        array_except("headers", expected).alias("unexpected"),
        array_intersect(expected, duplicates).alias("repeated"),
    ]
    return (
        extract_page_tables(pages)
        .unpivot(["fetch_id", "day"], drift_columns, "problem", "affected")
        .select("fetch_id", explode("affected").alias("header"), "day", "problem")
    )


def profile_payload_fields(payloads: DataFrame) -> DataFrame:
    """Count occurrences of each quote record field by day and JSON type."""
    # With a plain explode, Spark would parse every body again just to check for an empty array.
    return (
        parse_payload_elements(payloads, "map<string, variant>")
        .select("day", explode_outer("records").alias("members"))
        .select("day", explode("members").alias("field", "value"))
        .withColumn("json_type", json_type(col("value")))
        .groupBy("day", "field", "json_type")
        .agg(count("*").alias("occurrences"))
        .withColumn("expected", col("field").isin(*columns(QUOTE_FIELDS)))
    )
