"""Profile how feed headers and numeric strings are parsed, for auditing an extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, get, isnull, posexplode

from bolsamart.functions.parsing import header_name, locale_number, percent_fraction
from bolsamart.schemas import METRICS, PERCENT_METRICS
from bolsamart.sources.pages import (
    ACCENTED_HEADERS,
    EXPECTED_HEADERS,
    extract_page_tables,
)


def profile_header_spellings(pages: DataFrame) -> DataFrame:
    """Return each distinct raw header with its normalized name, frequency and date range."""
    return (
        extract_page_tables(pages)
        .select("day", explode("raw_headers").alias("raw_header"))
        .groupBy("raw_header", header_name("raw_header").alias("header"))
        .agg(
            count("*").alias("occurrences"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("expected", col("header").isin(EXPECTED_HEADERS))
    )


def extract_page_cells(pages: DataFrame) -> DataFrame:
    """Explode fetched tables into one row per data cell, with its column header if present."""
    return (
        extract_page_tables(pages)
        .select(
            "fetch_id", "day", "headers", posexplode("records").alias("row", "cells")
        )
        .select("*", posexplode("cells").alias("column", "text"))
        .select(
            "fetch_id",
            "day",
            (col("row") + 1).alias("row_no"),
            (col("column") + 1).alias("column_no"),
            get("headers", col("column")).alias("header"),
            "text",
        )
    )


def profile_numeric_columns(pages: DataFrame) -> DataFrame:
    """Report blank cells, unparseable cells and the value range per day and numeric page column."""
    numeric_headers = [
        ACCENTED_HEADERS.get(name, name)
        for name in METRICS
        if name not in PERCENT_METRICS
    ]
    is_blank = col("text") == ""
    return (
        extract_page_cells(pages)
        .where(col("header").isin(numeric_headers))
        .withColumn("number", locale_number("text"))
        .groupBy("day", "header")
        .agg(
            count("*").alias("cells"),
            count_if(is_blank).alias("blank"),
            count_if(~is_blank & isnull("number")).alias("unreadable"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )


def profile_percent_strings(fundamentals: DataFrame) -> DataFrame:
    """Return each distinct landed percentage string with the fraction stored in silver."""
    return (
        fundamentals.unpivot([], PERCENT_METRICS, "column_name", "text")
        .where("text IS NOT NULL")
        .groupBy("text")
        .agg(count("*").alias("cells"))
        .withColumn("fraction", percent_fraction("text", "float"))
    )
