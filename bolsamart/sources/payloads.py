"""Parse fetched JSON quote lists into typed records.

The JSON is parsed as VARIANT. A fixed schema would coerce numbers to strings in string fields,
and discard an entire list because of one malformed element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    schema_of_variant,
    str_to_map,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from bolsamart.schemas import QUOTE_FIELDS, columns
from bolsamart.sources import fetches
from bolsamart.sources.plain_json import simplify_body_column

# Maps the first three letters of a variant's Spark type name to its JSON type.
_JSON_TYPES = "STR:string,BIG:number,DEC:number,DOU:number,BOO:boolean,VOI:null,OBJ:object,ARR:array"


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return str_to_map(lit(_JSON_TYPES))[substring(schema_of_variant(variant), 1, 3)]


def _parse_with_checksum(body_col: str) -> Column:
    """Parse the body wrapped in a JSON array, as `[<body>,<response checksum>]`.

    Spark's parser ignores trailing content after the first value. The checksum detects this: it is
    the second element only if the body has no trailing content.
    """
    checksum = xxhash64("response").cast("string")
    return try_parse_json(concat(lit("["), body_col, lit(","), checksum, lit("]")))


def parse_payload_elements(payloads: DataFrame, element_type: str) -> DataFrame:
    """Extract each payload's `stocks` array as `records`. Non-object elements become null.

    `records` is null unless the request succeeded and the entire body is valid JSON (`is_json`)
    consisting of an object with a `stocks` array.
    """
    documents = (
        fetches.select_responses(payloads, "body")
        .withColumn("document", _parse_with_checksum("response"))
        .withColumn(
            "plain", simplify_body_column(when(isnull("document"), col("response")))
        )
        .withColumn("document", coalesce("document", _parse_with_checksum("plain")))
    )
    is_json = try_variant_get("document", "$[1]", "bigint") == xxhash64("response")
    elements = try_variant_get("document", "$[0].stocks", f"array<{element_type}>")
    records = when(is_json, elements).alias("records")
    return documents.select(*fetches.FETCH_COLUMNS, is_json.alias("is_json"), records)


def _extract_field(name: str, dtype: str) -> Column:
    variant = col("record")[name]
    if dtype == "bigint":
        value = bround(variant.try_cast("decimal(38, 18)")).try_cast(dtype)
    else:
        value = variant.cast(dtype)
    expected_type = "string" if dtype == "string" else "number"
    return when(json_type(variant) == expected_type, value).alias(name)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse fetched payloads into quote records. Fields with the wrong JSON type become null."""
    fields = columns(QUOTE_FIELDS)
    fields_ddl = ", ".join(f"{name}: variant" for name in fields)
    failure_reason = when(col("is_json"), "no_stocks_array").otherwise(
        "unparsable_body"
    )
    records_df = fetches.explode_records(
        parse_payload_elements(payloads, f"struct<{fields_ddl}>"), failure_reason
    )
    return records_df.select(
        *fetches.PARSED_COLUMNS,
        *(_extract_field(name, dtype) for name, dtype in fields.items()),
    )
