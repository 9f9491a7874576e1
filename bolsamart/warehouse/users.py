"""User table constraints: `id` must be non-null and unique, and `email` must be unique or null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, nullif, when

from bolsamart.operators.constraints import (
    find_primary_key_violations,
    find_unique_violations,
)
from bolsamart.operators.joins import lookup


def find_key_violations(users: DataFrame) -> DataFrame:
    """Return one row per violated `rule` and `key_value`, with the number of affected rows."""
    id_violations = find_primary_key_violations(users, ["id"]).select(
        when(isnull("id"), "null_id").otherwise("duplicate_id").alias("rule"),
        coalesce(col("id").cast("string"), lit("")).alias("key_value"),
        "row_count",
    )
    email_violations = find_unique_violations(users, ["email"])
    return id_violations.union(
        email_violations.select(lit("duplicate_email"), "email", "row_count")
    )


def with_reject_reason(users: DataFrame) -> DataFrame:
    """Add a `reason` column listing the rules each row violates, or null for a valid row.

    All rows sharing a duplicate key are rejected, since there is no way to tell which is correct.
    """
    flagged_df = users
    for key in ("id", "email"):
        rule = lit(f"duplicate_{key}").alias(f"{key}_clash")
        flagged_df = lookup(
            flagged_df, find_unique_violations(users, [key]).select(key, rule), [key]
        )
    violated_rules = concat_ws(
        ",", when(isnull("id"), "null_id"), "id_clash", "email_clash"
    )
    return flagged_df.select(
        *users.columns, nullif(violated_rules, lit("")).alias("reason")
    )


def filter_valid_users(users: DataFrame) -> DataFrame:
    """Return the users that satisfy all constraints."""
    return with_reject_reason(users).where("reason IS NULL").drop("reason")
