"""Dimension loads: rebuilds with dense ordered keys, upserts with stable keys, and SCD Type 2."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from bolsamart.operators.numbering import nulls_last, with_dense_ids
from bolsamart.schemas import GOLD_SCHEMAS
from bolsamart.scratch import materialize
from bolsamart.storage.table import Table
from bolsamart.warehouse.layout import Warehouse

ASSET_ATTRIBUTES = ["name", "logo", "sector", "type"]
ASSET_COLUMNS = ["ticker", *ASSET_ATTRIBUTES]
TRADE_TYPE_COLUMNS = ["tipo_ativo", "tipo_acao", "tipo_negociacao"]
USER_COLUMNS = ["nome", "email"]


def build_dimension(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `key_cols` with ids from 1 in sort order, nulls last."""
    return with_dense_ids(
        materialize(df.select(*key_cols).distinct()), nulls_last(key_cols)
    )


def stable_assets_table(warehouse: Warehouse) -> Table:
    """Return the asset dimension with keys stable across rebuilds, so consumers can store them."""
    path = f"{warehouse.root}/gold/dim_acoes_stable"
    schema = f"{GOLD_SCHEMAS['dim_acoes']}, first_day date, last_day date"
    return Table(warehouse.spark, path, schema, primary_key="id")


def upsert_members(table: Table, source_df: DataFrame, key_cols: Sequence[str]) -> None:
    """Insert new members with the next ids and extend `first_day`/`last_day` of existing ones."""
    day = col("day")
    updates_df = source_df.select(
        *key_cols, day.alias("first_day"), day.alias("last_day")
    )
    merged_df = materialize(
        table.read()
        .unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("id").alias("id"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    new_members_df = merged_df.where("id IS NULL").drop("id")
    inserts_df = with_dense_ids(
        new_members_df, ["first_day", *nulls_last(key_cols)], table.receipt().max_id
    )
    table.replace(merged_df.where("id IS NOT NULL").unionByName(inserts_df))


def asset_versions_table(warehouse: Warehouse) -> Table:
    """Return the SCD Type 2 asset dimension, used for point-in-time reports."""
    attribute_fields = ", ".join(f"{name} string" for name in ASSET_ATTRIBUTES)
    schema = f"ticker string, version int, {attribute_fields}, valid_from date, valid_to date"
    return Table(warehouse.spark, f"{warehouse.root}/gold/dim_acoes_history", schema)


def build_scd2_versions(
    daily_df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and `day` into one version per change. `valid_to` is exclusive."""
    window = Window.partitionBy(key_col).orderBy("day")
    attributes = struct(*tracked_cols)
    flagged_df = daily_df.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    return flagged_df.where("changed").select(
        key_col,
        row_number().over(window).alias("version"),
        *tracked_cols,
        col("day").alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
    )
