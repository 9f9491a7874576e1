"""Erasure of removed users' trades from bronze, silver, gold and the export."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit

from bolsamart import filesystem
from bolsamart.operators.joins import lookup, salted_lookup
from bolsamart.schemas import GOLD_SCHEMAS
from bolsamart.scratch import materialize
from bolsamart.session import run_concurrently
from bolsamart.storage.folders import read_folder
from bolsamart.storage.table import Table
from bolsamart.warehouse import bronze, gold
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.ledgers import HEADER_ROW, LedgerStore

log = logging.getLogger(__name__)

_TRADE_FACT_TABLE = "fact_negociacoes"


class UserErasure:
    """Deletes the trades of anyone not in `users` from a warehouse and its `export_folder`.

    A user rejected by silver still counts as listed. A list with no ids is treated as a failed
    delivery and deletes nothing. Remaining rows are unchanged, which leaves gaps in the ids.
    Reports, the change log, streams and the `workbook_to_priced_trades` tables are not covered.
    """

    def __init__(
        self, warehouse: Warehouse, users: DataFrame, export_folder: str
    ) -> None:
        self._warehouse = warehouse
        self._export = f"{export_folder}/{_TRADE_FACT_TABLE}"
        self._listed = materialize(
            users.select(col("id").alias("usuario_id")).dropna().distinct()
        )
        self._is_usable = not self._listed.isEmpty()

    def erase(self) -> list[str]:
        """Rewrite the data containing removed users' rows and immediately expire older versions.

        Returns the expired paths written by earlier applications. They are never deleted here, so
        the erasure is complete only once their owner has deleted them.
        """
        warehouse = self._warehouse
        tables = (
            LedgerStore(warehouse).table,
            warehouse.silver("negociacoes"),
            warehouse.gold(_TRADE_FACT_TABLE),
        )
        tasks = (partial(self._erase_table, table) for table in tables)
        *paths_per_table, _ = run_concurrently(
            warehouse.spark, *tasks, self._erase_sheets
        )
        if not self._is_exported() or self._holds_departed(self._exported()):
            gold.export(warehouse.gold(_TRADE_FACT_TABLE).read(), self._export)
        expired_paths = [path for paths in paths_per_table for path in paths]
        if expired_paths:
            log.warning(
                "to complete the erasure, delete these old versions: %s",
                " ".join(expired_paths),
            )
        return expired_paths

    def audit(self, trades: DataFrame) -> DataFrame:
        """Compare each user's row count in the landed `trades` with what remains in each store."""
        warehouse = self._warehouse
        stores = {
            "bronze": LedgerStore(warehouse).lines().withColumnRenamed("line_id", "id"),
            "silver": warehouse.silver("negociacoes").read(),
            "gold": warehouse.gold(_TRADE_FACT_TABLE).read(),
            "export": self._exported(),
        }
        labeled_dfs = (
            df.select(lit(name).alias("store"), "usuario_id", "id")
            for name, df in stores.items()
        )
        after_df = (
            reduce(DataFrame.union, labeled_dfs)
            .groupBy("store", "usuario_id")
            .agg(count("*"), F.min("id"), F.max("id"))
            .toDF("store", "usuario_id", "rows_after", "first_id", "last_id")
        )
        row_counts_df = trades.groupBy("usuario_id").agg(
            count("*").alias("rows_before")
        )
        listed_users_df = self._listed.withColumn("listed", lit(True))
        before_df = row_counts_df.join(listed_users_df, "usuario_id", "left").select(
            explode(lit(list(stores))).alias("store"),
            "usuario_id",
            (isnull("listed") & self._is_usable).alias("departed"),
            "rows_before",
        )
        return before_df.join(after_df, ["store", "usuario_id"], "left").fillna(
            {"rows_after": 0}
        )

    def _departed(self, df: DataFrame) -> DataFrame:
        return lookup(
            df.select("usuario_id").distinct(),
            self._listed,
            ["usuario_id"],
            "left_anti",
        )

    def _holds_departed(self, df: DataFrame) -> bool:
        return self._is_usable and not self._departed(df).isEmpty()

    def _erase_table(self, table: Table) -> list[str]:
        # Rewrite each load individually, because a ledger's versions must stay in separate loads.
        for folder in table.receipt().folders if self._is_usable else []:
            df = table.read_folders([folder])
            salt_cols = [table.primary_key or "row_no"]
            # Removed users are usually few enough to broadcast even when the full list is too big.
            removed_users_df = materialize(self._departed(df))
            if not removed_users_df.isEmpty():
                non_null_df = df.dropna(subset="usuario_id")
                retained_df = salted_lookup(
                    non_null_df,
                    removed_users_df,
                    ["usuario_id"],
                    "left_anti",
                    salt_by=salt_cols,
                )
                table.swap([folder], retained_df)
        return table.expire(kept_versions=1)

    def _erase_sheets(self) -> None:
        trades = bronze.sheet_trades(self._warehouse)
        if self._holds_departed(trades):
            headers_df = materialize(self._departed(trades)).withColumn(
                "row_no", lit(HEADER_ROW)
            )
            self._warehouse.sheets.replace(headers_df.to(trades.schema))

    def _is_exported(self) -> bool:
        return filesystem.exists(self._warehouse.spark, f"{self._export}/_SUCCESS")

    def _exported(self) -> DataFrame:
        return read_folder(
            self._warehouse.spark, self._export, GOLD_SCHEMAS[_TRADE_FACT_TABLE]
        )
