"""Storage layout for the warehouse's tables and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bolsamart.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, SILVER_SCHEMAS
from bolsamart.scratch import create_scratch_folder
from bolsamart.session import run_concurrently
from bolsamart.storage.folders import KeyedFolders, write_folder
from bolsamart.storage.small_folders import SmallFolders
from bolsamart.storage.table import CATALOG_LOCK, Table

SNAPSHOT_SOURCES = ("fundamentals", "quotes")


@dataclass(frozen=True)
class Warehouse:
    """The `bronze`, `silver`, `gold` and `reports` directories under one root."""

    spark: SparkSession
    root: str
    schema_prefix: str = ""

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse whose catalog names do not collide with persistent ones."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse"), schema_prefix="trial_"
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the persistent warehouse at `root`, or a temporary one if no root is given."""
        return cls(spark, root) if root else cls.temporary(spark)

    def bronze(self, source: str) -> KeyedFolders:
        """Return the bronze store for one of the `SNAPSHOT_SOURCES`, partitioned by day."""
        path = f"{self.root}/bronze/{source}"
        return KeyedFolders(self.spark, path, BRONZE_SCHEMAS[source], "extracted_date")

    @property
    def sheets(self) -> SmallFolders:
        """The bronze store of each user's latest extracted sheet, partitioned by user."""
        path = f"{self.root}/bronze/sheets"
        return SmallFolders(
            self.spark, path, BRONZE_SCHEMAS["negociacoes"], "usuario_id"
        )

    def silver(self, name: str) -> Table:
        """Return a silver table. The two snapshot history tables are partitioned by day."""
        partition_col = "extracted_date" if name in SNAPSHOT_SOURCES else None
        return self._table("silver", name, SILVER_SCHEMAS[name], partition_col)

    def gold(self, name: str) -> Table:
        """Return a dimension or fact table of the star schema."""
        return self._table("gold", name, GOLD_SCHEMAS[name])

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all silver and gold tables, keyed by layer and name."""
        return {
            **{("silver", name): self.silver(name) for name in SILVER_SCHEMAS},
            **{("gold", name): self.gold(name) for name in GOLD_SCHEMAS},
        }

    def report(self, name: str, report_df: DataFrame) -> None:
        """Write a data quality report as Parquet under `reports`, overwriting the previous one."""
        write_folder(report_df, f"{self.root}/reports/{name}")

    def read_report(self, name: str) -> DataFrame:
        """Read the latest data quality report with the given name."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")

    def register(self) -> None:
        """Create the silver and gold catalog schemas if missing, and register every table."""
        with CATALOG_LOCK:
            for layer in ("silver", "gold"):
                schema, location = (
                    f"{self.schema_prefix}{layer}",
                    f"{self.root}/{layer}",
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'"
                )
            run_concurrently(
                self.spark, *(table.register for table in self.tables().values())
            )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query on gold tables (e.g. `dim_tipo`) and silver tables (e.g. `silver_tempo`)."""
        for (layer, name), table in self.tables().items():
            view_name = name if layer == "gold" else f"{layer}_{name}"
            # File listing is slow for large tables, so skip those the query does not reference.
            if view_name in query.lower():
                table.read().createOrReplaceTempView(view_name)
        return self.spark.sql(query)

    def _table(
        self, layer: str, name: str, schema: str, partition_col: str | None = None
    ) -> Table:
        view_name = f"{self.schema_prefix}{layer}.{name}"
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            schema,
            partition_col,
            "id",
            view_name,
        )
