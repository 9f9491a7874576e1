"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves path lengths and needs only a node's minimum neighbour, not its adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from bolsamart.operators.joins import lookup, with_group_totals
from bolsamart.scratch import materialize, short_lived_copies


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    edges_with_min = with_group_totals(edges, ["high"], smallest=F.min("low"))
    return edges_with_min.select(new_high, "smallest").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `high` node appears in just one edge, linking it directly to its root."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. Root nodes are omitted."""
    ordered_edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with short_lived_copies(input_edges.sparkSession) as materialize_temp:
        edges = materialize_temp(ordered_edges.where("high != low").distinct())
        while not _is_star_forest(edges):
            edges = materialize_temp(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "root"))
