"""Exact top-k item co-occurrence in baskets, computed as a blocked sparse matrix product.

The co-occurrence matrix is split into tiles by hashing items into blocks, using enough tiles to
keep each one small. A basket sends each tile only its two relevant blocks, so a large basket of n
items shuffles n times the number of blocks rather than n squared. A task counts one tile in memory
and emits only each item's top partners, so the full matrix is never materialized.

Items that appear in exactly the same baskets are equivalent. Only the first of them enters the
matrix, so large, near-duplicate baskets take linear rather than quadratic time in their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bolsamart.operators.joins import lookup, many_to_many_join
from bolsamart.operators.numbering import with_dense_ids
from bolsamart.operators.pick import top_per_key
from bolsamart.scratch import materialize

# Target number of matrix increments per tile, and per chunk held in memory.
COUNTS_PER_TILE = 4_000_000
COUNTS_PER_STRIP = 100_000
# An item's code is its rank by name, followed by a one-byte bitmask of the excluded baskets.
SET_ASIDE_BITS = 8


def _iter_item_chunks(
    pieces: pa.Array, partner_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the codes in `pieces` and their row indices into chunks at item boundaries.

    `partner_counts` gives, for each row, the number of matrix increments per code.
    """
    codes = pieces.flatten().to_numpy()
    sort_indices = np.argsort(codes)
    codes = codes[sort_indices]
    row_indices = pieces.value_parent_indices().to_numpy()[sort_indices]
    cumulative_counts = np.cumsum(partner_counts[row_indices], dtype=np.int64)
    offsets = np.searchsorted(
        cumulative_counts, np.arange(0, cumulative_counts[-1], COUNTS_PER_STRIP)
    )
    boundaries = np.unique(np.searchsorted(codes, codes[offsets]))[1:]
    return zip(np.split(codes, boundaries), np.split(row_indices, boundaries))


def find_tile_top_partners(tile: pa.Table, places: int, min_common: int) -> pa.Table:
    """Return the top partners of each item code in a tile, counting in chunks to bound memory."""
    partner_lists = tile["other_code"].combine_chunks()
    basket_counts = tile["baskets"].to_numpy()

    top_partners = []
    for codes, row_indices in _iter_item_chunks(
        tile["code"].combine_chunks(), partner_lists.value_lengths().to_numpy()
    ):
        partners = partner_lists.take(row_indices)
        parents = partners.value_parent_indices().to_numpy()
        other_codes = partners.flatten().to_numpy()
        increments = {
            "code": codes[parents],
            "other_code": other_codes,
            "common": basket_counts[row_indices[parents]],
        }
        pairs = (
            pd.DataFrame(increments)
            .groupby(["code", "other_code"], as_index=False)
            .sum()
        )
        shared_bits = (pairs["code"] & pairs["other_code"]).to_numpy().astype(np.uint8)
        pairs["common"] += np.unpackbits(shared_bits[:, None], axis=1).sum(
            axis=1, dtype=np.int64
        )
        pairs = pairs[
            (pairs["common"] >= min_common) & (pairs["code"] != pairs["other_code"])
        ]
        ranked = pairs.sort_values(["common", "other_code"], ascending=[False, True])
        top_partners.append(ranked.groupby("code").head(places))
    return pa.Table.from_pandas(pd.concat(top_partners), preserve_index=False)


def _encode_items(
    basket_items: DataFrame, excluded_baskets: list, min_common: int
) -> DataFrame:
    """Assign a `code` that sorts in name order to each item in at least `min_common` baskets.

    Equivalent items share a `kind`, a 128-bit checksum of their baskets.
    """
    basket_bit = lit(0)
    for i, basket in enumerate(excluded_baskets):
        basket_bit = when(col("basket") == basket, 2**i).otherwise(basket_bit)
    checksum = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1)))
    items = basket_items.groupBy("item").agg(
        count("*").alias("baskets"),
        F.sum(basket_bit).alias("bits"),
        checksum.alias("kind"),
    )
    numbered = with_dense_ids(
        materialize(items.where(col("baskets") >= min_common)), ["item"]
    )
    code = shiftleft("id", SET_ASIDE_BITS) + col("bits")
    return materialize(numbered.select("item", "baskets", "kind", code.alias("code")))


def _group_equivalent_items(items: DataFrame, places: int) -> DataFrame:
    """Return each `kind`'s first `item`, its `code` and `baskets`, and the first few `twins`."""
    equivalent_items = sort_array(collect_list("item")).alias("twins")
    representative_aggs = (
        F.min(name).alias(name) for name in ("item", "code", "baskets")
    )
    top_items = top_per_key(items, ["kind"], ["code"], places + 1)
    return materialize(
        top_items.groupBy("kind").agg(*representative_aggs, equivalent_items)
    )


def _build_tiles(basket_codes: DataFrame) -> DataFrame:
    """Return each tile's pairs of code lists, with the number of `baskets` that have each pair."""
    spark = basket_codes.sparkSession
    basket_sizes = basket_codes.groupBy("basket").count()
    tile_count = (
        basket_sizes.agg(zeroifnull(F.sum(F.pow("count", 2)))).collect()[0][0]
        / COUNTS_PER_TILE
    )
    block_count = math.ceil(
        math.sqrt(max(spark.sparkContext.defaultParallelism, tile_count))
    )
    block = pmod(xxhash64("code"), lit(block_count)).alias("block")
    block_codes = sort_array(collect_list("code")).alias("code")
    basket_blocks = materialize(basket_codes.groupBy("basket", block).agg(block_codes))
    tile = (col("block") * block_count + col("other_block")).alias("tile")
    # Pre-aggregate identical pairs before the shuffle to reduce skew on popular items' tiles.
    return (
        many_to_many_join(
            basket_blocks,
            basket_blocks.toDF("basket", "other_block", "other_code"),
            "basket",
            "block",
        )
        .groupBy(tile, "code", "other_code")
        .agg(count("*").alias("baskets"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile")
    )


def _rank_partners_by_group(
    tile_partners: DataFrame, item_groups: DataFrame, places: int
) -> DataFrame:
    """Rank each group's top partners, including its own items and one extra for the self-match."""
    top_partners = top_per_key(
        tile_partners, ["code"], [desc("common"), "other_code"], places
    ).drop("place")
    with_self_pairs = top_partners.union(item_groups.select("code", "code", "baskets"))
    partner_groups = item_groups.select("code", "baskets", "twins").toDF(
        "other_code", "other_baskets", "twins"
    )
    exploded = lookup(with_self_pairs, partner_groups, ["other_code"]).withColumn(
        "other", explode("twins")
    )
    partner = struct((-col("common")).alias("rank"), "other", "common", "other_baskets")
    ranked = exploded.groupBy("code").agg(
        sort_array(collect_list(partner)).alias("leaders")
    )
    top_ranked = F.slice("leaders", 1, places + 1).alias("leaders")
    return ranked.join(item_groups, "code").select("kind", top_ranked)


def find_top_partners(
    basket_items: DataFrame, places: int, min_common: int = 1
) -> DataFrame:
    """Return each `item`'s top `places` partners, given distinct (`basket`, `item`) rows.

    Partners (`other`) are ranked by baskets in `common`, then by name. `lift` is the ratio of
    shared baskets to the number expected under independence. `basket_items` is read several times.

    A pair in `min_common` baskets must occur outside the `min_common - 1` largest. These are by far
    the most expensive, so they are excluded from pair generation and only added to existing pairs.
    """
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    largest_baskets = basket_sizes.orderBy(desc("count")).take(
        min(min_common - 1, SET_ASIDE_BITS)
    )
    excluded_baskets = [row.basket for row in largest_baskets]
    items = _encode_items(basket_items, excluded_baskets, min_common)
    item_groups = _group_equivalent_items(items, places)
    included = basket_items.where(~col("basket").isin(excluded_baskets))
    basket_codes = materialize(
        lookup(included, item_groups, ["item"], "inner").select("basket", "code")
    )
    tile_partners = (
        _build_tiles(basket_codes)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: find_tile_top_partners(tile, places, min_common),
            "code bigint, other_code bigint, common bigint",
        )
    )
    partners = F.slice(
        F.filter("leaders", lambda x: x["other"] != col("item")), 1, places
    )
    lift = col("common") / col("baskets") / col("other_baskets") * basket_sizes.count()
    return (
        lookup(
            items, _rank_partners_by_group(tile_partners, item_groups, places), ["kind"]
        )
        .select("item", "baskets", posexplode(partners).alias("position", "partner"))
        .select("item", "baskets", (col("position") + 1).alias("place"), "partner.*")
        .select("item", "place", "other", "common", lift.alias("lift"))
    )
