"""Set similarity join that finds all near-duplicate sets without comparing every pair.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). With items ordered rarest first, similar sets must share some items in their prefixes.
Sets are joined on those items only, so very common items never generate candidates, yet no pair
is missed. Identical sets are deduplicated, and no large set is ever collected in full.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from bolsamart.operators.joins import lookup, many_to_many_join, with_group_totals
from bolsamart.operators.running import OrderedGroups, row_count
from bolsamart.scratch import materialize

# A small set may contain only popular items, so it is matched on its first three shared items.
# Sets that allow many unshared items would need too many signatures, but have rare items anyway.
SIGNATURE_ITEMS = 3
MAX_UNSHARED_IN_SMALL_SET = 5

_SET_COLUMNS = ["set_id", "size", "parity"]


def _deduplicate_sets(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Map each `owner` to a `set_id`, the lowest owner with the same 128-bit set fingerprint.

    Also computes `parity`, a 64-bit bitmap in which each item of the set flips one bit.
    """
    bit_index = pmod(F.hash("item"), lit(64))
    summaries = owner_items.groupBy("owner").agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), "item")).alias("print_1"),
        bit_xor(xxhash64(lit(2), "item")).alias("print_2"),
        bit_xor(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "parity"
        ),
    )
    eligible_sets = summaries.where(col("size") >= min_size)
    owners = with_group_totals(
        eligible_sets, ["print_1", "print_2", "size"], set_id=F.min("owner")
    )
    return owners.select("owner", *_SET_COLUMNS)


def _order_items_by_rarity(owner_items: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the items of each distinct set with their one-based `position`, rarest first."""
    with_frequency = with_group_totals(owner_items, ["item"], owners=count("*"))
    items = materialize(
        lookup(with_frequency, owners.where("owner = set_id"), ["owner"], "inner")
    )
    ordered = OrderedGroups.of(items, ["set_id"], ["owners", "item"])
    return ordered.so_far(position=row_count()).rows.select(
        *_SET_COLUMNS, "item", "position"
    )


def _prefix_signatures(
    items: DataFrame, length: int, max_unshared: Column
) -> DataFrame:
    """Hash every combination of `length` items that could be a set's first shared items."""
    prefix_items = items.where(col("position") <= max_unshared + length)
    if length == 1:
        return prefix_items.select(*_SET_COLUMNS, xxhash64("item").alias("signature"))
    combinations_json = json.dumps(
        list(combinations(range(MAX_UNSHARED_IN_SMALL_SET + length), length))
    )
    combination = col("choice")
    signature_items = (col("prefix")[combination[i]] for i in range(length))
    return (
        prefix_items.groupBy(*_SET_COLUMNS)
        .agg(
            sort_array(collect_list(struct("position", "item")))["item"].alias("prefix")
        )
        .withColumn(
            "choice", explode(from_json(lit(combinations_json), "array<array<int>>"))
        )
        .where(combination[length - 1] < F.size("prefix"))
        .select(*_SET_COLUMNS, xxhash64(*signature_items).alias("signature"))
    )


def _candidates(items: DataFrame, min_percent: int, min_size: int) -> DataFrame:
    """Return candidate pairs that share a signature, where `other` is the equal or larger set."""
    size = col("size")
    other_size = col("other_size")
    length = min(
        SIGNATURE_ITEMS,
        min_size - min_size * (100 - min_percent) // (100 + min_percent),
    )
    max_partner_size = MAX_UNSHARED_IN_SMALL_SET * 100 // max(100 - min_percent, 1)
    max_small_size = max_partner_size * min_percent // 100

    def build_signatures(max_size: int, max_unshared: Column) -> DataFrame:
        small = items.where(size <= max_size)
        large = items.where(size > max_small_size)
        return _prefix_signatures(small, length, max_unshared).union(
            _prefix_signatures(large, 1, max_unshared)
        )

    smaller = materialize(
        build_signatures(
            max_small_size, size * (100 - min_percent) / (100 + min_percent)
        )
    )
    larger = build_signatures(max_partner_size, size * (100 - min_percent) / 100)
    larger = larger.toDF("other", "other_size", "other_parity", "signature")
    # Each differing parity bit implies at least one item in the symmetric difference.
    hamming_distance = bit_count(col("parity").bitwiseXOR(col("other_parity")))
    min_difference = greatest(hamming_distance, other_size - size)
    return (
        many_to_many_join(smaller, larger, "signature", "set_id")
        .where("size < other_size OR (size = other_size AND set_id < other)")
        .where(
            min_difference * (100 + min_percent)
            <= (size + other_size) * (100 - min_percent)
        )
        .select("set_id", "other", (size + other_size).alias("both_sizes"))
        .distinct()
    )


def _verified(candidates: DataFrame, items: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidates that meet the threshold, with exact `common` and `combined` sizes."""
    set_items = items.select("set_id", "item")
    probes = lookup(candidates, set_items, ["set_id"], "inner")
    overlap = col("common")
    return (
        lookup(probes, set_items.toDF("other", "item"), ["other", "item"], "left_semi")
        .groupBy("set_id", "other", "both_sizes")
        .agg(count("*").alias("common"))
        .select(
            "set_id", "other", overlap, (col("both_sizes") - overlap).alias("combined")
        )
        .where(overlap * 100 >= col("combined") * min_percent)
    )


def find_similar_sets(
    owner_items: DataFrame, min_percent: int, min_size: int = 1
) -> DataFrame:
    """Find the pairs of owners whose sets have a Jaccard index of at least `min_percent` percent.

    Returns `owner_a` < `owner_b`, the intersection size `common` and the union size `combined`.
    `owner_items` must hold distinct (`owner`, `item`) rows and is read several times.
    """
    if not 0 < min_percent <= 100 or min_size < 1:
        raise ValueError("percent must be from 1 to 100, and min_size at least 1")
    owners = materialize(_deduplicate_sets(owner_items, min_size))
    items = materialize(_order_items_by_rarity(owner_items, owners))
    similar_pairs = _verified(
        _candidates(items, min_percent, min_size), items, min_percent
    )
    identical_pairs = owners.where("owner != set_id").select(
        "set_id", "set_id", "size", "size"
    )
    set_pairs = similar_pairs.union(
        identical_pairs.toDF(*similar_pairs.columns).distinct()
    )

    owner_sets = owners.select("owner", "set_id")
    left_owners = materialize(lookup(owner_sets, set_pairs, ["set_id"], "inner"))
    pairs = many_to_many_join(
        left_owners, owner_sets.toDF("partner", "other"), "other", "owner"
    )
    return pairs.where("set_id != other OR owner < partner").select(
        least("owner", "partner").alias("owner_a"),
        greatest("owner", "partner").alias("owner_b"),
        "common",
        "combined",
    )
