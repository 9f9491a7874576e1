"""Validate join, deduplication, graph and regression operators against brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnull,
    least,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from bolsamart.operators import cooccurrence, joins
from bolsamart.operators.components import find_component_roots
from bolsamart.operators.constraints import ConstraintError, check_primary_key
from bolsamart.operators.least_squares import fit, prediction
from bolsamart.operators.moving_cost import with_opening_balance
from bolsamart.operators.pick import first_per_key, last_per_key
from bolsamart.operators.similarity import find_similar_sets
from tests.support import (
    jan,
    get_physical_plan,
    settings,
    to_sorted_tuples,
    measure_peak_memory,
)


@pytest.mark.parametrize("kind", ["double", "string"])
def test_first_and_last_per_key_keep_whole_rows_and_use_partial_aggregation(
    spark, kind
):
    data = [("a", 2, 1.0), ("a", 1, None), (None, 4, None), (None, 3, 2.0)]
    df = spark.createDataFrame(data, "key string, line int, value double")
    df = df.withColumn("value", col("value").cast(kind))
    first_df, last_df = (
        deduplicate(df, ["key"], ["line"])
        for deduplicate in (first_per_key, last_per_key)
    )
    assert to_sorted_tuples(first_df, "line", isnull("value")) == [
        (1, True),
        (3, False),
    ]
    assert to_sorted_tuples(last_df, "line", isnull("value")) == [(2, False), (4, True)]
    assert "partial" in get_physical_plan(first_df).lower()


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, sha1(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, skew_conf):
        joined_df = joins.with_group_totals(df, ["key"], size=count("*"))
        assert Counter(row.size for row in joined_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    key = when(col("id") < 600, 7).when(col("id") < 700, col("id"))
    df = spark.range(1300).withColumn("key", key)
    lookup_df = spark.range(650).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = joins.salted_lookup(df, lookup_df, ["key"], how, salt_by=["id"])
        actual = to_sorted_tuples(joined_df, "id", "key", spark_partition_id())
    assert [row[:2] for row in actual] == to_sorted_tuples(
        df.join(lookup_df, "key", how), "id", "key"
    )
    assert max(Counter(row[2] for row in actual).values()) < 0.45 * len(actual)


def test_every_day_of_a_hot_ticker_is_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    ticker = when(col("id") < 300 * 30, "HOT").otherwise("cold").alias("ticker")
    df = spark.range(300 * 31).select(ticker, (col("id") % 300).alias("day"))
    salt_counts_df = df.select("ticker", joins._salt_counts(df, ["ticker", "day"]))
    assert to_sorted_tuples(salt_counts_df.distinct()) == [("HOT", 4), ("cold", 1)]


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = spark.createDataFrame([("a",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert to_sorted_tuples(joins.lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        (None, None),
    ]
    assert to_sorted_tuples(joins.lookup(df, lookup_df, ["key"], null_safe=True)) == [
        ("a", 1),
        (None, 2),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.lookup(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_as_of_join_matches_latest_row_with_unbounded_lookback(spark):
    history_dates = [date(1969, 12, 30), jan(2), jan(3), jan(9), jan(25)]
    query_dates = [
        date(1969, 12, 29),
        date(2090, 1, 1),
        *(jan(1) + timedelta(i) for i in range(40)),
    ]
    history_df = spark.createDataFrame(
        [("a", day) for day in history_dates], "key string, day date"
    )
    unmatched = [("a", None), ("b", jan(9)), (None, jan(9))]
    df = spark.createDataFrame(
        [*(("a", day) for day in query_dates), *unmatched], history_df.schema
    )
    expected = {
        day: max((d for d in history_dates if d <= day), default=None)
        for day in sorted(query_dates)
    }
    assert to_sorted_tuples(
        joins.as_of_join(df, history_df, "key", jan(28), salt_by=["day"])
    ) == [
        *(("a", day, matched_day) for day, matched_day in expected.items()),
        *((*row, None) for row in unmatched),
    ]


def test_many_to_many_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)
    left_df = spark.range(40).select(least("id", lit(5)).alias("key"), "id")
    right_df = left_df.toDF("key", "other")
    joined_df = joins.many_to_many_join(left_df, right_df, "key", "id")
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize(
    "keys", [[1, 2, 2], [1, None], [None], [-(2**63), 64, -(2**63)]], ids=str
)
def test_primary_key_check_rejects_nulls_and_duplicates(spark, keys):
    with pytest.raises(ConstraintError, match="null or repeated"):
        check_primary_key(spark.createDataFrame(zip(keys), "id bigint"), "id")


def test_primary_key_check_distinguishes_keys_sharing_a_bit_position_or_bitmap_word(
    spark,
):
    keys_df = spark.createDataFrame(
        zip([*range(-130, 130), 2**63 - 1, -(2**63)]), "id bigint"
    )
    assert check_primary_key(keys_df, "id") == 2**63 - 1
    assert check_primary_key(keys_df.limit(0), "id", above=5) is None


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 160)),
        (200, 200),
        (201, None),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one int, other int"), "one", "other"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 160), 100)
    assert to_sorted_tuples(roots_df) == list(expected.items())


def make_set_members_df(spark, sets, schema):
    members = [(key, item) for key, items in sets.items() for item in items]
    return spark.createDataFrame(members, schema).cache()


def test_counting_a_full_tile_uses_bounded_memory():
    codes = [i << cooccurrence.SET_ASIDE_BITS for i in range(2000)]
    tile = pa.table({"code": [codes], "other_code": [codes], "baskets": [3]})
    top_partners, peak_bytes = measure_peak_memory(
        lambda: cooccurrence.find_tile_top_partners(tile, 1, 3)
    )
    assert top_partners.sort_by("code")["other_code"].to_pylist() == [
        codes[1],
        *[codes[0]] * 1999,
    ]
    assert peak_bytes < 30e6


@pytest.mark.parametrize("min_common", [1, 3])
def test_top_partners_match_brute_force_pair_counts(spark, monkeypatch, min_common):
    monkeypatch.setattr(cooccurrence, "COUNTS_PER_TILE", 400)
    monkeypatch.setattr(cooccurrence, "COUNTS_PER_STRIP", 60)
    rng = random.Random(2)
    items = [f"T{i}" for i in range(40)]
    baskets = {key: {"HOT", *rng.sample(items, rng.randint(0, 6))} for key in range(60)}
    baskets |= {100: set(items), 101: set(items[:30]), 102: set(items[10:])}
    for basket in baskets.values():
        basket |= {
            f"{prefix}{item}" for item in basket & {"T1", "T2"} for prefix in "AUVWXY"
        }
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted(item_counts):
        partners = sorted(
            item_counts, key=lambda other, item=item: (-pair_counts[item, other], other)
        )
        for rank, other in enumerate(partners[:3], start=1):
            if (pair_count := pair_counts[item, other]) >= min_common:
                lift = (
                    pair_count * len(baskets) / item_counts[item] / item_counts[other]
                )
                expected.append((item, rank, other, pair_count, pytest.approx(lift)))
    members_df = make_set_members_df(spark, baskets, "basket bigint, item string")
    assert (
        to_sorted_tuples(cooccurrence.find_top_partners(members_df, 3, min_common))
        == expected
    )


def test_identical_large_baskets_avoid_pairwise_expansion(spark):
    basket_size = 100_000
    members_df = spark.range(4 * basket_size).select(
        col("id") % 4, floor(col("id") / 4)
    )
    result_df = cooccurrence.find_top_partners(members_df.toDF("basket", "item"), 2, 3)
    assert result_df.count() == 2 * basket_size
    assert to_sorted_tuples(
        result_df.where("item IN (0, 9)"), "item", "other", "common"
    ) == [
        (0, 1, 4),
        (0, 2, 4),
        (9, 0, 4),
        (9, 1, 4),
    ]


@pytest.mark.parametrize(("percent", "min_size"), [(80, 5), (50, 1)])
def test_similar_sets_match_brute_force_jaccard_across_set_sizes(
    spark, percent, min_size
):
    rng, sets = random.Random(4), {}
    for size in [*range(1, 34), 60]:
        base = rng.sample(range(120), size)
        for _ in range(5):
            subset = rng.sample(base, size - rng.randint(0, size // 5))
            sets[len(sets)] = {-1, *subset, *rng.sample(range(120), rng.randint(0, 1))}
    expected = [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if min(len(left), len(right)) >= min_size
        and 100 * len(left & right) >= percent * len(left | right)
    ]
    members_df = make_set_members_df(spark, sets, "owner bigint, item int")
    assert (
        to_sorted_tuples(find_similar_sets(members_df, percent, min_size)) == expected
    )


def test_fitted_values_match_numpy_including_collinear_features(spark):
    a, b, c, target = np.random.default_rng(1).normal(size=(4, 30))
    feature_sets = {
        "independent": (a, 1e6 * b, 1e-4 * c + 5),
        "dependent": (a, b, 0.1 * a - 3 * b),
        "repeated": (a, a, c),
        "constant": (np.full(30, 0.1), np.zeros(30), c),
    }
    data, expected = [], []
    for name, features in sorted(feature_sets.items()):
        design = np.column_stack(
            [*(values - values.mean() for values in features), np.ones(30)]
        )
        expected.extend(design @ np.linalg.lstsq(design, target, rcond=1e-13)[0])
        data += [
            (name, i, *map(float, row)) for i, row in enumerate(zip(*features, target))
        ]
    df = spark.createDataFrame(data, ["name", "at", "a", "b", "c", "y"])
    fitted_df = df.join(fit(df, ["name"], ["a", "b", "c"], "y"), "name")
    actual = [
        value
        for *_, value in to_sorted_tuples(
            fitted_df, "name", "at", prediction(["a", "b", "c"])
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_opening_balances_carry_across_arrow_batches_and_reset_per_key(spark):
    data = [
        ("a", 1, 10.0, 2.0),
        ("a", 2, 10.0, 4.0),
        ("a", 3, -15.0, None),
        ("a", 4, -50.0, None),
        ("a", 5, 1.0, 7.0),
        ("a", 6, 0.0, 9.0),
        ("b", 1, -1.0, None),
    ]
    txns_df = spark.createDataFrame(
        data[::-1], "key string, at int, change double, paid double"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        balances_df = with_opening_balance(
            txns_df.withColumn("paid_part", lit(1.0)), ["key"], "at"
        )
        balances = [
            row[2:]
            for row in to_sorted_tuples(balances_df, "key", "at", "held", "cost")
        ]
    assert balances == [(0, 0), (10, 2), (20, 3), (5, 3), (0, 3), (1, 7), (0, 0)]
