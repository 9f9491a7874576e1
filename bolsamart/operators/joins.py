"""Skew-tolerant joins that stay parallel when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from bolsamart.functions.logic import all_of, is_true

# `salted_lookup` samples this fraction of the rows and salts the hottest tickers or users.
SAMPLED_SHARE = 0.002
ROWS_PER_SALT = 100_000
MAX_SALTED_VALUES = 2_000
# `many_to_many_join` fans out its input, so it needs far fewer rows per salt.
BLOCK_ROWS = 500


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, as the other side does.

    Estimating from compressed file sizes, Spark can treat millions of aggregated rows as small.
    """
    return table.hint("merge")


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to `table` on `keys` and `where`, allowing Spark to split skewed partitions.

    Spark broadcasts `table` if it is small enough, and otherwise splits oversized partitions of
    `df` across tasks. Splitting only applies when both sides come directly from a shuffle, and a
    table that was just aggregated on the keys is not shuffled again. Joining on a hash of the keys
    forces new shuffles, and the keys themselves are then compared to rule out collisions.
    A single 64-bit join key also lets Spark use a radix sort.
    """
    df_types = dict(df.dtypes)
    table_types = dict(table.dtypes)
    mismatched_keys = [key for key in keys if df_types[key] != table_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"keys must have one type on both sides to hash alike: {mismatched_keys}"
        )
    right_keys = {key: f"_their_{key}" for key in keys}
    key_pairs = [(col(key), col(right_key)) for key, right_key in right_keys.items()]
    keys_equal = all_of(
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    )
    condition = (xxhash64(*keys) == xxhash64(*right_keys.values())) & is_true(
        keys_equal
    )
    if where is not None:
        condition &= where
    return df.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each row's salt count, based only on its first key column, or None if no key is hot.

    Every day of a hot ticker therefore gets as many salts as its busiest day. A few salts per
    partition are enough to balance the load. Counts are powers of two, which limits the number of
    `isin` checks per row.
    """
    key_hash = xxhash64(keys[0])
    required_salts = F.max("count") / (SAMPLED_SHARE * ROWS_PER_SALT)
    log2_salts = ceil(log2(least(required_salts, lit(8 * _get_shuffle_partitions(df)))))
    sample_counts = df.sample(SAMPLED_SHARE, seed=0).groupBy(*keys).count()
    hot_keys = (
        sample_counts.groupBy(key_hash)
        .agg(log2_salts.alias("doublings"))
        .where("doublings > 0")
    )
    hottest_keys = hot_keys.orderBy(desc("doublings")).take(MAX_SALTED_VALUES)
    salt_count = lit(1)
    for exponent, key_rows in groupby(hottest_keys, key=lambda row: row.doublings):
        salt_count = when(
            key_hash.isin([row[0] for row in key_rows]), 2**exponent
        ).otherwise(salt_count)
    return salt_count if hottest_keys else None


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag the rows that `salted_lookup` would salt, as their key is too frequent for one task."""
    salt_count = _salt_counts(df, keys)
    return lit(False) if salt_count is None else salt_count > 1


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str],
    where: Column | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` after salting the hottest keys with a hash of the `salt_by` columns.

    Spark detects skew by compressed size, so it can miss many near-identical rows. This counts rows
    instead, in a sample of `df` or of `sized_like`, a cheaper DataFrame with similar key counts.
    Any remaining hot keys are left to Spark. The result does not depend on the sample.
    """
    salt_count = _salt_counts(df if sized_like is None else sized_like, keys)
    if salt_count is None:
        return lookup(df, table, keys, how, where=where)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_by), salt_count))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return lookup(salted, replicated, [*keys, "_salt"], how, where=where).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task.

    Rows with a null key belong to no group. `df` is read twice.
    """
    per_group = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return lookup(df, per_group, keys)


def _week(day: Column | str) -> Column:
    return floor(unix_date(day) / 7)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    last_day: date | None,
    salt_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Join each row to the latest `history` row for its key on or before its `day`, however old.

    `history` must have one row per key and `day`, none after `last_day`; its day is returned as
    `as_of_day`. Each history row is exploded over the weeks of its validity interval. The join is
    then a `salted_lookup` on key and week, with at most seven candidate matches per row.
    """
    day = col("day")
    valid_from = col("as_of_day")
    valid_to = col("_until")
    end_day = lit(last_day).cast("date")
    intervals = (
        history.withColumnRenamed("day", "as_of_day")
        .withColumn(
            "_until", lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
        )
        .withColumn(
            "_week",
            explode(
                sequence(_week(valid_from), _week(coalesce(valid_to - 1, end_day)))
            ),
        )
    )
    with_week = df.withColumn(
        "_week", _week(when(day > end_day, end_day).otherwise(day))
    )
    is_effective = (valid_from <= day) & (valid_to.isNull() | (day < valid_to))
    joined = salted_lookup(
        with_week, intervals, [key, "_week"], salt_by=salt_by, where=is_effective
    )
    return joined.drop("_week", "_until")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str
) -> DataFrame:
    """Inner join on a key whose values may be frequent on both sides.

    Such a key has a small input but a large output, which Spark's skew handling does not detect.
    Its left rows are therefore salted by `left_id`, with one salt per `BLOCK_ROWS` rows.
    """
    salt_counts = left.groupBy(key).agg(ceil(count("*") / BLOCK_ROWS).alias("_salts"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup(df, salt_counts, [key], "inner")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return salted.repartition(_get_shuffle_partitions(salted), key, "_salt")

    salted_left = add_salt(left, pmod(xxhash64(left_id), "_salts"))
    replicated_right = add_salt(right, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_left.join(replicated_right, [key, "_salt"]).drop("_salt")
