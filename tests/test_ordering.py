"""Dense IDs and running totals match single-partition results regardless of partitioning."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, rank, spark_partition_id

from bolsamart.operators.numbering import (
    nulls_last,
    count_rows_per_day,
    with_dense_ids,
    with_dense_ids_by_day,
)
from bolsamart.operators.running import OrderedGroups, max_of, min_of, row_count, sum_of
from tests.support import get_physical_plan, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("tiny_slices")

ROW_COUNT = 600
VALUES = [None, -2, 1, 5]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: about a third of rows share a hot key and a third have a null key."""
    rng = random.Random(3)
    data = [
        (rng.choice(["hot", None, f"é{line % 50}"]), line * 7 - 900, rng.choice(VALUES))
        for line in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]
    return spark.createDataFrame(data, "key string, line bigint, value int").cache()


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_dense_ids_continue_from_offset_with_nulls_last(rows):
    numbered_df = with_dense_ids(rows, nulls_last(["key", "value", "line"]), after=7)
    expected = [
        (i, *row)
        for i, row in enumerate(to_sorted_tuples(rows, "key", "value", "line"), start=8)
    ]
    assert to_sorted_tuples(numbered_df, "id", "key", "value", "line") == expected


def test_dense_ids_distribute_rows_across_partitions(rows):
    numbered_df = with_dense_ids(rows, ["key", "line"])
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert get_max_partition_rows(numbered_df) <= ROW_COUNT / 10


@pytest.mark.parametrize("days", [2, 97])
def test_dense_ids_by_day_handle_high_and_low_daily_row_counts(rows, days):
    dated_df = rows.select(date_from_unix_date(col("line") % days).alias("day"), "line")
    numbered_df = with_dense_ids_by_day(
        dated_df, count_rows_per_day(dated_df), ["line"], after=5
    )
    assert to_sorted_tuples(numbered_df) == [
        (i, *row) for i, row in enumerate(to_sorted_tuples(dated_df), start=6)
    ]
    assert get_max_partition_rows(numbered_df) <= ROW_COUNT / 10


def test_dense_ids_are_stable_across_task_retries(rows):
    def fail_once(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 3 and task_context.attemptNumber() == 0:
            raise OSError("lost")

    numbered_df = with_dense_ids(rows, ["line"])
    assert to_sorted_tuples(
        numbered_df.mapInArrow(fail_once, numbered_df.schema)
    ) == to_sorted_tuples(numbered_df)


def test_dense_ids_handle_empty_input(rows):
    assert with_dense_ids(rows.limit(0), ["line"]).count() == 0


@pytest.mark.parametrize(
    ("method", "frame"),
    [
        ("so_far", (Window.unboundedPreceding, Window.currentRow)),
        ("from_here_on", (Window.currentRow, Window.unboundedFollowing)),
        ("overall", (Window.unboundedPreceding, Window.unboundedFollowing)),
    ],
)
def test_aggregates_over_split_groups_match_window_functions(rows, method, frame):
    groups = OrderedGroups.of(rows, ["key"], ["line"])
    assert get_max_partition_rows(groups.sliced) <= ROW_COUNT / 6
    totals = getattr(groups, method)(
        total=sum_of("value"), low=min_of("line"), high=max_of("line")
    )
    window = Window.partitionBy("key").orderBy("line").rowsBetween(*frame)
    expected_cols = (
        agg.over(window) for agg in (F.sum("value"), F.min("line"), F.max("line"))
    )
    assert to_sorted_tuples(totals.rows) == to_sorted_tuples(
        rows.select("*", *expected_cols)
    )


def test_ties_share_a_rank_across_slices(rows):
    ranked = OrderedGroups.of(rows, ["key"], ["value", "line"]).ranked()
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy("value", "line"))
    zero_based_rank = rank().over(window.orderBy("value")) - 1
    assert to_sorted_tuples(ranked.rows) == to_sorted_tuples(
        rows.select("*", row_number, zero_based_rank)
    )


def test_small_groups_are_not_split_and_shuffle_once(rows):
    groups = OrderedGroups.of(rows.where("key != 'hot'"), ["key"], ["line"])
    totals = groups.so_far(number=row_count()).from_here_on(rest=sum_of("number"))
    assert groups.sliced is None
    assert get_physical_plan(totals.rows).count("Exchange") == 1
