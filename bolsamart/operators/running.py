"""Skew-tolerant running aggregates and ranks that never put a large group in one task.

A window sorts each group in a single task. This module samples the data to find groups that are
too large for that, splits them into slices, runs the window within each slice, and then merges in
the partial aggregates of the other slices. All other groups use regular windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from bolsamart.operators.slices import (
    SLICE_COLUMN,
    sample_slice_boundaries,
    with_slice_id,
)
from bolsamart.scratch import materialize

# Split a group once it spans this many slices: one core's share of the data, or a large row count.
_SLICES_PER_CORE = 4


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed per slice, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Return an aggregate that sums the non-null values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_of(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the minimum non-null value."""
    return MergeableAggregate(value, F.min, least)


def max_of(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the maximum non-null value."""
    return MergeableAggregate(value, F.max, greatest)


def row_count() -> MergeableAggregate:
    """Return an aggregate that counts rows."""
    return sum_of(lit(1))


@dataclass(frozen=True)
class _WindowFrame:
    """A window frame from the start of a group, with end bounds within a slice and across slices."""

    direction: Callable[[str], Column]
    last_row: int
    last_slice: int


_CUMULATIVE_FRAME = _WindowFrame(asc, Window.currentRow, -1)
_REVERSE_CUMULATIVE_FRAME = _WindowFrame(desc, Window.currentRow, -1)
_UNBOUNDED_FRAME = _WindowFrame(
    asc, Window.unboundedFollowing, Window.unboundedFollowing
)


def _sort_key(group: Sequence[str], order: Sequence[str]) -> Column:
    return struct(xxhash64(*group).alias("_group"), *order)


def _repartition_by_slice(
    df: DataFrame, key: Column, boundaries: list[dict]
) -> DataFrame:
    return with_slice_id(df, key, boundaries).repartitionById(
        len(boundaries) + 1, SLICE_COLUMN
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups. All window aggregates over them share one shuffle.

    Attributes:
        whole: Rows of the groups that fit in a single task.
        sliced: Rows of the large groups with their slice id, or None if there are none.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group `df` in ascending `order`, which must have no ties within a group.

        `df` is read several times. If it is expensive to compute, pass a cheaper DataFrame with
        similar `group` and `order` values as `sized_like` to sample that instead.
        """
        key = _sort_key(group, order)
        sample_source = df if sized_like is None else sized_like
        boundaries = sample_slice_boundaries(
            sample_source, key, sample_source.count(), _SLICES_PER_CORE
        )
        boundary_counts = Counter(boundary["_group"] for boundary in boundaries)
        boundaries = [
            boundary
            for boundary in boundaries
            if boundary_counts[boundary["_group"]] >= _SLICES_PER_CORE
        ]
        if not boundaries:
            return cls(group, order, df)
        is_large = key["_group"].isin(*{boundary["_group"] for boundary in boundaries})
        large_groups = (
            df.where(is_large)
            if sized_like is None
            else materialize(df.where(is_large))
        )
        return cls(
            group,
            order,
            df.where(~is_large),
            _repartition_by_slice(large_groups, key, boundaries),
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with every column added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.sliced.drop(SLICE_COLUMN).union(self.whole)
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add non-aggregate columns for use in subsequent aggregates."""
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows before computing subsequent aggregates."""
        return self._map(lambda df: df.where(condition))

    def reordered(self, order: Sequence[str], keep: Sequence[str]) -> OrderedGroups:
        """Reorder the rows within each group, retaining only the group, `order` and `keep` columns."""
        columns = [*self.group, *order, *keep]
        key = _sort_key(self.group, order)
        reordered = OrderedGroups(self.group, order, self.whole.select(*columns))
        if self.sliced is None:
            return reordered
        large_groups = materialize(self.sliced.select(*columns))
        boundaries = sample_slice_boundaries(large_groups, key, large_groups.count())
        return replace(
            reordered, sliced=_repartition_by_slice(large_groups, key, boundaries)
        )

    def so_far(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add cumulative aggregates from the start of the group through the current row."""
        return self._with_totals(aggregates, _CUMULATIVE_FRAME)

    def from_here_on(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add aggregates from the current row through the end of the group."""
        return self._with_totals(aggregates, _REVERSE_CUMULATIVE_FRAME)

    def overall(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over each row's entire group."""
        return self._with_totals(aggregates, _UNBOUNDED_FRAME)

    def ranked(self) -> OrderedGroups:
        """Add a one-based `position` and `below`, the count of rows lower in the first order column."""
        # The running maximum is the current row's value, and ties resolve to the earliest row.
        first_tie = struct(self.order[0], (-col("position")).alias("negated_position"))
        with_ranks = self.so_far(position=row_count()).so_far(below=max_of(first_tie))
        return with_ranks.with_columns(below=-col("below.negated_position") - 1)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def _with_totals(
        self, aggregates: Mapping[str, MergeableAggregate], frame: _WindowFrame
    ) -> OrderedGroups:
        def build_window_columns(*partition_keys: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_keys).orderBy(
                *map(frame.direction, self.order)
            )
            window = window.rowsBetween(Window.unboundedPreceding, frame.last_row)
            return {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }

        def merge_partials(name: str) -> Column:
            # For an unbounded frame, the carry-in aggregate already includes the row's own slice.
            combine = (
                coalesce if frame is _UNBOUNDED_FRAME else aggregates[name].combine
            )
            return combine(col(f"_carried.{name}"), col(name))

        aggregated = replace(
            self, whole=self.whole.withColumns(build_window_columns(*self.group))
        )
        if self.sliced is None:
            return aggregated
        join_condition = struct(SLICE_COLUMN, *self.group) == col("_part")
        sliced = (
            self.sliced.withColumns(build_window_columns(SLICE_COLUMN, *self.group))
            .join(broadcast(self._carried(aggregates, frame)), join_condition, "left")
            .withColumns({name: merge_partials(name) for name in aggregates})
            .drop("_part", "_carried")
        )
        return replace(aggregated, sliced=sliced)

    def _carried(
        self, aggregates: Mapping[str, MergeableAggregate], frame: _WindowFrame
    ) -> DataFrame:
        """Compute each slice's carry-in aggregates. The result is small: about one row per boundary."""
        window = Window.partitionBy(*self.group).orderBy(frame.direction(SLICE_COLUMN))
        window = window.rowsBetween(Window.unboundedPreceding, frame.last_slice)
        carry_in = (
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return materialize(
            self.sliced.groupBy(SLICE_COLUMN, *self.group)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(struct(SLICE_COLUMN, *self.group), struct(*carry_in))
            .toDF("_part", "_carried")
        )
