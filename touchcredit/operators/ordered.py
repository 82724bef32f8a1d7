"""Skew-tolerant window functions over ordered groups.

A Spark window sorts each group in a single task, which is fine for regular users and journeys.
Oversized groups are range-partitioned into consecutive slices instead. The window runs within each
slice, and its results are merged with partial aggregates from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from touchcredit.operators.skew import HotKeys
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.sources.scratch import checkpoint, checkpoint_preserving_layout

SLICE = "_slice"


class Span(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    ALL = auto()
    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()

    def frame(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # Spark recomputes a frame that starts at the current row for every row, so following rows are
        # expressed as preceding rows in reverse sort order.
        direction = desc if self is Span.LATER else asc
        end = {Span.ALL: Window.unboundedFollowing, Span.SO_FAR: Window.currentRow}.get(
            self, -1
        )
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, end)


class MergeableAggregate(NamedTuple):
    """SQL templates for an aggregate and for merging its partial results from two adjacent row ranges."""

    aggregate: str
    merge: str


SUM = MergeableAggregate("sum({})", "coalesce({near} + {far}, {near}, {far})")
MIN = MergeableAggregate("min({})", "least({near}, {far})")
MAX = MergeableAggregate("max({})", "greatest({near}, {far})")
XOR = MergeableAggregate("bit_xor({})", "coalesce({near} ^ {far}, {near}, {far})")
NEAREST = MergeableAggregate("last({}, true)", "coalesce({near}, {far})")


class Measure(NamedTuple):
    """An aggregate of the SQL expression `value` over a window frame; null if the frame has no non-null value."""

    fold: MergeableAggregate
    value: str
    span: Span


def total(value: str, frame: Span = Span.ALL) -> Measure:
    return Measure(SUM, value, frame)


def running_sum(value: str) -> Measure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return Measure(SUM, value, Span.SO_FAR)


def least(value: str, frame: Span = Span.ALL) -> Measure:
    return Measure(MIN, value, frame)


def greatest(value: str, frame: Span = Span.ALL) -> Measure:
    return Measure(MAX, value, frame)


def previous_non_null(value: str) -> Measure:
    """Return a measure for the last non-null value before the current row."""
    return Measure(NEAREST, value, Span.EARLIER)


def next_non_null(value: str) -> Measure:
    """Return a measure for the first non-null value after the current row."""
    return Measure(NEAREST, value, Span.LATER)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group `df`, slicing the groups in `hot_keys`. Hot keys are detected automatically if not given."""
        hot_keys = HotKeys.find(df, *keys) if hot_keys is None else hot_keys
        return cls.from_parts(keys, order, *hot_keys.split(df))

    @classmethod
    def from_parts(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        regular: DataFrame | None = None,
        oversized: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build from rows that are already split into regular and oversized groups."""
        sliced = None
        if oversized is not None:
            # Checkpoint with one slice per partition, in window order, so later passes need no shuffle or sort.
            num_partitions = int(
                oversized.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            partitioned = _range_partition(oversized, [*keys, *order]).repartitionById(
                num_partitions, SLICE
            )
            sliced = checkpoint_preserving_layout(
                partitioned.sortWithinPartitions(*keys, SLICE, *order)
            )
        return cls(tuple(keys), tuple(order), regular, sliced)

    def measure(self, **measures: Measure) -> OrderedGroups:
        """Add one column per measure. Measures in the same call cannot reference each other."""
        whole = sliced = None
        if self.whole is not None:
            whole = _with_windows(self.whole, self.keys, self.order, measures)
        if self.sliced is not None:
            sliced = self._measure_slices(measures)
        return replace(self, whole=whole, sliced=sliced)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply `func`, which must be a row-wise transformation that preserves all columns."""
        whole, sliced = (
            None if part is None else func(part) for part in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def with_columns(self, **columns: str | Column) -> OrderedGroups:
        """Add columns computed row-wise, given as SQL strings or column expressions."""
        exprs = {
            name: expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
        return self.transform(lambda df: df.withColumns(exprs))

    def where(self, condition: str) -> OrderedGroups:
        return self.transform(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        parts = [
            part.drop(SLICE) for part in (self.whole, self.sliced) if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def _measure_slices(self, measures: Mapping[str, Measure]) -> DataFrame:
        slice_keys = (*self.keys, SLICE)
        merged_columns = {}
        for name, (agg, _, frame) in measures.items():
            merge_template = (
                "coalesce({far}, {near})" if frame is Span.ALL else agg.merge
            )
            merged_columns[name] = expr(
                merge_template.format(near=name, far=f"_carried.{name}")
            )
        return (
            _with_windows(self.sliced, slice_keys, self.order, measures)
            .join(
                broadcast(self._carries(measures)),
                struct(*slice_keys) == col("_piece"),
                "left",
            )
            .withColumns(merged_columns)
            .drop("_piece", "_carried")
        )

    def _carries(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Compute the cross-slice aggregates to merge into each slice of a group that spans several.

        Only the first and last group of a slice can cross its boundaries, so there are at most two
        rows per shuffle partition, regardless of data size.
        """
        partial_exprs = []
        cross_slice_measures = {"_pieces": total("1")}
        for name, (agg, value, frame) in measures.items():
            partial_sql = agg.aggregate.format(value)
            if agg is NEAREST:
                agg_name = "min_by" if frame is Span.LATER else "max_by"
                sort_key = f"struct({', '.join(self.order)})"
                partial_sql = f"{agg_name}({value}, {sort_key}) FILTER (WHERE ({value}) IS NOT NULL)"
            partial_exprs.append(expr(partial_sql).alias(name))
            cross_slice_measures[name] = Measure(
                agg, name, Span.EARLIER if frame is Span.SO_FAR else frame
            )

        partials = self.sliced.groupBy(*self.keys, SLICE).agg(*partial_exprs)
        return checkpoint(
            _with_windows(partials, self.keys, [SLICE], cross_slice_measures)
            .where("_pieces > 1")
            .select(
                struct(*self.keys, SLICE).alias("_piece"),
                struct(*measures).alias("_carried"),
            )
        )


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add 1-based row numbers in the given order, using a distributed sort instead of a single-partition window."""
    indexed = checkpoint(
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, monotonically_increasing_id())
    )
    # The ids are consecutive within a slice, so one offset per shuffle partition turns them into row numbers.
    slice_stats = sorted(
        indexed.groupBy(SLICE)
        .agg(count("*").alias("size"), F.max(output_col).alias("last_id"))
        .collect()
    )
    last_row_numbers = accumulate(stats.size for stats in slice_stats)
    offsets = [
        (stats[SLICE], last_row_number - stats.last_id)
        for stats, last_row_number in zip(slice_stats, last_row_numbers)
    ]
    return (
        indexed.join(
            broadcast(
                create_small_dataframe(
                    df.sparkSession, offsets, f"{SLICE} int, _shift bigint"
                )
            ),
            SLICE,
        )
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(SLICE, "_shift")
    )


def top_ranked(df: DataFrame, order: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the first `limit` rows in the given order, with a 1-based `rank`."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `df` and add the slice id. Boundaries are sampled, so checkpoint before any reuse."""
    return df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())


def _with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    windows = {
        frame: frame.frame(keys, order)
        for frame in {measure.span for measure in measures.values()}
    }
    return df.withColumns(
        {
            name: expr(agg.aggregate.format(value)).over(windows[frame])
            for name, (agg, value, frame) in measures.items()
        }
    )
