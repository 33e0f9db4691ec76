"""Skew-resistant running aggregates and lag for groups of any size.

A standard window sends each group to one task, and one log partition or notebook may hold a third
of all rows. This module range-partitions rows into slices using boundaries sampled from the data,
so offset gaps, bursts and timestamp ties do not cause skew. The window is evaluated per slice, and
a one-row summary of each slice carries the result across slice boundaries. Sampling affects only
load balancing, never the result.
"""

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    named_struct,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jotflow.operators.relational import with_computed_columns
from jotflow.operators.skew import get_max_slices, sample_for_slicing, get_slice_count
from jotflow.session import materialize

# Up to this many rows, sorting in a single task is faster than slicing.
MIN_SLICE_ROWS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current and all preceding rows of a group. ``merge`` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class Lag:
    """The previous row's value, or null for the first row of a group."""

    value: Column | str

    # Wrap the value in a struct to distinguish a null value from a missing row.
    def within(self, window: WindowSpec) -> Column:
        return lag(named_struct(lit("value"), self.value)).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(named_struct(lit("value"), self.value), sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return lag(summary).over(window)

    def merge(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)["value"]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that treats null as 0."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: zeroifnull(partial) + zeroifnull(carry)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def row_number() -> RunningAggregate:
    """Return a 64-bit row number starting at 1."""
    return running_sum(lit(1))


class Ordered:
    """Computes window columns over groups of rows sorted in ascending order.

    Example:
        ``Ordered(log, PARTITION_KEY, ["record_offset"]).add(cumulative_bytes=running_sum("size")).rows()``

    Args:
        df: Input rows. Evaluated more than once, so must be deterministic and should be cheap or materialized.
        group_by: Grouping columns.
        order_by: Columns or SQL expressions to sort each group by. The order of ties is undefined.
        like: A cheaper proxy to count and sample instead of ``df``, with at least as many rows and a
            similar distribution.
        slices: Total number of slices across all groups. The default scales with the cluster size,
            and is 1 if the total row count does not exceed ``spark.jotflow.minSliceRows``.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        slices: int | None = None,
    ):
        like = df if like is None else like
        row_count = like.count()
        self._by = [expr(expression) for expression in order_by]
        self._slices = min(
            slices or _choose_slice_count(row_count, df.sparkSession),
            get_max_slices(df.sparkSession),
        )
        self._rows = df.select("*", struct(*group_by).alias("_group"))
        if self._slices > 1:
            key_struct = struct(
                *(
                    col.alias(f"p{i}")
                    for i, col in enumerate([xxhash64(*group_by), *self._by])
                )
            )
            # Match the type of the materialized boundaries exactly to avoid casting the sort key on every comparison.
            sort_key = key_struct.cast(df.select(key_struct).dtypes[0][1]).alias(
                "_place"
            )
            boundaries = _compute_slice_boundaries(
                sample_for_slicing(like, row_count, self._slices).select(sort_key),
                self._slices,
            )
            self._rows = _with_slice(
                self._rows.select("*", sort_key), boundaries, self._slices
            )

    def add(self, **columns: RunningAggregate | Lag) -> "Ordered":
        """Add window columns. Subsequent calls can reference them and reuse the same slices."""
        partition_cols = ["_slice", "_group"] if self._slices > 1 else ["_group"]
        window = Window.partitionBy(partition_cols).orderBy(self._by)
        df = self._rows.withColumns(
            {name: column.within(window) for name, column in columns.items()}
        )
        if self._slices > 1:
            # At most one group spans each boundary, so fewer than get_max_slices() rows are broadcast.
            df = df.join(broadcast(self._carries(columns)), partition_cols, "left")
        carry_cols = {
            name: F.col(f"_carried.{name}") if self._slices > 1 else lit(None)
            for name in columns
        }
        merged_cols = {
            name: column.merge(F.col(name), carry_cols[name])
            for name, column in columns.items()
        }
        result = copy.copy(self)
        result._rows = df.withColumns(merged_cols).drop("_carried")
        return result

    def rows(self) -> DataFrame:
        return self._rows.drop("_group", "_slice")

    def _carries(self, columns: dict[str, RunningAggregate | Lag]) -> DataFrame:
        """For each slice that starts mid-group, return the carry-over from the group's preceding slices."""
        window = Window.partitionBy("_group").orderBy("_slice")
        sort_key = struct(*self._by)
        carry = struct(
            *(
                column.carry(F.col(name), window).alias(name)
                for name, column in columns.items()
            )
        )
        return (
            self._rows.groupBy("_slice", "_group")
            .agg(
                *(
                    column.summary(sort_key).alias(name)
                    for name, column in columns.items()
                )
            )
            .withColumns(
                {"_carried": carry, "_continues": F.row_number().over(window) > 1}
            )
            .filter("_continues")
            .select("_slice", "_group", "_carried")
        )


def _choose_slice_count(row_count: int, spark: SparkSession) -> int:
    min_slice_rows = int(
        spark.conf.get("spark.jotflow.minSliceRows", str(MIN_SLICE_ROWS))
    )
    return min(math.ceil(row_count / min_slice_rows), get_slice_count(spark))


def _compute_slice_boundaries(sample: DataFrame, slices: int) -> Column:
    """Return a sorted array of fewer than ``slices`` sort keys that split the sample evenly.

    The array is materialized so that every task and retry sees the same boundaries.
    """
    sort_keys = sample.agg(sort_array(collect_set("_place")).alias("places"))
    boundaries_sql = f"filter(places, (place, i) -> i > 0 AND i % ceil(size(places) / {slices}) = 0) AS cuts"
    return materialize(sort_keys.selectExpr(boundaries_sql)).scalar()


def _with_slice(df: DataFrame, boundaries: Column, slices: int) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's sort key, using an unrolled binary search."""
    slice_id = lit(0)
    for bit in reversed(range((slices - 1).bit_length())):
        candidate = slice_id + (1 << bit)
        df = df.withColumn(
            "_slice",
            when(
                get(boundaries, candidate - 1) <= F.col("_place"), candidate
            ).otherwise(slice_id),
        )
        slice_id = F.col("_slice")
    # With a plain projection, the optimizer would expand the join key through every step, tripling its size each time.
    return with_computed_columns(df.drop("_place"), _slice=slice_id)
