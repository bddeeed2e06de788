"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in one task. ``SlicedWindow`` first splits large groups into slices
at sampled split points, runs the window within each slice, and then adjusts every row using the
aggregates of the group's other slices. The result is exact for any choice of split points. Their
number is capped, so the split points and slice aggregates are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions

MAX_SPLIT_POINTS = 4095
_SPLIT_POINTS_PER_TASK = 8

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into four steps so that it can run per slice.

    ``within`` computes the local result within a slice. ``summarise`` aggregates a slice to one
    value, given the rows' sort key. ``across`` computes the carry-over from the slice aggregates,
    and ``combine`` merges that carry-over with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowScan:
    """Return a scan for the group's cumulative sum, including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summarise=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def row_number() -> WindowScan:
    """Return a scan for the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowScan:
    """Return a scan for the sum over the whole group."""
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summarise=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def lag_value(value: ColumnOrName) -> WindowScan:
    """Return a scan for the previous row's value, which is null for the group's first row."""
    return _offset_scan(value, lag, max_by)


def lead_value(value: ColumnOrName) -> WindowScan:
    """Return a scan for the next row's value, which is null for the group's last row."""
    return _offset_scan(value, lead, min_by)


def last_non_null(value: ColumnOrName) -> WindowScan:
    """Return a forward-fill scan: the last non-null value up to and including the current row."""
    return WindowScan(
        within=lambda window: last(value, True).over(window.rowsBetween(_START, 0)),
        summarise=lambda sort_key: max_by(value, when(all_not_null(value), sort_key)),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(_START, -1)
        ),
        combine=coalesce,
    )


def _offset_scan(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowScan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(as_column(value).alias("value"))
    return WindowScan(
        within=lambda window: offset_fn(wrapped).over(window),
        summarise=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``, sorted ascending by ``order`` and split into slices."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Split the groups of ``df`` into slices. With no ``keys``, the whole table is one group.

        Null is treated as a regular key value and sorts first. Rows that tie in ``order`` stay in
        one slice, so aggregate ties first or add a tiebreaker column. ``df`` is read more than once
        and must be deterministic.
        """
        num_splits = min(
            MAX_SPLIT_POINTS,
            _SPLIT_POINTS_PER_TASK * shuffle_partitions(df.sparkSession) - 1,
        )
        sort_key = struct(*order)
        # Sampling by smallest hash gives larger groups more split points.
        hashed = df.select(*keys, *order, xxhash64(*df.columns).alias("_hash"))
        sample = hashed.orderBy("_hash", *keys, *order).limit(num_splits)
        split_points = sample.groupBy(*keys).agg(
            sort_array(collect_list(sort_key)).alias("_cuts")
        )
        if keys:
            sliced = lookup_join(
                df, broadcast(split_points), keys, "left", nulls_match=True
            )
        else:
            sliced = df.withColumn("_cuts", split_points.scalar())

        # Binary search for the number of split points at or before each row.
        sliced = sliced.withColumns(
            {"_is_cut": all_not_null("_cuts"), "_slice": lit(0)}
        )
        for bit in reversed(range(num_splits.bit_length())):
            candidate = col("_slice") + 2**bit
            can_advance = try_element_at("_cuts", candidate) <= sort_key
            sliced = sliced.withColumn(
                "_slice", coalesce(when(can_advance, candidate), "_slice")
            )
        return cls(sliced.drop("_cuts"), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the scan results so far, without the internal slice columns."""
        return self.sliced.drop("_is_cut", "_slice")

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows. Later scans see only matching rows and need no additional shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: WindowScan) -> SlicedWindow:
        """Add one column for each named scan."""
        slice_keys = [*self.keys, "_slice"]
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where("_is_cut")
            .groupBy("_is_cut", *slice_keys)
            .agg(
                *(scan.summarise(sort_key).alias(name) for name, scan in scans.items())
            )
        )
        summary_window = Window.partitionBy("_is_cut", *self.keys).orderBy("_slice")
        carry_df = summaries.select(
            *slice_keys,
            *(
                scan.across(col(name), summary_window).alias(f"_{name}")
                for name, scan in scans.items()
            ),
        )

        window = Window.partitionBy(slice_keys).orderBy(*self.order)
        local_df = self.sliced.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        joined = lookup_join(
            local_df, broadcast(carry_df), slice_keys, "left", nulls_match=True
        )
        combined = joined.withColumns(
            {
                name: scan.combine(col(name), col(f"_{name}"))
                for name, scan in scans.items()
            }
        )
        return replace(self, sliced=combined.drop(*(f"_{name}" for name in scans)))
