"""Window functions for skewed keys that are too large for one task.

A standard window sends all rows of a key to one task. Here rows are range-partitioned by (key, order)
into equally sized slices and windows run within each slice. The few keys that span a slice boundary
are combined with partial aggregates from their other slices. The result matches a standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wipeledger.session import materialize


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function whose results on adjacent slices can be combined."""

    value: Column

    @abstractmethod
    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression, applied both to rows within a slice and to per-slice aggregates."""

    @abstractmethod
    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of a key's rows in one slice."""

    @abstractmethod
    def combine(self, local_result: Column, carryover: Column) -> Column:
        """Combine the slice-local result with the carryover from the per-slice aggregates, which may be null."""


@dataclass(frozen=True)
class Sum(WindowMeasure):
    """The sum of `value` over the key's preceding rows, or over all its rows if `whole_key` is set."""

    whole_key: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_key else -1
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_slice(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, local_result: Column, carryover: Column) -> Column:
        return (
            F.coalesce(carryover, local_result)
            if self.whole_key
            else F.zeroifnull(local_result) + F.zeroifnull(carryover)
        )


@dataclass(frozen=True)
class NearestNonNull(WindowMeasure):
    """The nearest non-null `value` in the key's preceding rows, or in its following rows if `after` is set."""

    after: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(F.desc if self.after else F.asc, order_by)
        )
        return F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, order_by: Sequence[str]) -> Column:
        agg_func = F.min_by if self.after else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combine(self, local_result: Column, carryover: Column) -> Column:
        return F.coalesce(local_result, carryover)


class RunningMax(WindowMeasure):
    """The maximum `value` over the key's preceding rows."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        return F.max(self.value)

    def combine(self, local_result: Column, carryover: Column) -> Column:
        return F.greatest(local_result, carryover)


def row_index() -> Sum:
    """Return a measure for the zero-based row index within each key."""
    return Sum(F.lit(1))


def key_row_count() -> Sum:
    """Return a measure for the total row count of each key."""
    return Sum(F.lit(1), whole_key=True)


def lag_non_null(value: Column) -> NearestNonNull:
    """Like `lag`, skipping nulls."""
    return NearestNonNull(value)


def lead_non_null(value: Column) -> NearestNonNull:
    """Like `lead`, skipping nulls."""
    return NearestNonNull(value, after=True)


def with_window_measures(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by `key` and sorted by `order_by`. Null is a valid key.

    Rows that tie on `order_by` stay in one slice, so the last sort column should be an identifier.
    """
    sliced = materialize(
        rows.repartitionByRange(*key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_slices = sliced.rdd.getNumPartitions()
    partition_by = key if num_slices <= 1 and key else ["_slice", *key]
    window_exprs = {
        name: measure.over(measure.value, partition_by, order_by)
        for name, measure in measures.items()
    }
    if num_slices <= 1:
        partial_results = sliced.withColumns(window_exprs)
        carryover_exprs = dict.fromkeys(measures, F.lit(None))
    else:
        composite_key = F.struct(*key) if key else F.lit(0)
        carryover = _compute_boundary_carryover(
            sliced.withColumn("_key", composite_key), order_by, measures
        )
        # Use one task per slice; hash partitioning could colocate several slices of a hot key.
        windowed = sliced.repartitionById(num_slices, "_slice").withColumns(
            window_exprs
        )
        partial_results = windowed.withColumn("_key", composite_key).join(
            F.broadcast(carryover), ["_slice", "_key"], "left"
        )
        carryover_exprs = {name: F.col("_beyond")[name] for name in measures}
    combined = [
        measure.combine(F.col(name), carryover_exprs[name]).alias(name)
        for name, measure in measures.items()
    ]
    return partial_results.select(*rows.columns, *combined)


def _compute_boundary_carryover(
    sliced: DataFrame, order_by: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute each measure's carryover for keys at slice boundaries.

    Only the first and last key of a slice can span a boundary, so at most two rows per slice are broadcast.
    """
    slice_key = ["_slice", "_key"]
    key_ranges = sliced.groupBy("_slice").agg(
        F.array(F.min("_key"), F.max("_key")).alias("_keys")
    )
    boundary_keys = key_ranges.select("_slice", F.explode("_keys").alias("_key"))
    partial_aggregates = (
        sliced.join(F.broadcast(boundary_keys), slice_key, "semi")
        .groupBy(*slice_key)
        .agg(
            *[
                measure.of_slice(order_by).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    carryover_exprs = [
        measure.over(F.col(name), ["_key"], ["_slice"]).alias(name)
        for name, measure in measures.items()
    ]
    return partial_aggregates.select(
        *slice_key, F.struct(*carryover_exprs).alias("_beyond")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    id_column: str,
    after: bool = False,
) -> DataFrame:
    """Add `match` to each probe row: its key's nearest strictly earlier event, or strictly later if `after` is set.

    Both inputs need `key`, `time_column` and a numeric `id_column`. Ties on event time go to the lowest id.
    The inputs are unioned and scanned in order, which avoids generating candidate pairs.
    """
    valid_events = events.dropna(subset=[key, time_column])
    tiebreaker = F.col(id_column) if after else F.bitwise_not(id_column)
    event_rows = valid_events.select(
        key, time_column, tiebreaker.alias("_rank"), F.struct("*").alias("_event")
    )
    unioned = probes.withColumn("_rank", F.col(id_column)).unionByName(
        event_rows, allowMissingColumns=True
    )
    # Sort events with the same timestamp as a probe outside its window frame to exclude exact matches.
    tagged = unioned.withColumn("_side", F.col("_event").isNull() == after)
    matched = with_window_measures(
        tagged,
        [key],
        [time_column, "_side", "_rank"],
        match=NearestNonNull(F.col("_event"), after),
    )
    valid_match = F.when(F.col(time_column).isNotNull(), F.col("match")).alias("match")
    return matched.filter(F.col("_event").isNull()).select(*probes.columns, valid_match)
