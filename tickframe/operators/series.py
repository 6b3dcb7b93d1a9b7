"""Order-dependent calculations over series that are too large for a single task.

A window partitioned by symbol is skewed: the busiest symbol's entire history goes to one task. These helpers split
each series into slices, process the slices in parallel, and carry forward only the state the next slice needs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.times import DAY, MINUTE, floor_time, to_micros, shift_time
from tickframe.operators.bursts import Fences

TICK_SLICE = 10 * MINUTE
BLOCK_ROWS = 4_096

_COUNTER_BITS = 20


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that can resume from the partial results of earlier slices.

    Both functions take a column name. ``running`` is applied over an ordered window; ``of_piece`` aggregates a
    partition's unordered rows and also receives their sort key.
    """

    value: Column
    running: Callable[[str], Column]
    of_piece: Callable[[str, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative sum of ``value``."""
    return RunningAggregate(value, F.sum, lambda name, _: F.sum(name))


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative maximum of ``value``."""
    return RunningAggregate(value, F.max, lambda name, _: F.max(name))


def latest(value: Column) -> RunningAggregate:
    """Return an aggregate for the most recent non-null ``value``."""
    return RunningAggregate(
        value,
        lambda name: F.last(name, ignorenulls=True),
        lambda name, sort_key: F.max_by(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
    )


def _folded(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg.running(name).over(preceding_window)
        for name, agg in aggregates.items()
    }


@dataclass(frozen=True)
class Series:
    """Ordering and partitioning for one series per value of ``keys``.

    ``order`` must be unique within a series, and ``slice`` must be non-decreasing in that order. Unless slices are
    inherently ``bounded`` in size, oversized ones are split further. ``sparse`` means that slice IDs are integers
    and there may be as many slices as rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column
    bounded: bool = True
    sparse: bool = False

    @classmethod
    def of_ticks(cls, id_col: str, slice_width: timedelta = TICK_SLICE) -> "Series":
        """Define a per-symbol series of trades or quotes, ordered by event time and then ID."""
        return cls(
            ["symbol"],
            ["event_time", id_col],
            floor_time("event_time", slice_width),
            bounded=False,
        )

    @classmethod
    def of_bars(cls) -> "Series":
        """Define a per-symbol series of bars or candles, ordered by time."""
        return cls(["symbol"], ["time"], floor_time("time", DAY))

    @classmethod
    def of_counter(cls, keys: Sequence[str], counter_col: str) -> "Series":
        """Define a series ordered by a unique integer column, with at most about a million rows per slice."""
        return cls(
            keys, [counter_col], F.shiftright(counter_col, _COUNTER_BITS), sparse=True
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` and ``_part``, which together split each series into ordered, task-sized partitions."""
        sliced = rows.withColumn("_slice", self.slice)
        part = (
            F.lit(0)
            if self.bounded
            else Fences.find(sliced, [*self.keys, "_slice"], self.order).part()
        )
        return sliced.withColumn("_part", part)

    def before(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over all strictly preceding rows of the series; it is null for the first row.

        Each partition is reduced to one row of partial aggregates. These are accumulated in order, and each
        result is unioned into its partition as a seed row that sorts first.
        """
        partition_cols = ["_slice", *self.keys, "_part"]
        with_values = self.sliced(rows).withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        partial_exprs = (
            agg.of_piece(name, sort_key).alias(name) for name, agg in aggregates.items()
        )
        partials = with_values.groupBy(*partition_cols).agg(*partial_exprs)
        seeds = self._seeds(partials, aggregates).withColumn("_seed", F.lit(True))
        partition_window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_last("_seed"), *self.order
        )
        return (
            with_values.unionByName(seeds, allowMissingColumns=True)
            .withColumns(_folded(aggregates, partition_window))
            .filter(F.col("_seed").isNull())
            .drop("_slice", "_part", "_seed")
        )

    def _seeds(
        self, partials: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each partition's aggregates over all preceding partitions, recursing for sparse slices."""
        if not self.sparse:
            return partials.withColumns(
                _folded(
                    aggregates,
                    Window.partitionBy(*self.keys).orderBy("_slice", "_part"),
                )
            )
        partition_series = Series(
            self.keys, ["_piece"], F.shiftright("_piece", _COUNTER_BITS)
        )
        merge_aggregates = {
            name: replace(agg, value=F.col(name)) for name, agg in aggregates.items()
        }
        seeds = partition_series.before(
            partials.withColumnRenamed("_slice", "_piece"), **merge_aggregates
        )
        return seeds.withColumnRenamed("_piece", "_slice").withColumn("_part", F.lit(0))

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a zero-based row number within each series."""
        counted = self.before(
            rows, **{output_col: running_sum(F.lit(1).cast("bigint"))}
        )
        return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)))

    def trailing(
        self,
        rows: DataFrame,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Add window columns that look back at most ``lookback_rows`` rows, regardless of time gaps.

        Each series is split into fixed-size blocks, and each block also gets a copy of the previous block's tail.
        """
        block_rows = max(block_rows, lookback_rows)
        source_block, overlap_block = (
            F.floor((F.col("_position") + offset) / block_rows)
            for offset in (0, lookback_rows)
        )
        blocks = self.numbered(rows, "_position").withColumn(
            "_block", F.explode(F.sequence(source_block, overlap_block))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        return (
            blocks.withColumns(dict(build_columns(window)))
            .filter(F.col("_block") == source_block)
            .drop("_position", "_block")
        )


def with_overlapping_slices(
    rows: DataFrame,
    time_col: str,
    slice_width: timedelta,
    back: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add a time ``_slice`` and replicate rows near slice boundaries into the adjacent slices.

    A window over a slice then includes rows from ``back`` before its start to ``ahead`` after its end. Replicated
    rows are flagged with ``_borrowed``.
    """
    first_slice, last_slice = (
        F.unix_micros(floor_time(shift_time(time_col, offset), slice_width))
        for offset in (-ahead, back)
    )
    sliced = rows.withColumn(
        "_slice",
        F.explode(F.sequence(first_slice, last_slice, F.lit(to_micros(slice_width)))),
    )
    slice_start = F.timestamp_micros("_slice")
    return sliced.withColumns(
        {
            "_slice": slice_start,
            "_borrowed": slice_start != floor_time(time_col, slice_width),
        }
    )
