"""Rollups, gap handling and returns for the exchange's one-minute candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import (
    DAY,
    MINUTE,
    elapsed,
    floor_time,
    to_micros,
    shift_time,
)
from tickframe.operators.bars import explode_bar_widths
from tickframe.operators.series import (
    RunningAggregate,
    Series,
    latest,
    with_overlapping_slices,
)


def roll_up_candles(candles: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Roll up minute candles to wider intervals, ignoring nulls; ``complete`` is true if no minute is missing."""
    exploded = explode_bar_widths(
        candles.withColumn("minute", F.col("time")), widths_minutes
    )
    aggregated = exploded.groupBy("width_minutes", "symbol", "time").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("minute"))).alias(
            "open"
        ),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("minute"))).alias(
            "close"
        ),
        F.sum("volume").alias("volume"),
        F.count("*").alias("candles"),
    )
    return aggregated.withColumn("complete", F.col("candles") == F.col("width_minutes"))


def _with_gap_before(candles: DataFrame, **running_aggs: RunningAggregate) -> DataFrame:
    """Add the preceding candle's timestamp as ``previous`` and the gap length as ``missing_minutes``."""
    lagged = Series.of_bars().before(
        candles, previous=latest(F.col("time")), **running_aggs
    )
    return lagged.withColumn(
        "missing_minutes", elapsed("previous", "time", MINUTE).cast("bigint") - 1
    )


def fill_gaps(candles: DataFrame, max_minutes: int) -> DataFrame:
    """Forward-fill gaps of up to ``max_minutes`` with flat candles at the last known close; skip longer gaps."""
    missing_minutes = F.col("missing_minutes")
    fill_count = F.when(missing_minutes <= max_minutes, missing_minutes).otherwise(0)
    exploded = _with_gap_before(candles, last_close=latest(F.col("close"))).withColumn(
        "back", F.explode(F.sequence(F.lit(0), fill_count))
    )
    is_filled = F.col("back") > 0
    return exploded.select(
        "symbol",
        shift_time("time", -MINUTE, F.col("back")).alias("time"),
        *(
            F.when(is_filled, F.col("last_close")).otherwise(F.col(name)).alias(name)
            for name in ("open", "high", "low", "close")
        ),
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find runs of missing minutes per symbol and count the minutes of feed-wide outage in each.

    Active minutes (those with a candle for any symbol) are indexed in time order. The indices at either end of a gap
    give the number of active minutes within it, so even a multi-year gap is never exploded into rows.
    """
    active_minutes = Series([], ["time"], floor_time("time", DAY)).numbered(
        candles.select("time").distinct(), "position"
    )
    gaps = (
        _with_gap_before(candles)
        .filter(F.col("missing_minutes") > 0)
        .join(active_minutes.toDF("previous", "position_before"), "previous")
        .join(active_minutes.toDF("time", "position_after"), "time")
    )
    active_minutes_in_gap = F.col("position_after") - F.col("position_before") - 1
    return gaps.select(
        "symbol",
        shift_time("previous", MINUTE).alias("gap_start"),
        shift_time("time", -MINUTE).alias("gap_end"),
        "missing_minutes",
        (F.col("missing_minutes") - active_minutes_in_gap).alias("outage_minutes"),
    )


def with_log_returns(candles: DataFrame) -> DataFrame:
    """Add ``day_start`` and ``log_return``, which is null if there is no close exactly one minute earlier.

    The result is partitioned by symbol and ``day_start``, so daily windows and aggregations need no further shuffle.
    """
    previous_minute_window = (
        Window.partitionBy("symbol", "_slice")
        .orderBy(F.unix_micros("time"))
        .rangeBetween(-to_micros(MINUTE), -to_micros(MINUTE))
    )
    return (
        with_overlapping_slices(candles, "time", DAY, back=MINUTE)
        .withColumn(
            "log_return",
            F.log(F.col("close") / F.first("close").over(previous_minute_window)),
        )
        .filter(~F.col("_borrowed"))
        .drop("_borrowed")
        .withColumnRenamed("_slice", "day_start")
    )
