"""Bar aggregations over trades and quotes, shared by the streaming and backfill jobs to keep results consistent."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import (
    MINUTE,
    floor_time,
    floor_to_minutes,
    shift_time,
    utc_day,
)
from tickframe.functions.values import (
    BUY,
    SELL,
    has_symbol,
    notional,
    side_volume,
    spread,
)
from tickframe.operators.dedup import get_latest_per_key
from tickframe.operators.series import Series
from tickframe.schemas import FACT_TRADES

_ADDITIVE_COLUMNS = ("volume", "notional", "trade_count", "buy_volume", "sell_volume")


def get_distinct_minutes(df: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Return the distinct ``symbol`` and ``time`` pairs, with timestamps truncated to the minute."""
    return df.select("symbol", floor_time(time_column).alias("time")).distinct()


def explode_minute_offsets(
    df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Emit each row once per minute offset in the inclusive range, shifting ``time`` by that offset."""
    exploded = df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(min_offset), F.lit(max_offset)))
    )
    return exploded.withColumn(
        "time", shift_time("time", MINUTE, F.col("_offset"))
    ).drop("_offset")


def aggregate_trade_sums(
    trades: DataFrame, width: timedelta = MINUTE, *extra_aggs: Column
) -> DataFrame:
    """Aggregate trades per symbol and time bucket into additive metrics that can be rolled up to wider bars."""
    return trades.groupBy("symbol", floor_time("event_time", width).alias("time")).agg(
        F.sum("quantity").alias("volume"),
        F.sum(notional()).alias("notional"),
        F.count("*").alias("trade_count"),
        side_volume(BUY).alias("buy_volume"),
        side_volume(SELL).alias("sell_volume"),
        *extra_aggs,
    )


def with_vwap(sums: DataFrame) -> DataFrame:
    """Replace ``notional`` with the volume-weighted average price, which is null at zero volume."""
    return sums.withColumn(
        "notional", F.try_divide("notional", "volume")
    ).withColumnRenamed("notional", "vwap")


def build_trade_bars(
    trades: DataFrame, width: timedelta = MINUTE, *extra_aggs: Column
) -> DataFrame:
    """Compute volume, VWAP, trade count and buy/sell volume per symbol and time bucket."""
    bars = with_vwap(aggregate_trade_sums(trades, width, *extra_aggs))
    return bars.withColumn("trade_count", F.col("trade_count").cast("int"))


def explode_bar_widths(bars: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Emit each minute bar once per ``width_minutes``, flooring ``time`` to the start of the wider bucket."""
    exploded = bars.withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
    return exploded.withColumn("time", floor_to_minutes("time", F.col("width_minutes")))


def roll_up_trades(trades: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Build trade bars at several widths in a single pass over the trades."""
    grouped = explode_bar_widths(aggregate_trade_sums(trades), widths_minutes).groupBy(
        "width_minutes", "symbol", "time"
    )
    return with_vwap(
        grouped.agg(*(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS))
    )


def build_catch_up_bars(lake_trades: DataFrame, topic_trades: DataFrame) -> DataFrame:
    """Build minute bars from parsed lake and topic trades, deduplicating in favour of the lake record.

    ``topic_only`` counts the trades that have not reached the lake yet.
    """
    sources = [
        df.select(*FACT_TRADES.columns, F.lit(in_lake).alias("in_lake"))
        for df, in_lake in ((lake_trades, True), (topic_trades, False))
    ]
    trades = get_latest_per_key(
        sources[0].union(sources[1]), ["symbol", "trade_id"], "in_lake"
    )
    return build_trade_bars(
        trades, MINUTE, F.count_if(~F.col("in_lake")).alias("topic_only")
    )


def compute_running_day_totals(trades: DataFrame) -> DataFrame:
    """Compute UTC day-to-date metrics per symbol and minute. The window runs over minute aggregates, not trades."""
    day_window = Window.partitionBy("symbol", utc_day("time")).orderBy("time")
    totals = with_vwap(
        aggregate_trade_sums(trades).withColumns(
            {name: F.sum(name).over(day_window) for name in _ADDITIVE_COLUMNS}
        )
    )
    return totals.select(
        "symbol",
        "time",
        F.col("trade_count").alias("day_trades"),
        *(
            F.col(name).alias(f"day_{name}")
            for name in ("volume", "vwap", "buy_volume", "sell_volume")
        ),
    )


def _ohlcv_aggregates(sort_key: Column) -> list[Column]:
    return [
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
    ]


def build_trade_candles(trades: DataFrame, width: timedelta) -> DataFrame:
    """Build OHLCV candles of the given width, breaking timestamp ties by trade id."""
    return trades.groupBy("symbol", floor_time("event_time", width).alias("time")).agg(
        *_ohlcv_aggregates(F.struct("event_time", "trade_id")),
        F.count("*").alias("trade_count"),
    )


def build_tick_bars(trades: DataFrame, trades_per_bar: int) -> DataFrame:
    """Build bars of ``trades_per_bar`` trades over each symbol's full history; the last bar may be partial."""
    numbered = Series.of_ticks("trade_id").numbered(trades, "position")
    bar_no = F.floor(F.col("position") / trades_per_bar) + 1
    sums = numbered.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        *_ohlcv_aggregates(F.col("position")),
        F.sum(notional()).alias("notional"),
        F.count("*").cast("int").alias("trade_count"),
    )
    return with_vwap(sums)


def spread_sums(
    quotes: DataFrame, width: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Sum and count non-null spreads per symbol, time bucket and ``by`` columns. Quotes are not deduplicated."""
    return (
        quotes.filter(has_symbol())
        .groupBy("symbol", floor_time("event_time", width).alias("time"), *by)
        .agg(
            F.sum(spread()).alias("spread_sum"), F.count(spread()).alias("spread_count")
        )
    )


def compute_mean_spreads(partial_sums: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``spread_sums`` into the mean spread per symbol and time bucket."""
    mean = F.try_divide(F.sum("spread_sum"), F.sum("spread_count"))
    return partial_sums.groupBy("symbol", "time").agg(mean.alias("avg_spread"))


def spread_bars(quotes: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute the mean bid-ask spread per symbol and time bucket."""
    return compute_mean_spreads(spread_sums(quotes, width))
