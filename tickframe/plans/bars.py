"""Queries for resampled bars and candles, and for trading activity summaries."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import MINUTE, SECOND
from tickframe.functions.values import is_priced_trade
from tickframe.operators.activity import (
    estimate_distinct_trades,
    downsample,
    get_largest_trades_per_day,
    estimate_notional_quantiles,
    compute_volume_profile,
)
from tickframe.operators.bars import (
    build_tick_bars,
    roll_up_trades,
    compute_running_day_totals,
    build_trade_candles,
)
from tickframe.operators.candles import fill_gaps, roll_up_candles
from tickframe.operators.cleaning import (
    get_aligned_candles,
    distinct_trades,
    get_priced_trades,
    parse_trades,
)
from tickframe.schemas import KLINES, OHLCV, TRADES
from tickframe.sources.archive import Archive


def trade_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trades into one-minute, five-minute, hourly and daily bars for zoomable charts."""
    return roll_up_trades(
        distinct_trades(Archive(spark, data_dir).raw(TRADES)), [1, 5, 60, 1440]
    )


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute candles into five-minute, hourly and daily candles."""
    return roll_up_candles(
        get_aligned_candles(Archive(spark, data_dir).raw(KLINES), [*OHLCV]),
        [5, 60, 1440],
    )


def candles_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-second candles from trades, a finer resolution than the exchange provides."""
    return build_trade_candles(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES), ["price", "quantity"]),
        10 * SECOND,
    )


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute candles, filling gaps of up to an hour with flat candles."""
    return fill_gaps(
        get_aligned_candles(Archive(spark, data_dir).raw(KLINES), [*OHLCV]),
        max_minutes=60,
    )


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tick bars of 100 trades each, sampling by trading activity instead of time."""
    return build_tick_bars(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES), ["price", "quantity"]),
        100,
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four trades per ten-minute bucket for price charts."""
    return downsample(
        parse_trades(Archive(spark, data_dir).raw(TRADES).filter(is_priced_trade())),
        10 * MINUTE,
    )


def running_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative intraday VWAP and volumes for each minute."""
    return compute_running_day_totals(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES))
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume by price level, using buckets 0.1% wide."""
    return compute_volume_profile(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES))
    )


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trades by notional value per symbol and day."""
    return get_largest_trades_per_day(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES)), 10
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of trade notional, for setting a large-trade threshold."""
    trades = get_priced_trades(
        Archive(spark, data_dir).raw(TRADES), ["price", "quantity"]
    )
    return estimate_notional_quantiles(trades, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and approximate distinct trade counts to detect replays without deduplicating."""
    return estimate_distinct_trades(parse_trades(Archive(spark, data_dir).raw(TRADES)))
