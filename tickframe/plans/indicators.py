"""Queries for technical indicators, price moves and return correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import HOUR
from tickframe.functions.values import is_positive
from tickframe.operators.cleaning import get_minute_candles, get_priced_trades
from tickframe.operators.correlation import (
    find_most_correlated_peers,
    find_correlated_groups,
)
from tickframe.operators.indicators import (
    macd,
    compute_bollinger_bands,
    compute_daily_risk,
    find_top_movers,
)
from tickframe.operators.price_moves import detect_price_moves
from tickframe.schemas import KLINES, TRADES
from tickframe.sources.archive import Archive
from tickframe.sources.workspace import Workspace

MIN_COMMON_MINUTES = 15


def _load_closes(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return get_minute_candles(
        Archive(spark, data_dir).raw(KLINES), ["close", *values]
    ).filter(is_positive("close"))


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-candle moving average."""
    return compute_bollinger_bands(_load_closes(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs, the MACD and its signal line."""
    return macd(_load_closes(spark, data_dir))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day."""
    return compute_daily_risk(_load_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour."""
    candles = _load_closes(spark, data_dir, "open").filter(is_positive("open"))
    return find_top_movers(candles, HOUR, 5).withColumnRenamed("start", "hour_start")


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade history and emit an alert whenever the price has moved at least 0.5% since the last alert."""
    return detect_price_moves(
        get_priced_trades(Archive(spark, data_dir).raw(TRADES), ["price"]),
        0.005,
        Workspace(spark).pin,
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers by one-minute returns."""
    return find_most_correlated_peers(
        _load_closes(spark, data_dir), 5, MIN_COMMON_MINUTES, Workspace(spark).pin
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by return correlations of at least 0.4."""
    return find_correlated_groups(
        _load_closes(spark, data_dir), 0.4, MIN_COMMON_MINUTES, Workspace(spark).pin
    )
