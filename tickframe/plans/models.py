"""Queries that train models on historical data and run inference."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import MINUTE
from tickframe.functions.values import has_symbol
from tickframe.models.anomalies import fit_profiles, minute_features, score_minutes
from tickframe.models.direction import (
    build_direction_examples,
    fit_direction_model,
    predict_direction,
    aggregate_minute_order_flow,
)
from tickframe.models.impact import fit_price_impact
from tickframe.models.regimes import build_regime_features, with_regimes
from tickframe.models.volume import (
    fit_volume_model,
    forecast_volume,
    build_volume_examples,
)
from tickframe.operators.cleaning import (
    get_aligned_candles,
    distinct_trades,
    get_minute_candles,
    get_priced_trades,
)
from tickframe.plans.defaults import HOLDOUT_PERIOD
from tickframe.schemas import KINDS, KLINES, QUOTES, TRADES
from tickframe.session import estimate_task_count
from tickframe.sources.archive import Archive
from tickframe.sources.workspace import Workspace


def _split_train_holdout(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = Workspace(examples.sparkSession).pin(examples)
    return materialized.filter(~HOLDOUT_PERIOD.covers("time")), materialized.filter(
        HOLDOUT_PERIOD.covers("time")
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress one-minute returns, in basis points, on order flow imbalance for each symbol."""
    archive = Archive(spark, data_dir)
    candles = get_aligned_candles(archive.raw(KLINES), ["open", "close"])
    return fit_price_impact(distinct_trades(archive.raw(TRADES)), candles)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on candles before the holdout period and forecast traded value for each holdout candle."""
    candles = get_minute_candles(
        Archive(spark, data_dir).raw(KLINES), ["close", "volume"]
    )
    train, holdout = _split_train_holdout(build_volume_examples(candles))
    return forecast_volume(holdout, fit_volume_model(train))


def flow_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-holdout data and predict the probability that buys outnumber sells in each holdout minute."""
    trades = distinct_trades(Archive(spark, data_dir).raw(TRADES), ["side"])
    order_flow = Workspace(spark).pin(aggregate_minute_order_flow(trades))
    train, holdout = _split_train_holdout(build_direction_examples(order_flow))
    return predict_direction(holdout, fit_direction_model(train))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each symbol's 15-minute windows into four regimes by activity, price range and trend."""
    candles = get_minute_candles(
        Archive(spark, data_dir).raw(KLINES),
        ["open", "high", "low", "close", "trade_count"],
    )
    return with_regimes(
        Workspace(spark).pin(build_regime_features(candles, 15 * MINUTE))
    )


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute's distance from its symbol's baseline, and flag market anomalies and feed faults."""
    archive = Archive(spark, data_dir)
    num_tasks = estimate_task_count(*map(archive.raw, KINDS))
    trades = get_priced_trades(archive.raw(TRADES), tasks=num_tasks)
    candles = get_aligned_candles(archive.raw(KLINES), ["high", "low", "trade_count"])
    quotes = archive.raw(QUOTES).filter(has_symbol())
    features = Workspace(spark).pin(minute_features(trades, candles, quotes, num_tasks))
    return score_minutes(features, fit_profiles(features))
