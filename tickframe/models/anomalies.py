"""Anomaly scoring per symbol and minute.

A symbol's profile holds the means, standard deviations and correlations of four features. A minute's score is its
Mahalanobis distance from that profile: a wide price range is expected at high volume but anomalous at low volume.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time
from tickframe.functions.values import (
    BASIS_POINTS,
    imbalance,
    is_finite,
    is_valid_quote,
    is_positive,
    spread_bps,
)
from tickframe.operators.bars import aggregate_trade_sums
from tickframe.schemas import BAR_KEY

FEATURES = ("turnover", "imbalance", "price_range", "spread")

# With four independent, normally distributed features, 0.1% of minutes exceed this distance.
ALERT_SCORE = 4.3

# Correlations are estimated pairwise from small samples. Shrinkage and a floor on each feature's
# residual variance keep the distance finite.
_SHRINKAGE = 0.9
_MIN_OWN_VARIANCE = 0.1


def minute_features(
    trades: DataFrame,
    candles: DataFrame,
    quotes: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute features and any ``feed_fault`` per symbol and minute. Features without source data are null.

    Spark sizes tasks by compressed bytes, but each minute takes many times more space in a hash table. Set
    ``num_partitions`` to avoid aggregating millions of minutes in a single task.
    """
    order_flow = aggregate_trade_sums(trades).select(
        *BAR_KEY,
        F.log("notional").alias("turnover"),
        imbalance("buy_volume", "sell_volume").alias("imbalance"),
    )
    high, low = F.col("high"), F.col("low")
    ranges = candles.select(
        *BAR_KEY,
        F.when(
            is_positive(low) & (high >= low), F.log1p(BASIS_POINTS * (high - low) / low)
        ).alias("price_range"),
        (high < low).alias("inverted"),
        F.coalesce("trade_count", F.lit(0)).alias("reported_trades"),
    )
    spreads = quotes.groupBy("symbol", floor_time("event_time").alias("time")).agg(
        F.log1p(F.avg(F.when(is_valid_quote(), spread_bps()))).alias("spread"),
        F.bool_or(F.col("ask_price") < F.col("bid_price")).alias("crossed"),
    )
    combined = order_flow.unionByName(ranges, allowMissingColumns=True).unionByName(
        spreads, allowMissingColumns=True
    )
    if num_partitions is not None:
        combined = combined.repartition(num_partitions, *BAR_KEY)
    minute_stats = combined.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(name) for name in combined.columns[len(BAR_KEY) :])
    )

    has_trades = F.col("turnover").isNotNull()
    reported_trades = F.col("reported_trades")
    fault = (
        F.when(F.col("inverted"), "high_below_low")
        .when(~has_trades & (reported_trades > 0), "trades_missing")
        .when(has_trades & reported_trades.isNull(), "candle_missing")
        .when(F.col("crossed"), "ask_below_bid")
    )
    features = (F.when(is_finite(name), F.col(name)).alias(name) for name in FEATURES)
    return minute_stats.select(*BAR_KEY, *features, fault.alias("feed_fault"))


def fit_profiles(features: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Compute feature moments per symbol. Profiles exclude features with fewer than ``min_minutes`` observations."""
    stddevs = {
        name: F.when(F.count(name) >= min_minutes, F.stddev_pop(name))
        for name in FEATURES
    }
    return features.groupBy("symbol").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(stddev.alias(f"{name}_deviation") for name, stddev in stddevs.items()),
        *(
            F.try_divide(
                F.covar_pop(first, second), stddevs[first] * stddevs[second]
            ).alias(f"{first}_{second}")
            for first, second in combinations(FEATURES, 2)
        ),
    )


def _dot(left: Sequence[str], right: Sequence[str]) -> Column:
    return sum((F.col(a) * F.col(b) for a, b in zip(left, right)), F.lit(0.0))


def _cholesky_column_names(feature: str, count: int) -> list[str]:
    return [f"{feature}_on_{other}" for other in FEATURES[:count]]


def _with_cholesky_factor(profiles: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each profile's correlation matrix as ``<feature>_on_<feature>`` columns."""
    for row, name in enumerate(FEATURES):
        for column, other in enumerate(FEATURES[:row]):
            correlation = _SHRINKAGE * F.coalesce(f"{other}_{name}", F.lit(0.0))
            residual = correlation - _dot(
                _cholesky_column_names(name, column),
                _cholesky_column_names(other, column),
            )
            profiles = profiles.withColumn(
                f"{name}_on_{other}", residual / F.col(f"{other}_on_{other}")
            )
        residual_variance = F.greatest(
            1
            - _dot(
                _cholesky_column_names(name, row), _cholesky_column_names(name, row)
            ),
            F.lit(_MIN_OWN_VARIANCE),
        )
        profiles = profiles.withColumn(f"{name}_on_{name}", F.sqrt(residual_variance))
    return profiles


def score_minutes(
    features: DataFrame, profiles: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Compute each minute's z-scores, anomaly ``score``, most extreme feature (``main_factor``) and alert flag.

    The score is null if none of the minute's features is in the symbol's profile.
    """
    z_scores = {
        f"{name}_z": F.try_divide(
            F.col(name) - F.col(f"{name}_mean"), f"{name}_deviation"
        )
        for name in FEATURES
    }
    scored = features.join(
        _with_cholesky_factor(profiles), "symbol", "left"
    ).withColumns(z_scores)

    whitened_cols = [f"{name}_surprise" for name in FEATURES]
    for row, name in enumerate(FEATURES):
        whitened = (
            F.col(f"{name}_z") - _dot(_cholesky_column_names(name, row), whitened_cols)
        ) / F.col(f"{name}_on_{name}")
        scored = scored.withColumn(whitened_cols[row], F.coalesce(whitened, F.lit(0.0)))

    has_z_score = F.coalesce(*z_scores).isNotNull()
    magnitudes = (
        F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("name"))
        for name in FEATURES
    )
    top_feature = F.greatest(*magnitudes)
    return scored.select(
        *BAR_KEY,
        *z_scores,
        F.when(has_z_score, F.sqrt(_dot(whitened_cols, whitened_cols))).alias("score"),
        F.when(has_z_score, top_feature["name"]).alias("main_factor"),
        "feed_fault",
    ).withColumn(
        "is_alert",
        F.coalesce(F.col("score") > alert_score, F.lit(False))
        | F.col("feed_fault").isNotNull(),
    )
