"""Cluster trading periods into market regimes."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time
from tickframe.functions.values import BASIS_POINTS, is_positive

FEATURES = ("activity", "price_range", "trend")


def build_regime_features(candles: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Compute activity, price range and trend per symbol and time bucket, using valid candles that have trades."""
    range_checks = [
        F.col(name).between(F.col("low"), F.col("high")) for name in ("open", "close")
    ]
    is_valid = (
        (F.col("trade_count") > 0)
        & is_positive("low")
        & is_positive("high")
        & range_checks[0]
        & range_checks[1]
    )
    price_range = F.max("high") - F.min("low")
    price_change = F.max_by("close", "time") - F.min_by("open", "time")
    return (
        candles.filter(is_valid)
        .groupBy("symbol", floor_time("time", bucket_width).alias("start_time"))
        .agg(
            F.log(F.sum("trade_count")).alias("activity"),
            F.log1p(BASIS_POINTS * price_range / F.min("low")).alias("price_range"),
            F.coalesce(F.try_divide(price_change, price_range), F.lit(0.0)).alias(
                "trend"
            ),
        )
    )


def with_regimes(
    features: DataFrame, num_regimes: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add a ``regime`` column using k-means on standardised features, numbered from 0 by increasing activity.

    Keeps the lowest-cost model of ``num_runs`` seeded runs. Each run reads ``features``, so materialize it first.
    """
    row_count, *moments = features.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if row_count == 0:
        return features.withColumn("regime", F.lit(0))

    standardised = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    assembled = features.withColumn("features", array_to_vector(F.array(*standardised)))
    models = (
        KMeans(k=num_regimes, seed=seed, maxIter=100, tol=0.005).fit(assembled)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_to_regime = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(assembled).select(
        *features.columns, cluster_to_regime[F.col("prediction")].alias("regime")
    )
