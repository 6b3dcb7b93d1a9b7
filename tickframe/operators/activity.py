"""Trading activity summaries by price, time and trade size."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time, utc_day
from tickframe.functions.values import BUY, notional, side_volume
from tickframe.operators import Materializer
from tickframe.operators.medians import compute_exact_median


def downsample(trades: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Keep the first, last, lowest and highest trade per bucket (M4 downsampling), preserving the line chart's shape.

    Price ties are broken by earliest trade, and a trade that meets several criteria appears once. Duplicates do not
    affect the result, so the input does not need to be deduplicated.
    """
    point = F.struct("event_time", "trade_id", "price")
    agg_exprs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_low": F.min_by(point, F.struct("price", "event_time", "trade_id")),
        "is_high": F.min_by(point, F.struct(-F.col("price"), "event_time", "trade_id")),
    }
    return (
        trades.groupBy("symbol", floor_time("event_time", bucket_width).alias("bucket"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("point", F.explode(F.array_distinct(F.array(*agg_exprs))))
        .select(
            "symbol",
            "point.trade_id",
            "point.event_time",
            "point.price",
            *((F.col("point") == F.col(name)).alias(name) for name in agg_exprs),
        )
    )


def compute_volume_profile(
    trades: DataFrame, levels_per_log_unit: int = 1_000
) -> DataFrame:
    """Aggregate daily volume by logarithmic price level, so levels have the same percentage width for every symbol."""
    level = F.floor(levels_per_log_unit * F.log("price")).cast("int")
    volume_by_level = trades.groupBy(
        "symbol", utc_day("event_time").alias("day"), level.alias("price_level")
    ).agg(
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        side_volume(BUY).alias("buy_volume"),
    )
    return volume_by_level.withColumn(
        "share",
        F.col("volume") / F.sum("volume").over(Window.partitionBy("symbol", "day")),
    )


def get_largest_trades_per_day(trades: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` trades by notional per symbol and day, with their share of daily turnover.

    Spark also applies the rank limit before the shuffle, so even a high-volume day shuffles only ``top_n`` rows per task.
    """
    keys = ["symbol", "day"]
    enriched_trades = trades.withColumns(
        {"day": utc_day("event_time"), "notional": notional()}
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("notional"), "trade_id")
    )
    return (
        enriched_trades.withColumn("position", rank)
        .filter(F.col("position") <= top_n)
        .join(
            enriched_trades.groupBy(*keys).agg(F.sum("notional").alias("turnover")),
            keys,
        )
        .withColumn("share", F.try_divide("notional", "turnover"))
        .select(
            *keys, "position", "trade_id", "event_time", "side", "notional", "share"
        )
    )


def find_price_outliers(
    trades: DataFrame,
    bucket_width: timedelta,
    tolerance: float,
    min_trades: int,
    pin: Materializer,
) -> DataFrame:
    """Return distinct trades that deviate from their bucket's median price by more than ``tolerance``.

    Only buckets whose price range exceeds the tolerance can contain outliers. Duplicates do not affect the range, so
    ``trades`` may contain them and only candidate buckets are deduplicated. Both joins use materialized tables,
    which lets Spark broadcast a small side or split a skewed bucket.
    """
    keys = ["symbol", "bucket"]
    bucket = floor_time("event_time", bucket_width).alias("bucket")
    bucketed = trades.select("symbol", "trade_id", "event_time", "price", bucket)
    ranges = bucketed.groupBy(*keys).agg(
        (F.max("price") / F.min("price") >= 1 + tolerance).alias("wide")
    )
    candidates = pin(
        bucketed.join(pin(ranges.filter("wide")), keys, "left_semi").distinct()
    )
    medians = compute_exact_median(candidates, keys, "price", "median_price").filter(
        F.col("count") >= min_trades
    )
    return (
        candidates.join(pin(medians), keys)
        .withColumn("deviation", F.col("price") / F.col("median_price") - 1)
        .filter(F.round(F.abs("deviation"), 6) > tolerance)
        .select(
            "symbol", "trade_id", "event_time", "price", "median_price", "deviation"
        )
    )


def estimate_notional_quantiles(
    trades: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate trade notional quantiles per symbol, plus an overall rollup row with a null symbol."""
    estimates = F.percentile_approx(
        notional(), list(quantiles.values()), round(1 / rank_error)
    )
    aggregated = trades.rollup("symbol").agg(
        F.count("*").alias("trades"), estimates.alias("estimates")
    )
    return aggregated.select(
        "symbol",
        "trades",
        *(
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def estimate_distinct_trades(trades: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Return exact row counts and approximate distinct trade counts per day and symbol, per day, and overall.

    Only HyperLogLog sketches are shuffled, never trade rows. Totals are computed by merging the sketches.
    """
    sketches = trades.groupBy(utc_day("event_time").alias("day"), "symbol").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("symbol", "trade_id"), sketch_bits).alias("sketch"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.rollup("day", "symbol").agg(
        F.sum("rows").alias("row_count"),
        F.least(estimate, F.sum("rows")).alias("distinct_trades"),
    )
