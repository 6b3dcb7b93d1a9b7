"""Technical indicators and risk metrics for candles with a finite, positive ``close``."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time, utc_day
from tickframe.operators.candles import with_log_returns
from tickframe.operators.series import Series
from tickframe.operators.smoothing import compute_exponential_averages


def compute_bollinger_bands(
    candles: DataFrame, periods: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of the last ``periods`` closes, with bands at ``num_stddevs`` population standard deviations."""

    def compute_rolling_stats(window: WindowSpec) -> Mapping[str, Column]:
        frame = window.rowsBetween(1 - periods, Window.currentRow)
        is_full = F.count("*").over(frame) == periods
        return {
            "mean": F.when(is_full, F.avg("close").over(frame)),
            "deviation": F.stddev_pop("close").over(frame),
        }

    mean = F.col("mean")
    band_offset = num_stddevs * F.col("deviation")
    return (
        Series.of_bars()
        .trailing(candles, periods - 1, compute_rolling_stats)
        .select(
            "symbol",
            "time",
            "close",
            mean.alias(f"mean_{periods}"),
            (mean + band_offset).alias("upper_band"),
            (mean - band_offset).alias("lower_band"),
        )
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, their difference (``macd``) and the EMA of that difference (``signal``).

    Applying an EMA of span ``m`` to an EMA of span ``n`` gives
    ``ema_m + (ema_n - ema_m) * (n - 1) / (n - m)``, so the signal line needs no second pass over the history.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and the slow span")
    spans = {f"ema_{span}": span for span in (fast, slow, signal)}
    emas = compute_exponential_averages(candles, "close", spans)

    def compute_signal_term(span: int) -> Column:
        return (F.col(f"ema_{span}") - F.col(f"ema_{signal}")) * (
            (span - 1) / (span - signal)
        )

    return emas.select(
        "symbol",
        "time",
        f"ema_{fast}",
        f"ema_{slow}",
        (F.col(f"ema_{fast}") - F.col(f"ema_{slow}")).alias("macd"),
        (compute_signal_term(fast) - compute_signal_term(slow)).alias("signal"),
    )


def compute_daily_risk(candles: DataFrame) -> DataFrame:
    """Compute the realised volatility of minute returns and the maximum drawdown per symbol and day."""
    peak = F.max("close").over(
        Window.partitionBy("symbol", "day_start").orderBy("time")
    )
    return (
        with_log_returns(candles)
        .withColumn("drawdown", (peak - F.col("close")) / peak)
        .groupBy("symbol", F.col("day_start").alias("day"))
        .agg(
            F.count("*").alias("candles"),
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias(
                "realized_vol"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
        .withColumn("day", utc_day("day"))
    )


def find_top_movers(candles: DataFrame, width: timedelta, top_n: int) -> DataFrame:
    """Return the ``top_n`` gainers ('up') and losers ('down') per time bucket, ranked by percentage change."""
    change_pct = F.col("change_pct")
    price_changes = (
        candles.groupBy("symbol", floor_time("time", width).alias("start"))
        .agg(
            F.min_by("open", "time").alias("open"),
            F.max_by("close", "time").alias("close"),
        )
        .withColumn(
            "change_pct", 100 * (F.col("close") - F.col("open")) / F.col("open")
        )
        .filter(change_pct != 0)
        .withColumn("direction", F.when(change_pct > 0, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy("start", "direction").orderBy(
        F.round(F.abs(change_pct), 9).desc(), "symbol"
    )
    return (
        price_changes.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "start", "direction", "position", "symbol", "open", "close", "change_pct"
        )
    )
