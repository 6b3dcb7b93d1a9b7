"""Exponential moving averages (EMAs) over the full history, computed in parallel by day.

The EMA at the end of a day is linear in its starting value: ``decay ** row_count * start + weighted_sum``. Each day
is therefore reduced to its row count and weighted sum, a short recurrence over a symbol's days yields each day's
starting EMA, and the days are then smoothed independently. There is no truncation or approximation.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import utc_day
from tickframe.schemas import to_ddl


def _compute_day_start_averages(
    bars: DataFrame, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Compute each EMA's value before the day's first bar, per symbol and ``_day``."""
    remaining_bars = (
        F.row_number().over(
            Window.partitionBy("symbol", "_day").orderBy(F.desc("time"))
        )
        - 1
    )
    daily_summaries = (
        bars.withColumn("_later", remaining_bars)
        .groupBy("symbol", "_day")
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(value_col, "time").alias("_first"),
            *(
                F.sum(alpha * F.col(value_col) * F.pow(1 - alpha, "_later")).alias(name)
                for name, alpha in alphas.items()
            ),
        )
    )

    def compute_daily_seeds(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by("_day")
        seeds = summary.select(["symbol", "_day"])
        for name, alpha in alphas.items():
            averages = [summary["_first"][0].as_py()]
            for row_count, weighted_sum in zip(
                summary["_rows"].to_pylist(), summary[name].to_pylist()
            ):
                averages.append((1 - alpha) ** row_count * averages[-1] + weighted_sum)
            seeds = seeds.append_column(name, pa.array(averages[:-1], pa.float64()))
        return seeds

    return daily_summaries.groupBy("symbol").applyInArrow(
        compute_daily_seeds, daily_summaries.select("symbol", "_day", *alphas).schema
    )


def compute_exponential_averages(
    bars: DataFrame, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Compute the EMA of ``value_col`` up to and including each bar, with one output column per key of ``spans``.

    Each EMA is seeded with the symbol's first value and uses the smoothing factor ``2 / (span + 1)``.
    ``value_col`` must be non-null, and ``time`` must be unique within a symbol.
    """
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}

    def smooth_day(day_bars: pa.Table, seed: pa.Table) -> pa.Table:
        day_bars = day_bars.sort_by("time")
        smoothed = day_bars.select(["symbol", "time"])
        for name, alpha in alphas.items():
            seeded = pd.Series(
                np.concatenate((seed[name].to_numpy(), day_bars[value_col].to_numpy()))
            )
            averages = seeded.ewm(alpha=alpha, adjust=False).mean().to_numpy()
            smoothed = smoothed.append_column(name, pa.array(averages[1:]))
        return smoothed

    bars_with_day = bars.select(
        "symbol",
        utc_day("time").alias("_day"),
        F.unix_micros("time").alias("time"),
        value_col,
    )
    return (
        bars_with_day.groupBy("symbol", "_day")
        .cogroup(
            _compute_day_start_averages(bars_with_day, value_col, alphas).groupBy(
                "symbol", "_day"
            )
        )
        .applyInArrow(
            smooth_day,
            to_ddl(
                {
                    "symbol": "string",
                    "time": "bigint",
                    **dict.fromkeys(alphas, "double"),
                }
            ),
        )
        .withColumn("time", F.timestamp_micros("time"))
    )
