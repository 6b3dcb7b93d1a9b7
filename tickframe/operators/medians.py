"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _filter_median_cells(
    histogram: DataFrame, keys: Sequence[str], order_col: str, rank_offset: Column
) -> DataFrame:
    """Keep the one or two histogram cells (``_count`` rows each) containing the median ranks of ``_size`` rows."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_below = F.col("_below")
    count = F.col("_count")
    group_size = F.col("_size")
    ranked = histogram.withColumn(
        "_below", rank_offset + F.sum(count).over(cumulative_window) - count
    )
    return ranked.filter(
        (2 * rows_below <= group_size) & (2 * (rows_below + count) >= group_size)
    ).drop("_count")


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_width: float = 0.001,
) -> DataFrame:
    """Compute the ``count`` and exact median of the non-negative ``value_col`` per key.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in exact median keeps all distinct values of a group in one task's memory. This instead counts
    values in logarithmic buckets of relative ``bucket_width`` and sorts only the buckets containing the median ranks.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_band",
            F.coalesce(F.rint(F.log(value_col) / bucket_width), F.lit(float("-inf"))),
        )
    )
    bucket_counts = value_counts.groupBy(*keys, "_band").agg(
        F.sum("_count").alias("_count")
    )
    buckets_with_total = bucket_counts.withColumn(
        "_size", F.sum("_count").over(Window.partitionBy(*keys))
    )
    median_buckets = _filter_median_cells(buckets_with_total, keys, "_band", F.lit(0))

    bucket_keys = [*keys, "_band"]
    median_values = _filter_median_cells(
        value_counts.join(median_buckets, bucket_keys),
        bucket_keys,
        value_col,
        F.col("_below"),
    )
    median = F.min(value_col) / 2 + F.max(value_col) / 2
    return median_values.groupBy(*keys).agg(
        median.alias(output_col), F.max("_size").alias("count")
    )
