"""Key-based deduplication and upserts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import to_micros
from tickframe.schemas import FACT_TRADES


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key, plus ``extra_aggs`` computed over all of the key's rows.

    Uses an aggregation rather than a window, so any number of duplicates is combined before the shuffle and
    columns that the caller drops are pruned from the scan.
    """
    value_aggs = [
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    # String values force a sort-based aggregation, which is fastest with the most selective key first.
    latest = df.groupBy(*reversed(keys)).agg(*value_aggs, *extra_aggs)
    return latest.select(*keys, *latest.columns[len(keys) :])


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows in ``updates``, plus the ``existing`` rows with no matching key."""
    return updates.unionByName(existing.join(updates, list(keys), "left_anti"))


def get_current_facts(inserts: DataFrame) -> DataFrame:
    """Build the current fact table from an insert log by keeping the latest insert per key."""
    return get_latest_per_key(inserts, FACT_TRADES.key, "insert_id").select(
        *FACT_TRADES.columns
    )


def summarize_fact_versions(inserts: DataFrame) -> DataFrame:
    """Return the latest insert per key, with the version count and whether values changed between versions."""
    values = F.struct("price", "quantity", "side")
    latest = get_latest_per_key(
        inserts,
        FACT_TRADES.key,
        "insert_id",
        F.count("*").alias("versions"),
        (F.min(values) != F.max(values)).alias("changed"),
    )
    return latest.select(*FACT_TRADES.columns, "insert_id", "versions", "changed")


def dedup_stream(
    df: DataFrame, keys: Sequence[str], time_column: str, watermark_delay: timedelta
) -> DataFrame:
    """Deduplicate a stream in which duplicates have the same keys and event time.

    ``watermark_delay`` bounds the state: keys older than the watermark are evicted, and late rows are dropped.
    """
    return df.withWatermark(
        time_column, f"{to_micros(watermark_delay)} microseconds"
    ).dropDuplicates([*keys, time_column])
