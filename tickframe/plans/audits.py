"""Data quality audits for missing, duplicate, late and implausible data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import MINUTE, SECOND
from tickframe.functions.values import is_priced_trade
from tickframe.operators import audits
from tickframe.operators.activity import find_price_outliers
from tickframe.operators.candles import find_gaps
from tickframe.operators.cleaning import (
    get_aligned_candles,
    distinct_trades,
    fact_rows,
    parse_trades,
)
from tickframe.operators.dedup import get_current_facts
from tickframe.operators.messages import get_valid_messages, validate_messages
from tickframe.schemas import ARRIVAL_SCHEMA, FACT_TRADES, KLINES, TRADES
from tickframe.sources.archive import Archive
from tickframe.sources.workspace import Workspace


def candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades with exchange candles to find minutes with data loss."""
    archive = Archive(spark, data_dir)
    candles = get_aligned_candles(archive.raw(KLINES), ["trade_count", "volume"])
    return audits.reconcile_with_candles(
        distinct_trades(archive.raw(TRADES), ["quantity"]), candles
    )


def store_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the lake to find the symbols and days that need a backfill."""
    archive = Archive(spark, data_dir)
    stored_facts = get_current_facts(archive.fact_inserts())
    return audits.reconcile_with_store(
        fact_rows(archive.raw(TRADES)), stored_facts, FACT_TRADES
    )


def store_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs stored with multiple event times, which inflate trade counts."""
    return audits.id_conflicts(Archive(spark, data_dir).fact_inserts())


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade ID ranges that are missing from the lake and need to be refetched."""
    return audits.missing_ids(distinct_trades(Archive(spark, data_dir).raw(TRADES), []))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the minute candles and report how much of each was a feed-wide outage."""
    return find_gaps(get_aligned_candles(Archive(spark, data_dir).raw(KLINES), []))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and key skew per topic partition."""
    return audits.offset_report(audits.per_source(Archive(spark, data_dir).messages))


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates and invalid or implausible values in the raw lake, per record type and symbol."""
    return audits.per_source(
        lambda record_type: audits.quality_report(
            Archive(spark, data_dir).raw(record_type), record_type
        )
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broker arrival lag and out-of-order trades, to help choose a streaming watermark delay."""
    trades = parse_trades(
        get_valid_messages(
            validate_messages(Archive(spark, data_dir).messages(TRADES), TRADES)
        )
    )
    # The report reads its input twice, and materializing five columns is cheaper than decoding the messages again.
    arrivals = Workspace(spark).pin(
        trades.select("symbol", "event_time", *ARRIVAL_SCHEMA)
    )
    thresholds = {
        "out_of_order": timedelta(0),
        "over_10s": 10 * SECOND,
        "over_2m": 2 * MINUTE,
    }
    return audits.lateness_report(arrivals, thresholds)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates by more than 5% from the median of their five-minute bucket."""
    trades = parse_trades(
        Archive(spark, data_dir).raw(TRADES).filter(is_priced_trade())
    )
    return find_price_outliers(
        trades, 5 * MINUTE, tolerance=0.05, min_trades=5, pin=Workspace(spark).pin
    )
