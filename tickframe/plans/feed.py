"""Queries on raw frames and topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.jobs.maintenance import import_messages
from tickframe.operators import feed
from tickframe.operators.audits import per_source
from tickframe.operators.messages import decode
from tickframe.schemas import ARRIVAL_SCHEMA, KINDS, TRADES
from tickframe.sources.archive import Archive
from tickframe.sources.lake import Lake
from tickframe.sources.workspace import Workspace


def route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each frame as trade, kline, quote, ignored or unreadable."""
    return feed.route_frames(Archive(spark, data_dir).frames())


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade frames into flat, typed rows."""
    return feed.normalize_trades(Archive(spark, data_dir).frames())


def normalize_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse kline frames into flat, typed rows, including candles that have not closed."""
    return feed.normalize_klines(Archive(spark, data_dir).frames())


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse best bid/ask frames into flat, typed rows, using arrival time as event time."""
    return feed.normalize_quotes(Archive(spark, data_dir).frames())


def restrict_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter frames to trades, quotes and one-minute candles for watchlist symbols."""
    archive = Archive(spark, data_dir)
    return feed.restrict_universe(archive.frames(), archive.watchlist())


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade topic's messages without validating them."""
    return decode(Archive(spark, data_dir).messages(TRADES), TRADES)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three topics into a lake and return the quarantined messages with their rejection reasons."""
    archive = Archive(spark, data_dir)
    lake = Lake(spark, Workspace(spark).folder("lake"))
    import_messages({kind: archive.messages(kind) for kind in KINDS}, lake)
    value_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes")
    return per_source(lake.quarantined).select(
        "source", *ARRIVAL_SCHEMA, "reason", value_bytes
    )
