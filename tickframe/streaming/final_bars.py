"""Append-only, finalized bars for sinks that do not support upserts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import (
    EPOCH,
    MINUTE,
    SECOND,
    floor_time,
    timestamp_literal,
)
from tickframe.operators.cleaning import parse_trades
from tickframe.operators.dedup import dedup_stream
from tickframe.operators.messages import get_valid_messages, validate_messages
from tickframe.schemas import BAR_KEY, TRADES, conform_to_schema, to_ddl
from tickframe.sources.topics import TopicSource
from tickframe.streaming.runner import StreamSettings, run_streams

FINAL_BAR_COLUMNS = {**BAR_KEY, "trade_count": "int", "volume": "double"}
ALLOWED_LATENESS = 2 * MINUTE


def final_bars(
    trades_df: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate a stream of parsed trades into one-minute bars, each emitted once the watermark passes its end.

    State holds only the trades and bars within the ``lateness`` threshold. Trades that arrive later are dropped, but
    the streaming job still writes them to the lake, where a backfill can pick them up.
    """
    # Spark's initial watermark is the epoch, so clamp earlier timestamps to keep them from always counting as late.
    watermark_col = F.greatest("event_time", timestamp_literal(EPOCH + SECOND)).alias(
        "clock"
    )
    input_df = trades_df.select(
        "symbol",
        "trade_id",
        "quantity",
        floor_time("event_time").alias("time"),
        watermark_col,
    )
    bars_df = (
        dedup_stream(input_df, ["symbol", "trade_id"], "clock", lateness)
        .groupBy("symbol", "time", F.window("clock", "1 minute"))
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
    )
    return conform_to_schema(bars_df, FINAL_BAR_COLUMNS)


def run_final_bars(
    spark: SparkSession,
    topics: TopicSource,
    path: str,
    settings: StreamSettings,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Append final bars to a Parquet directory. The sink's commit log prevents duplicates across restarts."""
    trades_df = parse_trades(
        get_valid_messages(validate_messages(topics.subscribe(spark, TRADES), TRADES))
    )
    writer = (
        final_bars(trades_df, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    run_streams(spark, {"final_bars": writer}, settings)


def read_final_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed bars at ``path``."""
    return spark.read.schema(to_ddl(FINAL_BAR_COLUMNS)).parquet(path)
