"""Ingestion job that routes raw socket frames to three JSON topics keyed by symbol."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.feed import to_messages
from tickframe.schemas import FRAME_SCHEMA
from tickframe.sources.files import stream_files
from tickframe.sources.topics import FolderTopics, KafkaTopics
from tickframe.streaming.runner import StreamSettings, run_streams


def run_ingestion(
    spark: SparkSession,
    frames_path: str,
    topics: KafkaTopics | FolderTopics,
    settings: StreamSettings,
    watchlist: DataFrame | None = None,
    interval: str = "1m",
) -> None:
    """Stream recorded frames from ``frames_path`` and publish the complete trades, candles and quotes.

    Malformed, incomplete and unsupported frames are skipped. If a ``watchlist`` is given, unlisted symbols and
    candles that do not match ``interval`` are also skipped.
    """
    frames_df = stream_files(spark, frames_path, FRAME_SCHEMA)
    run_streams(
        spark,
        topics.publishers(partial(to_messages, frames_df, watchlist, interval)),
        settings,
    )
