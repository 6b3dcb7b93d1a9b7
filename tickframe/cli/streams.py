"""Subcommands that run streaming jobs."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from tickframe.cli import options
from tickframe.cli.options import (
    Command,
    option,
    positive,
    get_stream_settings,
    get_subscription,
)
from tickframe.functions.times import SECOND, utc
from tickframe.jobs.recovery import recover
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Store
from tickframe.sources.topics import FolderTopics
from tickframe.streaming.final_bars import ALLOWED_LATENESS, run_final_bars
from tickframe.streaming.ingest import run_ingestion
from tickframe.streaming.market import MarketJob
from tickframe.streaming.recorded import RecordedFeedJob
from tickframe.streaming.views import VIEWS

_VIEW_OPTION = option("view", "name of the live view", choices=VIEWS)


def ingest(spark: SparkSession, given: Namespace) -> None:
    """Publish raw socket frames to the three topics."""
    topics = options.get_topics(spark, given)
    if given.topics:
        topics = replace(topics, partitions=given.partitions)
    watchlist = given.symbols and spark.createDataFrame(
        [(symbol,) for symbol in given.symbols], "symbol string"
    )
    run_ingestion(
        spark,
        given.frames,
        topics,
        get_stream_settings(given),
        watchlist,
        given.interval,
    )


def stream(spark: SparkSession, given: Namespace) -> None:
    """Stream the three topics into the raw lake and the four serving tables."""
    job_class = RecordedFeedJob if given.recorded_feed else MarketJob
    database = options.get_database(spark) if given.database else None
    lake = Lake(spark, given.lake)
    store = Store(spark, given.store)
    job = job_class(
        get_subscription(spark, given),
        lake,
        store,
        get_stream_settings(given),
        database,
    )
    if given.backfill_since:
        recover(job, given.backfill_since)
    else:
        job.run()


def follow(spark: SparkSession, given: Namespace) -> None:
    """Continuously update a live view or an alert table."""
    VIEWS[given.view](Store(spark, given.store)).run(
        get_subscription(spark, given), get_stream_settings(given)
    )


def show_view(spark: SparkSession, given: Namespace) -> None:
    """Read the current snapshot of a live view or an alert table."""
    options.output_result(
        VIEWS[given.view](options.get_existing_store(spark, given)).read(), given
    )


def final_bars(spark: SparkSession, given: Namespace) -> None:
    """Append each minute bar once, after waiting for late trades."""
    run_final_bars(
        spark,
        get_subscription(spark, given),
        given.bars,
        get_stream_settings(given),
        given.lateness * SECOND,
    )


COMMANDS = (
    Command(
        "ingest",
        ingest,
        [
            option(
                "--frames",
                "folder that a recorder drops Parquet files of frames into",
                required=True,
            ),
            *options.TOPICS,
            option(
                "--partitions",
                "partitions per topic in a folder",
                type=positive,
                default=FolderTopics.partitions,
            ),
            options.SYMBOLS,
            option(
                "--interval",
                "with --symbols, the candle interval to keep",
                default="1m",
            ),
            *options.STREAMING,
        ],
    ),
    Command(
        "stream",
        stream,
        [
            *options.SUBSCRIPTION,
            options.LAKE,
            options.STORE,
            options.TO_DATABASE,
            option(
                "--backfill-since",
                "after an outage: first rebuild the tables, trades from then on",
                type=utc,
            ),
            option(
                "--recorded-feed",
                "let frame numbers decide between copies that differ",
                action="store_true",
            ),
            *options.STREAMING,
        ],
    ),
    Command(
        "follow",
        follow,
        [_VIEW_OPTION, *options.SUBSCRIPTION, options.STORE, *options.STREAMING],
    ),
    Command("view", show_view, [_VIEW_OPTION, options.STORE, *options.RESULT]),
    Command(
        "final-bars",
        final_bars,
        [
            *options.SUBSCRIPTION,
            option("--bars", "folder that the bars are appended to", required=True),
            option(
                "--lateness",
                "seconds to wait for late trades",
                type=positive,
                default=ALLOWED_LATENESS // SECOND,
            ),
            *options.STREAMING,
        ],
    ),
)
