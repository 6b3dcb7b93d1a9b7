"""Queries that replay recorded frames or topics through a streaming job and read its output tables.

Recordings are streamed in place, so a small recording produces a single micro-batch. Queries that exercise
cross-batch behavior split their input into parts; set ``spark.tickframe.replay.parts`` to do so for every query.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.dashboard import Dashboard
from tickframe.jobs.maintenance import verify_store
from tickframe.jobs.recovery import simulate_outage
from tickframe.plans.defaults import LAST_PROCESSED, OUTAGE_START
from tickframe.schemas import (
    BAR_KEY,
    CANDLES,
    FACT_TRADES,
    KINDS,
    KLINES,
    QUOTES,
    SPREAD_BARS,
    TRADE_BARS,
    TRADES,
)
from tickframe.session import session_settings
from tickframe.sources.archive import FEED_TABLE, TOPIC_TABLE_BY_KIND, Archive
from tickframe.sources.derby import with_database
from tickframe.sources.jdbc import Database, DatabaseTables
from tickframe.sources.lake import Lake
from tickframe.sources.replay import replay
from tickframe.sources.tables import Store
from tickframe.sources.topics import FolderTopics
from tickframe.sources.workspace import Workspace
from tickframe.streaming import views
from tickframe.streaming.drill import RecoveryDrill
from tickframe.streaming.final_bars import read_final_bars, run_final_bars
from tickframe.streaming.ingest import run_ingestion
from tickframe.streaming.market import MarketJob
from tickframe.streaming.recorded import RecordedFeedJob
from tickframe.streaming.runner import StreamSettings, run_streams

# Replays run at full speed, so the record limit per batch and topic is much higher than for a live feed.
CATCH_UP_SETTING = "spark.tickframe.replay.records_per_batch"
_CATCH_UP_RECORDS = 10_000_000
_FILES_PER_BATCH = 100

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class _ReplayEnvironment:
    """A source archive with a new lake, store and checkpoint directory for replaying it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.folder = Workspace(spark).folder
        self.lake = Lake(spark, self.folder("lake"))
        self.store = Store(spark, self.folder("store"))
        self.settings = StreamSettings(self.folder("checkpoints"), trigger=None)

    def topics(self, kinds: Sequence[str], min_parts: int = 1) -> Iterator[Archive]:
        return replay(
            self.archive, [TOPIC_TABLE_BY_KIND[kind] for kind in kinds], min_parts
        )

    def serve(
        self, *kinds: str, min_parts: int = 1, database: Database | None = None
    ) -> Store:
        for topics in self.topics(kinds, min_parts):
            MarketJob(topics, self.lake, self.store, self.settings, database).run(kinds)
        return self.store

    def follow(self, view_type: type[views.LiveView]) -> DataFrame:
        view = view_type(self.store)
        for topics in self.topics(view.kinds):
            view.run(topics, self.settings)
        return view.read()

    def ingest(self) -> FolderTopics:
        batch_limit = int(self.spark.conf.get(CATCH_UP_SETTING, str(_CATCH_UP_RECORDS)))
        records_per_file = max(
            batch_limit // _FILES_PER_BATCH,
            min(batch_limit, FolderTopics.records_per_file),
        )
        topics = FolderTopics(
            self.folder("topics"),
            records_per_batch=batch_limit,
            records_per_file=records_per_file,
        )
        for recording in replay(self.archive, [FEED_TABLE]):
            run_ingestion(
                self.spark, recording.path_of(FEED_TABLE), topics, self.settings
            )
        return topics


def feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job over the recorded frames and return all published messages."""
    messages = _ReplayEnvironment(spark, data_dir).ingest().read(spark)
    string_columns = (F.col(name).cast("string") for name in ("msg_key", "msg_value"))
    return messages.select(
        F.col("msg_offset").alias("frame_id"), "topic", *string_columns
    )


def feed_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded frames through the topics and lake into the serving tables; return a per-minute overview."""
    env = _ReplayEnvironment(spark, data_dir)
    RecordedFeedJob(env.ingest(), env.lake, env.store, env.settings).run()
    overview = Dashboard(env.store).minute_overview()
    return overview.select(
        *BAR_KEY,
        "trade_count",
        "volume",
        "vwap",
        "close",
        "candle_volume",
        "avg_spread",
    )


def stream_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three topics concurrently into the lake and the four serving tables; return a per-minute overview."""
    return Dashboard(
        _ReplayEnvironment(spark, data_dir).serve(*KINDS, min_parts=2)
    ).minute_overview()


def stream_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three topics into four keyed database tables and return a per-minute overview of those tables.

    The ``spark.tickframe.jdbc.*`` settings configure the connection; if unset, an embedded database is used.
    """

    def load_and_summarize(database: Database) -> DataFrame:
        _ReplayEnvironment(spark, data_dir).serve(
            *KINDS, min_parts=2, database=database
        )
        return Dashboard(DatabaseTables(spark, database)).minute_overview()

    return with_database(spark, load_and_summarize)


def outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage, backfill from historical and streamed rows, resume, and return a per-minute overview."""
    env = _ReplayEnvironment(spark, data_dir)
    simulate_outage(
        env.archive, env.lake, env.store, env.settings, OUTAGE_START, LAST_PROCESSED
    )
    return Dashboard(env.store).minute_overview()


def stream_trade_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade stream and return the fact table, deduplicated across micro-batches."""
    return _ReplayEnvironment(spark, data_dir).serve(TRADES).read(FACT_TRADES)


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade stream and return the one-minute bars, each aggregated over its full minute."""
    return _ReplayEnvironment(spark, data_dir).serve(TRADES).read(TRADE_BARS)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle stream and return the latest closed one-minute OHLCV candle per symbol and minute."""
    return _ReplayEnvironment(spark, data_dir).serve(KLINES).read(CANDLES)


def stream_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote stream and return the one-minute average spreads."""
    return _ReplayEnvironment(spark, data_dir).serve(QUOTES).read(SPREAD_BARS)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the trade stream mid-batch, restart it, and return lake and store row counts per symbol and day."""
    env = _ReplayEnvironment(spark, data_dir)
    attempts: list[str] = []
    for topics in env.topics([TRADES], min_parts=3):
        RecoveryDrill(
            topics, env.lake, env.store, env.settings, attempts=attempts
        ).run_and_recover()

    lake_counts = (
        env.lake.raw(TRADES)
        .groupBy("symbol", F.col("date").alias("day"))
        .agg(F.count("*").alias("lake_rows"))
    )
    store_counts = Dashboard(env.store).daily_row_counts().drop("last_event_time")
    return lake_counts.join(store_counts, ["symbol", "day"], "full").fillna(0)


def stream_backfill_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three topics, then reconcile each serving table with what a backfill from the new lake would write."""
    env = _ReplayEnvironment(spark, data_dir)
    return verify_store(env.serve(*KINDS), env.lake)


def broker_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to three topics at their latest offsets, publish the recorded messages, and summarize those received.

    Each ten-second trigger fetches and decodes at most 15,000 records per topic until the backlog is drained, so
    the run time is governed by the live feed's rate limit. Offset gaps are counted and do not fail the query.
    """
    env = _ReplayEnvironment(spark, data_dir)
    topics = FolderTopics(env.folder("topics"), skip_lost_files=True).from_latest(
        spark, env.settings.checkpoints
    )
    run_streams(
        spark, topics.publishers(partial(env.archive.subscribe, spark)), env.settings
    )
    receipts = views.Receipts(env.store)
    receipts.run(topics, StreamSettings(env.settings.checkpoints, until_idle=True))
    return receipts.summary()


def stream_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized one-minute bars, each emitted once after a two-minute watermark delay for late trades."""
    env = _ReplayEnvironment(spark, data_dir)
    path = env.folder("final_bars")
    # Spark cannot coalesce streaming state partitions, so use one per core unless the caller configured a count.
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(spark, {_SHUFFLE_PARTITIONS: num_partitions}):
        for topics in env.topics([TRADES], min_parts=3):
            run_final_bars(spark, topics, path, env.settings)
    return read_final_bars(spark, path)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VWAP per symbol over a ten-minute window that slides every minute."""
    return _ReplayEnvironment(spark, data_dir).follow(views.SlidingVwap)


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each candle, including candles that are still open."""
    return _ReplayEnvironment(spark, data_dir).follow(views.LiveCandles)


def stream_top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current best bid and ask per symbol, ignoring stale out-of-order updates."""
    return _ReplayEnvironment(spark, data_dir).follow(views.TopOfBook)


def stream_trade_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each streamed trade to the latest quote in the preceding five seconds."""
    return _ReplayEnvironment(spark, data_dir).follow(views.QuotedTrades)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading gaps longer than one minute per symbol, including ongoing gaps."""
    return _ReplayEnvironment(spark, data_dir).follow(views.SilenceAlerts)


def stream_imbalance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute that completes three consecutive minutes of order flow imbalance in the same direction."""
    return _ReplayEnvironment(spark, data_dir).follow(views.ImbalanceAlerts)
