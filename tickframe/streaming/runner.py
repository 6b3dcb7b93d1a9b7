"""Helpers to start and stop streaming queries together and fan out their micro-batches to multiple tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickframe.session import (
    WRITER_SETTINGS,
    cached,
    session_settings,
    write_concurrently,
)
from tickframe.sources.tables import KeyedTable

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and compaction settings for streaming queries.

    With ``trigger=None``, queries use ``availableNow`` to process the available input and stop. ``until_idle`` also
    stops them once caught up, but keeps the trigger interval. Newly written table files are compacted every
    ``compact_every`` batches, which bounds the number of files a batch has to open.
    """

    checkpoints: str
    trigger: str | None = "10 seconds"
    compact_every: int = 360
    until_idle: bool = False


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose ``name`` is stable across retries and unique across streams."""

    rows: DataFrame
    name: str


Step = Callable[[Batch], object]


def parallelize_steps(*steps: Step) -> Step:
    """Combine independent steps into a single step that runs them concurrently."""
    return lambda batch: write_concurrently(
        batch.rows.sparkSession, [partial(step, batch) for step in steps]
    )


def fan_out(
    stream_df: DataFrame,
    steps: Sequence[Step],
    settings: StreamSettings,
    tables: Sequence[KeyedTable] = (),
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and, unless it is empty, runs ``steps`` on it in order.

    Spark retries the entire batch after a failure, so every step must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df) as (cached_df, row_count):
            for step in steps if row_count else ():
                step(Batch(cached_df, f"{query_id}-{batch_id}"))
        if (batch_id + 1) % settings.compact_every == 0:
            for table in tables:
                table.merge_recent(settings.compact_every)

    return stream_df.writeStream.foreachBatch(process_batch)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    settings: StreamSettings,
) -> None:
    """Run the named streaming queries, each with its own checkpoint, until all terminate.

    If one fails, the others are stopped and its exception is raised.
    """
    trigger = (
        {"processingTime": settings.trigger}
        if settings.trigger
        else {"availableNow": True}
    )
    queries = []
    with session_settings(spark, WRITER_SETTINGS):
        try:
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{settings.checkpoints}/{name}"
                    )
                )
            for query in queries if settings.until_idle else ():
                query.processAllAvailable()
                query.stop()
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
