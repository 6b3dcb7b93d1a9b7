"""Replay an archive's frames or topics in arrival order to test a streaming job without a broker."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import timestamp_literal, utc
from tickframe.schemas import MESSAGE_SCHEMA
from tickframe.session import write_concurrently
from tickframe.sources.archive import FEED_TABLE, TOPIC_TABLE_BY_KIND, Archive
from tickframe.sources.files import NO_CHECKSUM_OPTIONS, stream_files
from tickframe.sources.workspace import Workspace

PARTS_SETTING = "spark.tickframe.replay.parts"

# Small row groups let multiple tasks read the same file in parallel.
_PART_WRITE_OPTIONS = {"parquet.block.row.count.limit": 10_000, **NO_CHECKSUM_OPTIONS}


class _DeliveredParts(Archive):
    """An archive of the parts replayed so far. Each part is read as one micro-batch because its files are unordered."""

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        return stream_files(
            spark, self.path_of(TOPIC_TABLE_BY_KIND[kind]), MESSAGE_SCHEMA, capped=False
        )


def replay(
    archive: Archive, tables: Sequence[str], min_parts: int = 1
) -> Iterator[Archive]:
    """Split the feed or topics into at least ``min_parts`` parts by arrival and yield a cumulative archive after each.

    A job run on every yielded archive processes each part as a micro-batch, resuming from its checkpoint between
    runs. Only ``spark.tickframe.replay.parts`` increases the part count; input and cluster size do not affect it.
    With a single part, the original archive is yielded without copying.
    """
    spark = archive.spark
    num_parts = max(min_parts, int(spark.conf.get(PARTS_SETTING, "1")))
    if num_parts == 1:
        yield archive
        return

    arrival_col = _arrival_time(tables)
    arrivals_df = reduce(
        DataFrame.union, (archive.table(name).select(arrival_col) for name in tables)
    )
    quantiles = [part / num_parts for part in range(1, num_parts)]
    cutoffs = (
        arrivals_df.agg(
            F.percentile_approx(F.unix_micros(arrival_col), quantiles, 100 * num_parts)
        ).first()[0]
        or []
    )
    yield from _replay_parts(
        archive,
        tables,
        [
            arrival_col <= F.timestamp_micros(F.lit(cutoff))
            for cutoff in sorted(set(cutoffs))
        ],
    )


def replay_with_cutoff(
    archive: Archive, tables: Sequence[str], cutoff: str | datetime
) -> Iterator[Archive]:
    """Yield an archive of the feed or topic rows that arrived before ``cutoff``, then one with all rows."""
    return _replay_parts(
        archive, tables, [_arrival_time(tables) < timestamp_literal(utc(cutoff))]
    )


def _arrival_time(tables: Sequence[str]) -> Column:
    return F.col("received_at" if FEED_TABLE in tables else "msg_time")


def _replay_parts(
    archive: Archive, tables: Sequence[str], cutoff_filters: Sequence[Column]
) -> Iterator[Archive]:
    """Copy the tables one part at a time. ``cutoff_filters`` are cumulative: each matches one additional part."""
    spark = archive.spark
    replay_archive = _DeliveredParts(spark, Workspace(spark).folder("replay"))

    def write_part(name: str, part_filter: Column) -> None:
        archive.table(name).filter(part_filter).write.mode("append").options(
            **_PART_WRITE_OPTIONS
        ).parquet(replay_archive.path_of(name))

    for previous_filter, current_filter in pairwise(
        [F.lit(False), *cutoff_filters, F.lit(True)]
    ):
        write_concurrently(
            spark,
            [
                partial(write_part, name, current_filter & ~previous_filter)
                for name in tables
            ],
        )
        yield replay_archive
