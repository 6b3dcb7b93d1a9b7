"""The raw data lake. Stores every decoded record, including duplicates, so that all tables can be rebuilt."""

import re
from datetime import date
from itertools import chain, groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import DAY, parse_event_time
from tickframe.operators.selection import ALL_TIME, Period, Symbols
from tickframe.schemas import (
    ARRIVAL_SCHEMA,
    KLINES,
    QUOTES,
    RAW_SCHEMAS,
    conform_to_schema,
)
from tickframe.sources.files import Location
from tickframe.sources.layout import NULL_DATE_PARTITION, PartitionedDataset

QUARANTINE_COLUMNS = {
    **ARRIVAL_SCHEMA,
    "reason": "string",
    "msg_key": "binary",
    "msg_value": "binary",
}
IMPORT = "import"
TARGET_FILE_BYTES = 128 * 2**20

_DAYS_PER_MERGE = 7
_SEALED_MARKER = "_sealed"
_STREAM_ID_PATTERN = re.compile("[0-9a-f-]{36}")


class RawSource(Protocol):
    """A source of raw trades, candles and quotes."""

    def raw(
        self, kind: str, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read raw records for ``symbols``. ``period`` is only a pruning hint: records outside it may be returned."""

    def sent_in(self, kind: str, period: Period) -> DataFrame:
        """Read raw records whose event time falls on the period's days or cannot be parsed."""


def record_time(kind: str) -> Column:
    """Return a raw record's event time, or null if it cannot be parsed."""
    return F.col("event_time") if kind == QUOTES else parse_event_time("event_time")


def _compact_batches(
    dataset: PartitionedDataset, time_col: Column, period: Period, file_bytes: int
) -> list[str]:
    """Compact each stream's batches, skipping the latest one if a restart could still rewrite it."""
    stream_segments = [
        seg
        for day in dataset.days()
        for seg in dataset.segments(day)
        if _STREAM_ID_PATTERN.fullmatch(seg.writer)
    ]
    days = dataset.days(period)
    sealed_batches = (dataset.root / _SEALED_MARKER).children()
    for stream_id, latest_batch_id in dict(
        sorted((seg.writer, seg.last) for seg in stream_segments)
    ).items():
        max_eligible_id = (
            latest_batch_id
            if f"{stream_id}-{latest_batch_id}" in sealed_batches
            else latest_batch_id - 1
        )
        eligible_segments = (
            seg
            for seg in stream_segments
            if seg.writer == stream_id
            and seg.day in days
            and seg.last <= max_eligible_id
        )
        segments_by_day = (
            list(group)
            for _, group in groupby(eligible_segments, key=lambda seg: seg.day)
        )
        groups_to_compact = [
            segments for segments in segments_by_day if len(segments) > 1
        ]
        for start in range(0, len(groups_to_compact), _DAYS_PER_MERGE):
            dataset.pack(
                [*chain(*groups_to_compact[start : start + _DAYS_PER_MERGE])],
                time_col,
                file_bytes,
            )
    return dataset.obsolete(days)


class Lake:
    """One Parquet dataset per record kind, partitioned by date, the ``batch`` that wrote the rows, and symbol.

    Writes are idempotent: rewriting a batch overwrites its previous output, so retries never create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def _records(self, kind: str) -> PartitionedDataset:
        return PartitionedDataset(
            self.root / kind, {**RAW_SCHEMAS[kind], **ARRIVAL_SCHEMA, "batch": "string"}
        )

    def _quarantine(self, kind: str) -> PartitionedDataset:
        return PartitionedDataset(
            self.root / "quarantine" / kind, QUARANTINE_COLUMNS, by_symbol=False
        )

    def append(self, kind: str, records: DataFrame, batch: str) -> None:
        """Write raw records, with their topic position if present. Invalid records are never rejected."""
        columns = {
            **RAW_SCHEMAS[kind],
            **(ARRIVAL_SCHEMA if "msg_offset" in records.columns else {}),
        }
        batch_df = conform_to_schema(records, columns).withColumn("batch", F.lit(batch))
        self._records(kind).write(batch_df, record_time(kind), batch, repeatable=True)

    def seal(self, kind: str, batch: str) -> None:
        """Mark a stream's last batch as complete so that it can be compacted. It must not be rewritten afterwards."""
        (self._records(kind).root / _SEALED_MARKER / batch).touch()

    def with_files(self, kind: str) -> DataFrame:
        """Read all raw records with their file path (``file``), size (``file_bytes``) and row index (``file_row``)."""
        dataset = self._records(kind)
        return dataset.read_with_files(
            [seg for day in dataset.days() for seg in dataset.segments(day)]
        )

    def raw(
        self, kind: str, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read raw records from the partitions for the given period and symbols."""
        dataset = self._records(kind)
        if kind == KLINES and period != ALL_TIME:
            # Candles are partitioned by event date, not open time, so rely on row group skipping, not date pruning.
            return dataset.read(dataset.days(), symbols).filter(
                period.may_cover_text("open_time")
            )
        return dataset.read(dataset.days(period), symbols)

    def sent_in(self, kind: str, period: Period) -> DataFrame:
        """Read raw records whose event time falls on the period's days or cannot be parsed."""
        dataset = self._records(kind)
        return dataset.read(sorted({*dataset.days(period), NULL_DATE_PARTITION}))

    def quarantine(self, kind: str, messages: DataFrame, batch: str) -> None:
        """Write malformed messages with their raw bytes and rejection reason, partitioned by arrival date."""
        self._quarantine(kind).write(
            conform_to_schema(messages, QUARANTINE_COLUMNS),
            F.col("msg_time"),
            batch,
            repeatable=True,
        )

    def quarantined(self, kind: str, period: Period = ALL_TIME) -> DataFrame:
        """Read the quarantined messages that arrived on the period's days."""
        dataset = self._quarantine(kind)
        return dataset.read(dataset.days(period)).select(*QUARANTINE_COLUMNS)

    def compact(
        self, kind: str, period: Period = ALL_TIME, file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact the streaming batches on the period's days and return the obsolete directories.

        All rows and their ``batch`` values are preserved, in files of about ``file_bytes``. Safe to run concurrently
        with streams and readers.
        """
        # Valid timestamp strings sort chronologically, so there is no need to parse them again.
        obsolete_record_paths = _compact_batches(
            self._records(kind), F.col("event_time"), period, file_bytes
        )
        return obsolete_record_paths + _compact_batches(
            self._quarantine(kind), F.col("msg_time"), period, file_bytes
        )

    def partitions(self, kind: str) -> DataFrame:
        """Return the row count and time range per ``day`` and symbol. An empty symbol is reported as null."""
        records_df = self.raw(kind).withColumn("time", record_time(kind))
        return records_df.groupBy(
            F.col("date").alias("day"), F.nullif("symbol", F.lit("")).alias("symbol")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )

    def folders_before(self, kind: str, day: date) -> list[str]:
        """Return the paths of the date partitions before ``day``, excluding the null-date partition."""
        dataset = self._records(kind)
        return [
            (dataset.root / name).path
            for name in dataset.days(Period(end=Period.of_day(day - DAY).end))
        ]
