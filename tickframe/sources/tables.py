"""Keyed Parquet tables with merge-on-read upserts.

Writes are append-only, and reads deduplicate to the latest version of each key. Write cost therefore depends only on
the rows written, and retried or interrupted writes are safe. Keys are unique within a write, so a date partition that
holds a single write, or has been compacted, is read without a shuffle. A table supports one writer at a time.

In addition to the table's columns, the files store ``_written``, the version of the write that produced the row;
``_deleted``, a tombstone flag; and ``_rank`` in ranked tables.
"""

import time as clock
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    utc,
    utc_day,
)
from tickframe.operators.dedup import get_latest_per_key
from tickframe.operators.selection import (
    ALL_TIME,
    Period,
    Symbols,
    collect_symbols_if_small,
)
from tickframe.schemas import TableSpec, conform_to_schema, create_empty_df
from tickframe.sources.files import Location
from tickframe.sources.layout import PartitionedDataset, Segment
from tickframe.sources.marks import MonotonicCounter, VersionedSetting, TimestampMarkers
from tickframe.sources.serving import ServingTables

_MAX_TIME_RANGES = 24
_DAYS_PER_REWRITE = 7
_MAX_SEGMENTS = 48
_WRITER = "w"

# Write version reserved for historical loads, the only writes that may contain duplicate keys.
_HISTORY = 0


def _is_compact(day: Sequence[Segment]) -> bool:
    return len(day) <= 1 and all(segment.last != _HISTORY for segment in day)


def _build_scan_filters(minutes: DataFrame, time: str) -> tuple[set[str], str]:
    """Return the date partitions and a pushdown predicate on ``time`` that cover the given minutes.

    The predicate has one range per hour. Above ``_MAX_TIME_RANGES``, the oldest hours are merged into one range.
    """
    minute_start = F.unix_micros("time")
    hours_df = minutes.groupBy(floor_time("time", HOUR).alias("hour")).agg(
        F.min(minute_start).alias("start"),
        (F.max(minute_start) + to_micros(MINUTE)).alias("end"),
    )
    spans = sorted(
        hours_df.select(
            "start", "end", utc_day("hour").cast("string").alias("day")
        ).collect()
    )
    ranges = [(span.start, span.end) for span in spans[-_MAX_TIME_RANGES:]]
    if len(spans) > len(ranges):
        ranges[0] = (spans[0].start, ranges[0][1])
    predicates = [
        f"{time} >= timestamp_micros({low}) AND {time} < timestamp_micros({high})"
        for low, high in ranges
    ]
    return {f"date={span.day}" for span in spans}, " OR ".join(predicates) or "false"


class KeyedTable:
    """A table with one row per ``spec`` key. Retention uses the system clock unless a fixed ``now`` is given."""

    def __init__(self, root: Location, spec: TableSpec, now: datetime | None = None):
        self.root = root
        self.spec = spec
        self._now = now
        self._columns = {**spec.columns, "_written": "bigint", "_deleted": "boolean"}
        if spec.ranked:
            self._columns["_rank"] = "array<bigint>"
        self._folder = PartitionedDataset(
            root, self._columns, "symbol" in spec.partition_by
        )
        self._stamps = MonotonicCounter(root / "_stamps")
        self._cutoffs = TimestampMarkers(root / "_expired_before")
        self._retention_days = VersionedSetting(root / "_retention_days")

    def read(self, period: Period = ALL_TIME, symbols: Symbols = None) -> DataFrame:
        """Read the table, pruning partitions by period and symbol. Does not trigger a Spark job."""
        return self.read_stamped(period, symbols).select(*self.spec.columns)

    def read_stamped(
        self, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Like ``read``, but include the metadata columns, such as ``_written``."""
        compacted, fragmented = [], []
        for day in self._segments_by_day(period):
            (compacted if _is_compact(day) else fragmented).extend(day)
        df = (
            self._rows(compacted, period, symbols)
            .filter(~F.col("_deleted"))
            .select(*self._columns)
        )
        return (
            df.unionByName(self._winners(self._rows(fragmented, period, symbols)))
            if fragmented
            else df
        )

    def read_unmerged(
        self, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read all unexpired rows in the active files, including superseded versions and tombstones."""
        return self._rows([*chain(*self._segments_by_day(period))], period, symbols)

    def read_minutes(self, minutes: DataFrame) -> DataFrame:
        """Read the rows in the given (``symbol``, ``time``) minutes, such as those affected by a micro-batch.

        Partitions are pruned by date and symbol. The result is a snapshot of the current files, so it is safe to
        upsert into the table while reading it.
        """
        stored_days = self._days()
        if not stored_days:
            return create_empty_df(self.root.spark, self.spec.columns)
        days, time_filter = _build_scan_filters(minutes, self.spec.time)
        segments = [
            segment
            for day in stored_days
            if day in days
            for segment in self._folder.segments(day)
        ]
        symbols = (
            collect_symbols_if_small(minutes.select("symbol").distinct())
            if segments and self._folder.by_symbol
            else None
        )
        matched_df = (
            self._rows(segments, symbols=symbols)
            .filter(time_filter)
            .withColumn("_minute", floor_time(self.spec.time))
            .join(
                minutes.select("symbol", F.col("time").alias("_minute")),
                ["symbol", "_minute"],
                "left_semi",
            )
        )
        return self._winners(matched_df).select(*self.spec.columns)

    def upsert(
        self,
        rows: DataFrame,
        rank: Sequence[Column] = (),
        replacing: DataFrame | None = None,
        unique: bool = False,
    ) -> int:
        """Upsert rows by key and return the write version.

        Versions increase monotonically, even if the clock moves backwards. A ranked table keeps the row with the
        highest ``rank`` (a list of integers) regardless of write order; unranked rows rank lowest. Without ``rank``,
        keys in ``rows`` must be unique. With it, set ``unique`` to skip deduplication if they are known to be unique.
        Keys present in ``replacing`` but missing from ``rows`` are deleted.
        """
        if replacing is not None and self.spec.ranked:
            raise ValueError(
                "a deletion has no rank, so it cannot win in a ranked table"
            )
        version = self._next_stamp()
        changes_df = rows.withColumns(
            {"_written": F.lit(version), "_deleted": F.lit(False)}
        )
        if self.spec.ranked:
            changes_df = changes_df.withColumn("_rank", F.array_compact(F.array(*rank)))
        changes_df = conform_to_schema(changes_df, self._columns)
        if rank and not unique:
            changes_df = self._winners(changes_df)
        if replacing is not None:
            key_cols = list(self.spec.key)
            joined_df = (
                replacing.select(*key_cols)
                .distinct()
                .join(changes_df, key_cols, "full")
            )
            changes_df = joined_df.fillna({"_deleted": True}).withColumn(
                "_written", F.lit(version)
            )
        self._folder.write(
            conform_to_schema(changes_df, self._columns),
            self._time(),
            f"{_WRITER}-{version}",
        )
        return version

    def load_history(self, rows: DataFrame, order_col: str) -> None:
        """Bootstrap a new table from a log of historical inserts, where a higher ``order_col`` means a later insert.

        Subsequent writes always get a higher version, however large the ``order_col`` values are.
        """
        self._stamps.advance(at_least=rows.agg(F.max(order_col)).first()[0] or _HISTORY)
        versioned_df = rows.withColumns(
            {"_written": F.col(order_col), "_deleted": F.lit(False)}
        )
        self._folder.write(
            conform_to_schema(versioned_df, self._columns),
            self._time(),
            f"{_WRITER}-{_HISTORY}",
        )

    def merge(
        self,
        rows: DataFrame,
        period: Period = ALL_TIME,
        rank: Sequence[Column] = (),
        unique: bool = False,
    ) -> int:
        """Upsert rows that fall within ``period``, then compact the days whose partitions all received new rows.

        This avoids rewriting unchanged partitions and storing a rebuilt day's rows twice.
        """
        version = self.upsert(rows, rank, unique=unique)
        updated_days = [
            day
            for day in self._segments_by_day(period)
            if len(day) > 1 and day[-1].last == version
        ]
        self._rewrite([day for day in updated_days if self._is_rebuilt(day)])
        return version

    def compact(self, period: Period = ALL_TIME) -> list[str]:
        """Compact fragmented date partitions into a few files with one row per key, and return the partition names."""
        days = [day for day in self._segments_by_day(period) if not _is_compact(day)]
        self._rewrite(days)
        return [day[0].day for day in days]

    def merge_recent(self, max_writes: int) -> None:
        """Compact up to ``max_writes`` writes since the last compaction, skipping older files to bound the cost.

        A partition is fully compacted only once it has more than ``_MAX_SEGMENTS`` segments.
        """
        days = self._segments_by_day()
        last_merged = max(
            (segment.last for segment in chain(*days) if segment.merged),
            default=_HISTORY,
        )
        if versions := sorted(
            {segment.last for segment in chain(*days) if segment.last > last_merged}
        )[-max_writes:]:
            recent_by_day = (
                [segment for segment in day if segment.first >= versions[0]]
                for day in days
            )
            self._rewrite(
                [segments for segments in recent_by_day if len(segments) > 1],
                since=versions[0],
            )
        self._rewrite(
            [day for day in self._segments_by_day() if len(day) > _MAX_SEGMENTS]
        )

    def expire(self, cutoff: datetime) -> list[str]:
        """Expire rows before ``cutoff``, compact the rest and return the obsolete directories.

        The cutoff is persisted, so reads exclude expired rows even if those directories have not been deleted.
        """
        boundary_days = self._segments_by_day(Period(cutoff, cutoff))
        if (
            not self._rows([*chain(*boundary_days)])
            .filter(~Period.since(cutoff).covers(self.spec.time))
            .isEmpty()
        ):
            self._rewrite(boundary_days, period=Period.since(cutoff))
        self._cutoffs.add(cutoff)
        self.compact()
        return self.obsolete()

    def retain(self, days: int) -> None:
        """Persist a retention policy that hides rows more than ``days`` old, including rows written later.

        No data is rewritten: reads skip expired date partitions, and ``obsolete`` lists them.
        """
        if days < 1:
            raise ValueError("retention must keep at least one day")
        if not self.spec.can_expire:
            raise ValueError(f"{self.spec.name} has no event time to expire by")
        self._retention_days.set(days)

    def lifetime(self) -> Period:
        """Return the retention window defined by the persisted cutoff and retention policy."""
        cutoffs = self._cutoffs.saved()
        if days := self._retention_days.get():
            cutoffs.append((self._now or datetime.now(UTC)) - days * DAY)
        return Period(max(cutoffs, default=None))

    def obsolete(self) -> list[str]:
        """List the expired partitions and superseded segments that new reads skip. Deletion is left to the caller."""
        active_days = self._days()
        expired_paths = [
            (self.root / day).path
            for day in self._folder.days()
            if day not in active_days
        ]
        return expired_paths + self._folder.obsolete(active_days)

    def _next_stamp(self) -> int:
        return self._stamps.advance(at_least=clock.time_ns() // 1_000)

    def _days(self, period: Period = ALL_TIME) -> list[str]:
        retention = self.lifetime()
        return [
            day
            for day in self._folder.days(period)
            if retention.touches_day(day.removeprefix("date="))
        ]

    def _segments_by_day(self, period: Period = ALL_TIME) -> list[list[Segment]]:
        return [self._folder.segments(day) for day in self._days(period)]

    def _is_rebuilt(self, day: Sequence[Segment]) -> bool:
        """Check whether a day's latest write covers all its partitions, using directory names only."""
        *older, latest = day
        written_partitions = self._folder.symbol_folders(latest)
        return all(
            self._folder.symbol_folders(segment) <= written_partitions
            for segment in older
        )

    def _rows(
        self,
        segments: Sequence[Segment],
        period: Period = ALL_TIME,
        symbols: Symbols = None,
    ) -> DataFrame:
        df = self._folder.read_segments(segments, symbols)
        for bounds in {period, self.lifetime()} - {ALL_TIME}:
            df = df.filter(bounds.covers(self.spec.time))
        return df

    def _latest(self, rows: DataFrame) -> DataFrame:
        version = (
            F.struct("_rank", "_written") if self.spec.ranked else F.col("_written")
        )
        return get_latest_per_key(rows.select(*self._columns), self.spec.key, version)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return self._latest(rows).filter(~F.col("_deleted"))

    def _time(self) -> Column:
        return (
            F.col(self.spec.time) if self.spec.time else F.lit(None).cast("timestamp")
        )

    def _rewrite(
        self,
        days: Sequence[Sequence[Segment]],
        since: int = _HISTORY,
        period: Period = ALL_TIME,
    ) -> None:
        """Compact each day's writes from version ``since`` onward into one segment, in batches of days.

        Tombstones are retained while older writes remain, since those may still contain the deleted keys.
        """
        for start in range(0, len(days), _DAYS_PER_REWRITE):
            segments = [*chain(*days[start : start + _DAYS_PER_REWRITE])]
            df = (self._winners if since == _HISTORY else self._latest)(
                self._rows(segments, period)
            )
            versions = range(since, self._next_stamp() + 1)
            self._folder.write_merged(
                df,
                self._time(),
                {segment.day for segment in segments},
                _WRITER,
                versions,
            )


class Store(ServingTables):
    """A directory of keyed tables, one subdirectory per table name. ``now`` overrides the clock for retention."""

    def __init__(
        self, spark: SparkSession, path: str, now: str | datetime | None = None
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self._now = None if now is None else utc(now)

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the table for ``spec``, which is empty until its first write."""
        return KeyedTable(self.root / spec.name, spec, self._now)

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read a table, filtered by period and symbols."""
        return self.table(spec).read(period, symbols)
