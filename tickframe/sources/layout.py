"""Parquet datasets partitioned by date and symbol, the storage layout of the lake and all tables.

Within a date partition, each write gets its own segment directory: ``date=2026-01-01/segment=w-7/symbol_key=ABC``.
Compaction writes its rows once, to a merged segment named after the range of writes it replaces, such as ``w-1to9``,
then commits it with an empty marker file. Nothing is modified in place, so an interrupted compaction loses no data
and in-flight reads are unaffected. Replaced segments are listed by ``obsolete`` and may be deleted by their owner.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import utc_day
from tickframe.operators.selection import ALL_TIME, Period, Symbols, filter_by_symbols
from tickframe.schemas import Columns, to_ddl, create_empty_df
from tickframe.session import WRITER_SETTINGS, session_settings
from tickframe.sources.files import NO_CHECKSUM_OPTIONS, Location, build_glob_pattern

# Spark's directory name for a null partition value.
NULL_DATE_PARTITION = "date=__HIVE_DEFAULT_PARTITION__"

# A symbol is used as a directory name only if it is safe on every file system. Other symbols are hashed.
_SAFE_SYMBOL_PATTERN = "[A-Z0-9][A-Z0-9_-]{0,63}"
_SEGMENT_PATTERN = re.compile(r"segment=(.+)-(\d+)(?:to(\d+))?")
_COMPLETE = "_COMPLETE"

# Schema of Spark's binaryFile source, which opens a file only if the content column is selected.
_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def _symbol_partition_dir(symbol: str) -> str:
    if re.fullmatch(_SAFE_SYMBOL_PATTERN, symbol):
        return f"symbol_key={symbol}"
    return (
        "symbol_key=~" + hashlib.md5(symbol.encode(), usedforsecurity=False).hexdigest()
    )


def _symbol_key() -> Column:
    symbol = F.coalesce("symbol", F.lit(""))
    return F.when(symbol.rlike(rf"\A{_SAFE_SYMBOL_PATTERN}\z"), symbol).otherwise(
        F.concat(F.lit("~"), F.md5(symbol))
    )


def _merged_segment_name(writer: str, write_ids: range) -> str:
    return f"{writer}-{write_ids[0]}to{write_ids[-1]}"


class Segment(NamedTuple):
    """A directory in a date partition that holds one writer's writes, numbered ``first`` through ``last``.

    Unnumbered segments have an empty ``writer``.
    """

    day: str
    writer: str
    last: int
    first: int
    merged: bool
    folder: str

    @classmethod
    def named(cls, day: str, folder: str) -> "Segment":
        """Parse a segment from its directory name."""
        writer, first, last = (
            match.groups()
            if (match := _SEGMENT_PATTERN.fullmatch(folder))
            else ("", 0, None)
        )
        return cls(
            day, writer, int(last or first), int(first), last is not None, folder
        )

    def replaces(self, other: "Segment") -> bool:
        """Return whether this merged segment supersedes another segment in the same date partition."""
        return (
            self != other
            and self.writer == other.writer
            and self.first <= other.first
            and other.last <= self.last
        )


class PartitionedDataset:
    """A fixed-schema dataset partitioned by date and optionally by symbol. Reads never list pruned partitions."""

    def __init__(self, root: Location, columns: Columns, by_symbol: bool = True):
        self.root = root
        self.columns = {**columns, "date": "date"}
        self.by_symbol = by_symbol
        self._levels = ["date", "segment", "symbol_key"][: 2 + by_symbol]

    def days(self, period: Period = ALL_TIME) -> list[str]:
        """List the date partitions that overlap the period. Only ``ALL_TIME`` includes the null-date partition."""
        days = [name for name in self.root.children() if name.startswith("date=")]
        if period == ALL_TIME:
            return days
        return [
            day
            for day in days
            if day != NULL_DATE_PARTITION
            and period.touches_day(day.removeprefix("date="))
        ]

    def _sorted_out(self, day: str) -> tuple[list[Segment], set[Segment]]:
        """Return a day's sorted active segments and its obsolete ones. Uncommitted merges do not take effect."""
        names = (self.root / day).children()
        if any(name.startswith(("symbol=", "batch=", "part-")) for name in names):
            raise ValueError(
                f"{self.root.path} has the layout of version 0.1; load its rows into a new folder"
            )
        segments = sorted(
            Segment.named(day, name) for name in names if name.startswith("segment=")
        )
        committed_merges = [
            seg
            for seg in segments
            if seg.merged and (self.root / day / seg.folder / _COMPLETE).exists()
        ]
        obsolete = {
            seg for merge in committed_merges for seg in segments if merge.replaces(seg)
        }
        return [
            seg
            for seg in segments
            if seg not in obsolete and (not seg.merged or seg in committed_merges)
        ], obsolete

    def segments(self, day: str) -> list[Segment]:
        """List a day's active segments, oldest first for each writer."""
        return self._sorted_out(day)[0]

    def symbol_folders(self, segment: Segment) -> set[str]:
        """Return the names of a segment's symbol partition directories."""
        names = (self.root / segment.day / segment.folder).children()
        return {name for name in names if name.startswith("symbol_key=")}

    def obsolete(self, days: Iterable[str]) -> list[str]:
        """Return the paths of the segments superseded by compaction on the given days."""
        return [
            (self.root / day / seg.folder).path
            for day in days
            for seg in sorted(self._sorted_out(day)[1])
        ]

    def read(self, days: Iterable[str], symbols: Symbols = None) -> DataFrame:
        """Read the given date partitions, filtered by symbols."""
        return self.read_segments(
            [seg for day in days for seg in self.segments(day)], symbols
        )

    def read_segments(
        self, segments: Sequence[Segment], symbols: Symbols = None
    ) -> DataFrame:
        """Read the given segments, filtered by symbols."""
        return filter_by_symbols(
            self._scan(segments, symbols).select(*self.columns), symbols
        )

    def read_with_files(self, segments: Sequence[Segment]) -> DataFrame:
        """Read segments with the file metadata columns ``file``, ``file_bytes`` and the zero-based ``file_row``."""
        metadata_schema = {
            "file": "string",
            "file_bytes": "bigint",
            "file_row": "bigint",
        }
        if not segments:
            return create_empty_df(self.root.spark, self.columns | metadata_schema)
        metadata_cols = (
            f"_metadata.{name}" for name in ("file_path", "file_size", "row_index")
        )
        return (
            self._scan(segments)
            .select(*self.columns, *metadata_cols)
            .toDF(*self.columns, *metadata_schema)
        )

    def _files(self, segments: Sequence[Segment]) -> DataFrame:
        """List the segments' data files with their partition values and ``length``, without opening them."""
        reader = self.root.spark.read.format("binaryFile").options(
            basePath=self.root.path, pathGlobFilter="*.parquet"
        )
        paths = [(self.root / seg.day / seg.folder).path for seg in segments]
        with self.root.quick_listing():
            files_df = reader.schema(
                to_ddl(_BINARY_FILE_COLUMNS | dict.fromkeys(self._levels, "string"))
            ).load(paths)
        return files_df.select(
            *self._levels, F.col("_metadata.file_path").alias("file"), "length"
        )

    def _scan(self, segments: Sequence[Segment], symbols: Symbols = None) -> DataFrame:
        spark, locations = self.root.spark, [
            self.root / seg.day / seg.folder for seg in segments
        ]
        if self.by_symbol and isinstance(symbols, Sequence) and symbols:
            symbol_glob = build_glob_pattern(map(_symbol_partition_dir, symbols))
            segments_by_day = groupby(segments, key=lambda seg: seg.day)
            patterns = (
                self.root
                / day
                / build_glob_pattern(seg.folder for seg in group)
                / symbol_glob
                for day, group in segments_by_day
            )
            locations = [pattern for pattern in patterns if pattern.matches_any()]
        if not locations:
            return create_empty_df(spark, self.columns)
        reader = spark.read.schema(
            to_ddl(dict.fromkeys(self._levels, "string") | self.columns)
        )
        with self.root.quick_listing():
            return reader.option("basePath", self.root.path).parquet(
                *(location.path for location in locations)
            )

    def write(
        self, rows: DataFrame, time: Column, segment: str, repeatable: bool = False
    ) -> None:
        """Write rows as a segment under the UTC date of ``time``. If ``repeatable``, overwrite any earlier attempt.

        Rebalancing keeps the file count per partition low and splits skewed symbols across tasks. Files are sorted
        by time.
        """
        self._save(
            self._placed(rows, time, segment).hint("rebalance", *self._levels),
            repeatable,
        )

    def _placed(self, rows: DataFrame, time: Column, segment: str) -> DataFrame:
        partition_exprs = dict(
            zip(self._levels, (utc_day("_time"), F.lit(segment), _symbol_key()))
        )
        return rows.withColumn("_time", time).withColumns(partition_exprs)

    def _save(self, rows: DataFrame, repeatable: bool) -> None:
        sorted_df = rows.sortWithinPartitions(*self._levels, "_time")
        writer = (
            sorted_df.drop("_time").write.mode("append").options(**NO_CHECKSUM_OPTIONS)
        )
        if repeatable and self.root.exists():
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        with session_settings(rows.sparkSession, WRITER_SETTINGS):
            writer.partitionBy(*self._levels).parquet(self.root.path)

    def write_merged(
        self,
        rows: DataFrame,
        time: Column,
        days: Iterable[str],
        writer: str,
        write_ids: range,
    ) -> None:
        """Replace a writer's segments in ``write_ids`` on ``days`` with ``rows``, which must all fall on those days."""
        merged_name = _merged_segment_name(writer, write_ids)
        self.write(rows, time, merged_name, repeatable=True)
        self._complete(days, merged_name)

    def pack(self, segments: Sequence[Segment], time: Column, file_bytes: int) -> None:
        """Compact one writer's segments without modifying any rows.

        ``segments`` must include all of that writer's segments up to some write ID on the days they cover.

        Each partition's files are bin-packed, without splitting, into files of about ``file_bytes``. The file count
        never increases: a small partition becomes one file, and a large one is spread over one task per output file.
        Rows stay in their partitions, are shuffled once, and are sorted by ``time``.
        """
        spark = self.root.spark
        partition_cols = [name for name in self._levels if name != "segment"]
        write_ids = range(
            min(seg.first for seg in segments), max(seg.last for seg in segments) + 1
        )
        merged_name = _merged_segment_name(segments[0].writer, write_ids)
        df, bin_id = self._scan(segments), F.lit(0)

        preceding_bytes = F.sum("length").over(
            Window.partitionBy(*partition_cols).orderBy("file")
        ) - F.col("length")
        files_df = self._files(segments).withColumn(
            "bin", F.floor(preceding_bytes / file_bytes)
        )
        total_bytes, max_bin = files_df.agg(F.sum("length"), F.max("bin")).first()
        if max_bin:
            # Broadcast only the files past each partition's first bin, a subset of the listing the scan already holds.
            bin_lookup_df = F.broadcast(
                files_df.filter(F.col("bin") > 0).select("file", "bin")
            )
            df = df.withColumn("file", F.col("_metadata.file_path")).join(
                bin_lookup_df, "file", "left"
            )
            bin_id = F.coalesce("bin", bin_id)
        num_tasks = max(
            spark.sparkContext.defaultParallelism, (total_bytes or 0) // file_bytes + 1
        )
        task_id = F.pmod(F.hash(*partition_cols) + bin_id, F.lit(num_tasks)).cast("int")
        repartitioned_df = (
            df.withColumn("task", task_id)
            .drop("file", "bin")
            .repartitionById(num_tasks, F.col("task"))
            .drop("task")
        )
        # Avoid a literal: Spark drops constant sort keys, and the writer would then re-sort by partition columns only.
        segment_col = F.when(F.col("segment").isNotNull(), merged_name)
        self._save(
            repartitioned_df.withColumns({"segment": segment_col, "_time": time}),
            repeatable=True,
        )
        self._complete({seg.day for seg in segments}, merged_name)

    def _complete(self, days: Iterable[str], segment: str) -> None:
        for day in days:
            (self.root / day / f"segment={segment}" / _COMPLETE).touch()
