"""Symbol and time filters that support predicate pushdown to the Parquet scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    utc,
)
from tickframe.operators.series import Series

# A list of symbols, a DataFrame with a ``symbol`` column, or None for all symbols.
Symbols = Sequence[str] | DataFrame | None

MAX_LISTED_SYMBOLS = 1_000


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds; a bound of None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, utc(getattr(self, bound)))
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before it starts at {self.start}"
            )

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "Period":
        """Create a period from ``start`` to ``end``; both are required."""
        return cls(utc(start), utc(end))

    @classmethod
    def since(cls, start: str | datetime) -> "Period":
        """Create an open-ended period from ``start``, which is required."""
        return cls(utc(start))

    @classmethod
    def since_micros(cls, start: int) -> "Period":
        """Create an open-ended period from epoch microseconds; unbounded if ``start`` is before year 1."""
        offset = start * MICROSECOND
        return cls(EPOCH + offset) if offset >= utc(datetime.min) - EPOCH else cls()

    @classmethod
    def trailing(cls, length: timedelta, now: str | datetime) -> "Period":
        """Create an open-ended period starting ``length`` before ``now``."""
        return cls(utc(now) - length)

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Create a period covering one UTC day."""
        midnight = utc(day.isoformat())
        return cls(midnight, midnight + (DAY - MICROSECOND))

    def widened(self, bucket_width: timedelta = MINUTE) -> "Period":
        """Return this period expanded to bucket boundaries, so that no bar is built from partial data."""
        start = self.start and self.start - (self.start - EPOCH) % bucket_width
        end = self.end and self.end - (self.end - EPOCH) % bucket_width + (
            bucket_width - MICROSECOND
        )
        return Period(start, end)

    def covers(self, time: str) -> Column:
        """Return a predicate that checks whether the timestamp column is within the period."""
        after_start = (
            F.col(time) >= timestamp_literal(self.start) if self.start else F.lit(True)
        )
        return (
            after_start & (F.col(time) <= timestamp_literal(self.end))
            if self.end
            else after_start
        )

    def may_cover_text(self, time: str) -> Column:
        """Return a coarser ``covers`` predicate for unparsed timestamp strings, which sort chronologically."""
        start, end = (
            bound and bound.replace(tzinfo=None) for bound in (self.start, self.end)
        )
        after_start = (
            F.col(time) >= start.isoformat(" ", "seconds") if start else F.lit(True)
        )
        return (
            after_start & (F.col(time) <= end.isoformat(" ", "microseconds"))
            if end
            else after_start
        )

    def touches_day(self, day: str) -> bool:
        """Return whether the period overlaps the UTC day, given as an ISO date string."""
        return (not self.start or day >= self.start.date().isoformat()) and (
            not self.end or day <= self.end.date().isoformat()
        )


ALL_TIME = Period()


def get_latest_rows_period(rows: DataFrame, time: str, count: int) -> Period:
    """Find the period covering the latest ``count`` rows with a top-k query, so later steps can skip older rows."""
    start = (
        rows.orderBy(F.desc(time))
        .limit(count)
        .agg(F.min(F.unix_micros(time)))
        .first()[0]
    )
    return ALL_TIME if start is None else Period.since_micros(start)


def filter_by_symbols(rows: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter rows to the given symbols by exact match."""
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *rows.columns
        )
    return rows.filter(F.col("symbol").isin(list(symbols)))


def collect_symbols_if_small(symbols: DataFrame) -> Symbols:
    """Collect a small symbol DataFrame into a list for scan pruning; return a large one unchanged for joining."""
    head = symbols.select("symbol").take(MAX_LISTED_SYMBOLS + 1)
    return (
        symbols
        if len(head) > MAX_LISTED_SYMBOLS
        else sorted({row.symbol for row in head} - {None})
    )


def index_symbols(rows: DataFrame) -> DataFrame:
    """Return the distinct symbols with a zero-based ``number`` assigned in UTF-8 byte order."""
    return Series([], ["symbol"], F.substring("symbol", 1, 2)).numbered(
        rows.select("symbol").distinct(), "number"
    )
