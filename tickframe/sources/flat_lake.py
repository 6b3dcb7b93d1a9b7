"""Reader for unpartitioned, append-only raw lakes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import DAY
from tickframe.operators.selection import ALL_TIME, Period, Symbols, filter_by_symbols
from tickframe.schemas import (
    KLINES,
    JSON_MEMBER_BY_COLUMN,
    QUOTES,
    RAW_SCHEMAS,
    conform_to_schema,
)
from tickframe.sources.lake import record_time


class FlatLake:
    """Reads one Parquet file or directory per record kind, raising an error if a path or required column is missing.

    Candle columns may also use their JSON field names from the messages.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self.spark = spark
        self._paths = paths

    def raw(
        self, kind: str, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read raw records for the given period and symbols. Both filters are pushed down to skip row groups."""
        source_df = self.spark.read.parquet(self._paths[kind])
        renames = {
            field: name
            for name, field in JSON_MEMBER_BY_COLUMN.items()
            if field in source_df.columns
        }
        records = filter_by_symbols(
            conform_to_schema(source_df.withColumnsRenamed(renames), RAW_SCHEMAS[kind]),
            symbols,
        )
        if period == ALL_TIME:
            return records
        if kind == QUOTES:
            return records.filter(period.covers("event_time"))
        return records.filter(
            period.may_cover_text("open_time" if kind == KLINES else "event_time")
        )

    def sent_in(self, kind: str, period: Period) -> DataFrame:
        """Read raw records sent on the days the period spans, plus those with an unparseable timestamp."""
        full_days = period.widened(DAY)
        in_period = (
            full_days.covers("event_time")
            if kind == QUOTES
            else full_days.may_cover_text("event_time")
        )
        return self.raw(kind).filter(in_period | record_time(kind).isNull())
