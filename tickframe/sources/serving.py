"""Serving tables as non-materialized views, computed on demand from raw records."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import MILLISECOND, floor_time
from tickframe.operators.bars import spread_bars, build_trade_bars
from tickframe.operators.cleaning import closed_candles, fact_rows, parse_trades
from tickframe.operators.dedup import get_current_facts, get_latest_per_key
from tickframe.operators.messages import arrival_order
from tickframe.operators.selection import ALL_TIME, Period, Symbols
from tickframe.schemas import (
    CANDLES,
    FACT_TRADES,
    KLINES,
    QUOTES,
    SPREAD_BARS,
    TRADE_BARS,
    TRADES,
    TableSpec,
)
from tickframe.sources.archive import Archive
from tickframe.sources.lake import RawSource


class ServingTables(Protocol):
    """Read interface for dashboards, implemented by ``Store`` and the views in this module."""

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read a table, filtered by period and symbols."""

    def candles_with_copies(
        self, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read the current candles, possibly with duplicates. May be cheaper for duplicate-insensitive metrics."""
        return self.read(CANDLES, period, symbols)


def arrival_rank(df: DataFrame) -> list[Column]:
    """Return the arrival-order columns the stream ranks candles by, or an empty list if ``df`` has no offsets."""
    return arrival_order() if "msg_offset" in df.columns else []


def _deduplicate_candles(raw: DataFrame) -> DataFrame:
    """Deduplicate closed candles by key. If arrival order is available, keep the latest version, as the stream does."""
    candles_df = closed_candles(raw)
    order_cols = arrival_rank(raw)
    return (
        get_latest_per_key(candles_df, CANDLES.key, F.struct(*order_cols))
        if order_cols
        else candles_df.dropDuplicates(list(CANDLES.key))
    )


def _deduplicate_trades(raw: DataFrame) -> DataFrame:
    """Deduplicate trades by key.

    If offsets are available, keep the entire row from the earliest message, preferring it over imported rows.
    """
    if "msg_offset" not in raw.columns:
        return fact_rows(raw)
    trades_df = parse_trades(raw).withColumn(
        "event_time", floor_time("event_time", MILLISECOND)
    )
    # Wrap the offset in a struct so that an imported row's null offset ranks lowest instead of being skipped.
    earliest_offset_rank = F.struct(F.bitwise_not("msg_offset"))
    return get_latest_per_key(trades_df, FACT_TRADES.key, earliest_offset_rank).select(
        *FACT_TRADES.columns
    )


_DERIVATIONS = {
    FACT_TRADES.name: (TRADES, _deduplicate_trades),
    TRADE_BARS.name: (TRADES, lambda raw: build_trade_bars(_deduplicate_trades(raw))),
    CANDLES.name: (KLINES, _deduplicate_candles),
    SPREAD_BARS.name: (QUOTES, spread_bars),
}


def get_record_kind(spec: TableSpec) -> str:
    """Return the kind of raw record that a serving table is derived from."""
    return _DERIVATIONS[spec.name][0]


def derive_serving_rows(spec: TableSpec, raw: DataFrame, period: Period) -> DataFrame:
    """Derive a serving table's rows for a period from raw records. Candles retain their extra source columns."""
    return _DERIVATIONS[spec.name][1](raw).filter(period.covers(spec.time))


class LakeViews(ServingTables):
    """The expected contents of the four serving tables, computed from the raw lake."""

    def __init__(self, lake: RawSource):
        self._lake = lake

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read a table, filtered by period and symbols. Bars that start in the period aggregate their full minute."""
        return derive_serving_rows(
            spec,
            self._lake.raw(get_record_kind(spec), period.widened(), symbols),
            period,
        ).select(*spec.columns)

    def candles_with_copies(
        self, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read closed candles, skipping the deduplication shuffle unless the lake may contain corrections."""
        raw = self._lake.raw(KLINES, period.widened(), symbols)
        candles_df = (
            _deduplicate_candles(raw) if arrival_rank(raw) else closed_candles(raw)
        )
        return candles_df.filter(period.covers(CANDLES.time)).select(*CANDLES.columns)


class ArchiveViews(LakeViews):
    """Serving table views over an archive. Facts come from its recorded inserts and bars from its raw lake."""

    def __init__(self, archive: Archive):
        super().__init__(archive)
        self._archive = archive

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read a table, filtered by period and symbols."""
        if spec == FACT_TRADES:
            return get_current_facts(self._archive.fact_inserts(period, symbols))
        return super().read(spec, period, symbols)
