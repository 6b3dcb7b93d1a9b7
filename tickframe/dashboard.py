"""The questions that dashboards and operators ask of the serving tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import (
    elapsed,
    floor_time,
    timestamp_literal,
    utc,
    utc_day,
)
from tickframe.functions.values import imbalance
from tickframe.operators.selection import ALL_TIME, Period, Symbols, index_symbols
from tickframe.schemas import (
    BAR_KEY,
    CANDLES,
    FACT_TRADES,
    OHLCV,
    SPREAD_BARS,
    TRADE_BARS,
    TableSpec,
)
from tickframe.sources.serving import ServingTables

# The chart panels: the table that each one reads, and the columns it draws.
_SERIES = {
    "candle_series": (CANDLES, tuple(OHLCV)),
    "vwap_series": (TRADE_BARS, ("vwap", "buy_volume", "sell_volume")),
    "side_volume_series": (TRADE_BARS, ("buy_volume", "sell_volume")),
    "spread_series": (SPREAD_BARS, ("avg_spread",)),
}


def _union_by_name(parts: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _unpivot_fields(rows: DataFrame, shown: list[tuple[str, str]]) -> DataFrame:
    """One row per input row and (panel, field)."""
    cells = (
        F.struct(
            F.lit(panel).alias("panel"),
            F.lit(field).alias("field"),
            F.col(field).cast("double").alias("value"),
        )
        for panel, field in shown
    )
    return rows.select(
        *(name for name in BAR_KEY if name in rows.columns), F.inline(F.array(*cells))
    )


def _total_volume(candles: DataFrame) -> DataFrame:
    return candles.agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"))


@dataclass(frozen=True)
class Dashboard:
    """A choice of symbols (None for all) and a period, over stored tables or views of the lake.

    Series always carry their symbol, so that several selected symbols are never mixed into one line.
    """

    tables: ServingTables
    symbols: Symbols = None
    period: Period = ALL_TIME

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.tables.read(spec, self.period, self.symbols)

    def _series(self, panel: str) -> DataFrame:
        spec, fields = _SERIES[panel]
        return self._read(spec).select(*BAR_KEY, *fields).orderBy("time", "symbol")

    def _series_cells(self, table: TableSpec) -> DataFrame:
        shown = [
            (panel, field)
            for panel, (spec, fields) in _SERIES.items()
            if spec == table
            for field in fields
        ]
        return _unpivot_fields(self._read(table), shown)

    def candle_series(self) -> DataFrame:
        """One-minute OHLCV, by time."""
        return self._series("candle_series")

    def vwap_series(self) -> DataFrame:
        """Minute VWAP beside buy and sell volume, by time."""
        return self._series("vwap_series")

    def side_volume_series(self) -> DataFrame:
        """Minute volume by taker side, by time."""
        return self._series("side_volume_series")

    def spread_series(self) -> DataFrame:
        """Mean minute spreads, by time."""
        return self._series("spread_series")

    def total_volume(self) -> DataFrame:
        """One row: the summed candle volume."""
        return _total_volume(self._read(CANDLES))

    def total_trades(self) -> DataFrame:
        """One row: the number of trades, whether or not retried inserts have been merged away yet."""
        return self._read(FACT_TRADES).agg(F.count("*").alias("trades"))

    def last_price(self) -> DataFrame:
        """Each symbol's close in its newest candle, whatever the period."""
        candles = self.tables.candles_with_copies(ALL_TIME, self.symbols)
        return candles.groupBy("symbol").agg(
            F.max("time").alias("time"), F.max_by("close", "time").alias("price")
        )

    def refresh(self) -> DataFrame:
        """All seven panels in one query, one row per cell.

        Panels that draw the same rows share one pass, and the total volume adds up the drawn candles. Only the last
        price reads the candles again, so that the other panels need not read beyond the period.
        """
        candles, *bars = (
            self._series_cells(table) for table in (CANDLES, TRADE_BARS, SPREAD_BARS)
        )
        volumes = candles.filter(F.col("field") == "volume").select(
            F.col("value").alias("volume")
        )
        parts = [
            candles,
            *bars,
            _unpivot_fields(_total_volume(volumes), [("total_volume", "total_volume")]),
            _unpivot_fields(self.total_trades(), [("total_trades", "trades")]),
            _unpivot_fields(self.last_price(), [("last_price", "price")]),
        ]
        return _union_by_name(parts).select("panel", *BAR_KEY, "field", "value")

    def symbol_list(self) -> DataFrame:
        """The symbols that have candles, sorted and numbered from 1."""
        position = (F.col("number") + 1).cast("int").alias("position")
        candles = self.tables.candles_with_copies(self.period, self.symbols)
        return index_symbols(candles).select("symbol", position).orderBy("position")

    def value_change(self) -> DataFrame:
        """Each symbol's first and last close that is not null, and the change between them in percent."""
        known = F.when(F.col("close").isNotNull(), F.col("time"))
        first = F.min_by("close", known)
        last = F.max_by("close", known)
        return (
            self.tables.candles_with_copies(self.period, self.symbols)
            .groupBy("symbol")
            .agg(
                F.min(known).alias("first_time"),
                first.alias("first_close"),
                F.max(known).alias("last_time"),
                last.alias("last_close"),
                F.try_divide(100 * (last - first), F.abs(first)).alias("change_pct"),
            )
        )

    def bars_newest_first(self) -> DataFrame:
        """Minute trade bars, newest first; a ``limit`` on this is planned as a top-k."""
        return self._read(TRADE_BARS).orderBy(F.desc("time"), "symbol")

    def order_flow(self) -> DataFrame:
        """Minute buy and sell volume and their imbalance, newest first."""
        ratio = imbalance("buy_volume", "sell_volume").alias("imbalance_ratio")
        return self.bars_newest_first().select(
            *BAR_KEY, "buy_volume", "sell_volume", ratio
        )

    def daily_summary(self) -> DataFrame:
        """Trade count, price range, plain mean price and quantity per symbol and UTC day."""
        return (
            self._read(FACT_TRADES)
            .groupBy("symbol", utc_day("event_time").alias("day"))
            .agg(
                F.count("*").alias("trade_count"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                F.avg("price").alias("avg_price"),
                F.sum("quantity").alias("total_quantity"),
            )
            .orderBy("symbol", "day")
        )

    def freshness(self, now: str | datetime) -> DataFrame:
        """Each symbol's newest trade, and how many seconds before ``now`` it lies."""
        newest = (
            self._read(FACT_TRADES)
            .groupBy("symbol")
            .agg(F.max("event_time").alias("latest"))
        )
        return newest.withColumn(
            "lag_seconds", elapsed("latest", timestamp_literal(utc(now)))
        )

    def daily_row_counts(self) -> DataFrame:
        """Per symbol and day, the size of the fact table beside that of the trade bars, which should agree."""
        facts = self._read(FACT_TRADES).groupBy(
            "symbol", utc_day("event_time").alias("day")
        )
        bars = self._read(TRADE_BARS).groupBy("symbol", utc_day("time").alias("day"))
        of_facts = facts.agg(
            F.count("*").alias("fact_rows"),
            F.max("event_time").alias("last_event_time"),
        )
        of_bars = bars.agg(
            F.count("*").alias("bar_rows"), F.sum("trade_count").alias("bar_trades")
        )
        return of_facts.join(of_bars, ["symbol", "day"], "full")

    def minute_overview(self) -> DataFrame:
        """All four tables side by side, one row per symbol and minute that any of them knows."""
        facts = self._read(FACT_TRADES).groupBy(
            "symbol", floor_time("event_time").alias("time")
        )
        stacked = _union_by_name(
            [
                facts.agg(F.count("*").alias("fact_rows")),
                self._read(TRADE_BARS),
                self._read(CANDLES).withColumnRenamed("volume", "candle_volume"),
                self._read(SPREAD_BARS),
            ]
        )
        values = (
            F.max(name).alias(name) for name in stacked.columns if name not in BAR_KEY
        )
        return stacked.groupBy(*BAR_KEY).agg(*values).fillna({"fact_rows": 0})
