"""Sliding-window views, built from per-minute aggregates to avoid duplicating trades across windows."""

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import MINUTE, shift_time
from tickframe.functions.values import BUY, SELL, imbalance
from tickframe.operators.bars import (
    explode_minute_offsets,
    get_distinct_minutes,
    aggregate_trade_sums,
    with_vwap,
)
from tickframe.operators.cleaning import parse_trades
from tickframe.operators.dedup import upsert
from tickframe.schemas import BAR_KEY, FACT_TRADES, TRADES, TableSpec
from tickframe.session import cached, write_concurrently
from tickframe.streaming.runner import Batch
from tickframe.streaming.views.base import DATE_PARTITION_COLUMNS, LiveView


def _build_working_table_specs(view_name: str) -> tuple[TableSpec, TableSpec]:
    """Build the table specs for a view's deduplicated trades and their per-minute sums."""
    sum_columns = dict.fromkeys(
        ("volume", "notional", "buy_volume", "sell_volume"), "double"
    )
    return (
        TableSpec(
            f"{view_name}_trades",
            FACT_TRADES.columns,
            FACT_TRADES.key,
            "event_time",
            DATE_PARTITION_COLUMNS,
        ),
        TableSpec(
            f"{view_name}_minutes",
            {**BAR_KEY, "trade_count": "bigint", **sum_columns},
            partition_by=DATE_PARTITION_COLUMNS,
        ),
    )


@dataclass(frozen=True)
class WindowView(LiveView):
    """Base class for views with one row per symbol and sliding window of length ``minutes``."""

    minutes: int

    kinds = (TRADES,)

    @abstractmethod
    def counts(self) -> Column:
        """Return the filter condition for trades to include in the view."""

    @abstractmethod
    def publish(self, minute_sums: DataFrame) -> None:
        """Upsert every window containing a ``touched`` minute, given the sums of all minutes in those windows."""

    def records(self, messages: DataFrame, kind: str) -> DataFrame:
        """Return the typed trades that pass the ``counts()`` filter."""
        return parse_trades(
            super().records(messages, kind).filter(self.counts())
        ).select(*FACT_TRADES.columns)

    def update(self, batch: Batch) -> None:
        """Re-aggregate the affected minutes from deduplicated trades and publish the windows containing them."""
        trades_table, sums_table = map(self.store.table, self.working_tables)
        affected_minutes = get_distinct_minutes(batch.rows)
        max_offset = self.minutes - 1
        new_trades = batch.rows.select(*FACT_TRADES.columns).distinct()
        stored_sums = sums_table.read_minutes(
            explode_minute_offsets(affected_minutes, -max_offset, max_offset)
        ).withColumn("touched", F.lit(False))
        merged_trades = upsert(
            trades_table.read_minutes(affected_minutes), new_trades, FACT_TRADES.key
        )
        with cached(
            aggregate_trade_sums(merged_trades).withColumn("touched", F.lit(True))
        ) as (updated_sums, _):
            output_write = partial(
                self.publish, upsert(stored_sums, updated_sums, BAR_KEY)
            )
            state_writes = [
                partial(trades_table.upsert, new_trades),
                partial(sums_table.upsert, updated_sums),
            ]
            write_concurrently(self.store.spark, [output_write, *state_writes])


@dataclass(frozen=True)
class SlidingVwap(WindowView):
    """VWAP over sliding windows that start every minute."""

    minutes: int = 10

    table = TableSpec(
        "sliding_vwap",
        {
            "symbol": "string",
            "window_start": "timestamp",
            "window_end": "timestamp",
            "trade_count": "bigint",
            "volume": "double",
            "vwap": "double",
        },
        key=("symbol", "window_start"),
        time="window_start",
        partition_by=DATE_PARTITION_COLUMNS,
    )
    working_tables = _build_working_table_specs(table.name)

    def counts(self) -> Column:
        """Return a filter for trades with a positive price and quantity."""
        return (F.col("price") > 0) & (F.col("quantity") > 0)

    def publish(self, minute_sums: DataFrame) -> None:
        """Recompute and upsert the VWAP of each affected window."""
        sum_exprs = (
            F.sum(name).alias(name) for name in ("trade_count", "volume", "notional")
        )
        windows = (
            explode_minute_offsets(minute_sums, 1 - self.minutes, 0)
            .groupBy("symbol", F.col("time").alias("window_start"))
            .agg(*sum_exprs, F.bool_or("touched").alias("touched"))
            .filter("touched")
            .withColumn("window_end", shift_time("window_start", self.minutes * MINUTE))
        )
        self.store.table(self.table).upsert(with_vwap(windows))


@dataclass(frozen=True)
class ImbalanceAlerts(WindowView):
    """Alerts on sustained buy or sell volume imbalance.

    A window raises an alert, keyed by its last minute, when every minute in it has an imbalance of at least
    ``threshold`` in the same direction.
    """

    minutes: int = 3
    threshold: float = 0.5

    table = TableSpec(
        "imbalance_alerts",
        {**BAR_KEY, "direction": "string", "imbalance_ratio": "double"},
        partition_by=DATE_PARTITION_COLUMNS,
    )
    working_tables = _build_working_table_specs(table.name)

    def counts(self) -> Column:
        """Return a filter for trades with a known side and a positive quantity."""
        return F.col("side").isin(BUY, SELL) & (F.col("quantity") > 0)

    def publish(self, minute_sums: DataFrame) -> None:
        """Recompute alerts for the affected windows, deleting any that late trades have invalidated."""
        minute_imbalance = F.round(imbalance("buy_volume", "sell_volume"), 6)
        direction = F.when(
            F.count_if(minute_imbalance >= self.threshold) == self.minutes, BUY
        ).when(F.count_if(minute_imbalance <= -self.threshold) == self.minutes, SELL)
        windowed_sums = explode_minute_offsets(minute_sums, 0, self.minutes - 1)
        alerts = (
            windowed_sums.groupBy(*BAR_KEY)
            .agg(
                direction.alias("direction"),
                imbalance(F.sum("buy_volume"), F.sum("sell_volume")).alias(
                    "imbalance_ratio"
                ),
                F.bool_or("touched").alias("touched"),
            )
            .filter(F.col("touched") & F.col("direction").isNotNull())
        )
        alerts_table = self.store.table(self.table)
        alerts_table.upsert(
            alerts, replacing=alerts_table.read_minutes(windowed_sums.filter("touched"))
        )
