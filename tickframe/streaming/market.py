"""Streaming job that writes three topics to the raw data lake and the four serving tables.

The job uses no in-memory state or watermark. Each batch recomputes the bars for the affected minutes from its own
rows and those already stored for the same minutes. As a result, bars are always complete, late messages are never
dropped, and batch retries are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.bars import (
    compute_mean_spreads,
    get_distinct_minutes,
    spread_sums,
    build_trade_bars,
)
from tickframe.operators.cleaning import closed_candles, fact_rows
from tickframe.operators.dedup import upsert
from tickframe.operators.messages import (
    get_valid_messages,
    arrival_order,
    get_malformed_messages,
    validate_messages,
)
from tickframe.schemas import (
    CANDLES,
    FACT_TRADES,
    KINDS,
    KLINES,
    QUOTES,
    SPREAD_BARS,
    SPREAD_PARTS,
    TRADE_BARS,
    TRADES,
    TableSpec,
)
from tickframe.session import computed_once
from tickframe.sources.jdbc import Database
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Store
from tickframe.sources.topics import TopicSource
from tickframe.streaming.runner import (
    Batch,
    Step,
    StreamSettings,
    fan_out,
    run_streams,
    parallelize_steps,
)

_TABLES_BY_KIND = {
    TRADES: (FACT_TRADES, TRADE_BARS),
    KLINES: (CANDLES,),
    QUOTES: (SPREAD_PARTS, SPREAD_BARS),
}
_BAR_TABLE_BY_KIND = {TRADES: TRADE_BARS, KLINES: CANDLES, QUOTES: SPREAD_BARS}


def _get_new_rows(kind: str, batch: Batch) -> DataFrame:
    """Transform a batch's valid messages into rows for the stream's first target table."""
    return {TRADES: fact_rows, KLINES: closed_candles, QUOTES: spread_sums}[kind](
        get_valid_messages(batch.rows)
    )


def _get_affected_minutes(kind: str, new_df: DataFrame) -> DataFrame:
    return get_distinct_minutes(new_df, "event_time" if kind == TRADES else "time")


@dataclass(frozen=True)
class MarketJob:
    """Streams market data into a lake, a store and, optionally, the keyed tables of a ``database``.

    Exchange trades are immutable, so deduplication only checks the trade's own minute.
    """

    topics: TopicSource
    lake: Lake
    store: Store
    settings: StreamSettings
    database: Database | None = None

    def run(self, kinds: Sequence[str] = KINDS) -> None:
        """Run one streaming query per message kind until all terminate or one fails."""
        spark = self.store.spark
        if self.database:
            self.database.prepare_upserts(spark)
        writers = {
            kind: fan_out(
                self.screened(self.topics.subscribe(spark, kind), kind),
                self.steps(kind),
                self.settings,
                [self.store.table(spec) for spec in self.tables(kind)],
            )
            for kind in kinds
        }
        run_streams(spark, writers, self.settings)

    def screened(self, messages_df: DataFrame, kind: str) -> DataFrame:
        """Decode and validate messages, setting ``reason`` on malformed ones."""
        return validate_messages(messages_df, kind)

    def tables(self, kind: str) -> Sequence[TableSpec]:
        """Return the target table specs for ``kind``."""
        return _TABLES_BY_KIND[kind]

    def steps(self, kind: str) -> list[Step]:
        """Return the steps to run on each micro-batch of ``kind``."""
        serve = {
            TRADES: self.serve_trades,
            KLINES: self.serve_candles,
            QUOTES: self.serve_quotes,
        }[kind]
        write = parallelize_steps(
            serve, partial(self.write_lake, kind), partial(self.write_quarantine, kind)
        )
        return [write, partial(self.write_database, kind)] if self.database else [write]

    def write_lake(self, kind: str, batch: Batch) -> None:
        """Append valid records to the lake, excluding candles that have not closed."""
        valid_df = get_valid_messages(batch.rows)
        self.lake.append(
            kind,
            valid_df.filter("is_closed") if kind == KLINES else valid_df,
            batch.name,
        )

    def write_quarantine(self, kind: str, batch: Batch) -> None:
        """Quarantine the batch's malformed messages."""
        self.lake.quarantine(kind, get_malformed_messages(batch.rows), batch.name)

    def write_database(self, kind: str, batch: Batch) -> None:
        """Upsert the batch's trades and the complete bars for the affected minutes into the database."""
        database = self.database.for_stream()
        new_df = _get_new_rows(kind, batch)
        if kind == TRADES:
            database.upsert(FACT_TRADES, new_df)
        bar_table = self.store.table(_BAR_TABLE_BY_KIND[kind])
        database.upsert(
            bar_table.spec, bar_table.read_minutes(_get_affected_minutes(kind, new_df))
        )

    def serve_trades(self, batch: Batch) -> None:
        """Upsert trades and recompute their bars. Bars for partially or fully expired minutes are left unchanged."""
        fact_table, bar_table = map(self.store.table, _TABLES_BY_KIND[TRADES])
        with (
            computed_once(_get_new_rows(TRADES, batch)) as new_df,
            computed_once(_get_affected_minutes(TRADES, new_df)) as affected_minutes_df,
        ):
            merged_df = upsert(
                fact_table.read_minutes(affected_minutes_df), new_df, FACT_TRADES.key
            )
            bars_df = build_trade_bars(merged_df).filter(
                fact_table.lifetime().covers("time")
            )
            fact_table.upsert(new_df)
            bar_table.upsert(bars_df)

    def serve_candles(self, batch: Batch) -> None:
        """Upsert closed one-minute candles, keeping the latest per key by broker arrival order."""
        self.store.table(CANDLES).upsert(
            closed_candles(get_valid_messages(batch.rows)), arrival_order()
        )

    def serve_quotes(self, batch: Batch) -> None:
        """Store the batch's partial spread aggregates and upsert the mean spread for each affected minute."""
        partials_table, bar_table = map(self.store.table, _TABLES_BY_KIND[QUOTES])
        with computed_once(_get_new_rows(QUOTES, batch)) as sums_df:
            batch_sums_df = sums_df.withColumn("batch", F.lit(batch.name))
            other_sums_df = partials_table.read_minutes(
                _get_affected_minutes(QUOTES, sums_df)
            ).filter(F.col("batch") != batch.name)
            partials_table.upsert(batch_sums_df)
            bar_table.upsert(
                compute_mean_spreads(other_sums_df.unionByName(batch_sums_df))
            )
