"""Live view that as-of joins the trade and quote streams."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import MINUTE, SECOND, floor_time, shift_time
from tickframe.operators.asof import asof_join
from tickframe.operators.bars import explode_minute_offsets
from tickframe.operators.cleaning import parse_trades
from tickframe.schemas import FACT_TRADES, QUOTES, TRADES, TableSpec
from tickframe.session import write_concurrently
from tickframe.streaming.runner import Batch
from tickframe.streaming.views.base import (
    DATE_PARTITION_COLUMNS,
    LiveView,
    filter_two_sided_quotes,
)

_TRADE_COLUMNS = {
    "symbol": "string",
    "trade_id": "bigint",
    "event_time": "timestamp",
    "price": "double",
}
_QUOTE_COLUMNS = {
    "symbol": "string",
    "quote_time": "timestamp",
    "bid_price": "double",
    "ask_price": "double",
}
_QUOTE_TIEBREAK_COLUMNS = {
    "update_id": "bigint",
    "msg_partition": "int",
    "msg_offset": "bigint",
}


@dataclass(frozen=True)
class QuotedTrades(LiveView):
    """Each trade joined to the latest quote that reached the broker within ``tolerance`` before it.

    Trades are written immediately, with null quote columns if unmatched, and updated when a better match arrives.
    """

    tolerance: timedelta = 5 * SECOND

    kinds = (TRADES, QUOTES)
    table = TableSpec(
        "quoted_trades",
        {**_TRADE_COLUMNS, **_QUOTE_COLUMNS},
        FACT_TRADES.key,
        "event_time",
        DATE_PARTITION_COLUMNS,
    )
    working_tables = (
        TableSpec(
            "quoted_trades_quotes",
            {**_QUOTE_COLUMNS, **_QUOTE_TIEBREAK_COLUMNS},
            key=("symbol", "quote_time", *_QUOTE_TIEBREAK_COLUMNS),
            time="quote_time",
            partition_by=DATE_PARTITION_COLUMNS,
        ),
    )

    def records(self, messages: DataFrame, kind: str) -> DataFrame:
        """Parse messages into typed trades or two-sided quotes, depending on ``kind``."""
        records = super().records(messages, kind)
        if kind == TRADES:
            return parse_trades(records).select(*_TRADE_COLUMNS)
        return filter_two_sided_quotes(records).select(
            "event_time", *_QUOTE_COLUMNS, *_QUOTE_TIEBREAK_COLUMNS
        )

    def update(self, batch: Batch) -> None:
        """Recompute the as-of join for every minute that the batch's trades or quotes can affect."""
        output_table, quotes_table = map(
            self.store.table, (self.table, *self.working_tables)
        )
        new_trades = batch.rows.filter(F.col("source") == TRADES).select(
            *_TRADE_COLUMNS
        )
        new_quotes = batch.rows.filter(F.col("source") == QUOTES).select(
            *quotes_table.spec.columns
        )

        tolerance_minutes = ceil(self.tolerance / MINUTE)
        minute_exprs = [
            floor_time(shift_time("event_time", min(offset * MINUTE, self.tolerance)))
            for offset in range(tolerance_minutes + 1)
        ]
        affected_minutes = batch.rows.select(
            "symbol", F.explode(F.array(*minute_exprs)).alias("time")
        ).distinct()
        trades = new_trades.union(
            output_table.read_minutes(affected_minutes).select(*_TRADE_COLUMNS)
        ).distinct()
        candidate_quotes = new_quotes.union(
            quotes_table.read_minutes(
                explode_minute_offsets(affected_minutes, -tolerance_minutes, 0)
            )
        )
        quoted_trades = asof_join(
            trades,
            candidate_quotes,
            "event_time",
            "quote_time",
            self.tolerance,
            [*_QUOTE_TIEBREAK_COLUMNS],
        )
        write_concurrently(
            self.store.spark,
            [
                partial(quotes_table.upsert, new_quotes),
                partial(output_table.upsert, quoted_trades),
            ],
        )
