"""Streaming job for topics replayed from a recorded feed, where offsets are frame numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import DAY, MILLISECOND, MINUTE, floor_time, to_micros
from tickframe.functions.values import parse_bigint
from tickframe.operators.bars import get_distinct_minutes, build_trade_bars
from tickframe.operators.cleaning import closed_candles, parse_trades
from tickframe.operators.dedup import get_latest_per_key, upsert
from tickframe.operators.messages import get_valid_messages, validate_messages
from tickframe.schemas import CANDLES, FACT_TRADES, TRADES, TableSpec
from tickframe.session import write_concurrently
from tickframe.streaming.market import MarketJob
from tickframe.streaming.runner import Batch

_TRADE_KEY = ("symbol", "trade_id")

# Deduplication index: the record currently retained for each trade, organized by trade ID instead of event time.
_TRADE_INDEX_COLUMNS = {
    **FACT_TRADES.columns,
    "msg_offset": "bigint",
    "id_slot": "timestamp",
}
TRADE_INDEX = TableSpec(
    "trade_index", _TRADE_INDEX_COLUMNS, _TRADE_KEY, "id_slot", expires=False
)
_SLOT_BITS = 10
_NUM_SLOTS = 1024 * (DAY // MINUTE)


def _id_slot() -> Column:
    """Bucket every 1,024 consecutive trade IDs into one synthetic minute, since table lookups are by minute."""
    return F.timestamp_micros(
        F.pmod(F.shiftright("trade_id", _SLOT_BITS), F.lit(_NUM_SLOTS))
        * to_micros(MINUTE)
    )


@dataclass(frozen=True)
class RecordedFeedJob(MarketJob):
    """Processes every trade published by ingestion, accepting any 64-bit trade ID.

    Duplicates in a recording may conflict, even on event time. Deduplication keeps the lowest offset for trades and
    the highest for candles. To find earlier duplicates, each batch scans only its own ID ranges in the trade index.
    """

    def __post_init__(self) -> None:
        if self.database:
            raise ValueError(
                "a replay can withdraw trades, which appends cannot; export the store afterwards"
            )

    def screened(self, messages_df: DataFrame, kind: str) -> DataFrame:
        """Decode and validate messages, setting ``reason`` on malformed ones."""
        return validate_messages(messages_df, kind, parse_bigint)

    def tables(self, kind: str) -> Sequence[TableSpec]:
        """Return the target table specs for ``kind``."""
        return (
            (*super().tables(kind), TRADE_INDEX)
            if kind == TRADES
            else super().tables(kind)
        )

    def serve_trades(self, batch: Batch) -> None:
        """Upsert each trade's lowest-offset record, delete any record it supersedes, and recompute bars for both."""
        fact_table, bar_table, index_table = map(self.store.table, self.tables(TRADES))
        derived_cols = {
            "event_time": floor_time("event_time", MILLISECOND),
            "id_slot": _id_slot(),
        }
        incoming_df = (
            parse_trades(get_valid_messages(batch.rows), parse_bigint)
            .withColumns(derived_cols)
            .select(*TRADE_INDEX.columns)
        )
        existing_df = index_table.read_minutes(
            get_distinct_minutes(incoming_df, "id_slot")
        ).join(incoming_df, list(_TRADE_KEY), "left_semi")
        combined_df = incoming_df.unionByName(existing_df)
        earliest_df = get_latest_per_key(
            combined_df, _TRADE_KEY, F.bitwise_not("msg_offset")
        )
        new_df = earliest_df.select(*FACT_TRADES.columns)
        merged_df = upsert(
            fact_table.read_minutes(get_distinct_minutes(combined_df)),
            new_df,
            _TRADE_KEY,
        )
        write_concurrently(
            self.store.spark,
            [
                partial(fact_table.upsert, new_df, replacing=existing_df),
                partial(
                    bar_table.upsert,
                    build_trade_bars(merged_df),
                    replacing=get_distinct_minutes(existing_df),
                ),
            ],
        )
        # Update the index last: until both table writes succeed, a retry must still find the superseded record there.
        index_table.upsert(earliest_df)

    def serve_candles(self, batch: Batch) -> None:
        """Upsert closed one-minute candles, keeping the highest offset per key."""
        self.store.table(CANDLES).upsert(
            closed_candles(get_valid_messages(batch.rows)), [F.col("msg_offset")]
        )
