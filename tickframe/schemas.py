"""Schemas for all input records and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

TRADES = "trades"
KLINES = "klines"
QUOTES = "quotes"
KINDS = (TRADES, KLINES, QUOTES)

FRAME_SCHEMA = {"frame_id": "bigint", "received_at": "timestamp", "payload": "string"}

# Broker metadata: the partition, offset and timestamp of a message.
ARRIVAL_SCHEMA = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
}
MESSAGE_SCHEMA = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    **ARRIVAL_SCHEMA,
}

# Lake records keep timestamps and IDs as their original strings so that a backfill can reparse and revalidate them.
RAW_SCHEMAS = {
    TRADES: {
        "event_time": "string",
        "symbol": "string",
        "side": "string",
        "price": "double",
        "quantity": "double",
        "trade_id": "string",
    },
    KLINES: {
        "event_time": "string",
        "symbol": "string",
        "kline_interval": "string",
        "open_time": "string",
        "close_time": "string",
        "open_price": "double",
        "close_price": "double",
        "high_price": "double",
        "low_price": "double",
        "volume": "double",
        "trade_count": "int",
        "is_closed": "boolean",
    },
    QUOTES: {
        "symbol": "string",
        "update_id": "string",
        "bid_price": "double",
        "bid_qty": "double",
        "ask_price": "double",
        "ask_qty": "double",
        "event_time": "timestamp",
    },
}

# Maps lake columns to their JSON field names in messages, where the two differ.
JSON_MEMBER_BY_COLUMN = {
    "kline_interval": "interval",
    "open_price": "open",
    "close_price": "close",
    "high_price": "high",
    "low_price": "low",
}

BAR_KEY = {"symbol": "string", "time": "timestamp"}
OHLCV = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
}


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table with one row per key.

    ``time`` is the optional key column whose UTC date partitions the table. If ``ranked`` is true, the writer
    defines the precedence of rows with the same key; otherwise the last write wins. Retention is based on ``time``;
    set ``expires`` to false to disable it when that column is not an event time.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = tuple(BAR_KEY)
    time: str | None = "time"
    partition_by: tuple[str, ...] = ("date", "symbol")
    ranked: bool = False
    expires: bool = True

    @property
    def can_expire(self) -> bool:
        """Whether event-time retention applies to this table."""
        return self.time is not None and self.expires


FACT_TRADES = TableSpec(
    "fact_trades",
    {
        "symbol": "string",
        "event_time": "timestamp",
        "trade_id": "bigint",
        "price": "double",
        "quantity": "double",
        "side": "string",
    },
    key=("symbol", "event_time", "trade_id"),
    time="event_time",
)
TRADE_BARS = TableSpec(
    "agg_trade_1m",
    {
        **BAR_KEY,
        "volume": "double",
        "vwap": "double",
        "trade_count": "int",
        "buy_volume": "double",
        "sell_volume": "double",
    },
)
CANDLES = TableSpec("agg_ohlcv_1m", {**BAR_KEY, **OHLCV}, ranked=True)
SPREAD_BARS = TableSpec("agg_spread_1m", {**BAR_KEY, "avg_spread": "double"})
SERVING_TABLES = (FACT_TRADES, TRADE_BARS, CANDLES, SPREAD_BARS)

# Partial spread aggregates per minute and lake batch. Averaging the batch averages would weight quotes unequally.
SPREAD_PARTS = TableSpec(
    "spread_parts",
    {**BAR_KEY, "batch": "string", "spread_sum": "double", "spread_count": "bigint"},
    key=(*BAR_KEY, "batch"),
    partition_by=("date",),
)

# An export of unmerged fact table inserts; insert_id increases with insertion order.
FACT_INSERT_SCHEMA = {"insert_id": "bigint", **FACT_TRADES.columns}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
    )


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select, order and cast columns to match the schema. Raise ``ValueError`` if any are missing."""
    dtypes = dict(df.dtypes)
    missing = [name for name in schema if name not in dtypes]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    # Skip no-op casts, which can prevent Spark from recognizing that two branches of a plan share their input.
    casts = {
        name: f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in schema.items()
        if dtypes[name] != dtype
    }
    return df.selectExpr(*(casts.get(name, f"`{name}`") for name in schema))
