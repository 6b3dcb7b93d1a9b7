"""Parse, validate and deduplicate raw lake records into typed trades, candles and quotes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import (
    MILLISECOND,
    floor_time,
    parse_candle_time,
    parse_event_time,
)
from tickframe.functions.values import (
    has_symbol,
    is_priced_trade,
    parse_id,
    with_columns_evaluated_once,
)
from tickframe.schemas import KLINES, QUOTES, TRADES

TRADE_VALUE_COLUMNS = ("price", "quantity", "side")
QUOTE_VALUE_COLUMNS = ("bid_price", "bid_qty", "ask_price", "ask_qty")

_ID_RUN_BITS = 10

# Parses the named string column into numeric ids, returning null for invalid ids.
IdParser = Callable[[str], Column]


def rejection_reason(record_type: str, id_parser: IdParser = parse_id) -> Column:
    """Return a raw record's rejection reason ('no_symbol', 'bad_time' or 'bad_id'), or null if it is valid."""
    reason = F.when(~has_symbol(), "no_symbol")
    if record_type == TRADES:
        reason = reason.when(parse_event_time("event_time").isNull(), "bad_time")
        return reason.when(id_parser("trade_id").isNull(), "bad_id")
    if record_type == KLINES:
        return reason.when(parse_candle_time("open_time").isNull(), "bad_time")
    return reason


def is_invalid(record_type: str) -> Column:
    """Check whether a raw record has a ``rejection_reason``. Quotes only need a symbol check, which pushes down to Parquet."""
    return (
        ~has_symbol()
        if record_type == QUOTES
        else rejection_reason(record_type).isNotNull()
    )


def parse_trades(raw: DataFrame, id_parser: IdParser = parse_id) -> DataFrame:
    """Parse trade timestamps and ids, dropping rows with an invalid symbol, timestamp or id. Duplicates are kept."""
    parsed = with_columns_evaluated_once(
        raw.filter(has_symbol()),
        event_time=parse_event_time("event_time"),
        trade_id=id_parser("trade_id"),
    )
    return parsed.dropna(subset=["event_time", "trade_id"])


def distinct_trades(
    raw: DataFrame,
    value_columns: Sequence[str] = TRADE_VALUE_COLUMNS,
    tasks: int | None = None,
) -> DataFrame:
    """Return valid, deduplicated trades with ``value_columns``; other value columns are neither read nor shuffled.

    Duplicate trades are identical, so a hash aggregation drops them before the shuffle and distributes a hot symbol
    across all tasks. If ``tasks`` is set, trades are first repartitioned into that many partitions by symbol and short
    id range. Each task then holds only its share of rows regardless of file size, and adjacent trades stay co-located.
    """
    trades = parse_trades(raw).select(
        "symbol", "event_time", "trade_id", *value_columns
    )
    if tasks is None:
        return trades.distinct()
    bucketed = trades.withColumn("_run", F.shiftright("trade_id", _ID_RUN_BITS))
    return bucketed.repartition(tasks, "symbol", "_run").distinct().drop("_run")


def get_priced_trades(
    raw: DataFrame,
    value_columns: Sequence[str] = TRADE_VALUE_COLUMNS,
    tasks: int | None = None,
) -> DataFrame:
    """Return deduplicated trades whose price and quantity are finite and positive."""
    return distinct_trades(raw.filter(is_priced_trade()), value_columns, tasks)


def fact_rows(raw: DataFrame) -> DataFrame:
    """Return deduplicated trades in the fact table's format, with timestamps truncated to milliseconds."""
    return distinct_trades(raw).withColumn(
        "event_time", floor_time("event_time", MILLISECOND)
    )


def parse_candles(raw: DataFrame) -> DataFrame:
    """Return candles with a valid symbol and open time, parsed as ``time``. All intervals and duplicates are kept."""
    parsed = with_columns_evaluated_once(
        raw.filter(has_symbol()), time=parse_candle_time("open_time")
    )
    column_renames = {
        f"{name}_price": name for name in ("open", "high", "low", "close")
    }
    return parsed.filter(F.col("time").isNotNull()).withColumnsRenamed(column_renames)


def closed_candles(raw: DataFrame, interval: str = "1m") -> DataFrame:
    """Return parsed candles of the given interval that the exchange marked as closed. Duplicates are kept."""
    return parse_candles(
        raw.filter(F.col("is_closed") & (F.col("kline_interval") == interval))
    )


def get_minute_candles(raw: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return deduplicated, closed one-minute candles with the given value columns."""
    return closed_candles(raw).select("symbol", "time", *value_columns).distinct()


def get_aligned_candles(raw: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return the minute candles aligned to a minute boundary, for operations that count or join on minutes."""
    return get_minute_candles(raw, value_columns).filter(
        F.col("time") == floor_time("time")
    )


def parse_quotes(raw: DataFrame) -> DataFrame:
    """Parse quote update ids, dropping rows with an invalid symbol or id. Duplicates are kept."""
    parsed = with_columns_evaluated_once(
        raw.filter(has_symbol()), update_id=parse_id("update_id")
    )
    return parsed.filter(F.col("update_id").isNotNull())


def deduplicate_quotes(raw: DataFrame) -> DataFrame:
    """Keep the earliest quote per symbol and update id, with its occurrence count in ``copies``."""
    return (
        parse_quotes(raw)
        .groupBy("symbol", "update_id")
        .agg(
            F.min("event_time").alias("event_time"),
            *(F.min_by(name, "event_time").alias(name) for name in QUOTE_VALUE_COLUMNS),
            F.count("*").alias("copies"),
        )
    )
