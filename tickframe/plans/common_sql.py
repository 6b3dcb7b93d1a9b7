"""DuckDB SQL fragments shared across queries. All times are naive UTC timestamps."""


def to_naive_utc(expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def _time(expr: str, fraction_pattern: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction_pattern}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def event_time(expr: str) -> str:
    """Return SQL that parses a timestamp with exactly six fractional digits, yielding null if invalid."""
    return _time(expr, r"\.\d{6}")


def parse_candle_time(expr: str) -> str:
    """Return SQL that parses a timestamp without fractional seconds, yielding null if invalid."""
    return _time(expr, "")


def parse_id(expr: str) -> str:
    """Return SQL that parses an ID of 1 to 18 digits without leading zeros, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '0|[1-9][0-9]{{0,17}}') THEN try_cast({expr} AS BIGINT) END"


def all_positive(*exprs: str) -> str:
    """Return a SQL predicate that checks that all expressions are finite and positive."""
    return " AND ".join(f"isfinite({expr}) AND {expr} > 0" for expr in exprs)


def member(path: str) -> str:
    """Return SQL that extracts a field from the JSON column ``body`` as a string."""
    return f"json_extract_string(body, '$.{path}')"


def _typed_member(path: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') IN ({json_types}) THEN try_cast({member(path)} AS {sql_type}) END"


def text_member(path: str) -> str:
    """Return SQL that extracts a JSON string field, yielding null for other types."""
    return _typed_member(path, "'VARCHAR'", "VARCHAR")


def number_member(path: str) -> str:
    """Return SQL that extracts a JSON number field, yielding null for other types."""
    return _typed_member(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def integer_member(path: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts a JSON integer field as ``sql_type``, yielding null for other types or on overflow."""
    return _typed_member(path, "'BIGINT', 'UBIGINT'", sql_type)


def boolean_member(path: str) -> str:
    """Return SQL that extracts a JSON boolean field, yielding null for other types."""
    return _typed_member(path, "'BOOLEAN'", "BOOLEAN")


def json_object(expr: str) -> str:
    """Return SQL that yields the input string if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def messages(table: str) -> str:
    """Return a subquery that selects a topic's messages with their decoded JSON ``body``."""
    return f"""(
    SELECT msg_value, msg_partition, msg_offset, {to_naive_utc("msg_time")} AS msg_time,
           {json_object("try(decode(msg_value))")} AS body
    FROM {table})"""


IN_PANEL_PERIOD = (
    "BETWEEN TIMESTAMP '2026-01-01 00:02:00' AND TIMESTAMP '2026-01-03 23:55:00'"
)
NOT_PROCESSED = ">= TIMESTAMP '2026-01-01 00:00:00'"
IN_WATCHLIST = "symbol IN (SELECT upper(symbol) FROM watchlist)"

RECORDS = f"""(
    SELECT 'trades' AS source, symbol, {event_time("event_time")} AS time, quantity AS figure FROM lake_trades
    UNION ALL SELECT 'klines', symbol, {event_time("event_time")}, volume FROM lake_klines
    UNION ALL SELECT 'quotes', symbol, {to_naive_utc("event_time")}, bid_qty FROM lake_quotes)"""

TRADE_ROWS = f"""(
    SELECT * FROM (
        SELECT symbol, {event_time("event_time")} AS event_time, {parse_id("trade_id")} AS trade_id,
               price, quantity, side
        FROM lake_trades WHERE symbol <> '')
    WHERE event_time IS NOT NULL AND trade_id IS NOT NULL)"""
TRADES = f"(SELECT DISTINCT * FROM {TRADE_ROWS})"
PRICED_TRADES = f"(SELECT * FROM {TRADES} WHERE {all_positive('price', 'quantity')})"
FACTS = f"(SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time) FROM {TRADES})"

CANDLES = f"""(
    SELECT DISTINCT symbol, {parse_candle_time("open_time")} AS time, open_price AS open, high_price AS high,
           low_price AS low, close_price AS close, volume, trade_count
    FROM lake_klines WHERE is_closed AND kline_interval = '1m' AND symbol <> '' AND time IS NOT NULL)"""
ALIGNED_CANDLES = f"(SELECT * FROM {CANDLES} WHERE second(time) = 0)"
OHLCV = f"(SELECT * EXCLUDE (trade_count) FROM {CANDLES})"

QUOTE_ROWS = f"(SELECT * REPLACE ({to_naive_utc('event_time')} AS event_time) FROM lake_quotes WHERE symbol <> '')"
QUOTES = f"""(
    SELECT *, count(*) OVER (PARTITION BY symbol, update_id) AS copies
    FROM (SELECT * REPLACE ({parse_id("update_id")} AS update_id) FROM {QUOTE_ROWS})
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, update_id ORDER BY event_time) = 1)"""

INSERTS = f"(SELECT * REPLACE ({to_naive_utc('event_time')} AS event_time) FROM stored_trades)"
STORED_FACTS = f"""(
    SELECT * FROM {INSERTS}
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time, trade_id ORDER BY insert_id DESC) = 1)"""

TRADE_MESSAGES = f"""(
    SELECT {text_member("symbol")} AS symbol, {event_time(member("event_time"))} AS event_time,
           {parse_id(member("trade_id"))} AS trade_id, {number_member("price")} AS price,
           {number_member("quantity")} AS quantity, {member("side")} AS side, msg_partition, msg_offset, msg_time
    FROM {messages("topic_trades")} WHERE symbol <> '' AND event_time IS NOT NULL AND trade_id IS NOT NULL)"""
TOPIC_TRADES = f"(SELECT DISTINCT symbol, event_time, trade_id, price, quantity, side FROM {TRADE_MESSAGES})"

BAR_AGGREGATES = """
    sum(quantity) AS volume, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, count(*) AS trade_count,
    sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS buy_volume,
    sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) AS sell_volume"""


def trade_bars(trades: str) -> str:
    """Return a subquery that aggregates deduplicated trades into one-minute bars."""
    return f"(SELECT symbol, date_trunc('minute', event_time) AS time, {BAR_AGGREGATES} FROM {trades} GROUP BY ALL)"


def spread_bars(quotes: str) -> str:
    """Return a subquery that computes the average spread per symbol and minute."""
    return f"""(
    SELECT symbol, date_trunc('minute', event_time) AS time, avg(ask_price - bid_price) AS avg_spread
    FROM {quotes} GROUP BY ALL)"""


def minute_overview(bars: str, candles: str, spreads: str) -> str:
    """Return a query that full outer joins the serving tables on symbol and time."""
    return f"""
    SELECT symbol, time, coalesce(trade_count, 0) AS fact_rows, bars.volume, vwap, trade_count, buy_volume,
           sell_volume, open, high, low, close, candles.volume AS candle_volume, avg_spread
    FROM {bars} AS bars FULL JOIN {candles} AS candles USING (symbol, time) FULL JOIN {spreads} USING (symbol, time)"""


TRADE_BARS = trade_bars(TRADES)
SPREAD_BARS = spread_bars(QUOTE_ROWS)
