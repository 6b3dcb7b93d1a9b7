"""The queries on frames and messages, in DuckDB SQL."""

from tickframe.plans.common_sql import (
    boolean_member,
    parse_candle_time,
    event_time,
    parse_id,
    integer_member,
    json_object,
    member,
    messages,
    to_naive_utc,
    number_member,
    text_member,
)


def _decimal_member(path: str) -> str:
    number = f"try_cast({member(path)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({member(path)}, '{pattern}') AND isfinite({number}) THEN {number} END"


def _timestamp_member(path: str) -> str:
    millis = integer_member(path)
    return f"epoch_ms(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END)"


_FRAMES = f"""(
    WITH envelopes AS (SELECT frame_id, received_at, {json_object("payload")} AS body FROM feed_frames),
    bodies AS (
        SELECT frame_id, received_at, {text_member("stream")} AS stream,
               CASE WHEN json_type(body, '$.data') IS NULL THEN body
                    WHEN json_type(body, '$.data') = 'OBJECT' THEN {member("data")} END AS body
        FROM envelopes)
    SELECT *, {text_member("s")} AS symbol,
           CASE WHEN body IS NULL THEN 'unreadable'
                WHEN contains(stream, '@bookTicker') THEN 'quote'
                WHEN {member("e")} IN ('trade', 'kline') THEN {member("e")}
                ELSE 'ignored' END AS kind
    FROM bodies)"""

ROUTE_FEED = f"SELECT frame_id, kind, CASE WHEN body IS NOT NULL THEN stream END AS stream_name, symbol FROM {_FRAMES}"

NORMALIZE_TRADES = f"""
SELECT * FROM (
    SELECT frame_id, {_timestamp_member("E")} AS event_time, symbol, {integer_member("t")} AS trade_id, {_decimal_member("p")} AS price,
           {_decimal_member("q")} AS quantity,
           CASE {boolean_member("m")} WHEN true THEN 'SELL' WHEN false THEN 'BUY' END AS side
    FROM {_FRAMES} WHERE kind = 'trade' AND symbol <> '')
WHERE COLUMNS(*) IS NOT NULL"""

NORMALIZE_KLINES = f"""
SELECT * FROM (
    SELECT frame_id, {_timestamp_member("E")} AS event_time, symbol, {text_member("k.i")} AS kline_interval,
           date_trunc('second', {_timestamp_member("k.t")}) AS open_time, date_trunc('second', {_timestamp_member("k.T")}) AS close_time,
           {_decimal_member("k.o")} AS open, {_decimal_member("k.h")} AS high, {_decimal_member("k.l")} AS low, {_decimal_member("k.c")} AS close,
           {_decimal_member("k.v")} AS volume, {integer_member("k.n", "INTEGER")} AS trade_count,
           {boolean_member("k.x")} AS is_closed
    FROM {_FRAMES} WHERE kind = 'kline' AND symbol <> '')
WHERE COLUMNS(*) IS NOT NULL"""

NORMALIZE_QUOTES = f"""
SELECT * FROM (
    SELECT frame_id, {to_naive_utc("received_at")} AS event_time, symbol, {integer_member("u")} AS update_id,
           {_decimal_member("b")} AS bid_price, {_decimal_member("B")} AS bid_qty,
           {_decimal_member("a")} AS ask_price, {_decimal_member("A")} AS ask_qty
    FROM {_FRAMES} WHERE kind = 'quote' AND symbol <> '')
WHERE COLUMNS(*) IS NOT NULL"""

_ASCII_UPPER = (
    "translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)
RESTRICT_UNIVERSE = f"""
SELECT frame_id, kind, upper(symbol) AS symbol FROM {_FRAMES}
WHERE (kind IN ('trade', 'quote') OR kind = 'kline' AND {text_member("k.i")} = '1m')
  AND {_ASCII_UPPER} IN (SELECT {_ASCII_UPPER} FROM watchlist)"""

DECODE_TRADE_MESSAGES = f"""
SELECT msg_partition, msg_offset, msg_time, body IS NOT NULL AS readable, {member("event_time")} AS event_time,
       {member("symbol")} AS symbol, {member("side")} AS side, {number_member("price")} AS price,
       {number_member("quantity")} AS quantity, {member("trade_id")} AS trade_id
FROM {messages("topic_trades")}"""

QUARANTINE_MESSAGES = f"""
SELECT source, msg_partition, msg_offset, msg_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_json'
            WHEN coalesce({text_member("symbol")}, '') = '' THEN 'no_symbol'
            WHEN source = 'trades' AND {event_time(member("event_time"))} IS NULL THEN 'bad_time'
            WHEN source = 'klines' AND {parse_candle_time(member("open_time"))} IS NULL THEN 'bad_time'
            WHEN source = 'trades' AND {parse_id(member("trade_id"))} IS NULL THEN 'bad_id' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM (SELECT 'trades' AS source, * FROM {messages("topic_trades")}
      UNION ALL SELECT 'klines', * FROM {messages("topic_klines")}
      UNION ALL SELECT 'quotes', * FROM {messages("topic_quotes")})
WHERE reason IS NOT NULL"""
