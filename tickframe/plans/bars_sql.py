"""The bar and activity queries, in DuckDB SQL."""

from tickframe.plans.common_sql import (
    ALIGNED_CANDLES,
    BAR_AGGREGATES,
    PRICED_TRADES,
    TRADES,
)

_OHLCV_AGGREGATES = """
    first(price ORDER BY event_time, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY event_time, trade_id) AS close, sum(quantity) AS volume"""

TRADE_BAR_ROLLUP = f"""
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), event_time) AS time, {BAR_AGGREGATES}
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM {TRADES}) GROUP BY ALL"""

CANDLE_ROLLUP = f"""
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), start) AS time,
       first(open ORDER BY start) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY start) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume, count(*) AS candles,
       count(*) = width_minutes AS complete
FROM (SELECT * EXCLUDE (time), time AS start, unnest([5, 60, 1440]) AS width_minutes FROM {ALIGNED_CANDLES})
GROUP BY 1, 2, 3"""

CANDLES_FROM_TRADES = f"""
SELECT symbol, time_bucket(INTERVAL 10 SECOND, event_time) AS time, {_OHLCV_AGGREGATES}, count(*) AS trade_count
FROM {PRICED_TRADES} GROUP BY ALL"""

CANDLE_GAP_FILL = f"""
WITH linked AS (
    SELECT *, lead(time) OVER history AS next_time, last_value(close IGNORE NULLS) OVER history AS known
    FROM {ALIGNED_CANDLES} WINDOW history AS (PARTITION BY symbol ORDER BY time))
SELECT symbol, time, open, high, low, close, volume, false AS filled FROM linked
UNION ALL
SELECT symbol, unnest(range(time + INTERVAL 1 MINUTE, next_time, INTERVAL 1 MINUTE)),
       known, known, known, known, 0, true
FROM linked WHERE next_time <= time + INTERVAL 61 MINUTE"""

TICK_BARS = f"""
SELECT symbol, bar_no, min(event_time) AS start_time, max(event_time) AS end_time, {_OHLCV_AGGREGATES},
       sum(price * quantity) / sum(quantity) AS vwap, count(*) AS trade_count
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY event_time, trade_id) + 99) // 100 AS bar_no
      FROM {PRICED_TRADES})
GROUP BY ALL"""

CHART_DOWNSAMPLE = f"""
SELECT symbol, trade_id, event_time, price,
       row_number() OVER (bucket ORDER BY event_time, trade_id) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY event_time DESC, trade_id DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY price, event_time, trade_id) = 1 AS is_low,
       row_number() OVER (bucket ORDER BY price DESC, event_time, trade_id) = 1 AS is_high
FROM {PRICED_TRADES}
WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 10 MINUTE, event_time))
QUALIFY is_first OR is_last OR is_low OR is_high"""

RUNNING_DAY_VWAP = f"""
SELECT DISTINCT ON (symbol, time) symbol, time, count(*) OVER so_far AS day_trades,
       sum(quantity) OVER so_far AS day_volume,
       sum(price * quantity) OVER so_far / sum(quantity) OVER so_far AS day_vwap,
       sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) OVER so_far AS day_buy_volume,
       sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) OVER so_far AS day_sell_volume
FROM (SELECT *, date_trunc('minute', event_time) AS time FROM {PRICED_TRADES})
WINDOW so_far AS (PARTITION BY symbol, time::DATE ORDER BY time)"""

VOLUME_PROFILE = f"""
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, day) AS share
FROM (SELECT symbol, event_time::DATE AS day, floor(1000 * ln(price))::INTEGER AS price_level, count(*) AS trades,
             sum(quantity) AS volume, sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS buy_volume
      FROM {PRICED_TRADES} GROUP BY ALL)"""

LARGEST_TRADES = f"""
SELECT symbol, day, row_number() OVER (PARTITION BY symbol, day ORDER BY notional DESC, trade_id) AS position,
       trade_id, event_time, side, notional, notional / sum(notional) OVER (PARTITION BY symbol, day) AS share
FROM (SELECT *, event_time::DATE AS day, price * quantity AS notional FROM {PRICED_TRADES})
QUALIFY position <= 10"""
