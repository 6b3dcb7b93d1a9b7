"""The indicator queries, in DuckDB SQL. Recurrences use recursive CTEs, and pairwise correlations use a self-join."""

from tickframe.plans.common_sql import CANDLES, PRICED_TRADES, all_positive

_CLOSES = f"(SELECT * FROM {CANDLES} WHERE {all_positive('close')})"

_RETURNS = f"""(
    SELECT *, CASE WHEN lag(time) OVER history = time - INTERVAL 1 MINUTE THEN ln(close / lag(close) OVER history) END
              AS log_return
    FROM {_CLOSES} WINDOW history AS (PARTITION BY symbol ORDER BY time))"""

_CORRELATIONS = f"""(
    WITH known AS (SELECT * FROM {_RETURNS} WHERE log_return IS NOT NULL)
    SELECT a.symbol, b.symbol AS peer, count(*) AS minutes, corr(a.log_return, b.log_return) AS correlation
    FROM known AS a JOIN known AS b ON a.time = b.time AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING minutes >= 15 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))"""

ROLLING_BANDS = f"""
SELECT symbol, time, close, CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_20,
       mean_20 + 2 * stddev_pop(close) OVER recent AS upper_band,
       mean_20 - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {_CLOSES} WINDOW recent AS (PARTITION BY symbol ORDER BY time ROWS 19 PRECEDING)"""

EMA_MACD = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time) AS step FROM {_CLOSES}),
averages AS (
    SELECT symbol, time, step, close AS fast, close AS slow, 0::DOUBLE AS signal FROM closes WHERE step = 1
    UNION ALL
    SELECT c.symbol, c.time, c.step, fast + (close - fast) * 2 / 13 AS new_fast,
           slow + (close - slow) * 2 / 27 AS new_slow, signal + (new_fast - new_slow - signal) * 2 / 10
    FROM averages AS a JOIN closes AS c ON c.symbol = a.symbol AND c.step = a.step + 1)
SELECT symbol, time, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal FROM averages"""

DAILY_RISK = f"""
SELECT symbol, time::DATE AS day, count(*) AS candles, count(log_return) AS return_count,
       sqrt(sum(log_return * log_return)) AS realized_vol, max((peak - close) / peak) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY symbol, time::DATE ORDER BY time) AS peak FROM {_RETURNS})
GROUP BY ALL"""

TOP_MOVERS = f"""
WITH hours AS (
    SELECT symbol, date_trunc('hour', time) AS hour_start, arg_min(open, time) AS open, arg_max(close, time) AS close
    FROM {_CLOSES} WHERE {all_positive("open")} GROUP BY ALL),
moves AS (
    SELECT *, 100 * (close - open) / open AS change_pct, CASE WHEN close > open THEN 'up' ELSE 'down' END AS direction
    FROM hours WHERE close <> open)
SELECT hour_start, direction,
       row_number() OVER (
           PARTITION BY hour_start, direction ORDER BY abs(round(change_pct, 9)) DESC, symbol) AS position,
       symbol, open, close, change_pct
FROM moves QUALIFY position <= 5"""

PRICE_MOVE_EVENTS = f"""
WITH RECURSIVE trades AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, trade_id) AS step FROM {PRICED_TRADES}),
anchors AS (
    SELECT symbol, 0::BIGINT AS event_no, step, price, NULL::DOUBLE AS anchor_price FROM trades WHERE step = 1
    UNION ALL
    SELECT a.symbol, a.event_no + 1, min(t.step), arg_min(t.price, t.step), a.price
    FROM anchors AS a JOIN trades AS t ON t.symbol = a.symbol AND t.step > a.step
    WHERE t.price >= a.price * 1.005e0 OR t.price <= a.price * 0.995e0
    GROUP BY a.symbol, a.event_no, a.price)
SELECT symbol, event_no, trade_id, event_time, CASE WHEN price > anchor_price THEN 'up' ELSE 'down' END AS direction,
       anchor_price, price
FROM anchors JOIN trades USING (symbol, step, price) WHERE event_no > 0"""

RETURN_CORRELATION = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS position,
       peer, minutes, correlation
FROM {_CORRELATIONS} QUALIFY position <= 5"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE linked AS MATERIALIZED (SELECT symbol, peer FROM {_CORRELATIONS} WHERE round(correlation, 6) >= 0.4),
reachable AS (
    SELECT symbol, symbol AS member FROM {_CLOSES}
    UNION
    SELECT r.symbol, l.peer FROM reachable AS r JOIN linked AS l ON l.symbol = r.member)
SELECT symbol, min(member) AS group_symbol, count(DISTINCT member) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reachable.symbol) AS links
FROM reachable GROUP BY symbol"""
