"""The liquidity queries, in DuckDB SQL."""

from tickframe.plans.common_sql import (
    PRICED_TRADES,
    QUOTE_ROWS,
    QUOTES,
    TRADES,
    all_positive,
    spread_bars,
)

_IS_VALID_QUOTE = f"{all_positive('bid_price', 'ask_price')} AND bid_price <= ask_price"
_SPREAD_BPS = "20000 * (ask_price - bid_price) / (ask_price + bid_price)"

# Keep the latest valid quote per symbol and timestamp; earlier updates at that timestamp have zero duration.
_PREVAILING_QUOTES = f"""(
    SELECT symbol, update_id, event_time AS quote_time, bid_price, ask_price FROM {QUOTES} WHERE {_IS_VALID_QUOTE}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol, event_time))"""

TRADES_WITH_QUOTES = f"""
SELECT t.* EXCLUDE (found), q.* EXCLUDE (symbol)
FROM (SELECT t.*, CASE WHEN event_time <= quote_time + INTERVAL 60 SECOND THEN update_id END AS found
      FROM {TRADES} AS t ASOF LEFT JOIN {_PREVAILING_QUOTES} AS q ON t.symbol = q.symbol AND event_time >= quote_time) AS t
LEFT JOIN {_PREVAILING_QUOTES} AS q ON t.symbol = q.symbol AND found = update_id"""

EFFECTIVE_SPREAD = f"""
WITH quoted AS (
    SELECT symbol, event_time, event_time + INTERVAL 30 SECOND AS horizon, price, quantity,
           CASE side WHEN 'BUY' THEN 1 ELSE -1 END AS sign, (bid_price + ask_price) / 2 AS mid, {_SPREAD_BPS} AS bps
    FROM ({TRADES_WITH_QUOTES})
    WHERE update_id IS NOT NULL AND {all_positive("price", "quantity")} AND side IN ('BUY', 'SELL')),
followed AS (
    SELECT t.*, CASE WHEN horizon <= quote_time + INTERVAL 60 SECOND THEN (bid_price + ask_price) / 2 END AS later
    FROM quoted AS t ASOF LEFT JOIN {_PREVAILING_QUOTES} AS q ON t.symbol = q.symbol AND horizon >= quote_time)
SELECT symbol, date_trunc('hour', event_time) AS time, count(*) AS trades,
       sum(quantity * bps) / sum(quantity) AS quoted_bps,
       sum(quantity * 20000 * sign * (price - mid) / mid) / sum(quantity) AS effective_bps,
       sum(quantity * 20000 * sign * (later - mid) / mid) / sum(quantity) FILTER (later IS NOT NULL) AS impact_bps
FROM followed GROUP BY ALL"""

DISTINCT_QUOTE_SPREAD = f"SELECT * FROM {spread_bars(QUOTES)}"

TIME_WEIGHTED_SPREAD = f"""
WITH spells AS (
    SELECT *, least(lead(quote_time) OVER (PARTITION BY symbol ORDER BY quote_time), quote_time + INTERVAL 60 SECOND)
              AS until
    FROM {_PREVAILING_QUOTES}),
pieces AS (
    SELECT *, epoch_us(least(until, time + INTERVAL 1 MINUTE)) - epoch_us(greatest(quote_time, time)) AS stood
    FROM (SELECT *, date_trunc('minute', quote_time) + to_minutes(unnest([0, 1])) AS time FROM spells))
SELECT symbol, time, sum(stood) / 1e6 AS covered_seconds,
       sum(stood * (ask_price - bid_price)) / sum(stood) AS avg_spread,
       sum(stood * ({_SPREAD_BPS})) / sum(stood) AS avg_spread_bps
FROM pieces WHERE stood > 0 GROUP BY ALL"""

CROSSED_QUOTE_EPISODES = f"""
WITH marked AS (
    SELECT *, ask_price <= bid_price AS crossed,
           first_value(CASE WHEN NOT crossed THEN update_id END IGNORE NULLS) OVER ahead AS ended_by,
           first_value(CASE WHEN NOT crossed THEN event_time END IGNORE NULLS) OVER ahead AS end_time
    FROM {QUOTES} WHERE isfinite(bid_price) AND isfinite(ask_price)
    WINDOW ahead AS (
        PARTITION BY symbol ORDER BY event_time, update_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT symbol, first(update_id ORDER BY event_time, update_id) AS first_update_id, min(event_time) AS start_time,
       end_time, count(*) AS quotes, min(ask_price - bid_price) AS min_spread
FROM marked WHERE crossed GROUP BY symbol, ended_by, end_time"""

LIQUIDITY_RANKING = f"""
WITH traded AS (
    SELECT event_time::DATE AS day, symbol, sum(price * quantity) AS turnover FROM {PRICED_TRADES} GROUP BY ALL),
quoted AS (
    SELECT event_time::DATE AS day, symbol, median({_SPREAD_BPS}) AS median_spread_bps,
           avg(bid_price * bid_qty + ask_price * ask_qty) AS avg_depth
    FROM {QUOTE_ROWS}
    WHERE {_IS_VALID_QUOTE} AND isfinite(bid_qty) AND isfinite(ask_qty) AND bid_qty >= 0 AND ask_qty >= 0 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(median_spread_bps, 6), symbol) AS spread_rank
FROM traded JOIN quoted USING (day, symbol)"""
