"""The parts of the model queries expressible in DuckDB SQL: the price impact fit and other models' example data."""

from tickframe.plans.common_sql import (
    ALIGNED_CANDLES,
    CANDLES,
    TRADES,
    all_positive,
    trade_bars,
)

_IN_HOLDOUT_PERIOD = "time >= TIMESTAMP '2026-01-03 00:00:00'"

PRICE_IMPACT_FIT = f"""
WITH sided AS (SELECT * FROM {TRADES} WHERE side IN ('BUY', 'SELL') AND {all_positive("quantity")}),
points AS (
    SELECT symbol, (buy_volume - sell_volume) / (buy_volume + sell_volume) AS x, 10000 * ln(close / open) AS y
    FROM {trade_bars("sided")} JOIN {ALIGNED_CANDLES} USING (symbol, time) WHERE {all_positive("open", "close")})
SELECT symbol, count(*) AS minutes, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points GROUP BY symbol HAVING minutes >= 10"""

VOLUME_OUTCOMES = f"""
SELECT symbol, time, ln(1 + volume * close) AS actual, lag(actual) OVER (PARTITION BY symbol ORDER BY time) AS baseline
FROM {CANDLES} WHERE {all_positive("close")} AND isfinite(volume) AND volume >= 0
QUALIFY baseline IS NOT NULL AND {_IN_HOLDOUT_PERIOD}"""

DIRECTION_OUTCOMES = f"""
SELECT symbol, date_trunc('minute', event_time) AS time,
       count(*) FILTER (side = 'BUY') > count(*) FILTER (side = 'SELL') AS buyers_lead
FROM {TRADES} WHERE side IN ('BUY', 'SELL') GROUP BY symbol, time
QUALIFY time > min(time) OVER (PARTITION BY symbol)"""

REGIME_FEATURES = f"""
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, time) AS start_time, ln(sum(trade_count)) AS activity,
       ln(1 + 10000 * (max(high) - min(low)) / min(low)) AS price_range,
       coalesce((arg_max(close, time) - arg_min(open, time)) / nullif(max(high) - min(low), 0), 0) AS trend
FROM {CANDLES}
WHERE trade_count > 0 AND {all_positive("open", "high", "low", "close")}
  AND open BETWEEN low AND high AND close BETWEEN low AND high
GROUP BY ALL"""
