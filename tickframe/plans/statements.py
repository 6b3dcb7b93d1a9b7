"""Common SQL queries for the console, in the dialect used by dashboards and operators."""

from tickframe.plans.defaults import MAIN_SYMBOL, SECOND_SYMBOL

_SYMBOL_FILTER = "symbol IN (${symbol:sqlstring})"
_SYMBOL_PERIOD_FILTER = (
    f"{_SYMBOL_FILTER} AND time >= $__fromTime AND time <= $__toTime"
)


def _build_chart_query(table: str, fields: str) -> str:
    return f"SELECT symbol, time, {fields} FROM market.{table} WHERE {_SYMBOL_PERIOD_FILTER} ORDER BY time"


# Filtered by the selected symbols and period.
PERIOD_PANELS = {
    "candle_series": _build_chart_query(
        "agg_ohlcv_1m", "open, high, low, close, volume"
    ),
    "vwap_series": _build_chart_query("agg_trade_1m", "vwap, buy_volume, sell_volume"),
    "side_volume_series": _build_chart_query("agg_trade_1m", "buy_volume, sell_volume"),
    "spread_series": _build_chart_query("agg_spread_1m", "avg_spread"),
    "total_volume": f"SELECT sum(volume) AS total_volume FROM market.agg_ohlcv_1m WHERE {_SYMBOL_PERIOD_FILTER}",
    "total_trades": f"SELECT count() AS trades FROM market.fact_trades WHERE {_SYMBOL_FILTER} AND $__timeFilter(event_time)",
}

# Filtered by the selected symbols, regardless of the period.
LATEST_PANELS = {
    "last_price": f"SELECT anyLast(close) AS price FROM market.agg_ohlcv_1m WHERE {_SYMBOL_FILTER}"
}

# Run against the full tables, without the dashboard filters.
LOOKUPS = {
    "symbol_list": "SELECT DISTINCT symbol FROM market.agg_ohlcv_1m ORDER BY symbol",
    "symbol_day_stats": f"""
        SELECT symbol, count() AS trade_count, avg(price) AS avg_price FROM fact_trades
        WHERE symbol = '{MAIN_SYMBOL}' AND toDate(event_time) = today() GROUP BY symbol""",
    "newest_bars": f"SELECT * FROM agg_trade_1m WHERE symbol = '{SECOND_SYMBOL}' ORDER BY time DESC LIMIT 10",
    "recent_vwap": f"""
        SELECT symbol, time, vwap, volume, trade_count FROM market.agg_trade_1m
        WHERE symbol = '{MAIN_SYMBOL}' AND time >= now() - INTERVAL 10 MINUTE ORDER BY time DESC""",
    "daily_summary": """
        SELECT symbol, toDate(event_time) AS day, count() AS trade_count, min(price) AS min_price,
               max(price) AS max_price, avg(price) AS avg_price, sum(quantity) AS total_quantity
        FROM market.fact_trades WHERE toDate(event_time) = today() GROUP BY symbol, day ORDER BY symbol""",
    "order_flow_imbalance": f"""
        SELECT symbol, time, buy_volume, sell_volume,
               (buy_volume - sell_volume) / (buy_volume + sell_volume) AS imbalance_ratio
        FROM market.agg_trade_1m
        WHERE symbol IN ('{MAIN_SYMBOL}', '{SECOND_SYMBOL}') AND time >= now() - INTERVAL 1 HOUR ORDER BY time DESC""",
    "freshness": "SELECT symbol, max(event_time) AS latest FROM market.fact_trades GROUP BY symbol",
}
