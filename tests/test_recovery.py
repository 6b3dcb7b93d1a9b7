"""Test streaming, backfill and restart on a lake that also contains imported history."""

import pytest

from tests.building import utc_time, candle, create_dataframe, quote, trade
from tests.comparing import assert_rows_equal
from tickframe.dashboard import Dashboard
from tickframe.jobs.recovery import recover
from tickframe.schemas import FACT_TRADES, KLINES, QUOTES, RAW_SCHEMAS, TRADES
from tickframe.streaming.market import MarketJob


@pytest.mark.parametrize("streamed_before_the_outage", [True, False])
def test_messages_override_history_regardless_of_outage_timing(
    spark, topics, lake, store, once, streamed_before_the_outage
):
    history = {
        TRADES: [
            trade(1, utc_time("00:00:00.000100"), 5, 5),
            trade(2, utc_time("00:00:01"), 10, 1),
        ],
        KLINES: [candle(utc_time("00:00"), 1)],
        QUOTES: [quote(1, utc_time("00:00"), 10, 11)] * 3,
    }
    for kind, records in history.items():
        lake.append(kind, create_dataframe(spark, RAW_SCHEMAS[kind], records), "import")
    topics.send(TRADES, trade(1, utc_time("00:00:00.000900"), None, 3))
    topics.send(KLINES, candle(utc_time("00:00"), 2))
    topics.send(QUOTES, quote(1, utc_time("00:00"), 10, 19))

    job = MarketJob(topics, lake, store, once)
    if streamed_before_the_outage:
        job.run()
    recover(job, since="2026-01-01")

    assert_rows_equal(
        store.read(FACT_TRADES).select("trade_id", "price", "quantity"),
        [(1, None, 3.0), (2, 10.0, 1.0)],
    )
    overview_df = (
        Dashboard(store)
        .minute_overview()
        .select("fact_rows", "trade_count", "volume", "close", "avg_spread")
    )
    assert_rows_equal(overview_df, [(2, 2, 4.0, 2.0, 3.0)])
