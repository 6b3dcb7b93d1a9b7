"""Test streaming jobs across micro-batches, restarts and failures. Malformed messages are synthetic."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import utc_time, candle, quote, trade
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickframe.functions.times import MINUTE
from tickframe.plans import common_sql
from tickframe.plans.streams import stream_final_bars
from tickframe.schemas import (
    CANDLES,
    FACT_TRADES,
    KLINES,
    QUOTES,
    SPREAD_BARS,
    TRADE_BARS,
    TRADES,
)
from tickframe.sources.layout import PartitionedDataset
from tickframe.streaming.drill import RecoveryDrill
from tickframe.streaming.final_bars import read_final_bars, run_final_bars
from tickframe.streaming.market import MarketJob
from tickframe.streaming.recorded import RecordedFeedJob
from tickframe.streaming.views import ImbalanceAlerts, QuotedTrades, SilenceAlerts


@pytest.fixture
def job(topics, lake, store, once) -> MarketJob:
    return MarketJob(topics, lake, store, once)


@pytest.fixture
def opened_days(monkeypatch) -> defaultdict[str, set[str]]:
    """Record which date partitions are read, keyed by table name."""
    dates_by_table = defaultdict(set)
    original_read = PartitionedDataset.read_segments

    def read_segments_spy(dataset, segments, symbols=None):
        dates_by_table[dataset.root.path.rpartition("/")[2]].update(
            segment.day.removeprefix("date=") for segment in segments
        )
        return original_read(dataset, segments, symbols)

    monkeypatch.setattr(PartitionedDataset, "read_segments", read_segments_spy)
    return dates_by_table


def fail(*_) -> None:
    raise InterruptedError("stopped by the test")


def test_minute_bars_handle_duplicate_and_late_trades_across_batches(
    job, topics, lake, store
):
    topics.send(
        TRADES,
        trade(1, utc_time("00:00:10"), 10),
        trade(2, utc_time("00:00", day=9)),
        b"{",
    )
    job.run([TRADES])
    topics.send(
        TRADES,
        trade(1, utc_time("00:00:10"), 10),
        trade(3, utc_time("00:00:20"), 20, 3, "SELL"),
        arrival=utc_time("00:01", 9),
    )
    job.run([TRADES])

    expected = [
        ("AAA", utc_time("00:00"), 4, 17.5, 2, 1, 3),
        ("AAA", utc_time("00:00", day=9), 1, 10, 1, 1, 0),
    ]
    assert_rows_equal(store.read(TRADE_BARS), expected)
    assert (store.read(FACT_TRADES).count(), lake.raw(TRADES).count()) == (3, 4)
    assert collect_rows(lake.quarantined(TRADES).select("msg_value", "reason")) == [
        (b"{", "not_json")
    ]


def test_keeps_latest_closed_candle_by_broker_timestamp(job, topics, lake, store):
    topics.send(
        KLINES,
        candle(utc_time("00:00"), 2),
        candle(utc_time("00:00"), 3, is_closed=False),
        arrival=utc_time("00:02"),
    )
    job.run([KLINES])
    topics.send(KLINES, candle(utc_time("00:00"), 1), arrival=utc_time("00:01"))
    job.run([KLINES])
    assert collect_rows(store.read(CANDLES).select("close")) == [(2.0,)]
    assert_rows_equal(lake.raw(KLINES).select("close_price"), [(1,), (2,)])


def test_retry_of_fully_written_batch_is_idempotent(
    job, topics, lake, store, monkeypatch
):
    topics.send(
        QUOTES,
        quote(1, utc_time("00:00:01"), 10, 11),
        quote(2, utc_time("00:00:02"), 10, 11),
    )
    job.run([QUOTES])
    topics.send(QUOTES, quote(3, utc_time("00:00:03"), 10, 14), None)
    steps = job.steps(QUOTES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MarketJob, "steps", lambda *_: [*steps, fail])
        job.run([QUOTES])
    job.run([QUOTES])

    assert_rows_equal(store.read(SPREAD_BARS), [("AAA", utc_time("00:00"), 2)])
    assert (lake.raw(QUOTES).count(), lake.quarantined(QUOTES).count()) == (3, 1)


def test_restart_replays_only_uncommitted_batch(topics, lake, store, once):
    drill = RecoveryDrill(topics, lake, store, once)
    for trade_id in (1, 2):
        topics.send(TRADES, trade(trade_id, utc_time("00:00")))
        drill.run_and_recover()
    assert [batch_name.rpartition("-")[2] for batch_name in drill.attempts] == [
        "0",
        "1",
        "1",
    ]
    assert lake.raw(TRADES).count() == 2
    assert collect_rows(store.read(TRADE_BARS).select("trade_count")) == [(2,)]


def test_empty_batches_write_nothing(job, topics, lake, store):
    topics.send(TRADES)
    job.run()
    assert not lake.root.exists() and not store.root.exists()


def test_stream_failure_stops_other_streams(spark, job, topics, monkeypatch):
    monkeypatch.setattr(MarketJob, "serve_candles", fail)
    topics.send(KLINES, candle(utc_time("00:00")))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, settings=replace(job.settings, trigger="10 seconds")).run()
    assert spark.streams.active == []


def test_stream_compacts_output_tables(job, topics, store):
    compacting_job = replace(job, settings=replace(job.settings, compact_every=2))
    for close in (1, 2):
        topics.send(KLINES, candle(utc_time("00:00"), close))
        compacting_job.run([KLINES])
    assert collect_rows(store.table(CANDLES).read_unmerged().select("close")) == [
        (2.0,)
    ]


def test_recorded_feed_deduplicates_trades_by_lowest_offset(topics, lake, store, once):
    job = RecordedFeedJob(topics, lake, store, once)
    topics.send(TRADES, trade(1, utc_time("00:05"), 50), first_offset=5)
    job.run([TRADES])
    topics.send(
        TRADES,
        trade(1, utc_time("00:00", day=2), 20),
        trade(1, utc_time("00:03"), 30),
        first_offset=2,
    )
    job.run([TRADES])
    assert_rows_equal(
        store.read(FACT_TRADES).select("event_time", "price"),
        [(utc_time("00:00", day=2), 20)],
    )
    assert_rows_equal(
        store.read(TRADE_BARS).select("time", "vwap"), [(utc_time("00:00", day=2), 20)]
    )


def test_final_bar_is_emitted_after_watermark_and_never_updated(
    spark, topics, once, tmp_path
):
    def process_trades(*trades):
        topics.send(TRADES, *trades)
        run_final_bars(spark, topics, str(tmp_path / "bars"), once)
        return collect_rows(read_final_bars(spark, str(tmp_path / "bars")))

    assert (
        process_trades(
            trade(1, utc_time("00:00:10")), trade(2, utc_time("00:02:59.999"))
        )
        == []
    )
    expected = [("AAA", utc_time("00:00"), 2, 2.0)]
    assert (
        process_trades(
            trade(3, utc_time("00:00:59.9995")),
            trade(3, utc_time("00:00:59.9995")),
            trade(4, utc_time("00:03")),
        )
        == expected
    )
    assert process_trades(trade(5, utc_time("00:00:30"))) == expected


def test_final_bars_include_all_on_time_trades(spark, odd_archive):
    statement = f"""
        SELECT symbol, date_trunc('minute', event_time), quantity, max(event_time) OVER (),
               event_time + INTERVAL 2 MINUTE <= max(event_time) OVER (ORDER BY msg_time)
        FROM {common_sql.TRADE_MESSAGES}
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY msg_time) = 1"""
    on_time = defaultdict(list)
    late = defaultdict(list)
    for symbol, minute, quantity, max_event_time, is_late in collect_rows(
        run_sql(odd_archive, statement)
    ):
        if minute + 3 * MINUTE <= max_event_time:
            (late if is_late else on_time)[symbol, minute].append(quantity)

    rows = collect_rows(stream_final_bars(spark, odd_archive))
    bars = {row[:2]: row[2:] for row in rows}
    assert (
        len(bars) == len(rows)
        and on_time.keys() <= bars.keys() <= on_time.keys() | late.keys()
    )
    for key, (count, volume) in bars.items():
        assert len(on_time[key]) <= count <= len(on_time[key]) + len(late[key])
        non_null_quantities = [
            quantity for quantity in on_time[key] if quantity is not None
        ]
        assert late[key] or volume == (
            sum(non_null_quantities) if non_null_quantities else None
        )


def test_trade_is_emitted_immediately_and_enriched_when_quote_arrives(
    topics, store, once
):
    view = QuotedTrades(store)
    topics.send(
        TRADES,
        trade(1, utc_time("00:00:03", day=2)),
        trade(2, utc_time("00:00:03.000001", day=2)),
    )
    view.run(topics, once)
    assert_rows_equal(
        view.read().select("trade_id", "bid_price"), [(1, None), (2, None)]
    )
    topics.send(QUOTES, quote(1, utc_time("23:59:58"), bid=7))
    view.run(topics, once)
    assert_rows_equal(view.read().select("trade_id", "bid_price"), [(1, 7), (2, None)])


def test_late_trade_retracts_imbalance_alert(topics, store, once):
    view = ImbalanceAlerts(store)
    topics.send(TRADES, *(trade(i, utc_time("23:58") + i * MINUTE) for i in range(4)))
    view.run(topics, once)
    assert_rows_equal(
        view.read(),
        [
            ("AAA", utc_time(time_str, day=2), "BUY", 1)
            for time_str in ("00:00", "00:01")
        ],
    )
    topics.send(TRADES, trade(9, utc_time("23:58:30"), side="SELL"))
    view.run(topics, once)
    assert_rows_equal(view.read(), [("AAA", utc_time("00:01", day=2), "BUY", 1)])


def test_inactivity_gaps_extend_close_and_split_as_trades_arrive(topics, store, once):
    view = SilenceAlerts(store)

    def process_trades(*trades):
        topics.send(TRADES, *trades)
        view.run(topics, once)
        return view.read().filter("symbol = 'AAA'").drop("symbol")

    start, seconds_per_day = utc_time("00:00"), 86_400
    assert_rows_equal(
        process_trades(trade(1, start), trade(1, utc_time("00:02"), symbol="BBB")),
        [(start, None, 120)],
    )
    assert_rows_equal(
        process_trades(trade(2, utc_time("00:00", 3), symbol="BBB")),
        [(start, None, 2 * seconds_per_day)],
    )
    assert_rows_equal(
        process_trades(trade(2, utc_time("00:00", 5))),
        [(start, utc_time("00:00", 5), 4 * seconds_per_day)],
    )
    split_gaps = [
        (utc_time("00:01"), utc_time("00:00", 2), seconds_per_day - 60),
        (utc_time("00:00", 2), utc_time("00:00", 5), 3 * seconds_per_day),
    ]
    assert_rows_equal(
        process_trades(trade(3, utc_time("00:00", 2)), trade(4, utc_time("00:01"))),
        split_gaps,
    )
