"""Test that jobs avoid redundant reads and recomputation while handling edge cases. All test data is synthetic."""

from datetime import date
from pathlib import Path
from threading import Lock
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, candle, create_dataframe, quote, trade
from tests.comparing import assert_rows_equal, get_query_plan
from tickframe.schemas import (
    CANDLES,
    FACT_TRADES,
    KLINES,
    QUOTES,
    RAW_SCHEMAS,
    SPREAD_BARS,
    TRADE_BARS,
    TRADES,
)
from tickframe.sources.layout import PartitionedDataset
from tickframe.streaming.market import MarketJob
from tickframe.streaming.runner import Batch


@pytest.fixture
def written_plans(monkeypatch, tmp_path) -> dict[str, str]:
    """Capture the query plan of the latest write to each directory, such as ``store/fact_trades``."""
    plans = {}
    original_write = PartitionedDataset.write
    stdout_lock = Lock()

    def write_spy(dataset, df, *args, **kwargs) -> None:
        # Writes run concurrently, and all threads print their plans to the same stdout.
        with stdout_lock:
            plans[Path(dataset.root.path).relative_to(tmp_path).as_posix()] = (
                get_query_plan(df)
            )
        original_write(dataset, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedDataset, "write", write_spy)
    return plans


@pytest.mark.parametrize("other", ["BBB", "é/b", "", None])
def test_merge_reads_only_partitions_being_compacted(spark, store, monkeypatch, other):
    bars_table = store.table(SPREAD_BARS)
    keys = [
        (symbol, utc_time("00:00", day)) for day in (1, 2) for symbol in ("AAA", other)
    ]
    bars_table.upsert(
        create_dataframe(spark, SPREAD_BARS.columns, [(*key, 1.0) for key in keys])
    )
    scanned_partitions = []
    original_read = PartitionedDataset.read_segments

    def read_segments_spy(dataset, segments, symbols=None):
        scanned_partitions.append({segment.day for segment in segments})
        return original_read(dataset, segments, symbols)

    monkeypatch.setattr(PartitionedDataset, "read_segments", read_segments_spy)
    bars_table.merge(create_dataframe(spark, SPREAD_BARS.columns, []))
    bars_table.merge(
        create_dataframe(spark, SPREAD_BARS.columns, [(*key, 2.0) for key in keys[:3]])
    )

    assert scanned_partitions == [{"date=2026-01-01"}]
    assert_rows_equal(
        bars_table.read(),
        [(*key, spread) for key, spread in zip(keys, (2.0, 2.0, 2.0, 1.0))],
    )
    assert bars_table.read_unmerged().count() == 5


def create_batch_with_read_counter(
    spark, kind: str, batch_name: str, records: list[dict]
) -> tuple:
    """Return a micro-batch of valid records and an accumulator that counts row evaluations."""
    read_counter = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda: read_counter.add(1), "string").asNondeterministic()
    return (
        Batch(
            create_dataframe(spark, RAW_SCHEMAS[kind], records)
            .coalesce(1)
            .withColumn("reason", count_reads_udf()),
            batch_name,
        ),
        read_counter,
    )


def test_trade_batch_is_cleaned_once(spark, topics, lake, store, once):
    first_batch = [
        trade(1, utc_time("00:00"), 10, 1),
        trade(2, utc_time("00:00:01"), 20, 3),
    ]
    second_batch = [
        first_batch[1],
        first_batch[1],
        trade(3, utc_time("00:00:02"), None, None, None),
        trade(4, utc_time("00:00"), symbol=None),
    ]
    initial_cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    for batch_id, records in enumerate((first_batch, second_batch, [])):
        batch, read_counter = create_batch_with_read_counter(
            spark, TRADES, f"stream-{batch_id}", records
        )
        MarketJob(topics, lake, store, once).serve_trades(batch)
        assert read_counter.value == len(records)
    assert_rows_equal(store.read(FACT_TRADES).select("trade_id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        store.read(TRADE_BARS).select("volume", "vwap", "trade_count"), [(4.0, 17.5, 3)]
    )
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_cached_rdd_count
    )


def test_quote_batch_is_aggregated_once(spark, topics, lake, store, once):
    first_batch = [quote(1, utc_time("00:00"), 10, 11)] * 3
    second_batch = [
        quote(1, utc_time("00:00"), 10, 19),
        quote(None, utc_time("00:01"), None),
        quote(2, utc_time("00:00"), symbol=None),
    ]
    for batch_name, records in (
        ("stream-0", first_batch),
        ("stream-1", second_batch),
        ("stream-1", second_batch),
    ):
        batch, read_counter = create_batch_with_read_counter(
            spark, QUOTES, batch_name, records
        )
        MarketJob(topics, lake, store, once).serve_quotes(batch)
        assert read_counter.value == len(records)
    assert_rows_equal(
        store.read(SPREAD_BARS),
        [("AAA", utc_time("00:00"), 3.0), ("AAA", utc_time("00:01"), None)],
    )


@pytest.mark.parametrize(
    ("kind", "record", "tables"),
    [
        (TRADES, trade(1, utc_time("00:01:30")), [FACT_TRADES, TRADE_BARS]),
        (KLINES, candle(utc_time("00:01")), [CANDLES]),
        (QUOTES, quote(1, utc_time("00:01:30"), None), [SPREAD_BARS]),
    ],
)
def test_database_write_upserts_bars_only_for_affected_minutes(
    spark, topics, lake, store, once, kind, record, tables
):
    bars = [
        {"symbol": "AAA", "time": utc_time(time_str)} for time_str in ("00:00", "00:01")
    ]
    database = Mock()
    store.table(tables[-1]).upsert(create_dataframe(spark, tables[-1].columns, bars))
    batch, _ = create_batch_with_read_counter(spark, kind, "stream-0", [record])

    MarketJob(topics, lake, store, once, database).write_database(kind, batch)

    specs, upserted_dfs = zip(
        *(call.args for call in database.for_stream().upsert.call_args_list)
    )
    assert list(specs) == tables
    assert_rows_equal(upserted_dfs[-1].select("time"), [(utc_time("00:01"),)])
