"""Test publishing and subscribing to topics. The broker address is a placeholder; no test connects to a broker."""

import json
import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.building import arrow_table, utc_time, create_dataframe, trade
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickframe.plans.streams import broker_subscription
from tickframe.schemas import FRAME_SCHEMA, KINDS, MESSAGE_SCHEMA, QUOTES, TRADES
from tickframe.sources.archive import FEED_TABLE, Archive
from tickframe.sources.topics import FolderTopics, KafkaTopics, from_kafka_rows
from tickframe.streaming.ingest import run_ingestion
from tickframe.streaming.runner import StreamSettings, run_streams


def test_default_trigger_and_kafka_reader_options():
    assert StreamSettings("checkpoints").trigger == "10 seconds"
    assert KafkaTopics("broker.example:9092").reader_options(QUOTES) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "bookticker",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "15000",
    }


def test_converts_rows_to_and_from_kafka_schema(spark):
    schema = {"source": "string", "msg_key": "binary", "msg_value": "binary"}
    outgoing_df = create_dataframe(spark, schema, [(QUOTES, b"A", b"{}")])
    sent_df = KafkaTopics("broker.example:9092").to_kafka_rows(outgoing_df)
    assert sent_df.columns == ["topic", "key", "value"]

    broker_df = sent_df.selectExpr(
        "*",
        "2 AS partition",
        "7L AS offset",
        "TIMESTAMP '2026-01-01 00:00:00Z' AS timestamp",
    )
    received_df = from_kafka_rows(broker_df.selectExpr("*", "0 AS timestampType"))
    assert received_df.dtypes == list(MESSAGE_SCHEMA.items())
    assert collect_rows(received_df) == [
        (b"A", b"{}", "bookticker", 2, 7, utc_time("00:00"))
    ]


def test_ingestion_partitions_by_symbol_and_is_idempotent(
    spark, odd_archive, once, tmp_path
):
    topics = FolderTopics(str(tmp_path / "topics"))
    for _ in range(2):
        run_ingestion(
            spark, Archive(spark, odd_archive).path_of(FEED_TABLE), topics, once
        )
    keys, partitions, offsets = zip(
        *collect_rows(
            topics.read(spark).select("msg_key", "msg_partition", "msg_offset")
        )
    )
    assert set(partitions) == {0, 1, 2}
    assert len(set(zip(keys, partitions))) == len(set(keys))
    assert len(set(offsets)) == len(offsets)


def test_ingests_restored_file_with_old_modification_time(spark, once, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    frames_dir = tmp_path / "frames"
    frames_dir.mkdir()
    payload = json.dumps(
        {"e": "trade", "E": 1, "s": "AAA", "t": 1, "p": "2", "q": "1", "m": False}
    )
    for frame_id, text in ((1, payload), (2, payload.replace("trade", "tr\\u0061de"))):
        pq.write_table(
            arrow_table(FRAME_SCHEMA, [(frame_id, utc_time("00:00"), text)]),
            frames_dir / f"{frame_id}.parquet",
        )
        if frame_id == 2:
            os.utime(frames_dir / "2.parquet", (1, 1))
        run_ingestion(spark, str(frames_dir), topics, once)
    assert_rows_equal(topics.read(spark).select("msg_offset"), [(1,), (2,)])


@pytest.fixture
def publish(spark, topics, once):
    def publish_trades(target: FolderTopics, count: int) -> None:
        topics.send(
            TRADES, *(trade(trade_id, utc_time("00:00")) for trade_id in range(count))
        )
        run_streams(spark, target.publishers(partial(topics.subscribe, spark)), once)

    return publish_trades


def test_subscription_receives_all_recorded_messages(spark, odd_archive):
    statement = " UNION ALL ".join(
        f"SELECT '{kind}', msg_partition, count(*), min(msg_offset), max(msg_offset) FROM topic_{kind} GROUP BY ALL"
        for kind in KINDS
    )
    received_df = broker_subscription(spark, odd_archive)
    stats_df = received_df.select(
        "source", "msg_partition", "messages", "first_offset", "last_offset"
    )
    assert_rows_equal(stats_df, collect_rows(run_sql(odd_archive, statement)))
