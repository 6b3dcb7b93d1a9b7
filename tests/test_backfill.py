"""Tests for running, rerunning and resuming backfills, and for database exports."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import utc_time, candle, quote, trade, write_archive
from tickframe.schemas import TRADE_BARS
from tickframe.session import session_settings
from tickframe.sources.archive import Archive
from tickframe.sources.jdbc import Database


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    trades = [
        trade(1, utc_time("00:01:10")),
        trade(2, utc_time("00:01:50")),
        trade(3, utc_time("12:00", 2)),
        trade(4, utc_time("12:00", 5)),
    ]
    invalid_trades = [
        trade("x", utc_time("00:00", 2)),
        {**trades[0], "trade_id": "9", "event_time": None},
    ]
    archive_dir = write_archive(
        tmp_path / "archive",
        lake_trades=[*trades, trades[0], *invalid_trades],
        lake_klines=[candle(utc_time("00:01"))] * 2,
        lake_quotes=[quote(1, utc_time("00:01"))],
    )
    return Archive(spark, archive_dir)


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    assert Database.from_settings(spark) is None
    # The JDBC URL and password are dummy values.
    settings = {
        "url": "jdbc:example://host/db",
        "password": "made-up",
        "connections": "5",
    }
    with session_settings(
        spark,
        {f"spark.tickframe.jdbc.{name}": value for name, value in settings.items()},
    ):
        database = Database.from_settings(spark)
    assert database == Database(
        "jdbc:example://host/db", password="made-up", batch_size=10_000, connections=5
    )
    assert "made-up" not in repr(database)


def test_create_table_options_include_key_columns():
    # Dummy JDBC URL; no connection is opened.
    database = Database(
        "jdbc:example://host/db", table_options="ENGINE = Replacing ORDER BY ({key})"
    )
    assert (
        database.writer_options(TRADE_BARS)["createTableOptions"]
        == 'ENGINE = Replacing ORDER BY ("symbol", "time")'
    )
