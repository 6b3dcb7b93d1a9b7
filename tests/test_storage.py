"""Tests for keyed tables, the raw data lake and temporary workspaces."""

import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import utc_time, candle, list_parquet_files, create_dataframe, trade
from tests.comparing import assert_rows_equal, get_query_plan, collect_rows
from tests.odd_archive import RARE_SYMBOLS
from tickframe.operators.selection import Period
from tickframe.schemas import (
    BAR_KEY,
    CANDLES,
    FACT_TRADES,
    KLINES,
    JSON_MEMBER_BY_COLUMN,
    RAW_SCHEMAS,
    SPREAD_BARS,
    TRADES,
)
from tickframe.session import session_settings
from tickframe.sources import tables
from tickframe.sources.archive import Archive
from tickframe.sources.flat_lake import FlatLake
from tickframe.sources.layout import PartitionedDataset
from tickframe.sources.workspace import Workspace


def make_trade_row(trade_id, event_time, price=10.0, symbol="AAA"):
    return (symbol, event_time, trade_id, price, 1.0, "BUY")


@pytest.fixture
def facts(store):
    return store.table(FACT_TRADES)


@pytest.fixture
def upsert(spark, facts):
    return lambda *rows, **kwargs: facts.upsert(
        create_dataframe(spark, FACT_TRADES.columns, rows), **kwargs
    )


def test_new_table_is_empty_and_rejects_missing_columns(spark, facts):
    assert (
        facts.read().dtypes == list(FACT_TRADES.columns.items())
        and facts.read().isEmpty()
    )
    with pytest.raises(ValueError, match="missing columns: side"):
        facts.upsert(create_dataframe(spark, FACT_TRADES.columns, []).drop("side"))


def test_last_write_wins_before_and_after_compaction(facts, upsert):
    upsert(
        make_trade_row(1, utc_time("00:00")),
        make_trade_row(2, utc_time("00:00")),
        make_trade_row(1, utc_time("00:00", day=2)),
    )
    upsert(make_trade_row(1, utc_time("00:00"), price=None))
    expected = [
        make_trade_row(1, utc_time("00:00"), price=None),
        make_trade_row(2, utc_time("00:00")),
        make_trade_row(1, utc_time("00:00", day=2)),
    ]
    assert_rows_equal(facts.read(), expected)

    assert facts.compact() == ["date=2026-01-01"]
    assert_rows_equal(facts.read_unmerged().select(*FACT_TRADES.columns), expected)
    assert "Exchange" not in get_query_plan(facts.read())
    assert facts.compact() == []


def test_deleted_keys_stay_deleted_after_compaction(spark, facts, upsert):
    old_row = make_trade_row(1, utc_time("00:00"))
    new_row = make_trade_row(1, utc_time("00:00", day=2))
    upsert(old_row)
    upsert(
        new_row,
        replacing=create_dataframe(
            spark,
            FACT_TRADES.columns,
            [old_row, new_row, make_trade_row(1, utc_time("00:00", day=3))],
        ),
    )
    assert_rows_equal(facts.read(), [new_row])
    facts.compact()
    assert_rows_equal(facts.read(), [new_row])


def test_rank_takes_precedence_over_write_order(spark, store):
    candles_table = store.table(CANDLES)
    for close in (2.0, 3.0, 1.0):
        df = create_dataframe(
            spark,
            CANDLES.columns,
            [{"symbol": "AAA", "time": utc_time("00:00"), "close": close}],
        )
        candles_table.upsert(df, rank=[df["close"].cast("bigint")])
    assert collect_rows(candles_table.read().select("close")) == [(3.0,)]


def test_interrupted_compaction_preserves_all_keys(facts, upsert, monkeypatch):
    upsert(
        make_trade_row(1, utc_time("00:00")),
        make_trade_row(2, utc_time("00:00")),
        make_trade_row(1, utc_time("00:00"), symbol="BBB"),
    )
    upsert(
        make_trade_row(1, utc_time("00:00"), 11),
        make_trade_row(1, utc_time("00:00"), 12, "BBB"),
    )
    expected = [
        make_trade_row(1, utc_time("00:00"), 11),
        make_trade_row(2, utc_time("00:00")),
        make_trade_row(1, utc_time("00:00"), 12, "BBB"),
    ]

    original_write = PartitionedDataset.write
    existing_files = list_parquet_files(Path(facts.root.path))

    def simulate_partial_write(*args, **kwargs):
        original_write(*args, **kwargs)
        for file_path in list_parquet_files(Path(facts.root.path)) - existing_files:
            if "symbol_key=AAA" in file_path:
                Path(facts.root.path, file_path).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedDataset, "write", simulate_partial_write)
        facts.compact()
    assert_rows_equal(facts.read(), expected)
    assert_rows_equal(facts.read(symbols=["AAA"]), expected[:2])

    facts.compact()
    assert_rows_equal(facts.read_unmerged().select(*FACT_TRADES.columns), expected)


def test_read_prunes_partitions(facts, upsert):
    upsert(
        *(
            make_trade_row(1, utc_time("12:00", day), symbol=symbol)
            for day in (1, 2, 3)
            for symbol in ("AAA", "BBB")
        )
    )
    df = facts.read(Period.of_day(date(2026, 1, 2)), ["BBB", "NONE"])
    assert_rows_equal(df, [make_trade_row(1, utc_time("12:00", day=2), symbol="BBB")])
    assert [
        Path(path).match("date=2026-01-02/*/symbol_key=BBB/*")
        for path in df.inputFiles()
    ] == [True]


def test_read_is_lazy_and_pushes_down_symbol_filter(spark, facts, upsert):
    upsert(
        make_trade_row(1, utc_time("00:00")),
        make_trade_row(1, utc_time("00:00", day=2)),
    )
    upsert(make_trade_row(2, utc_time("00:00")))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building a read")
    plan = get_query_plan(facts.read().filter("symbol = 'AAA'"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("building a read") == []
    assert plan.count("EqualTo(symbol,AAA)") == plan.count("PushedFilters") == 2


def test_last_write_wins_after_clock_rollback(store, upsert, monkeypatch):
    upsert(make_trade_row(1, utc_time("00:00"), price=1))
    monkeypatch.setattr(tables, "clock", SimpleNamespace(time_ns=lambda: 0))
    for price in (2, 3):
        store.table(FACT_TRADES).upsert(
            create_dataframe(
                store.spark,
                FACT_TRADES.columns,
                [make_trade_row(1, utc_time("00:00"), price)],
            )
        )
        assert_rows_equal(store.read(FACT_TRADES).select("price"), [(price,)])


def test_merge_recent_limits_file_count_without_rewriting_older_files(
    spark, facts, upsert
):
    minute_df = create_dataframe(spark, BAR_KEY, [("AAA", utc_time("00:00"))])
    input_files = []
    for trade_id in range(6):
        deletes_df = (
            create_dataframe(
                spark, FACT_TRADES.columns, [make_trade_row(0, utc_time("00:00"))]
            )
            if trade_id == 4
            else None
        )
        upsert(
            make_trade_row(trade_id, utc_time("00:00")),
            make_trade_row(trade_id, utc_time("00:00"), symbol="BBB"),
            replacing=deletes_df,
        )
        if trade_id % 3 == 2:
            facts.merge_recent(3)
        input_files.append(set(facts.read_minutes(minute_df).inputFiles()))
    assert (
        list(map(len, input_files)) == [1, 2, 1, 2, 3, 2]
        and input_files[2] < input_files[5]
    )
    assert_rows_equal(
        facts.read_minutes(minute_df).select("trade_id"),
        [(trade_id,) for trade_id in range(1, 6)],
    )


def test_read_minutes_handles_non_contiguous_minutes(spark, store):
    timestamps = [
        utc_time(f"{hour:02}:30", day) for day in (1, 2) for hour in range(24)
    ]
    bars_table = store.table(SPREAD_BARS)
    bars_table.upsert(
        create_dataframe(
            spark,
            SPREAD_BARS.columns,
            [(symbol, time, 1.0) for time in timestamps for symbol in "AB"],
        )
    )
    expected_keys = [("A", time) for time in timestamps if time.hour != 5]
    minutes_df = create_dataframe(
        spark, BAR_KEY, [*expected_keys, ("A", utc_time("00:00", day=9))]
    )
    assert_rows_equal(
        bars_table.read_minutes(minutes_df).select(*BAR_KEY), expected_keys
    )


def test_lake_round_trips_arbitrary_symbols(spark, lake):
    symbols = ["AAA", "aaa", "007", "1E3", "é/ネ=%41 ", *RARE_SYMBOLS]
    lake.append(
        TRADES,
        create_dataframe(
            spark,
            RAW_SCHEMAS[TRADES],
            [trade(1, utc_time("00:00"), symbol=symbol) for symbol in symbols],
        ),
        "1",
    )
    assert_rows_equal(
        lake.raw(TRADES).select("symbol"), [(symbol,) for symbol in symbols]
    )
    assert_rows_equal(
        lake.raw(TRADES, symbols=["*", "007"]).select("symbol"), [("*",), ("007",)]
    )


def test_lake_pushes_down_candle_time_filter(spark, lake):
    late_candle = {
        **candle(utc_time("23:59")),
        "event_time": "2026-01-03 00:00:00.000000",
    }
    lake.append(
        KLINES,
        create_dataframe(
            spark, RAW_SCHEMAS[KLINES], [late_candle, candle(utc_time("00:00", day=2))]
        ),
        "import",
    )
    df = lake.raw(KLINES, Period.of_day(date(2026, 1, 1)))
    assert collect_rows(df.select("open_time")) == [("2026-01-01 23:59:00",)]
    assert "GreaterThanOrEqual(open_time,2026-01-01" in get_query_plan(df)


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_settings(spark, {"spark.tickframe.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.tickframe.example", None) == "on"
    assert spark.conf.get("spark.tickframe.example", None) is None


def test_flat_lake_pushes_down_filters_and_prunes_columns(spark, odd_archive):
    plan = get_query_plan(
        Archive(spark, odd_archive)
        .raw(TRADES, Period.since("2026-01-01"), ["AAA"])
        .select("price")
    )
    assert (
        "EqualTo(symbol,AAA)" in plan
        and "GreaterThanOrEqual(event_time,2026-01-01" in plan
    )
    assert "quantity" not in plan


def test_flat_lake_accepts_json_field_names_for_candle_columns(spark, tmp_path):
    candles_df = create_dataframe(
        spark, RAW_SCHEMAS[KLINES], [candle(utc_time("00:00"))]
    )
    candles_df.withColumnsRenamed(JSON_MEMBER_BY_COLUMN).write.parquet(
        str(tmp_path / "klines")
    )
    assert_rows_equal(
        FlatLake(spark, {KLINES: str(tmp_path / "klines")}).raw(KLINES),
        collect_rows(candles_df),
    )


def test_read_rejects_layout_without_segments(facts):
    Path(facts.root.path, "date=2026-01-01", "symbol=AAA").mkdir(parents=True)
    with pytest.raises(ValueError, match="layout"):
        facts.read()


def test_workspace_rejects_deletes_outside_its_root(spark, tmp_path):
    workspace = Workspace(spark, parent=str(tmp_path))
    for external_path in (
        str(tmp_path),
        workspace.folder("../other"),
        f"{workspace.root.path}-other/x",
    ):
        with pytest.raises(ValueError):
            workspace.remove([external_path])


def test_workspace_requires_shared_directory_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert Workspace(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).root.path.startswith("hdfs:///shared/tick")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Workspace(make_cluster_session({}))
