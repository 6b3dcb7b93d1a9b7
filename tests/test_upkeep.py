"""Tests for retention policies, small-file compaction in the lake and the storage size report."""

import pytest

from tests.building import utc_time, create_dataframe
from tests.comparing import collect_rows
from tickframe.schemas import FACT_INSERT_SCHEMA, FACT_TRADES, TRADE_BARS
from tickframe.sources.tables import Store

STREAM_ID = "00000000-0000-0000-0000-000000000001"


def test_persisted_retention_policy_filters_expired_trades(spark, tmp_path):
    def make_inserts_df(*rows: tuple):
        return create_dataframe(
            spark,
            FACT_INSERT_SCHEMA,
            [
                (2**62, "AAA", event_time, 1, 1.0, quantity, "BUY")
                for event_time, quantity in rows
            ],
        )

    def read_quantities(now: str) -> list:
        return sorted(
            collect_rows(
                Store(spark, str(tmp_path), now).read(FACT_TRADES).select("quantity")
            )
        )

    facts = Store(spark, str(tmp_path), "2026-01-03 12:00:00").table(FACT_TRADES)
    facts.load_history(
        make_inserts_df((utc_time("12:00"), 1), (utc_time("00:00", day=9), 2)),
        "insert_id",
    )
    facts.retain(5)
    facts.retain(2)
    facts.upsert(
        make_inserts_df((utc_time("11:59:59.999"), 3), (utc_time("00:00", day=9), 4))
    )
    for _ in range(2):
        assert read_quantities("2026-01-03 12:00:00") == [(1,), (4,)]
        assert read_quantities("2026-01-03 12:00:00.001") == [(4,)]
        facts.compact()
    next_day_facts = Store(spark, str(tmp_path), "2026-01-04").table(FACT_TRADES)
    assert f"{facts.root.path}/date=2026-01-01" in next_day_facts.obsolete()
