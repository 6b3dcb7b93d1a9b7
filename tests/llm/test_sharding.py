import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tickframe.llm.flow import FlowNetwork
from tickframe.llm.queries import read_table, resharded_documents
from tickframe.llm.sharding import plan_transfers, reshard, with_file_numbers

SHARDED_DOCS_SCHEMA = "doc_id long, text string, was int"


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=4), min_size=4, max_size=4
    )
)
def test_flow_solver_finds_min_cost_assignment(costs):
    network = FlowNetwork()
    arcs = [
        network.add(row, ~column, 1, costs[row][column])
        for row in range(4)
        for column in range(4)
    ]
    for node in range(4):
        network.add("source", node, 1)
        network.add(~node, "sink", 1)
    network.solve("source", "sink")
    min_cost = min(
        sum(costs[row][column] for row, column in enumerate(order))
        for order in permutations(range(4))
    )
    assert (
        sum(arc.flow for arc in arcs),
        sum(arc.flow * arc.cost for arc in arcs),
    ) == (4, min_cost)


@given(
    st.dictionaries(st.integers(-1, 8), st.integers(1, 50)),
    st.lists(st.integers(0, 90), min_size=1, max_size=8),
)
def test_transfer_plan_moves_only_bytes_over_capacity(sizes, capacities):
    if sum(sizes.values()) > sum(capacities):
        with pytest.raises(ValueError, match="do not fit"):
            plan_transfers(sizes, capacities)
        return
    sent, received, moved = Counter(), Counter(), 0
    for src, start, end, dst in plan_transfers(sizes, capacities):
        assert start == sent[src] < end
        sent[src], received[dst], moved = (
            end,
            received[dst] + end - start,
            moved + (src != dst) * (end - start),
        )
    capacity_by_shard = dict(enumerate(capacities))
    assert sent == Counter(sizes) and all(
        size <= capacity_by_shard[dst] for dst, size in received.items()
    )
    assert moved == sum(
        max(size - capacity_by_shard.get(src, 0), 0) for src, size in sizes.items()
    )


def test_balances_shard_sizes_with_edge_case_rows(spark, rng, tmp_path):
    rows = [
        (doc_id, generate_prose(rng, 40), rng.choice([0, 0, 0, 0, 1, 9, None]))
        for doc_id in range(900)
    ]
    rows += [(None, text, 2) for text in EDGE_CASE_TEXTS] + [rows[0]] * 300
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SHARDED_DOCS_SCHEMA), "shard", "block", "count"
    )
    result = reshard(
        docs, F.col("was"), 5, str(tmp_path / "new"), block_bytes=20_000
    ).rows
    expected = [(*row, "mine", len((row[1] or "").encode()) + 16) for row in rows]
    assert_rows_equal(result.select("doc_id", "text", "was", "block", "size"), expected)
    sizes = get_shard_sizes(result.collect())
    assert (
        sorted(sizes) == list(range(5))
        and max(sizes.values()) - min(sizes.values()) <= 5016
    )


def test_only_affected_shards_are_rewritten(spark, tmp_path):
    rows = [
        (doc_id, "x" * 84, old_shard)
        for doc_id, old_shard in enumerate([0] * 10 + [1] * 16 + [2] * 9)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SHARDED_DOCS_SCHEMA), "shard"
    )
    result = reshard(docs, F.col("was"), [1000] * 4, str(tmp_path / "new"))
    assert get_shard_sizes(result.rows.collect()) == {0: 1000, 1: 1000, 2: 900, 3: 600}
    assert result.affected == {1, 3} and result.rows.filter("shard != was").count() == 6
    assert sorted(
        shard_dir.name for shard_dir in (tmp_path / "new").glob("shard=*")
    ) == ["shard=1", "shard=3"]


def test_files_are_numbered_by_name(spark, tmp_path):
    for doc_id, name in enumerate("ba"):
        documents(spark, [(doc_id, name)]).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
    assert_rows_equal(
        with_file_numbers(spark.read.parquet(f"{tmp_path}/*")),
        [(0, "b", 1), (1, "a", 0)],
    )


def test_empty_input_returns_no_rows_and_writes_no_files(spark, tmp_path):
    docs = with_file_numbers(documents(spark, []))
    assert (
        reshard(docs, F.col("old_shard"), 3, str(tmp_path / "new")).rows.collect() == []
    )
    assert not (tmp_path / "new").exists()


def test_query_preserves_every_document(spark, sample):
    result = resharded_documents(spark, sample).collect()
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, sample, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    sizes = get_shard_sizes(result)
    assert set(sizes) <= set(range(40))
    assert max(sizes.values()) <= sum(sizes.values()) / 40 + max(
        row.size for row in result
    )
