from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
    with_conflicting_columns,
)
from tickframe.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from tickframe.llm.queries import source_mix
from tickframe.session import session_settings

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(result):
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        rows, epochs = rows_by_source[name], target // sizes[name] if sizes[name] else 0
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in rows
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_sources_meet_targets_regardless_of_partitioning(spark, rng):
    sources = ["hot"] * 12 + ["", "Z", "a", "a", "é", "\uffff", "😀", None]
    rows = [
        (doc_id, generate_prose(rng, rng.randint(1, 60)), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(1, None, "wordless"), (2, "w " * 9000, "long")]
        + rows[:9]
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "size", "group", "key"
    )
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    mixed = mix_sources(docs, weights)
    assert_meets_targets(mixed.collect())
    assert_rows_equal(
        mixed.select("doc_id", "size", "key"),
        [(row[0], len(split_words(row[1])), "mine") for row in rows],
    )
    assert (
        explode_epochs(mixed).agg(F.sum("size")).first()
        == mixed.agg(F.sum("taken")).first()
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            mix_sources(docs.repartition(5), weights), collect_rows(mixed)
        )


def test_sampling_favors_high_quality_documents_and_excludes_unweighted_sources(spark):
    docs = spark.range(4400).selectExpr(
        "id AS doc_id", "'one word' AS text", "if(id < 4000, 'a', 'b') AS source"
    )
    quality = F.get(
        F.lit([4.0, 1.0, None, float("nan")]), (F.col("doc_id") % 4).cast("int")
    )
    mixed = mix_sources(
        docs,
        spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA),
        quality,
        total_share=0.1,
    )
    sample_counts = dict(
        mixed.groupBy(F.when(F.col("source") == "a", F.col("doc_id") % 4))
        .sum("copies")
        .collect()
    )
    # With exponential sampling keys, the unsampled fraction at weight 4 is the fourth power of that at weight 1.
    assert 1 - sample_counts[0] / 1000 == pytest.approx(
        (1 - sample_counts[1] / 1000) ** 4, abs=0.08
    )
    assert (
        sample_counts[0] + sample_counts[1],
        sample_counts[2],
        sample_counts[3],
        sample_counts[None],
    ) == (440, 0, 0, 0)


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_query_meets_targets(spark, sample):
    assert_meets_targets(source_mix(spark, sample).collect())
