from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tickframe.sources.workspace import Workspace

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
INTERNAL_COLUMN_NAMES = (
    "id",
    "key",
    "group",
    "node",
    "block",
    "views",
    "quality",
    "epoch",
    "file",
    "_stowed_0",
    "a.b `c`",
)


@pytest.fixture
def corpus(spark, rng, tmp_path):
    """Write a corpus with low-quality, duplicate and contaminated documents (ids 100 and up) and edge-case rows."""
    benchmark_text = " ".join(generate_words(rng, 15))
    texts = {doc_id: generate_prose(rng, 120) for doc_id in range(100)}
    texts |= {
        doc_id: "### ".join(generate_words(rng, 100)) for doc_id in range(100, 140)
    }
    texts |= {200: texts[1], 201: texts[2] + " more"}
    texts |= {
        300: f"{generate_prose(rng, 90)} {benchmark_text}.",
        301: f"{generate_prose(rng, 900)} {benchmark_text}.",
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, generate_prose(rng, 20_000)]
    ] + [rows[3]]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, DOCS_SCHEMA), "kept", "copies", "n_hit"
        ),
        "labels": spark.createDataFrame(
            [(i, int(i < 100), 0) for i in range(20, 130)], LABELS_SCHEMA
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), texts, benchmark_text


def test_each_stage_preserves_columns_and_returns_expected_rows(spark, corpus):
    data_dir, texts, benchmark_text = corpus
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = Workspace(spark).pin(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes or name == "sharding"
        results.append(docs.collect())
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows if row.doc_id) for rows in results
    )

    assert filtered.keys() == texts.keys() - {0, *range(100, 140)}
    assert deduplicated == Counter(filtered.keys() - {200, 201})
    assert decontaminated == deduplicated - Counter([300])
    cleaned_row = next(row for row in results[2] if row.doc_id == 301)
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        texts[301].replace(benchmark_text, ""),
        len(texts[301]) - len(benchmark_text),
    )
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed and len(
        {(row.shard, row.slot) for row in results[4]}
    ) == len(results[3])
    assert {(row.kept, row.copies, row.n_hit) for row in results[4]} == {("mine",) * 3}


@pytest.fixture
def odd_rows(rng):
    """Return edge-case rows: a null in each column, blank and very long texts, a duplicate text and a duplicate row."""
    duplicate_text = generate_prose(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = [
        (doc_id, text, "en", "s0", len(text or ""))
        for doc_id, text in enumerate(texts, 1000)
    ]
    for null_index in range(5):
        complete_row = (2000 + null_index, generate_prose(rng, 120), "en", "s1", 800)
        rows.append((*complete_row[:null_index], None, *complete_row[null_index + 1 :]))
    return [*rows, rows[-1]]


@pytest.fixture
def alone(spark, corpus, odd_rows):
    """Return a function that runs one stage on the edge-case rows and counts the occurrences of each output row.

    The stage runs in isolation because upstream stages might otherwise filter these rows out.
    """

    def run_stage(stage):
        docs = Workspace(spark).pin(
            with_conflicting_columns(
                spark.createDataFrame(odd_rows, DOCS_SCHEMA).coalesce(2),
                *INTERNAL_COLUMN_NAMES,
            )
        )
        result = Workspace(spark).pin(stage(spark, docs, corpus[0]))
        column_count = len(docs.columns)
        rows = result.collect()
        assert result.dtypes[:column_count] == docs.dtypes
        assert {value for row in rows for value in row[5:column_count]} == {"mine"}
        return Counter(row[:5] for row in rows)

    return run_stage


def test_classifier_keeps_edge_case_rows_when_none_are_labelled(alone, odd_rows):
    assert alone(corpus_pipeline.keep_good) == Counter(odd_rows)


def test_deduplication_drops_only_duplicate_edge_case_rows(alone, odd_rows):
    later_duplicate = odd_rows[len(EDGE_CASE_TEXTS) + 2]
    assert alone(corpus_pipeline.drop_near_duplicates) == Counter(
        set(odd_rows) - {later_duplicate}
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_benchmark_text, corpus_pipeline.shard]
)
def test_decontamination_and_sharding_preserve_edge_case_rows(alone, odd_rows, stage):
    assert alone(stage) == Counter(odd_rows)


def test_mix_samples_edge_case_rows_from_small_sources_twice_and_others_once_or_twice(
    alone, odd_rows
):
    output_counts = alone(corpus_pipeline.mix)
    input_counts = Counter(odd_rows)
    assert output_counts.keys() == input_counts.keys()
    assert all(
        output_counts[row] / count in ((1, 2) if row[3] == "s0" else (2,))
        for row, count in input_counts.items()
    )


def test_empty_input_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
