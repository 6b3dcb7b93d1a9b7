"""Compare exactly specified query columns with DuckDB reference SQL on a sample corpus plus edge-case rows."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tickframe.llm.queries import read_table, rule_verdicts, source_mix, url_verdicts
from tickframe.llm.queries_sql import SOURCE_TARGETS, URL_RULE_MATCHES, WORD_STATISTICS

# These URLs are synthetic test data.
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "http://EXAMPLE.org/es/a?b://c",
    "http://notexample.org/es/",
    "http://a.example.org/en/12#top",
    "http://org?/",
    "http://É.com:80/de/",
    "://com/fr/\nx",
)


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    sources = (None, "", "\uffff", "😀")
    doc_rows = [
        (i or None, text, None, sources[i % 4], None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_rows = {
        "documents": doc_rows,
        "pages": [(i or None, url, None) for i, url in enumerate(EDGE_CASE_URLS)],
    }
    for name, rows in extra_rows.items():
        table = read_table(spark, sample, name)
        table.union(spark.createDataFrame(rows * 2, table.schema)).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_hosts_paths_and_rules_match_reference_sql(spark, folder):
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    matches = (
        url_verdicts(spark, folder)
        .withColumn("verdict", rule_verdict)
        .drop("block_score")
    )
    assert_matches_sql(matches, folder, URL_RULE_MATCHES)


def test_word_statistics_match_reference_sql(spark, folder):
    counts = rule_verdicts(spark, folder).drop(
        "kept", "n_removed_lines", "lost_chars", "clean_sha256"
    )
    assert_matches_sql(counts, folder, WORD_STATISTICS)


def test_source_sizes_and_targets_match_reference_sql(spark, folder):
    assert_matches_sql(
        source_mix(spark, folder).drop("taken", "source", "copies"),
        folder,
        SOURCE_TARGETS,
    )
