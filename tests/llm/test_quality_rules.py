import re
from collections import Counter

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    split_words,
)
from tickframe.llm.quality_rules import clean_lines
from tickframe.llm.queries import read_table, rule_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark, rng):
    fragments = ["a", "A", "b#", "😀", " ", " ", "\n", "\r\n", "\t", "\x0b", "<|>"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_prose(rng, 60_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(80)]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    result = clean_lines(documents(spark, rows, "N_WORDS", "kept", "a.b"))
    expected = [(doc_id, "mine", *brute_force(text)) for doc_id, text in rows]
    assert_rows_equal(result.select("doc_id", "`a.b`", *METRIC_COLUMNS), expected)


def test_removes_failing_lines_and_rejects_documents_with_most_text_removed(spark, rng):
    body = generate_prose(rng, 60)
    menu = " | ".join(generate_words(rng, 90))
    bad_lines = [
        "Home | News | About us.",
        "All Rights Reserved.",
        "no mark here",
        "BUY!! NOW!! $$$",
        " Read more",
    ]
    rows = [
        (1, "\n".join([*bad_lines, "", body])),
        (2, f"{menu}\n{body}"),
        (3, body),
        (4, generate_prose(rng, 49)),
        (5, None),
    ]
    result = {row.doc_id: row for row in clean_lines(documents(spark, rows)).collect()}
    expected_rules = [
        "navigation",
        "boilerplate",
        "punctuation",
        "punctuation",
        "navigation",
    ]
    assert list(map(tuple, result[1].removed_lines)) == list(enumerate(expected_rules))
    assert result[1].lost_chars == len("".join("".join(bad_lines).split()))
    assert [result[doc_id].clean_text for doc_id in (1, 2, 3, 5)] == [
        f"\n{body}",
        body,
        body,
        "",
    ]
    assert [doc_id for doc_id, row in sorted(result.items()) if row.kept] == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_query_matches_labels_without_shuffles_or_python_udfs(spark, data_sets):
    data_dir = str(data_sets / "sf0.01")
    verdicts = rule_verdicts(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(verdicts))
    labelled = verdicts.filter("n_words >= 50").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labelled.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )
