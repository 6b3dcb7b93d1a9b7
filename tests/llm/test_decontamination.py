import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_words,
    generate_prose,
)
from tickframe.llm.automaton import SuffixAutomaton
from tickframe.llm.decontamination import decontaminate
from tickframe.llm.queries import benchmark_overlap
from tickframe.llm.queries_sql import BENCHMARK_OVERLAP

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if item}
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    for end, (_, length) in enumerate(automaton.longest_matches(text), 1):
        assert length == max(
            size for size in range(end + 1) if text[end - size : end] in " ".join(items)
        )
    assert [automaton.lengths[state] for state in automaton.ends] == list(
        map(len, items)
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 2**20), (5, 150)])
def test_hits_match_brute_force(spark, rng, window, block_bytes):
    def generate_text(word_count):
        return " ".join(rng.choices(["a", "B,", "é", "7"], k=word_count))

    items = [
        (item_id, generate_text(rng.choice([3, 4, 6, 13, 14, 30])))
        for item_id in range(12)
    ]
    items += [
        (20, None),
        (21, " ... "),
        (None, "TWO"),
        (22, items[0][1]),
        items[1],
        (3, "ab ab"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000),
        *(generate_text(rng.randrange(40)) for _ in range(40)),
    ]
    texts += [
        f"{generate_prose(rng, rng.randrange(1, 400))} {text} {generate_text(3)}"
        for _, text in items
    ]
    texts += [text for _, text in items]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[0])]
    docs = documents(spark, rows, "found", "n_hit")
    result = decontaminate(
        docs,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, "mine", *brute_force(text, items, window)) for doc_id, text in rows
    ]
    assert_rows_equal(
        result.select(
            "doc_id", "found", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        expected,
    )


def test_removes_matched_spans_and_flags_contamination_at_five_percent(spark, rng):
    item = " ".join(generate_words(rng, 15))
    rows = [
        (0, f"Before: {item}, after."),
        (1, item + " x" * 285),
        (2, item + " x" * 286),
        (3, None),
    ]
    result = decontaminate(
        documents(spark, rows), spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    expected = [
        ("Before: , after.", 15, True),
        (" x" * 285, 15, True),
        (" x" * 286, 15, False),
        (None, 0, False),
    ]
    assert_rows_equal(
        result.select("clean_text", "longest_match", "contaminated"), expected
    )
    assert "Exchange" not in get_query_plan(result)


def test_empty_inputs_produce_no_hits(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert_rows_equal(
        decontaminate(documents(spark, [(1, "a b")]), empty_items).select(
            "n_hit", "clean_text"
        ),
        [(0, "a b")],
    )
    assert decontaminate(documents(spark, []), empty_items).collect() == []


def test_query_matches_reference_sql(spark, data_sets):
    data_dir = str(data_sets / "sf0.01")
    assert_matches_sql(benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP)
