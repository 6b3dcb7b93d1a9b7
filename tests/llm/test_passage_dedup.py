import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_words,
    generate_prose,
    split_words,
)
from tickframe.llm.chaining import Aligner, build_chains
from tickframe.llm.passage_dedup import PassageSearch, remove_repeated_passages
from tickframe.llm.queries import read_table, repeated_passages
from tickframe.sources.workspace import Workspace


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_sound_and_complete(result, rows):
    """Assert that each passage nearly matches an earlier source and all 50-grams from earlier texts are removed."""
    words_by_id = {doc_id: split_words(ascii_lower(text)) for doc_id, text in rows}
    seen = set()
    assert result.keys() == words_by_id.keys()
    for doc_id in sorted(words_by_id, key=lambda x: (x is None, x)):
        words, row = words_by_id[doc_id], result[doc_id]
        removed = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        assert {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        } <= removed
        seen.update(windows)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(ascii_lower(row.clean_text)) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        for start, end, source_id, source_start, source_end, edits in row.passages:
            target = words[start:end]
            source = words_by_id[source_id][source_start:source_end]
            assert doc_id is None or source_id < doc_id
            assert len(target) >= 50 and 5 * edits <= max(len(target), len(source))
            assert (
                target == source
                or len(target) > 1000
                or edit_distance(target, source) <= edits
            )


@given(
    st.sets(
        st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=14,
    )
)
def test_first_chain_is_optimal_and_each_match_is_in_exactly_one_chain(matches):
    def gap_penalty(left, right):
        gaps = right[0] - left[0] - left[2], right[1] - left[1] - left[2]
        return 0.1 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in sorted(matches):
        best_scores[match] = match[2] + max(
            [
                0,
                *(
                    score - gap_penalty(prev, match)
                    for prev, score in best_scores.items()
                ),
            ]
        )
    chains = list(build_chains(list(matches), 0.1))
    score = sum(match[2] for match in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@given(
    st.lists(st.integers(0, 2), max_size=10), st.lists(st.integers(0, 2), max_size=10)
)
def test_gap_cost_equals_edit_distance(left, right):
    chain = [(0, 0, 1), (len(left) + 1, len(right) + 1, 1)]
    (passage,) = Aligner().align(chain, [7, *left, 8], [7, *right, 8])
    assert passage == (0, len(left) + 2, 0, len(right) + 2, edit_distance(left, right))


def test_batched_search_finds_same_passages(spark, rng, monkeypatch):
    texts = []
    for _ in range(20):
        source = generate_words(rng, 54)
        texts += [
            source,
            ["changed" if i % 5 == 4 else word for i, word in enumerate(source)],
        ]
    materialized_columns = []
    original_settle = Workspace.settle
    monkeypatch.setattr(
        Workspace,
        "settle",
        lambda self, df: materialized_columns.append(df.columns)
        or original_settle(self, df),
    )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = remove_repeated_passages(
        docs, PassageSearch(wave_bytes=1000), 8000
    ).collect()
    passages_by_id = {
        row.doc_id: [tuple(passage) for passage in row.passages]
        for row in result
        if row.passages
    }
    assert passages_by_id == {
        doc_id: [(0, 54, doc_id - 1, 0, 54, 10)] for doc_id in range(1, len(texts), 2)
    }
    assert sum("edits" in columns for columns in materialized_columns) > 1


def test_removes_only_exact_and_near_duplicate_passages(spark, rng):
    def pad_passage(words):
        return " ".join([*generate_words(rng, 70), *words, *generate_words(rng, 70)])

    passage, fragmented, short_passage, long_passage = (
        generate_words(rng, count) for count in (200, 55, 40, 30_000)
    )
    rows = [
        (0, pad_passage(passage)),
        *(
            (doc_id, pad_passage(apply_random_edits(rng, passage, 14)))
            for doc_id in range(1, 21)
        ),
    ]
    rows += [
        (30, pad_passage(fragmented[:45])),
        (31, pad_passage(fragmented[10:])),
        (32, pad_passage(fragmented)),
        (33, pad_passage(fragmented)),
    ]
    rows += [
        (40, pad_passage(short_passage)),
        (41, pad_passage(short_passage)),
        (42, pad_passage(generate_words(rng, 60) * 2)),
    ]
    rows += [
        (50, " ".join(long_passage)),
        (51, " ".join(long_passage[9000:] + long_passage[:8000])),
        (None, pad_passage(passage)),
    ]
    rows += [*enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 100), rows[0], rows[1]]
    docs = documents(spark, rows, "block", "passages", "start")
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(docs, block_bytes=40_000).collect()
    }

    assert_sound_and_complete(result, rows)
    assert all(185 <= result[doc_id].n_removed <= 215 for doc_id in range(1, 21))
    assert not any(result[doc_id].n_removed for doc_id in (0, 30, 31, 40, 41, 42, 50))
    assert (result[33].n_removed, result[51].n_removed) == (55, 29_000)


@pytest.mark.parametrize("search", [PassageSearch(), PassageSearch(tile_texts=2)])
def test_edited_passage_matches_source_when_fragments_occur_earlier(spark, rng, search):
    texts = []
    for _ in range(8):
        passage = generate_words(rng, 55)
        texts += [
            passage[:45],
            passage[10:],
            passage,
            [*passage[:27], "changed", *passage[28:]],
        ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            documents(spark, rows), search, 4000
        ).collect()
    }

    assert_sound_and_complete(result, rows)
    for doc_id, target in enumerate(texts):
        distances = [edit_distance(target, source) for source in texts[:doc_id]]
        expected = [
            (0, 55, source_id, 0, 55, edits)
            for source_id, edits in enumerate(distances)
            if edits < 10
        ]
        assert len(expected) == (doc_id % 4 == 3)
        assert [tuple(passage) for passage in result[doc_id].passages] == expected


def test_finds_all_short_passages_near_edit_threshold(spark, rng):
    def apply_edits(words, positions, edit_fn):
        return [
            token
            for i, word in enumerate(words)
            for token in (edit_fn(word) if i in positions else [word])
        ]

    pairs = []
    for length in (50, 51, 55, 60, 75, 100):
        edits, inner_positions = length // 5, range(1, length - 1)
        patterns = [range(step - 1, length - 1, step)[:edits] for step in range(4, 9)]
        patterns += [
            inner_positions[:edits],
            inner_positions[20 : 20 + edits],
            *(rng.sample(inner_positions, edits) for _ in range(4)),
        ]
        for positions in patterns:
            for edit_fn in (
                lambda word: ["changed"],
                lambda word: [word, "added"],
                lambda word: [],
            ):
                source = generate_words(rng, length)
                pairs.append((source, apply_edits(source, positions, edit_fn)))
    pairs = [(source, target) for source, target in pairs if len(target) >= 50]
    texts = [
        [*generate_words(rng, 30), *words, *generate_words(rng, 30)]
        for pair in pairs
        for words in pair
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            documents(spark, rows), block_bytes=40_000
        ).collect()
    }

    assert_sound_and_complete(result, rows)
    assert all(5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs)
    assert [doc_id for doc_id, _ in rows if result[doc_id].n_removed] == list(
        range(1, len(rows), 2)
    )


def test_passages_with_every_fifth_word_edited_match_their_sources_at_scale(spark, rng):
    texts = []
    for _ in range(2000):
        source = generate_words(rng, 54)
        texts += [
            source,
            ["changed" if i % 5 == 4 else word for i, word in enumerate(source)],
        ]
    result = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    passages_by_id = {
        row.doc_id: [tuple(passage) for passage in row.passages]
        for row in result
        if row.passages
    }
    assert passages_by_id == {
        doc_id: [(0, 54, doc_id - 1, 0, 54, 10)] for doc_id in range(1, len(texts), 2)
    }


def test_deduplicates_passage_shared_by_texts_with_same_id(spark, rng):
    shared = generate_prose(rng, 60)
    result = remove_repeated_passages(
        documents(spark, [(1, f"A {shared}"), (1, f"B {shared}")])
    ).collect()
    assert sorted(row.n_removed for row in result) == [0, 60]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [
        row.clean_text
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    ] == [""] * len(rows)


def test_query_is_sound_and_complete(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_sound_and_complete(
        {row.doc_id: row for row in repeated_passages(spark, sample).collect()}, rows
    )
