"""Tests for the array helpers and cross-block occurrence counting shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, ascii_lower, generate_words, split_words
from tickframe.llm.arrays import minimizers, mix64, union
from tickframe.llm.blocks import Blocks, KeyOccurrences, OccurrenceCounts
from tickframe.llm.texts import PhraseHasher, Texts, Words


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_union_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged = list(zip(*union(starts, starts + lengths)))
    assert [i for span in merged for i in range(*span)] == sorted(
        {start + offset for start, n in spans for offset in range(n)}
    )
    assert all(left[1] < right[0] for left, right in zip(merged, merged[1:]))


@given(st.lists(st.none() | st.text("aAb\x00é \n\t", max_size=40)))
def test_words_are_tokenized_and_hashed_on_all_bytes(texts):
    words = Words(Texts(pa.array(texts, pa.string()).cast(pa.binary())))
    expected = [
        word.encode() for text in texts for word in split_words(ascii_lower(text))
    ]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_phrase_hashes_are_position_independent():
    hashes = PhraseHasher(mix64(np.array([1, 2, 3, 1, 2, 1], np.uint64))).hashes(
        np.arange(5), 2
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_equal_windows_have_same_minimizer_across_slices():
    period = np.random.default_rng(0).integers(0, 50, 1001).astype(np.uint64)
    positions, run_bounds = minimizers(np.tile(period, 100), 20)
    offsets = np.repeat(positions, np.diff(run_bounds)) - np.arange(run_bounds[-1])
    assert (
        (offsets[1001:] == offsets[:-1001]).all()
        and 0 <= offsets.min()
        and offsets.max() < 20
    )


def test_counts_keys_and_finds_first_occurrences_across_blocks(spark, rng):
    rows = [
        (rng.randrange(-999, 999), " ".join(generate_words(rng, 30))) for _ in range(60)
    ]

    def extract_occurrences(block, _):
        words = Words(block.texts)
        return KeyOccurrences(
            words.hashes(),
            block.ranks[words.text_numbers()],
            np.arange(len(words.starts)),
        )

    def compute_word_stats(block, messages):
        occurrence_counts = OccurrenceCounts(
            "words", extract_occurrences(block, None), messages
        )
        words = Words(block.texts).spellings().cast(pa.string())
        return pa.table(
            [words, occurrence_counts.counts(), occurrence_counts.firsts()[0]],
            list("wnf"),
        )

    blocks = Blocks(documents(spark, rows), block_bytes=2000)
    result = blocks.apply(
        compute_word_stats,
        "w string, n long, f long",
        blocks.census("words", extract_occurrences),
    ).collect()
    counts = Counter(word for _, text in rows for word in text.split())
    first_doc_ids = {
        word: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for word in text.split()
    }
    assert blocks.count > 5
    assert set(map(tuple, result)) == {
        (word, n, first_doc_ids[word] if n > 1 else -1) for word, n in counts.items()
    }
