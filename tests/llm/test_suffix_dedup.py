import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    generate_prose,
)
from tickframe.llm.blocks import Blocks
from tickframe.llm.queries import read_table, repeated_bytes
from tickframe.llm.suffix_array import suffix_array
from tickframe.llm.suffix_dedup import remove_repeated_bytes


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup
        )


@given(st.lists(st.integers(1, 3), max_size=90), st.sampled_from([1, 2**28]))
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(("window", "common_count"), [(100, 2048), (100, 4), (13, 16)])
def test_deduplication_matches_brute_force(spark, rng, window, common_count):
    base_words = generate_words(rng, 300)
    line = generate_prose(rng, 16)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:9000] + long_text[:500],
        "q" * 99,
        "q" * 100,
        "q" * 101,
    ]
    texts += [" ".join(apply_random_edits(rng, base_words, i % 7)) for i in range(25)]
    texts += [generate_prose(rng, 9) + line + generate_prose(rng, 9) for _ in range(30)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (None, line * 2), (900, line[:60]), (901, line[60:])]
    rows += rows[10:20]
    docs = documents(spark, rows, "block", "key", "kept", "spans")
    assert_rows_equal(
        remove_repeated_bytes(docs, window, 30_000, common_count),
        brute_force(rows, window),
    )


def test_deduplicates_within_block_before_emitting_rows(spark, rng, monkeypatch):
    outputs, original_apply = [], Blocks.apply

    def apply_and_record(*args):
        outputs.append(original_apply(*args))
        return outputs[-1]

    monkeypatch.setattr(Blocks, "apply", apply_and_record)
    rows = list(enumerate([generate_prose(rng, 200)] * 100))
    assert_rows_equal(
        remove_repeated_bytes(documents(spark, rows), common_count=16),
        brute_force(rows, 100),
    )
    assert max(df.count() for df in outputs) == len(rows)


def test_keeps_shared_text_once_for_duplicate_doc_ids(spark, rng):
    shared = generate_prose(rng, 40)
    result = remove_repeated_bytes(
        documents(spark, [(1, f"A{shared}"), (1, f"B{shared}")])
    ).collect()
    assert sorted(len(row.kept) for row in result) == [1, 1 + len(shared.encode())]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    rows = map(
        tuple, read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 100)
    ]
    assert_rows_equal(repeated_bytes(spark, sample), expected)
