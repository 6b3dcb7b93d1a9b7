from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_words,
    generate_prose,
    split_words,
)
from tickframe.llm.jaccard_join import JaccardJoin
from tickframe.llm.queries import similar_documents
from tickframe.llm.queries_sql import SIMILAR_DOCUMENTS
from tickframe.llm.shingles import Similarity, choose_prefix_match_count


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def brute_force(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    edges = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in edges:
        min_label, max_label = sorted((components[a], components[b]))
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
    return shingle_sets, edges, components


@pytest.mark.parametrize(
    ("similarity", "crowd"), [(Similarity(4, 85), 3), (Similarity(1, 60), 0)]
)
def test_edges_and_components_match_brute_force(spark, rng, similarity, crowd):
    base_doc = generate_words(rng, 120)
    long_doc = generate_words(rng, 20_000)
    vocabulary = generate_words(rng, 14)
    revisions = [generate_words(rng, 150)]
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], rng.randint(1, 3)))
    sequences = [
        *revisions,
        *(apply_random_edits(rng, base_doc, 1 + i % 4) for i in range(160)),
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    sequences += [rng.sample(vocabulary, rng.randint(1, 12)) for _ in range(60)]
    # Boundary cases: 17 of 20 shared shingles is exactly the 85% threshold; 16 of 20 is below it.
    sequences += [long_doc[:23], long_doc[:20], long_doc[100:123], long_doc[100:119]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, sequences),
        "one two THREE",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -9), (-9, texts[0])]
    join = JaccardJoin(
        documents(spark, rows, "size", "node", "group"),
        similarity,
        50_000,
        crowd,
        tile=8,
    )

    shingle_sets, edges, components = brute_force(rows, similarity)
    canonical_ids = {
        a: min(
            b
            for b in shingle_sets
            if b == a or shingle_sets[a] and shingle_sets[a] == shingle_sets[b]
        )
        for a in shingle_sets
    }
    assert_rows_equal(
        join.components(),
        [
            (doc_id, len(doc_shingles), components[doc_id])
            for doc_id, doc_shingles in shingle_sets.items()
        ],
    )
    assert_rows_equal(
        join.members(),
        [
            (doc_id, len(doc_shingles), canonical_ids[doc_id])
            for doc_id, doc_shingles in shingle_sets.items()
        ],
    )
    assert_rows_equal(
        join.links(),
        [
            (a, b, jaccard)
            for (a, b), jaccard in edges.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_prefix_is_extended_only_when_candidate_cost_exceeds_probe_cost():
    assert (
        choose_prefix_match_count(np.array([1, 1, 10_000, 10_000]), base=2, size=20)
        == 1
    )
    assert choose_prefix_match_count(np.full(50, 100), base=5, size=200) > 3


def test_keeps_one_row_per_component_and_preserves_columns(spark, rng):
    text_a, text_b, text_c = (generate_prose(rng, 80) for _ in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    deduplicated = JaccardJoin(documents(spark, rows, "key", "id")).one_per_component()
    assert_rows_equal(
        deduplicated,
        [
            (*row, "mine", "mine")
            for row in [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, "")]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(similar_documents(spark, sample), sample, SIMILAR_DOCUMENTS)
