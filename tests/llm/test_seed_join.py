import tracemalloc

import numpy as np
import pytest

from tickframe.llm.passage_dedup import PassageSearch
from tickframe.llm.seed_join import SeedJoin

JOIN = PassageSearch().join
CONTEXT_WIDTH = 2 * JOIN.reach + JOIN.seed_words


def build_open_contexts(words, tiles):
    contexts = np.zeros(len(words), JOIN._context)
    contexts["words"], contexts["tile"], contexts["base"] = (
        words,
        tiles,
        np.arange(len(words)),
    )
    contexts["open"] = contexts["restarts"] = True
    return contexts


def measure_pairs_and_peak_memory(contexts):
    tracemalloc.start()
    try:
        pairs = {
            tuple(pair)
            for batch in JOIN._alignments(contexts)
            for pair in np.unique(batch[:, :2], axis=0)
        }
        return pairs, tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_aligns_many_near_duplicates_within_memory_limit():
    words = np.repeat(
        np.random.default_rng(7).integers(2, 2**32, (1000, CONTEXT_WIDTH)), 2, axis=0
    )
    words[1::2, 10::20] = 1
    pairs, peak_mib = measure_pairs_and_peak_memory(
        build_open_contexts(words, np.arange(2000) // 2)
    )
    assert pairs == {(target, target - 1) for target in range(1, 2000, 2)}
    assert peak_mib < 60


def test_large_tile_peak_memory_is_a_small_multiple_of_input_size():
    words = np.random.default_rng(7).integers(1, 2**32, (16_000, CONTEXT_WIDTH))
    words[:, JOIN.reach : JOIN.reach + JOIN.seed_words] = 1
    words[-1, 70:130] = words[0, 70:130]
    contexts = build_open_contexts(words, 0)
    pairs, peak_mib = measure_pairs_and_peak_memory(contexts)
    assert pairs == {(len(words) - 1, 0)}
    assert peak_mib < 7 * contexts.nbytes / 2**20


@pytest.mark.parametrize(
    "search", [PassageSearch(), PassageSearch(30, 0.7), PassageSearch(80, 0.9)]
)
def test_candidate_pruning_preserves_all_alignments(rng, monkeypatch, search):
    def generate_flank_pair(edit_rate):
        source = [rng.randint(1, 500) for _ in range(rng.randint(0, join.reach))]
        edits = [
            rng.choice([[], [501], [word, 502]]) if rng.random() < edit_rate else [word]
            for word in source
        ]
        return [
            (words + [0] * join.reach)[: join.reach]
            for words in (source, sum(edits, []))
        ]

    join, rows = search.join, []
    for _ in range(1500):
        edit_rate = rng.uniform(0.5, 4) * (1 - join.min_identity)
        rows += [
            left[::-1] + [503] * join.seed_words + right
            for left, right in zip(
                generate_flank_pair(edit_rate), generate_flank_pair(edit_rate)
            )
        ]
    words = np.array(rows, np.uint32)
    max_edits = round(2 * join.min_words * (1 - join.min_identity))
    pairs = np.array(
        [(target, target - 1, max_edits) for target in range(1, len(rows), 2)]
    )
    alignments = join._aligned(words, pairs)
    candidate_mask = join._possible(words, pairs)
    assert len(np.unique(alignments[:, 0])) > 100 and (~candidate_mask).sum() > 100

    monkeypatch.setattr(
        SeedJoin, "_possible", lambda self, words, pairs: np.ones(len(pairs), bool)
    )
    assert alignments.tolist() == join._aligned(words, pairs).tolist()
