"""Word shingle sets for adaptive prefix filtering, sorted in a single corpus-wide order, rarest first.

If two sets overlap by at least ``o``, the first ``m`` of their common shingles lie within the first ``size - o + m``
of either. A longer prefix can therefore require more matches, which helps when prefix shingles are frequent (Wang, Li
and Feng, 2012). ``m`` is chosen per set from the document frequencies of its shingles.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    concat_ranges,
)
from tickframe.llm.blocks import Block, Blocks, KeyOccurrences, OccurrenceCounts
from tickframe.llm.texts import PhraseHasher, Words

_SHINGLE_SETS_SCHEMA = "doc_id long, key long, size long, digest binary, shared array<long>, prefix int, matches int"
_MAX_PREFIX_MATCHES = 8


class Similarity(NamedTuple):
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted, distinct shingle hashes in one flat array, and the document offsets."""
        words = Words(block.texts)
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.words + 1, 1), 0
        )
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = lengths_to_offsets(counts).tolist()
        lengths = np.minimum(words.counts, self.words)[doc_idx]
        hashes = PhraseHasher(words.hashes()).hashes(
            concat_ranges(words.bounds[:-1], counts), lengths
        )
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        distinct_mask = mark_run_starts(doc_idx, hashes)
        return hashes[distinct_mask], np.searchsorted(
            doc_idx[distinct_mask], np.arange(len(offsets))
        )


def choose_prefix_match_count(
    other_doc_counts: np.ndarray, base: int, size: int
) -> int:
    """Choose the number of required prefix matches that minimizes a set's total probe and verification cost.

    ``other_doc_counts`` gives, for each shared shingle in order, the number of other documents containing it; the
    first ``base`` shingles form the shortest prefix. The probe cost is the total length of the prefix's posting lists.
    Each candidate accounts for ``m`` postings, which bounds the number of candidates, and verifying one costs the
    ``size`` of the set.
    """
    probe_costs = np.cumsum(other_doc_counts[: base + _MAX_PREFIX_MATCHES - 1])[
        base - 1 :
    ]
    max_candidates = np.minimum.accumulate(
        probe_costs / np.arange(1, len(probe_costs) + 1)
    )
    return int(np.argmin(probe_costs + max_candidates * size)) + 1


def _sets(block: Block, messages: pa.Table, similarity: Similarity) -> pa.Table:
    hashes, offsets = similarity.shingles(block)
    frequencies = OccurrenceCounts(
        "shingles", KeyOccurrences(hashes), messages
    ).counts()
    sizes = np.diff(offsets)
    min_overlaps = -(-sizes * similarity.percent // 100)
    # Shingles unique to one document sort first and cannot match; they often fill the whole prefix.
    base_lengths = (
        np.diff(lengths_to_offsets(frequencies > 1)[offsets]) - min_overlaps + 1
    )
    digests = [None] * len(sizes)
    shared = [hashes[:0]] * len(sizes)
    required_matches = np.zeros(len(sizes), np.int32)
    for i in np.flatnonzero((base_lengths > 0) & (sizes > 0)):
        doc_hashes, counts = (
            hashes[offsets[i] : offsets[i + 1]],
            frequencies[offsets[i] : offsets[i + 1]],
        )
        order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
        digests[i], shared[i] = (
            hashlib.blake2b(doc_hashes, digest_size=16).digest(),
            doc_hashes[order],
        )
        required_matches[i] = choose_prefix_match_count(
            counts[order] - 1, base_lengths[i], sizes[i]
        )
    return pa.table(
        {
            "doc_id": block.ids,
            "key": block.keys,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(
                np.concatenate(shared).view(np.int64),
                lengths_to_offsets([len(doc_hashes) for doc_hashes in shared]),
            ),
            "prefix": np.where(
                required_matches > 0, base_lengths + required_matches - 1, 0
            ).astype(np.int32),
            "matches": required_matches,
        }
    )


def build_shingle_sets(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return one row per document, with its ``doc_id``, ``key`` and shingle set ``size``.

    Sets with enough shared shingles to possibly match another set also get a ``digest``, the ordered ``shared``
    shingles, the length of their ``prefix``, and the number of ``matches`` required within that prefix.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    blocks = Blocks(docs, block_bytes)
    frequencies = blocks.census(
        "shingles",
        lambda block, _: KeyOccurrences(similarity.shingles(block)[0]),
        located=False,
    )
    return blocks.apply(
        lambda block, messages: _sets(block, messages, similarity),
        _SHINGLE_SETS_SCHEMA,
        frequencies,
    )
