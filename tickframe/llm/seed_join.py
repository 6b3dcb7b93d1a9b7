"""Seed-and-extend matching: join each seed with the earlier texts that contain it and align the surrounding words.

Every word k-mer is a seed. A seed is "open" if no known passage covers it, and it is shuffled with its context, the
``reach`` words on either side. Identical contexts are deduplicated to the earliest one, and a frequent seed is split
into tiles to limit skew. A pair is pruned only if it shares too few words or bigrams to form a passage, or if the seed
one word earlier also produces it.

Contexts can be many times larger than the corpus. The seeds and their words are therefore materialized once, and the
tiles are processed from that data in waves, with only one wave on disk at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    numbers,
    concat_ranges,
    union,
)
from tickframe.llm.blocks import (
    BLOCK_BYTES,
    OFFSET_BITS,
    Block,
    Blocks,
    KeyOccurrences,
    OccurrenceCounts,
    pack_records,
    unpack_records,
)
from tickframe.llm.texts import PhraseHasher, Words

PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("start", "end", "source_id", "source_start", "source_end", "edits"), pa.int64()
    )
)
PASSAGE_DDL = ", ".join(f"{name} long" for name in PASSAGE_SCHEMA.names)

_REQUEST_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("texts", "<u4"),
        ("rank", "<i8"),
        ("before", "<u4"),
        ("flags", "u1"),
    ]
)
_RESPONSE_DTYPE = np.dtype([("slot", "<u4"), ("texts", "<i8"), ("leads", "?")])
_OPEN, _OPEN_LATER, _BRANCHES = 1, 2, 4

_LOCATION_FIELDS = [
    ("content", "<u8"),
    ("rank", "<i8"),
    ("base", "<i8"),
    ("position", "<i8"),
]
_FLAG_FIELDS = [("open", "?"), ("restarts", "?"), ("nameless", "?")]
_SEED_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("parts", "<i8"),
        ("window", "<i8"),
        *_LOCATION_FIELDS,
        *_FLAG_FIELDS,
    ],
    align=True,
)

# Per-task batch sizes for contexts, their bigrams, bigram hits, alignments and aligned spans.
_CONTEXTS = 2**11
_ENTRIES = 2**16
_HITS = 2**20
_ALIGNMENTS = 2**11
_SPANS = 2**16
# Number of contexts that fit in the CPU cache.
_CACHED = 2**8
_SAMPLED_BLOCKS = 8
_ROUNDING_TOLERANCE = 1e-9


def _iter_chunk_slices(run_lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive runs into slices of about ``chunk_size`` elements, without splitting a run."""
    offsets = lengths_to_offsets(run_lengths)
    return (
        slice(*edges)
        for edges in pairwise(
            [*offsets[:-1][mark_run_starts(offsets[:-1] // chunk_size)], offsets[-1]]
        )
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


class _Kmers:
    """A block's words, and the k-mers of the texts long enough to contain a passage. Symbol 0 is padding."""

    def __init__(self, block: Block, join: "SeedJoin"):
        self.words = words = Words(block.texts)
        hashes, seed_len = words.hashes(), join.seed_words
        self.phrases = PhraseHasher(hashes)
        self.symbols = np.maximum(hashes.astype(np.uint32), 1)
        long_enough = (
            words.counts >= join.min_words * join.min_identity - _ROUNDING_TOLERANCE
        )
        self._places = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - seed_len + 1, 0) * long_enough
        )
        self.listing = KeyOccurrences(self.phrases.hashes(self._places, seed_len))


class _Occurrences(_Kmers):
    """Repeated seeds with enough repeated seeds nearby to form a passage, sorted by key and then corpus order."""

    def __init__(self, block: Block, messages: pa.Table, join: "SeedJoin"):
        super().__init__(block, join)
        words = self.words
        text_idx = self.words.text_numbers()
        seed_len = join.seed_words
        is_repeated = OccurrenceCounts("kmers", self.listing, messages).counts() > 1
        starts, keys = self._places[is_repeated], self.listing.keys[is_repeated]
        num_nearby = np.searchsorted(
            starts, starts + join.reach, "right"
        ) - np.searchsorted(starts, starts - join.reach)
        starts, keys = (
            column[num_nearby >= join.intact_runs(seed_len)[0]]
            for column in (starts, keys)
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts, run_lengths = _find_runs(self.keys)
        self.slots = np.repeat(np.arange(len(run_lengths)), run_lengths)
        self.starts = np.sort((self.slots << OFFSET_BITS) + starts[order]) - (
            self.slots << OFFSET_BITS
        )
        self.texts = text_idx[self.starts]
        self.later = self.texts != self.texts[self.firsts][self.slots]

        is_open = np.repeat(words.counts >= join.min_words, words.counts)
        known_starts, known_ends = words.merged(
            *(
                numbers(messages[name].drop_null()) - block.base
                for name in ("start", "end")
            )
        )
        is_open[
            concat_ranges(known_starts, known_ends - known_starts - seed_len + 1)
        ] = False
        self.open = is_open[self.starts]
        self.before = self.symbols[self.starts - 1] * (
            self.starts > words.bounds[self.texts]
        )
        self.restarts = self.open & ((self.before == 0) | ~is_open[self.starts - 1])


def _answers(rows: pa.Table) -> pa.Table:
    """Return, per block, the seeds that are open after their first text and can start a run of shared seeds."""
    requests = unpack_records(rows["questions"], _REQUEST_DTYPE)
    request_counts = np.array(
        [
            len(payload) // _REQUEST_DTYPE.itemsize
            for payload in rows["questions"].to_pylist()
        ]
    )
    addresses = concat_ranges(numbers(rows["first_slot"]), request_counts)
    order = np.argsort(requests["key"])
    run_starts, run_lengths = _find_runs(requests["key"][order])
    order = order[
        np.repeat(run_lengths > 1, run_lengths) | (requests["texts"][order] > 1)
    ]
    order = order[
        np.lexsort((addresses[order], requests["rank"][order], requests["key"][order]))
    ]
    requests = requests[order]
    addresses = addresses[order]
    (run_starts, run_lengths), is_first = _find_runs(requests["key"]), mark_run_starts(
        requests["key"]
    )
    is_open_later = requests["flags"] & np.where(is_first, _OPEN_LATER, _OPEN) > 0
    is_branching = (requests["flags"] & _BRANCHES > 0) | (
        mark_run_starts(requests["before"]) & ~is_first
    )
    is_needed = np.logical_or.reduceat(
        is_open_later, run_starts
    ) & np.logical_or.reduceat(is_branching, run_starts)
    responses = np.empty(len(requests), _RESPONSE_DTYPE)
    block_ids, responses["slot"] = np.divmod(addresses, 2**OFFSET_BITS)
    responses["texts"], responses["leads"] = (
        np.repeat(np.add.reduceat(requests["texts"], run_starts), run_lengths),
        is_first,
    )
    selected = np.flatnonzero(np.repeat(is_needed, run_lengths))
    selected = selected[np.argsort(addresses[selected])]
    block_starts = _find_runs(block_ids[selected])[0]
    return pa.table(
        {
            "block": block_ids[selected][block_starts],
            "answers": pack_records(responses[selected], block_starts),
        }
    )


def _iter_shared_word_pairs(
    contexts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield posting lists, in chunks, for the bigrams shared within a tile.

    Each chunk holds the context indices, the bigram's count in each context, and a mask of each list's first posting.
    """
    index_bits = np.uint64(len(contexts).bit_length())
    entries = np.empty(contexts["words"].size, np.uint64)
    num_entries = 0
    for start in range(0, len(contexts), _CACHED):
        words, tiles = (
            contexts[name][start : start + _CACHED] for name in ("words", "tile")
        )
        bigram_hashes = mix64(
            (words[:, :-1].astype(np.uint64) << np.uint64(32))
            + words[:, 1:]
            + tiles[:, None]
        )
        chunk = (bigram_hashes << index_bits) | np.arange(
            start, start + len(words), dtype=np.uint64
        )[:, None]
        chunk = chunk[(words[:, :-1] > 0) & (words[:, 1:] > 0)]
        entries[num_entries : num_entries + len(chunk)] = chunk
        num_entries += len(chunk)
    entries = entries[:num_entries]
    entries.sort()
    split_points = np.unique(
        np.searchsorted(
            entries, entries[_ENTRIES::_ENTRIES] >> index_bits << index_bits
        )
    )
    for chunk in np.split(entries, split_points):
        distinct, weights = _find_runs(chunk)
        is_first = mark_run_starts(chunk[distinct] >> index_bits)
        shared = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        yield chunk[distinct[shared]].view(np.int64) & (
            2 ** int(index_bits) - 1
        ), weights[shared], is_first[shared]


def _find_earlier_postings(
    contexts: np.ndarray, has_modal_prev: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return all bigram postings, then the bigrams of each open context sharing ``min_overlap`` with earlier contexts.

    Each bigram is described by the offset and number of its earlier postings, its context, and its count there.
    """
    is_open = contexts["open"].copy()
    is_continuation = has_modal_prev & ~contexts["restarts"]
    posting_chunks = []
    probe_chunks = []
    offset = 0
    overlaps = np.zeros(len(contexts))
    for postings, weights, is_first in _iter_shared_word_pairs(contexts):
        ends = np.flatnonzero(~is_first & is_open[postings])
        starts = np.flatnonzero(is_first)[np.cumsum(is_first)[ends] - 1]
        targets = postings[ends]
        weights = weights[ends]

        # Contexts with the tile's most common preceding word were paired at the previous seed, so only probe the others.
        has_other_prev = ~has_modal_prev[postings]
        is_restricted = is_continuation[targets]
        other_offsets = lengths_to_offsets(has_other_prev) + len(postings)
        starts = np.where(is_restricted, other_offsets[starts], starts)
        ends = np.where(is_restricted, other_offsets[ends], ends)
        overlaps += np.bincount(targets, weights * (ends > starts), len(contexts))
        probe_chunks.append(
            np.array(
                [starts + offset, ends - starts, targets, weights], np.int32
            ).compress(ends > starts, 1)
        )
        posting_chunks.append(
            np.append(postings, postings[has_other_prev]).astype(np.int32)
        )
        offset += len(posting_chunks[-1])
    for i, probes in enumerate(probe_chunks):
        probe_chunks[i] = probes.compress(overlaps[probes[2]] >= min_overlap, 1)
    return np.concatenate(posting_chunks), *np.hstack(probe_chunks)


def _argmax_per_run(run_keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the first highest-scoring row in each run of equal keys."""
    run_starts, run_lengths = _find_runs(run_keys)
    best = np.flatnonzero(
        scores == np.repeat(np.maximum.reduceat(scores, run_starts), run_lengths)
    )
    return best[mark_run_starts(run_keys[best])]


def _extend_alignments(
    target: np.ndarray, source: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align the prefixes of each pair of target and source columns using banded edit distance, up to ``max_edits``.

    Returns, per target prefix length and pair, the source length and edit count of the cheapest alignment that ends
    on a matched word. If there is no such alignment, the edit count exceeds the pair's ``max_edits``.
    """
    (max_len, num_pairs), band = target.shape, int(max_edits.max())
    lengths = np.zeros((max_len + 1, num_pairs), np.int32)
    edits = np.full((max_len + 1, num_pairs), band + 1, np.int32)
    edits[0] = 0
    target, padded = target.copy(), np.zeros(
        (max_len + 2 * band, num_pairs), source.dtype
    )
    padded[band : band + max_len] = source
    # Each DP row stores the distance minus the diagonal index, so skipping words reduces to a running minimum.
    int_type = np.min_scalar_type(-4 * band - 8).type
    diagonals = np.arange(-band, band + 1, dtype=int_type)[:, None]
    active = np.arange(num_pairs)
    sentinel = int_type(band + 1)
    row = np.repeat(
        np.where(diagonals < 0, sentinel - diagonals, int_type(0)), num_pairs, axis=1
    )
    for i in range(max_len):
        is_match = (padded[i : i + 2 * band + 1] == target[i]) & (target[i] > 0)
        distances = (row + (diagonals - sentinel)) * is_match + sentinel
        edits[i + 1, active] = min_distance = distances.min(axis=0)
        furthest = ((distances == min_distance) * (diagonals + sentinel)).max(axis=0)
        lengths[i + 1, active] = furthest + np.int32(i - band)
        insertion_costs = row[1:] + 2
        row += ~is_match
        np.minimum(row[:-1], insertion_costs, out=row[:-1])
        for step in (2**power for power in range((2 * band).bit_length())):
            row[step:] = np.minimum(row[step:], row[:-step])
        row -= row > sentinel - diagonals
        remaining = np.flatnonzero((row + diagonals).min(axis=0) <= max_edits)
        if not len(remaining):
            break
        if 2 * len(remaining) < len(active):
            row, target, padded = (
                values.take(remaining, axis=1) for values in (row, target, padded)
            )
            active = active[remaining]
            max_edits = max_edits[remaining]
    return lengths[: i + 2], edits[: i + 2]


def _select_outermost_passages(passages: np.ndarray) -> np.ndarray:
    """Keep the passages that extend furthest left and right of each seed, which together cover the rest."""
    target, source, left_len, right_len, _, _, edits = passages.T
    orders = (
        np.lexsort((source, edits, -secondary, -primary, target))
        for primary, secondary in ((left_len, right_len), (right_len, left_len))
    )
    return passages[
        np.unique(
            np.concatenate([order[mark_run_starts(target[order])] for order in orders])
        )
    ]


@dataclass(frozen=True)
class SeedJoin:
    """Finds passages that meet ``min_words`` and ``min_identity`` around exact matches of ``seed_words`` words.

    The texts containing a seed are hash-partitioned into parts of about ``tile_texts``, and each pair of parts is
    compared in one tile. The highest-scoring passage through a seed is selected: a matched word scores one, and an
    edit costs ``edit_cost``. A block shuffles at most about ``wave_bytes`` of contexts per wave.
    """

    min_words: int
    min_identity: float
    edit_cost: float
    tile_texts: int
    wave_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.seed_words < 2:
            raise ValueError(
                "passages must be so alike that each keeps two equal words in a row"
            )

    @cached_property
    def seed_words(self) -> int:
        """Exact-match length guaranteed in every passage, wherever its edits fall: four for 50 words at 80%."""
        lengths = np.arange(self.min_words, 2 * self.min_words + 1)
        return int((lengths // (self._allowed_edits(lengths) + 1)).min())

    @property
    def reach(self) -> int:
        """Context words on each side of a seed, enough to span a passage of twice ``min_words`` from any of its seeds.

        Any longer passage has a half that is itself a passage.
        """
        return 2 * self.min_words - self.seed_words

    @property
    def _context(self) -> np.dtype:
        words_field = "words", "<u4", 2 * self.reach + self.seed_words
        return np.dtype(
            [
                ("tile", "<u8"),
                *_LOCATION_FIELDS,
                words_field,
                ("part", "<u4"),
                ("mixed", "?"),
                *_FLAG_FIELDS,
            ],
            align=True,
        )

    def _allowed_edits(self, length: np.ndarray) -> np.ndarray:
        return (length * (1 - self.min_identity) + _ROUNDING_TOLERANCE).astype(np.int64)

    def intact_runs(self, ngram_size: int) -> np.ndarray:
        """Return, for each length from ``min_words`` up, the minimum unedited n-grams in a passage at least that long."""
        lengths = np.arange(2 * self.reach + self.seed_words, self.min_words - 1, -1)
        return np.minimum.accumulate(
            lengths + 1 - ngram_size * (self._allowed_edits(lengths) + 1)
        )[::-1]

    def _questions(
        self, block: Block, messages: pa.Table, num_buckets: int
    ) -> pa.Table:
        """Build a request for each distinct seed in a block, packed into one row per key range."""
        seeds = _Occurrences(block, messages, self)
        run_starts = seeds.firsts
        requests = np.empty(len(seeds.firsts), _REQUEST_DTYPE)
        is_branching = seeds.restarts | (
            seeds.before != seeds.before[run_starts][seeds.slots]
        )
        flags = (
            seeds.open * _OPEN
            | (seeds.open & seeds.later) * _OPEN_LATER
            | is_branching * _BRANCHES
        )
        requests["key"], requests["rank"] = (
            seeds.keys[run_starts],
            block.ranks[seeds.texts[run_starts]],
        )
        requests["before"], requests["flags"] = seeds.before[
            run_starts
        ], np.bitwise_or.reduceat(flags, run_starts)
        requests["texts"] = np.bincount(
            seeds.slots[mark_run_starts(seeds.slots, seeds.texts)]
        )
        bucket = (
            (seeds.keys[run_starts] >> np.uint64(32)).view(np.int64) * num_buckets
        ) >> 32
        first_slots = _find_runs(bucket)[0]
        return pa.table(
            {
                "bucket": bucket[first_slots],
                "first_slot": block.base + first_slots,
                "questions": pack_records(requests, first_slots),
            }
        )

    def _answered(self, block: Block, messages: pa.Table) -> pa.Table:
        """Return one row with a block's seeds that got a response and the words of their possibly overlapping contexts."""
        seeds = _Occurrences(block, messages, self)
        responses = unpack_records(
            messages["answers"].filter(pc.equal(messages["census"], "seeds")),
            _RESPONSE_DTYPE,
        )
        responses_by_slot = np.zeros(len(seeds.firsts), _RESPONSE_DTYPE)
        responses_by_slot[responses["slot"]] = responses
        seed_idx = np.flatnonzero(responses_by_slot["texts"][seeds.slots])
        starts, text_idx, responses = (
            seeds.starts[seed_idx],
            seeds.texts[seed_idx],
            responses_by_slot[seeds.slots[seed_idx]],
        )
        span_starts = np.maximum(starts - self.reach, seeds.words.bounds[text_idx])
        span_ends = np.minimum(
            starts + self.seed_words + self.reach, seeds.words.bounds[text_idx + 1]
        )
        content_hashes = mix64(
            seeds.phrases.hashes(span_starts, span_ends - span_starts)
            + (starts - span_starts).view(np.uint64)
        )
        is_open = seeds.open[seed_idx] & (seeds.later[seed_idx] | ~responses["leads"])
        keep_mask = is_open.copy()
        keep_mask[np.unique(content_hashes, return_index=True)[1]] = True

        seed_idx, starts, text_idx, responses = (
            column[keep_mask] for column in (seed_idx, starts, text_idx, responses)
        )
        records = np.zeros(len(seed_idx), _SEED_DTYPE)
        text_starts = seeds.words.bounds[text_idx]
        records["key"], records["parts"] = (
            seeds.keys[seed_idx],
            (responses["texts"] - 1) // self.tile_texts + 1,
        )
        records["content"], records["open"], records["restarts"] = (
            content_hashes[keep_mask],
            is_open[keep_mask],
            seeds.restarts[seed_idx],
        )
        records["rank"], records["base"] = (
            block.ranks[text_idx],
            block.base + text_starts,
        )
        records["position"], records["nameless"] = (
            starts - text_starts,
            numbers(block.ids.is_null())[text_idx],
        )
        padded = np.insert(seeds.symbols, np.repeat(seeds.words.bounds, self.reach), 0)
        window_starts = starts + self.reach * text_idx
        span_starts, span_ends = union(
            window_starts, window_starts + 2 * self.reach + self.seed_words
        )
        positions = concat_ranges(span_starts, span_ends - span_starts)
        records["window"] = np.searchsorted(positions, window_starts)
        compressed_words = pa.compress(
            padded[positions].tobytes(), "zstd", asbytes=True
        )
        row = {
            "block": [block.number],
            "size": [len(positions)],
            "words": [compressed_words],
        }
        return pa.table(row | {"seeds": pack_records(records, np.zeros(1, np.int64))})

    def _contexts(
        self, seed_row: pa.RecordBatch, num_buckets: int, wave: int, num_waves: int
    ) -> pa.RecordBatch:
        """Expand one block's ``seed_row`` into contexts, replicated once for each of their tiles in this wave."""
        seeds = unpack_records(seed_row["seeds"], _SEED_DTYPE)
        num_parts = seeds["parts"]
        seed_idx = np.repeat(np.arange(len(seeds)), num_parts)
        other_part = concat_ranges(np.zeros_like(num_parts), num_parts)
        part = (seeds["content"].view(np.int64) % num_parts)[seed_idx]
        salt = (np.minimum(part, other_part) << 32) + np.maximum(part, other_part)
        tile = mix64(seeds["key"][seed_idx] + salt.view(np.uint64))
        bucket = tile.view(np.int64) % num_buckets
        order = np.flatnonzero(bucket % num_waves == wave)
        order = order[np.argsort(bucket[order], kind="stable")]
        seeds = seeds[seed_idx[order]]
        contexts = np.zeros(len(order), self._context)
        contexts["tile"], contexts["part"], contexts["mixed"] = (
            tile[order],
            part[order],
            (part != other_part)[order],
        )
        for name, _ in _LOCATION_FIELDS + _FLAG_FIELDS:
            contexts[name] = seeds[name]
        words = pa.decompress(
            seed_row["words"][0].as_buffer(), 4 * seed_row["size"][0].as_py(), "zstd"
        )
        windows = sliding_window_view(
            np.frombuffer(words, np.uint32), 2 * self.reach + self.seed_words
        )
        contexts["words"] = windows[seeds["window"]]
        starts, sizes = _find_runs(bucket[order])
        payloads = [
            pa.compress(contexts[start : start + size].tobytes(), "zstd", asbytes=True)
            for start, size in zip(starts, sizes)
        ]
        columns = {
            "bucket": bucket[order][starts],
            "size": sizes,
            "contexts": pa.array(payloads, pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def _candidates(self, contexts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate rows: (open context, earlier context in its tile, maximum edits for a passage).

        An edit breaks at most two bigrams, so a passage retains at least ``min_overlap`` of them. A context's most
        frequent bigrams are assumed to match without a lookup, so a common phrase alone produces no candidates.
        """
        words = contexts["words"]
        num_contexts = len(contexts)
        intact_bigrams = self.intact_runs(2)
        min_overlap = intact_bigrams[0]
        tile_idx = np.cumsum(mark_run_starts(contexts["tile"])) - 1
        prev_words = words[:, self.reach - 1]
        tile_word_keys, counts = np.unique(
            (tile_idx << 32) + prev_words, return_counts=True
        )
        tile_word_keys = tile_word_keys[np.lexsort((-counts, tile_word_keys >> 32))]
        has_modal_prev = (
            prev_words
            == tile_word_keys[mark_run_starts(tile_word_keys >> 32)].astype(np.uint32)[
                tile_idx
            ]
        )

        postings, starts, counts, targets, weights = _find_earlier_postings(
            contexts, has_modal_prev, min_overlap
        )
        order = np.argsort((targets.astype(np.int64) << 32) - counts)
        is_frequent = np.empty(len(order), bool)
        assumed_overlaps = np.zeros(num_contexts)
        for chunk in _iter_chunk_slices(np.bincount(targets), _ENTRIES):
            idx = order[chunk]
            cum_weights, (run_starts, run_lengths) = lengths_to_offsets(
                weights[idx]
            ), _find_runs(targets[idx])
            is_frequent[chunk] = (
                cum_weights[1:] - np.repeat(cum_weights[run_starts], run_lengths)
                < min_overlap - min_overlap // 6
            )
            assumed_overlaps += np.bincount(
                targets[idx[is_frequent[chunk]]],
                weights[idx[is_frequent[chunk]]],
                num_contexts,
            )
        order = order[~is_frequent]
        starts, counts, targets, weights = (
            column[order] for column in (starts, counts, targets, weights)
        )

        run_starts = _find_runs(targets)[0]
        for start, end in pairwise(
            [
                *run_starts[
                    mark_run_starts(lengths_to_offsets(counts)[run_starts] // _HITS)
                ],
                len(targets),
            ]
        ):
            chunk = slice(start, end)
            hits = np.repeat(
                (targets[chunk].astype(np.int64) * num_contexts << 16) + weights[chunk],
                counts[chunk],
            )
            hits += (
                postings[concat_ranges(starts[chunk], counts[chunk])].astype(np.int64)
                << 16
            )
            hits.sort()
            pair_starts = _find_runs(hits >> 16)[0]
            target, source = np.divmod(hits[pair_starts] >> 16, num_contexts)
            overlaps = (
                np.add.reduceat(hits & 0xFFFF, pair_starts) + assumed_overlaps[target]
            )
            target, source, overlaps = (
                column[overlaps >= min_overlap] for column in (target, source, overlaps)
            )
            keep_mask = contexts["restarts"][target] | (
                prev_words[target] != prev_words[source]
            )
            keep_mask &= contexts["mixed"][target] == (
                contexts["part"][target] != contexts["part"][source]
            )
            keep_mask &= contexts["base"][target] != contexts["base"][source]
            max_lengths = (
                self.min_words + np.searchsorted(intact_bigrams, overlaps, "right") - 1
            )
            yield np.column_stack([target, source, self._allowed_edits(max_lengths)])[
                keep_mask
            ]

    def _possible(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate pairs that pass a cheap pre-alignment filter.

        A passage begins and ends on matched words and matches ``min_identity`` of the target's words. Here a word
        counts as matched if a source word with the same low bits lies within the pair's edit limit of its position,
        so the filter has no false negatives.
        """
        (targets, sources, max_edits), radius, width = (
            pairs.T,
            self.reach,
            words.shape[1],
        )
        matched = np.empty((width, len(pairs)), bool)
        for chunk in (
            slice(start, start + _CACHED) for start in range(0, len(pairs), _CACHED)
        ):
            target_words = words[targets[chunk]].ravel()
            band = int(max_edits[chunk].max())
            target_bits = target_words.astype(np.uint16)
            source_bits = np.zeros(len(target_words) + 2 * band, np.uint16)
            source_bits[band : band + len(target_words)] = words[sources[chunk]].ravel()
            has_match = np.zeros(len(target_words), bool)
            for shift in range(2 * band + 1):
                has_match |= (
                    source_bits[shift : shift + len(target_words)] == target_bits
                )
            matched[:, chunk] = (has_match & (target_words > 0)).reshape(-1, width).T

        # Exclusive prefix sum of matches above the required rate, in fixed point and rounded to avoid false negatives.
        int_type = np.min_scalar_type(-128 * width).type
        scale = np.iinfo(int_type).max // (2 * width + 1)
        surplus = np.zeros((width + 1, len(pairs)), int_type)
        surplus[1:] = matched * int_type(scale) - int_type(
            scale * self.min_identity - _ROUNDING_TOLERANCE
        )
        for prev_row, row in pairwise(surplus):
            row += prev_row
        running_min = surplus[: radius + 1] + ~matched[: radius + 1] * int_type(
            scale * width
        )
        for prev_row, row in pairwise(running_min):
            np.minimum(prev_row, row, out=row)
        ends = np.arange(radius + self.seed_words, width + 1)
        return (
            matched[ends - 1]
            & (surplus[ends] >= running_min[np.minimum(ends - self.min_words, radius)])
        ).any(axis=0)

    def _aligned(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the best passage through the seed for each candidate pair that has one.

        Each row holds the target, the source, the target's word counts left and right of the seed, the same counts
        for the source, and the edit count. The cross product of left and right extensions gives thousands of spans
        for two similar texts, so spans are scored in chunks.
        """
        seed_len, radius = self.seed_words, self.reach
        pairs = pairs[self._possible(words, pairs)]
        if not len(pairs):
            return np.empty((0, 7), np.int64)
        targets, sources, max_edits = pairs.T
        target = words[targets].T
        source = words[sources].T
        source_left_lens, left_edits = _extend_alignments(
            target[radius - 1 :: -1], source[radius - 1 :: -1], max_edits
        )
        source_right_lens, right_edits = _extend_alignments(
            target[radius + seed_len :], source[radius + seed_len :], max_edits
        )
        left_lens, left_pair_idx = np.nonzero(left_edits <= max_edits)
        right_pair_idx, right_lens = np.nonzero((right_edits <= max_edits).T)
        right_keys = right_pair_idx * (radius + 1) + right_lens
        right_starts = np.searchsorted(
            right_keys,
            left_pair_idx * (radius + 1)
            + np.maximum(self.min_words - seed_len - left_lens, 0),
        )
        counts = np.cumsum(np.bincount(right_pair_idx))[left_pair_idx] - right_starts

        def select_best_spans(chunk: slice) -> tuple[np.ndarray, ...]:
            left_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            pair_idx = left_pair_idx[left_idx]
            left_len = left_lens[left_idx]
            right_len = right_lens[concat_ranges(right_starts[chunk], counts[chunk])]
            source_left_len = source_left_lens[left_len, pair_idx]
            source_right_len = source_right_lens[right_len, pair_idx]
            edits = left_edits[left_len, pair_idx] + right_edits[right_len, pair_idx]
            lengths = (
                left_len + seed_len + right_len,
                source_left_len + seed_len + source_right_len,
            )
            valid = np.flatnonzero(edits <= self._allowed_edits(np.maximum(*lengths)))
            scores = np.minimum(*lengths) - (self.edit_cost + 1) * edits
            best = valid[_argmax_per_run(pair_idx[valid], scores[valid])]
            return tuple(
                column[best]
                for column in (
                    pair_idx,
                    scores,
                    left_len,
                    right_len,
                    source_left_len,
                    source_right_len,
                    edits,
                )
            )

        split_points = [
            *np.flatnonzero(mark_run_starts(lengths_to_offsets(counts)[:-1] // _SPANS)),
            len(counts),
        ]
        pair_idx, scores, *spans = map(
            np.concatenate,
            zip(
                *(select_best_spans(slice(*edges)) for edges in pairwise(split_points))
            ),
        )
        return np.column_stack([targets[pair_idx], sources[pair_idx], *spans])[
            _argmax_per_run(pair_idx, scores)
        ]

    def _alignments(self, contexts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passages for all candidates, aligning pairs with similar edit limits in the same batch."""
        for chunk in _iter_chunk_slices(_find_runs(contexts["tile"])[1], _CONTEXTS):
            words = contexts["words"][chunk]
            for pairs in self._candidates(contexts[chunk]):
                pairs = pairs[np.argsort(pairs[:, 2], kind="stable")]
                for start in range(0, len(pairs), _ALIGNMENTS):
                    passages = self._aligned(words, pairs[start : start + _ALIGNMENTS])
                    passages[:, :2] += chunk.start
                    yield passages

    def _passages(self, rows: pa.Table) -> pa.Table:
        """Return the passages in a bucket of tiles, located by address in the target and word offset in the source."""
        offsets = lengths_to_offsets(
            numbers(rows["size"]) * self._context.itemsize
        ).tolist()
        contexts = np.empty(offsets[-1], np.uint8)
        for payload, (start, end) in zip(rows["contexts"], pairwise(offsets)):
            contexts[start:end] = np.frombuffer(
                pa.decompress(payload.as_buffer(), end - start, "zstd"), np.uint8
            )
        contexts = contexts.view(self._context)
        order = np.lexsort(
            [contexts[name] for name in ("position", "base", "rank", "tile")]
        )
        keep_mask = contexts["open"][order]
        keep_mask[
            np.unique(
                (contexts["tile"] + contexts["content"])[order], return_index=True
            )[1]
        ] = True
        contexts = contexts[order[keep_mask]]
        passages = np.concatenate(
            [
                np.empty((0, 7), np.int64),
                *map(_select_outermost_passages, self._alignments(contexts)),
            ]
        )
        (
            target,
            source,
            left_len,
            right_len,
            source_left_len,
            source_right_len,
            edits,
        ) = _select_outermost_passages(passages).T
        target_addr = contexts["base"][target] + contexts["position"][target]
        source_pos = contexts["position"][source]
        source_ids = pa.array(
            contexts["rank"][source], mask=contexts["nameless"][source]
        )
        seed_len = self.seed_words
        spans = (
            target_addr - left_len,
            target_addr + seed_len + right_len,
            source_ids,
            source_pos - source_left_len,
            source_pos + seed_len + source_right_len,
        )
        return pa.table([*spans, edits.copy()], schema=PASSAGE_SCHEMA)

    def passages(
        self,
        blocks: Blocks,
        known_passages: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Find the passages through seeds not covered by ``known_passages`` (``block``, ``start``, ``end``).

        ``materialize`` stores an intermediate result and frees its shuffle files.
        """
        num_buckets = blocks.count
        request_schema = "bucket long, first_slot long, questions binary"
        kmer_counts = materialize(
            blocks.census(
                "kmers", lambda block, _: _Kmers(block, self).listing, located=False
            )
        )
        messages = known_passages.unionByName(kmer_counts, allowMissingColumns=True)
        requests = blocks.apply(
            lambda block, block_messages: self._questions(
                block, block_messages, num_buckets
            ),
            request_schema,
            messages,
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _answers, "block long, answers binary"
        )
        messages = messages.unionByName(
            responses.withColumn("census", F.lit("seeds")), allowMissingColumns=True
        )
        seeds = materialize(
            blocks.apply(
                self._answered,
                "block long, size long, words binary, seeds binary",
                messages,
            )
        )
        seeds = seeds.filter(F.col("size") > 0)

        def build_contexts(
            seed_rows: DataFrame, wave: int, num_waves: int
        ) -> DataFrame:
            def expand_seeds(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = (
                    batch.slice(i, 1) for batch in batches for i in range(len(batch))
                )
                return (
                    self._contexts(row, num_buckets, wave, num_waves) for row in rows
                )

            return seed_rows.mapInArrow(
                expand_seeds, "bucket long, size long, contexts binary"
            )

        num_sampled = min(_SAMPLED_BLOCKS, blocks.count)
        sample = build_contexts(seeds.filter(F.col("block") < num_sampled), 0, 1)
        num_waves = (sample.agg(F.sum(F.octet_length("contexts"))).first()[0] or 0) // (
            num_sampled * self.wave_bytes
        ) + 1
        grouped_waves = (
            build_contexts(seeds, wave, num_waves).groupBy("bucket")
            for wave in range(min(num_waves, num_buckets))
        )
        wave_results = (
            grouped.applyInArrow(lambda rows: self._passages(rows), PASSAGE_DDL)
            for grouped in grouped_waves
        )
        return reduce(
            DataFrame.union, (materialize(df.hint("rebalance")) for df in wave_results)
        )
