"""Exact substring deduplication using a partitioned suffix array.

A window is the first ``min_bytes`` bytes of a suffix. Suffixes are partitioned into sort buckets by a routing key
derived only from window content, so equal windows share a bucket and hash collisions never cause a removal:

1. Select an anchor within each window. A window whose anchor is unique in the corpus cannot be a duplicate.
2. Route the remaining windows by their anchor's first occurrence. Adjacent suffixes of a duplicated passage are
   thus shuffled as one text segment, and more frequent passages are split across more routing keys. If an anchor is
   too frequent for a single bucket, use the whole window as the key instead.
3. Deduplicate identical segments. Each bucket sorts its suffixes by difference cover and compares adjacent prefixes
   to find the first occurrence of every window. All other routed windows are duplicates.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    minimizers,
    mix64,
    numbers,
    concat_ranges,
    to_struct_array,
    union,
)
from tickframe.llm.blocks import (
    BLOCK_BYTES,
    OFFSET_BITS,
    Block,
    Blocks,
    KeyOccurrences,
    OccurrenceCounts,
)
from tickframe.llm.suffix_array import shares_prefix, suffix_array
from tickframe.llm.texts import sliding_uint64_view

_ANCHOR_BYTES = 32
_MIN_STRETCH = 128
_RUNS_PER_PIECE = 256
_BUCKETS_PER_BLOCK = 4

_PIECE_SCHEMA = "route long, rank long, address long, piece binary"
_RUN_SCHEMA = "address long, windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a block, with one key per run."""

    starts: np.ndarray
    lengths: np.ndarray
    listing: KeyOccurrences


def _listing(block: Block, positions: np.ndarray, length: int) -> KeyOccurrences:
    """Hash the ``length`` bytes at each position and return the keys with their document ranks and offsets."""
    uint64_view = sliding_uint64_view(block.texts.raw)
    keys = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        keys = mix64(keys + uint64_view[positions + offset])
    doc_indices = np.searchsorted(block.texts.bounds, positions, "right") - 1
    return KeyOccurrences(
        keys, block.ranks[doc_indices], positions - block.texts.bounds[doc_indices]
    )


class _WindowPartitioner(NamedTuple):
    """Assigns routing keys to a block's windows of ``window`` bytes."""

    window: int
    common_count: int

    def anchors(self, block: Block) -> _WindowRuns:
        """Group windows into runs that share an anchor, excluding windows that cross a document boundary."""
        anchor_length = min(_ANCHOR_BYTES, self.window)
        bounds = block.texts.bounds
        positions, run_bounds = minimizers(
            sliding_uint64_view(block.texts.raw)[: bounds[-1]],
            self.window - anchor_length + 1,
        )
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        starts = np.maximum(run_bounds[:-1], bounds[doc_indices])
        lengths = (
            np.minimum(run_bounds[1:], bounds[doc_indices + 1] - self.window) - starts
        )
        non_empty = lengths > 0
        return _WindowRuns(
            starts[non_empty],
            lengths[non_empty],
            _listing(block, positions[non_empty], anchor_length),
        )

    def _common(
        self, block: Block, anchors: _WindowRuns, counts: np.ndarray
    ) -> _WindowRuns:
        is_common = counts > self.common_count
        starts = concat_ranges(anchors.starts[is_common], anchors.lengths[is_common])
        return _WindowRuns(
            starts, np.ones_like(starts), _listing(block, starts, self.window)
        )

    def common_windows(self, block: Block, mail: pa.Table) -> KeyOccurrences:
        """Return keys for the windows whose anchor is too frequent to partition by."""
        anchors = self.anchors(block)
        return self._common(
            block, anchors, OccurrenceCounts("anchors", anchors.listing, mail).counts()
        ).listing

    def _routed(self, block: Block, mail: pa.Table) -> np.ndarray:
        """Return the starts, lengths and routing keys of candidate duplicate window runs, sorted by start."""

        def route_by_first_occurrence(
            runs: _WindowRuns,
            occurrences: OccurrenceCounts,
            mask: np.ndarray,
            range_size: np.ndarray | int,
        ) -> np.ndarray:
            ranks, addresses = occurrences.firsts()
            routes = ranks * GOLDEN.view(np.int64) + addresses - addresses % range_size
            return np.stack([runs.starts, runs.lengths, routes])[:, mask]

        anchors = self.anchors(block)
        anchor_occurrences = OccurrenceCounts("anchors", anchors.listing, mail)
        counts = anchor_occurrences.counts()
        range_size = _MIN_STRETCH << np.log2(
            np.maximum(self.common_count // counts, 1)
        ).astype(np.int64)
        rare_runs = route_by_first_occurrence(
            anchors,
            anchor_occurrences,
            (counts > 1) & (counts <= self.common_count),
            range_size,
        )
        windows = self._common(block, anchors, counts)
        window_occurrences = OccurrenceCounts("windows", windows.listing, mail)
        routed = np.hstack(
            [
                rare_runs,
                route_by_first_occurrence(
                    windows,
                    window_occurrences,
                    window_occurrences.counts() > 1,
                    _MIN_STRETCH,
                ),
            ]
        )
        return routed[:, np.argsort(routed[0])]

    def runs(self, block: Block, mail: pa.Table) -> pa.Table:
        """Merge candidate windows into maximal runs across routing keys, so a fully duplicated text yields one row."""
        starts, lengths, _ = self._routed(block, mail)
        starts, ends = union(starts, starts + lengths)
        return pa.table({"address": block.base + starts, "windows": ends - starts})

    def pieces(self, block: Block, mail: pa.Table) -> pa.Table:
        """Return the text segment for each run of windows sharing a routing key, keeping the first copy per block."""
        starts, lengths, routes = self._routed(block, mail)
        group_starts = np.flatnonzero(
            mark_run_starts(routes, starts - lengths_to_offsets(lengths)[:-1])
        )
        # Periodic text has one routing key regardless of length. Split it into equal segments so they deduplicate.
        group_starts = np.flatnonzero(
            concat_ranges(
                np.zeros_like(group_starts), np.diff(group_starts, append=len(starts))
            )
            % _RUNS_PER_PIECE
            == 0
        )
        starts = starts[group_starts]
        lengths = np.add.reduceat(lengths, group_starts)
        ends = starts + lengths + self.window - 1
        first_offsets: dict[tuple[int, bytes], int] = {}
        for route, start, end in zip(
            routes[group_starts].tolist(), starts.tolist(), ends.tolist()
        ):
            first_offsets.setdefault((route, block.texts.raw[start:end]), start)
        routes = np.array([route for route, _ in first_offsets], np.int64)
        starts = np.fromiter(first_offsets.values(), np.int64)
        segments = pa.array([segment for _, segment in first_offsets], pa.binary())
        ranks = block.ranks[np.searchsorted(block.texts.bounds, starts, "right") - 1]
        return pa.table(
            {
                "route": routes,
                "rank": ranks,
                "address": block.base + starts,
                "piece": segments,
            }
        )


def _find_first_occurrences(segments: pa.Table, window: int) -> pa.Table:
    """Return the first occurrence of each distinct window in a bucket, grouped into runs."""
    segments = segments.sort_by([("rank", "ascending"), ("address", "ascending")])
    data = b"".join(segments["piece"].to_pylist())
    sizes = numbers(pc.binary_length(segments["piece"]))
    bounds = lengths_to_offsets(sizes)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(bounds[:-1], sizes - window + 1)] = True

    suffixes = suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)
    suffixes = suffixes.compress(is_window_start[suffixes])
    first_offsets = np.sort(
        np.minimum.reduceat(
            suffixes, np.flatnonzero(~shares_prefix(data, suffixes, window))
        )
    )

    run_starts = np.flatnonzero(
        mark_run_starts(first_offsets - np.arange(len(first_offsets)))
    )
    segment_indices = np.searchsorted(bounds, first_offsets[run_starts], "right") - 1
    addresses = (
        numbers(segments["address"])[segment_indices]
        + first_offsets[run_starts]
        - bounds[segment_indices]
    )
    return pa.table(
        {
            "address": addresses,
            "windows": np.diff(run_starts, append=len(first_offsets)),
        }
    )


def _remove_duplicate_spans(block: Block, mail: pa.Table, window: int) -> pa.Table:
    """Remove the bytes covered by candidate windows (sign 1) that are not first occurrences (sign -1)."""
    offsets = numbers(mail["address"]) - block.base
    signs = numbers(mail["sign"])
    boundaries, boundary_indices = np.unique(
        np.concatenate([offsets, offsets + numbers(mail["windows"])]),
        return_inverse=True,
    )
    duplicate_indices = np.flatnonzero(
        np.cumsum(np.bincount(boundary_indices, np.concatenate([signs, -signs]))) > 0
    )
    starts, ends = union(
        boundaries[duplicate_indices], boundaries[duplicate_indices + 1] + window - 1
    )
    span_offsets = np.searchsorted(starts, block.texts.bounds)
    doc_starts = np.repeat(block.texts.bounds[:-1], np.diff(span_offsets))
    spans = to_list_array(
        to_struct_array(start=starts - doc_starts, end=ends - doc_starts), span_offsets
    )
    deduplicated_texts = block.texts.without(starts, ends)
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": block.texts.lengths,
            "spans": spans,
            "kept": deduplicated_texts,
        }
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = BLOCK_BYTES,
    common_count: int = 2048,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings never cross document boundaries and are matched
    against the original input. Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` (half-open byte offsets) and the ``kept`` bytes, which may end mid-character. ``block_bytes`` and
    ``common_count`` only affect task size.

    Null text is treated as empty. Rows with the same id and text are deduplicated. Different texts sharing an id are
    separate documents, ordered by hash, and null ids sort last. Other columns are ignored. Empty input produces
    empty output.
    """
    if not 8 <= min_bytes <= 2**15:
        raise ValueError("min_bytes must be between 8 and 32768")
    blocks = Blocks(docs, block_bytes)
    partitioner = _WindowPartitioner(min_bytes, common_count)
    anchor_counts = blocks.census(
        "anchors", lambda block, _: partitioner.anchors(block).listing
    )
    key_counts = anchor_counts.unionByName(
        blocks.census("windows", partitioner.common_windows, anchor_counts)
    )
    segments = blocks.apply(partitioner.pieces, _PIECE_SCHEMA, key_counts)

    bucket = F.pmod(
        F.xxhash64("route"), F.lit(_BUCKETS_PER_BLOCK * blocks.count)
    ).alias("bucket")
    distinct_segments = segments.groupBy(bucket, "piece").agg(
        F.min(F.struct("rank", "address")).alias("first")
    )
    buckets = distinct_segments.select("bucket", "piece", "first.*").groupBy("bucket")
    first_occurrences = buckets.applyInArrow(
        lambda rows: _find_first_occurrences(rows, min_bytes), _RUN_SCHEMA
    )

    block = F.shiftright("address", OFFSET_BITS).alias("block")
    candidate_runs = blocks.apply(partitioner.runs, _RUN_SCHEMA, key_counts).select(
        block, "address", "windows", F.lit(1).alias("sign")
    )
    # Repartition so the suffix sort runs in its own stage, separate from the much cheaper pass that lists candidates.
    signed_runs = candidate_runs.union(
        first_occurrences.select(block, "address", "windows", F.lit(-1)).repartition(
            "block"
        )
    )
    return blocks.apply(
        partial(_remove_duplicate_spans, window=min_bytes), _RESULT_SCHEMA, signed_runs
    )
