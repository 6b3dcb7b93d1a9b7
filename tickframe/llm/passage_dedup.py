"""Remove exact and near-duplicate passages that occur in an earlier document, using seed-chain-align.

1. Short seeds, a content-defined sample of word k-mers, are joined with their first occurrence in the corpus. A
   passage shared by a million documents therefore produces a million matches rather than all pairs.
2. A passage-length span that contains only repeated seeds is joined as one long seed. This guarantees that no exact
   duplicate is missed, even if its parts first occur in many different documents.
3. The matches between a document and each earlier one are chained. Only the words around a chain are shuffled for
   alignment.
4. The steps above handle copies cheaply. Each k-mer that is still uncovered is then joined with all earlier texts
   containing it (``seed_join``), so an edited passage is matched to its source wherever its seeds first occur.

The steps run sequentially and each retains only its result, so shuffle files do not accumulate on disk.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    minimizers,
    numbers,
    concat_ranges,
    to_struct_array,
    union,
)
from tickframe.llm.blocks import (
    BLOCK_BYTES,
    OFFSET_BITS,
    OFFSET_MASK,
    Block,
    Blocks,
    KeyOccurrences,
    OccurrenceCounts,
)
from tickframe.llm.chaining import Aligner, Match, Passage, build_chains
from tickframe.llm.seed_join import PASSAGE_SCHEMA, PASSAGE_DDL, SeedJoin
from tickframe.llm.texts import PhraseHasher, Words
from tickframe.sources.workspace import Workspace

_MARGIN = 64
_EXCERPT_COLUMNS = ("source_rank", "source_from", "source_to")
_CHAIN_SCHEMA = "source_rank long, source_from long, source_to long, origin long, words binary, matches array<long>"
_SOURCE_SCHEMA = (
    "source_rank long, source_from long, source_to long, source_id long, source_base long, source_origin long, "
    "source_words binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, clean_text binary, "
    f"passages array<struct<{', '.join(f'{name}: long' for name in PASSAGE_SCHEMA.names)}>>"
)


def _to_alignment_symbols(word_hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 32 bits, which is enough for the pairwise comparisons in an alignment."""
    return word_hashes.astype(np.uint32)


def _merge_diagonal_matches(
    matches: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Merge equal-length matches (rows of target, source, length, source rank) that overlap or touch on a diagonal."""
    target, source, length, rank = matches[
        np.lexsort((matches[:, 0], matches[:, 1] - matches[:, 0]))
    ].T
    is_run_start = mark_run_starts(source - target, rank, text_indices[target])
    is_run_start[1:] |= target[1:] > target[:-1] + length[:-1]
    ends = (target + length)[np.roll(is_run_start, -1)]
    return np.column_stack(
        [
            target[is_run_start],
            source[is_run_start],
            ends - target[is_run_start],
            rank[is_run_start],
        ]
    )


def _select_covering_matches(matches: np.ndarray, bin_size: int) -> np.ndarray:
    """Select a small subset of matches that covers the same words, since periodic text has one match per word.

    Every match must be at least ``bin_size`` words long.
    """
    starts = matches[:, 0]
    ends = matches[:, 0] + matches[:, 2]
    orders = np.argsort(starts), np.lexsort((-ends, starts // bin_size))
    return matches[
        np.unique(
            np.concatenate(
                [order[mark_run_starts(starts[order] // bin_size)] for order in orders]
            )
        )
    ]


class _Seeds:
    """The words of a block and the start offsets of its short seeds."""

    def __init__(self, block: Block, search: "PassageSearch"):
        self._block = block
        self._search = search
        self.words = Words(block.texts)
        self.hashes, self.texts = self.words.hashes(), self.words.text_numbers()
        self._phrases = PhraseHasher(self.hashes)
        kmers = self._phrases.hashes(
            np.arange(len(self.hashes) - search.seed_words + 1), search.seed_words
        )
        starts, windows = minimizers(kmers, search.seed_window)
        first = self.words.bounds[self.texts[starts]]
        last = self.words.bounds[self.texts[starts] + 1] - search.span
        self._windows = np.maximum(windows[:-1], first), np.minimum(
            windows[1:], last + 1
        )
        self._within_text = self._windows[0] < self._windows[1]
        self.short = self._listing(starts[self._within_text], search.seed_words)

    def _listing(self, starts: np.ndarray, length: int) -> KeyOccurrences:
        return KeyOccurrences(
            self._phrases.hashes(starts, length),
            self._block.ranks[self.texts[starts]],
            starts,
        )

    def long(self, short_counts: OccurrenceCounts) -> KeyOccurrences:
        """Return the long seeds: spans of ``min_words`` in which every window's minimizer is a repeated seed."""
        is_repeated = short_counts.counts() > 1
        starts, ends = union(
            *(bounds[self._within_text][is_repeated] for bounds in self._windows)
        )
        counts = np.maximum(
            ends - starts + self._search.span - self._search.min_words, 0
        )
        return self._listing(concat_ranges(starts, counts), self._search.min_words)

    def _matches(
        self, seeds: KeyOccurrences, counts: OccurrenceCounts, length: int
    ) -> np.ndarray:
        ranks, addresses = counts.firsts()
        doc_start = self._block.base + self.words.bounds[self.texts[seeds.offsets]]
        in_other_doc = (addresses >= 0) & (
            (addresses < doc_start) | (addresses > self._block.base + seeds.offsets)
        )
        matches = np.column_stack(
            [seeds.offsets, addresses, np.full(len(ranks), length), ranks]
        )[in_other_doc]
        return _merge_diagonal_matches(matches, self.texts)

    def matches(self, seed_stats: pa.Table) -> np.ndarray:
        """Return (target, source address, length, source rank) rows, excluding short matches covered by long ones."""
        short_counts = OccurrenceCounts("short", self.short, seed_stats)
        seeds = self.long(short_counts)
        length = self._search.min_words
        long = _select_covering_matches(
            self._matches(seeds, OccurrenceCounts("long", seeds, seed_stats), length),
            length,
        )
        short = self._matches(self.short, short_counts, self._search.seed_words)
        starts, ends = union(long[:, 0], long[:, 0] + long[:, 2])
        covered_ends = np.append(0, ends)[np.searchsorted(starts, short[:, 0], "right")]
        return np.concatenate([long, short[short[:, 0] + short[:, 2] > covered_ends]])


@dataclass(frozen=True)
class PassageSearch:
    """Search for duplicate passages of at least ``min_words`` words and ``min_identity`` alignment identity.

    One k-mer of ``seed_words`` words per ``seed_window`` is sampled as a seed for chaining, and a chain is penalised
    ``gap_cost`` per skipped word. Passages that the sample misses are found by ``join``, which needs only one shared
    k-mer.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 10
    gap_cost: float = 0.05
    aligner: Aligner = Aligner()
    tile_texts: int = 2**13
    wave_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 1 < self.seed_words <= self.span <= self.min_words:
            raise ValueError(
                "seeds need two words or more, and a window of them must fit into the shortest passage"
            )

    @property
    def span(self) -> int:
        """The number of words in one window of k-mers; texts that share a run this long also share a seed."""
        return self.seed_words + self.seed_window - 1

    @property
    def join(self) -> SeedJoin:
        """The fallback join for passages that chaining against first occurrences misses."""
        return SeedJoin(
            self.min_words,
            self.min_identity,
            self.aligner.edit_cost,
            self.tile_texts,
            self.wave_bytes,
        )

    def chain(self, block: Block, seed_stats: pa.Table) -> pa.Table:
        """Return one row per chain, with the surrounding target words and the source excerpt range to align with."""
        seeds = _Seeds(block, self)
        matches_by_pair = defaultdict(list)
        rows = []
        matches = seeds.matches(seed_stats)
        symbols = _to_alignment_symbols(seeds.hashes)
        bounds = seeds.words.bounds.tolist()
        for text_idx, (*match, rank) in zip(
            seeds.texts[matches[:, 0]].tolist(), matches.tolist()
        ):
            matches_by_pair[text_idx, rank, match[1] >> OFFSET_BITS].append(
                (match[0], match[1] & OFFSET_MASK, match[2])
            )
        for (text_idx, rank, source_block), pair_matches in matches_by_pair.items():
            if sum(length for _, _, length in pair_matches) == self.seed_words:
                continue
            base = source_block << OFFSET_BITS
            for chain in build_chains(pair_matches, self.gap_cost):
                (first, source_first, _), (last, source_last, length) = (
                    chain[0],
                    chain[-1],
                )
                if last + length - first > self.seed_words:
                    start, end = max(first - _MARGIN, bounds[text_idx]), min(
                        last + length + _MARGIN, bounds[text_idx + 1]
                    )
                    # Snap excerpts to a grid so that all copies of a frequent passage request the same few ranges.
                    excerpt = (
                        max(source_first // _MARGIN - 1, 0),
                        (source_last + length) // _MARGIN + 2,
                    )
                    flat_chain = [
                        value
                        for pos, source, size in chain
                        for value in (pos - start, base + source, size)
                    ]
                    words = symbols[start:end].tobytes()
                    rows.append(
                        (
                            rank,
                            *(base + cell * _MARGIN for cell in excerpt),
                            block.base + start,
                            words,
                            flat_chain,
                        )
                    )
        types = (*[pa.int64()] * 4, pa.binary(), pa.list_(pa.int64()))
        columns = [
            pa.array([row[index] for row in rows], dtype)
            for index, dtype in enumerate(types)
        ]
        return pa.table(columns, [*_EXCERPT_COLUMNS, "origin", "words", "matches"])

    def _passages(
        self, chain: list[Match], target: list[int], source: list[int]
    ) -> Iterator[Passage]:
        """Yield the passages along a chain. An alignment below ``min_identity`` falls back to its exact matches."""
        in_bounds = ((pos, src, n) for pos, src, n in chain if src >= 0)
        exact = [
            (pos, src, n)
            for pos, src, n in in_bounds
            if target[pos : pos + n] == source[src : src + n]
        ]
        for aligned in self.aligner.align(exact, target, source):
            parts = (
                Passage(pos, pos + n, src, src + n, 0)
                for pos, src, n in exact
                if aligned.start <= pos < aligned.end
            )
            candidates = [aligned] if aligned.identity() >= self.min_identity else parts
            yield from (
                passage
                for passage in candidates
                if passage.end - passage.start >= self.min_words
            )

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align chains with their joined excerpts, yielding passages by target address and source word index."""
        for batch in batches:
            passages = []
            for row in batch.to_pylist():
                target, source = (
                    np.frombuffer(row[name], np.uint32).tolist()
                    for name in ("words", "source_words")
                )
                flat_chain, origin, source_origin = (
                    row["matches"],
                    row["origin"],
                    row["source_origin"],
                )
                chain = list(
                    zip(
                        flat_chain[0::3],
                        (address - source_origin for address in flat_chain[1::3]),
                        flat_chain[2::3],
                    )
                )
                excerpt_offset = source_origin - row["source_base"]
                for start, end, source_start, source_end, edits in self._passages(
                    chain, target, source
                ):
                    source_span = (
                        row["source_id"],
                        excerpt_offset + source_start,
                        excerpt_offset + source_end,
                    )
                    passages.append(
                        dict(
                            zip(
                                PASSAGE_SCHEMA.names,
                                (origin + start, origin + end, *source_span, edits),
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(passages, PASSAGE_SCHEMA)


def _extract_excerpts(block: Block, wanted: pa.Table) -> pa.Table:
    """Return the words of each requested excerpt, clipped to the document with the requested rank."""
    words = Words(block.texts)
    ranks, starts, ends = (numbers(wanted[name]) for name in _EXCERPT_COLUMNS)
    starts, ends = starts - block.base, ends - block.base
    first = np.maximum(
        np.searchsorted(block.ranks, ranks),
        np.searchsorted(words.bounds, starts, "right") - 1,
    )
    last = np.minimum(
        np.searchsorted(block.ranks, ranks, "right"),
        np.searchsorted(words.bounds, ends),
    )
    rows = np.repeat(np.arange(len(ranks)), last - first)
    text_indices = concat_ranges(first, last - first)
    starts, ends = np.maximum(starts[rows], words.bounds[text_indices]), np.minimum(
        ends[rows], words.bounds[text_indices + 1]
    )
    symbols = _to_alignment_symbols(words.hashes())
    return pa.table(
        {name: wanted[name].take(rows) for name in _EXCERPT_COLUMNS}
        | {
            "source_id": block.ids.take(text_indices),
            "source_base": block.base + words.bounds[text_indices],
            "source_origin": block.base + starts,
            "source_words": pa.array(
                [symbols[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            ),
        }
    )


def _drop_redundant_passages(passages: pa.Table, base: int, n_words: int) -> pa.Table:
    """Keep all chained passages, plus each ``joined`` passage (longest first) that covers at least one new word."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("edits", *PASSAGE_SCHEMA.names)]
    )
    starts = numbers(passages["start"]) - base
    ends = numbers(passages["end"]) - base
    keep_mask = numbers(passages["joined"]) == 0
    covered = np.zeros(n_words, bool)
    for idx in np.lexsort((starts - ends, ~keep_mask)):
        keep_mask[idx] |= not covered[starts[idx] : ends[idx]].all()
        covered[starts[idx] : ends[idx]] = True
    return passages.filter(keep_mask)


def _remove_passages(block: Block, passages: pa.Table) -> pa.Table:
    """Return one row per document in the block, with its duplicate passages and the text left after removing them."""
    words = Words(block.texts)
    passages = _drop_redundant_passages(passages, block.base, len(words.starts))
    passages = passages.group_by(PASSAGE_SCHEMA.names, use_threads=False).aggregate([])
    passages = passages.sort_by([(name, "ascending") for name in PASSAGE_SCHEMA.names])
    starts = numbers(passages["start"]) - block.base
    ends = numbers(passages["end"]) - block.base
    offsets = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    fields = {name: passages[name].combine_chunks() for name in PASSAGE_SCHEMA.names}
    doc_passages = to_list_array(
        to_struct_array(
            **fields | {"start": starts - text_starts, "end": ends - text_starts}
        ),
        offsets,
    )
    starts, ends = words.merged(starts, ends)
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.bounds)]
            ),
            "clean_text": block.texts.without(
                words.starts[starts], words.ends[ends - 1]
            ),
            "passages": doc_passages,
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``text`` the passages that already occur in a document with a smaller ``doc_id``.

    Words are split on whitespace, with A-Z lowercased. A passage starts and ends on words that match its source.
    Every exact duplicate is found; near-duplicates are searched for in all earlier documents, from every k-mer that
    is not already being removed. Repeats within a single document are kept. Returns one row per document with
    ``doc_id``, ``n_words``, ``n_removed``, ``clean_text`` and ``passages``: half-open word spans that may overlap,
    each with its ``source_id``, the source span, and the number of ``edits`` between the two.

    A null text is treated as empty. Rows with the same id and text count as one document. Different texts with the
    same id are separate documents, ordered by hash, and null ids sort last. Other columns are ignored, and empty
    input returns an empty DataFrame. ``docs`` is read several times, and intermediate results are stored under
    ``spark.checkpoint.dir``.
    """

    def extract_long_seeds(block: Block, seed_stats: pa.Table) -> KeyOccurrences:
        seeds = _Seeds(block, search)
        return seeds.long(OccurrenceCounts("short", seeds.short, seed_stats))

    blocks = Blocks(docs, block_bytes)
    checkpoint = Workspace(docs.sparkSession).settle
    short_stats = blocks.census("short", lambda block, _: _Seeds(block, search).short)
    chains = checkpoint(
        blocks.apply(
            search.chain,
            _CHAIN_SCHEMA,
            short_stats.unionByName(
                blocks.census("long", extract_long_seeds, short_stats)
            ),
        )
    )
    requests = (
        chains.select(*_EXCERPT_COLUMNS)
        .distinct()
        .withColumn("block", F.shiftright("source_from", OFFSET_BITS))
    )
    pairs = chains.join(
        blocks.apply(_extract_excerpts, _SOURCE_SCHEMA, requests),
        list(_EXCERPT_COLUMNS),
    )
    block_id = F.shiftright("start", OFFSET_BITS)
    aligned = checkpoint(
        pairs.mapInArrow(search.align, PASSAGE_DDL).hint("rebalance")
    ).withColumn("block", block_id)
    joined = search.join.passages(blocks, aligned, checkpoint).withColumn(
        "block", block_id
    )
    passages = aligned.withColumn("joined", F.lit(False)).unionByName(
        joined.withColumn("joined", F.lit(True))
    )
    result = blocks.apply(_remove_passages, _RESULT_SCHEMA, passages)
    return result.withColumn("clean_text", F.col("clean_text").cast("string"))
