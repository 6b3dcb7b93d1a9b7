"""Benchmark decontamination: find and remove benchmark text in training documents with a generalised suffix automaton.

The corpus is never shuffled: its words are streamed through an automaton built from the benchmark items. A benchmark
too large for one automaton is split into blocks, with one pass over the corpus per block.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    mark_run_starts,
    to_list_array,
    numbers,
    iter_text_chunks,
    concat_ranges,
    to_struct_array,
)
from tickframe.llm.automaton import ROOT, SuffixAutomaton
from tickframe.llm.columns import total_span_length, stash_columns, restore_columns
from tickframe.llm.texts import NOT_ALPHANUMERIC, Texts, Words
from tickframe.sources.workspace import Workspace

_UNKNOWN = -1
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_RESULT_TYPE = f"struct<n_words: long, spans: {_SPANS_TYPE}, items: array<string>, longest: long, rest: binary>"
_CHUNK_BYTES = 4 * 2**20


class _Matcher:
    """A suffix automaton over one block of benchmark items, with lookups from its states to the matching item ids."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = Words(
            Texts(pa.array([text for _, text in items], pa.binary())), NOT_ALPHANUMERIC
        )
        encoded = words.spellings().dictionary_encode()
        sequences = [
            symbols.tolist()
            for symbols in np.split(numbers(encoded.indices), words.bounds[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._window = window
        self._shortest = min([window, *filter(None, map(len, sequences))])
        self._automaton = automaton = SuffixAutomaton(sequences)

        lengths = automaton.lengths
        window_states = {
            state
            for state, link in enumerate(automaton.links)
            if lengths[link] < window <= lengths[state]
        }
        self._window_state = automaton.nearest(window_states)
        self._window_items = defaultdict(set)
        self._whole_items = defaultdict(set)
        for (item_id, _), sequence, end_state in zip(items, sequences, automaton.ends):
            if 0 < len(sequence) < window:
                self._whole_items[end_state].add(item_id)
            for state, length in automaton.longest_matches(sequence):
                if length >= window:
                    self._window_items[self._window_state[state]].add(item_id)
        self._whole_state = automaton.nearest(set(self._whole_items))

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, start offset, symbols) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the match, so runs can be scanned independently.
        """
        symbols = numbers(
            pc.index_in(words.spellings(), self._vocabulary).fill_null(_UNKNOWN)
        )
        text_indices = words.text_numbers()
        starts = np.flatnonzero(mark_run_starts(symbols == _UNKNOWN, text_indices))
        lengths = np.diff(starts, append=len(symbols))
        is_candidate = (lengths >= self._shortest) & (symbols[starts] != _UNKNOWN)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        run_symbols = symbols[concat_ranges(starts, lengths)].tolist()
        offset = 0
        for text_idx, start, length in zip(
            text_indices[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            yield text_idx, start, run_symbols[offset : (offset := offset + length)]

    def scan(self, column: pa.Array, prior_spans: pa.Array) -> pa.Array:
        """Match texts against this block and merge the results with the word spans matched by earlier blocks."""
        texts = Texts(column)
        words = Words(texts, NOT_ALPHANUMERIC)
        lengths = self._automaton.lengths
        links = self._automaton.links
        item_ids = [set() for _ in column]
        longest = [0] * len(column)
        hits = []
        for text_idx, start, symbols in self._known_runs(words):
            for end, (state, length) in enumerate(
                self._automaton.longest_matches(symbols), start + 1
            ):
                if length >= self._window:
                    hits.append((end - length, end))
                    item_ids[text_idx] |= self._window_items[self._window_state[state]]
                    longest[text_idx] = max(longest[text_idx], length)
                item_state = self._whole_state[state]
                while item_state != ROOT:
                    if lengths[item_state] <= length:
                        hits.append((end - lengths[item_state], end))
                        item_ids[text_idx] |= self._whole_items[item_state]
                        longest[text_idx] = max(longest[text_idx], lengths[item_state])
                    item_state = self._whole_state[links[item_state]]

        text_starts, flat_spans = (
            words.bounds[numbers(pc.list_parent_indices(prior_spans))],
            prior_spans.flatten(),
        )
        hits += zip(
            *(
                text_starts + numbers(flat_spans.field(name))
                for name in ("start", "end")
            )
        )
        starts, ends = words.merged(*np.array(hits, np.int64).reshape(-1, 2).T)
        offsets = np.searchsorted(starts, words.bounds)
        text_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(
                to_struct_array(start=starts - text_starts, end=ends - text_starts),
                offsets,
            ),
            items=pa.array(
                [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            longest=pa.array(longest, pa.int64()),
            rest=pc.if_else(
                np.diff(offsets) > 0,
                texts.without(words.starts[starts], words.ends[ends - 1]),
                None,
            ),
        )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the distinct items in one or more blocks of about ``block_bytes``, fetching one partition at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    block, size = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


def _match_item_block(items: list[tuple[str | None, bytes]], window: int) -> Column:
    """Return the match column for one block. Only the items are serialised; each task builds the automaton once."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _Matcher(items, window)
        for texts, spans in batches:
            yield pa.concat_arrays(
                [
                    matcher.scan(texts[chunk], spans[chunk])
                    for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
                ]
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(scan, _MATCH_RESULT_TYPE).asNondeterministic()(
        F.col("text").cast("binary"), "hit_spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: float = 5,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Find the word spans in each ``text`` that match an item of ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A match counts as a hit if it
    has at least ``window`` words or covers an entire item. The automaton uses about 100 times ``block_bytes`` of
    memory per task.

    Adds these columns, overwriting input columns of the same name: ``n_words``, ``hit_spans`` (half-open word index
    ranges), ``n_hit``, ``longest_match`` (length of the longest hit), ``item_ids`` (sorted as strings),
    ``contaminated`` (hits exist and cover at least ``max_hit_percent`` of the words) and ``clean_text`` (the text
    with its hit spans removed).

    A null text has no words and stays null. Items without words match nothing, duplicate items count once, and an
    item with a null id produces hits but is omitted from ``item_ids``. Rows are processed independently, so duplicate
    rows and nulls in other columns pass through. An empty benchmark produces no hits, and empty input returns an
    empty DataFrame.
    """
    text = F.col("text").cast("string")
    df = stash_columns(
        docs,
        text=text,
        hit_spans=F.array().cast(_SPANS_TYPE),
        item_ids=F.array().cast("array<string>"),
        longest_match=F.lit(0),
    )
    for block_idx, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        df = (Workspace(docs.sparkSession).pin(df) if block_idx else df).withColumn(
            "found", _match_item_block(items, window)
        )
        df = df.withColumns(
            {
                "n_words": F.col("found.n_words"),
                "hit_spans": F.col("found.spans"),
                "item_ids": F.sort_array(F.array_union("item_ids", "found.items")),
                "longest_match": F.greatest("longest_match", "found.longest"),
                "rest": F.col("found.rest").cast("string"),
            }
        ).drop("found")
    n_hit = F.col("n_hit")
    df = df.withColumns(
        {
            "n_hit": total_span_length("hit_spans"),
            "clean_text": F.coalesce("rest", "text"),
        }
    )
    df = df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= max_hit_percent * F.col("n_words")),
    )
    output_cols = (
        "n_words",
        "hit_spans",
        "n_hit",
        "longest_match",
        "item_ids",
        "contaminated",
        "clean_text",
    )
    return restore_columns(df, docs, *output_cols)
