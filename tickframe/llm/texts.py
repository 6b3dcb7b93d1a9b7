"""Flat array representations of texts and their words, for vectorized processing within a task."""

import string

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import GOLDEN, lengths_to_offsets, mix64, concat_ranges, union

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset, excluding the last seven offsets."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Texts:
    """Newline-terminated texts concatenated into one byte buffer, ``raw``. Nulls are treated as empty texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        texts = [text or b"" for text in column.to_pylist()]
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = lengths_to_offsets(self.lengths + 1)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given spans of ``raw`` removed. Spans must be sorted and non-overlapping."""
        text_ends = self.bounds[1:] - 1
        segment_starts = np.sort(np.concatenate([self.bounds[:-1], ends])).tolist()
        segment_ends = np.sort(np.concatenate([starts, text_ends])).tolist()
        segments = [
            self.raw[start:end] for start, end in zip(segment_starts, segment_ends)
        ]
        segment_offsets = (
            np.searchsorted(starts, self.bounds) + np.arange(len(self.bounds))
        ).tolist()
        return pa.array(
            [
                b"".join(segments[start:end])
                for start, end in zip(segment_offsets, segment_offsets[1:])
            ],
            pa.binary(),
        )


class Words:
    """The words of ``Texts``, ASCII-lowercased and indexed consecutively across all texts.

    Word ``i`` spans the bytes from ``starts[i]`` to ``ends[i]``; the words of text ``t`` start at index ``bounds[t]``.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE):
        self._folded = texts.raw.lower()
        is_word_byte = np.frombuffer(
            texts.raw.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge half-open word spans into sorted, maximal runs that do not cross text boundaries."""
        text_ids = np.searchsorted(self.bounds, starts, "right")
        starts, ends = union(starts + (text_ids << 32), ends + (text_ids << 32))
        return starts % 2**32, ends % 2**32

    def spellings(self) -> pa.Array:
        """Return the lowercased words as an Arrow binary array."""
        offsets = np.append(self._edges, len(self._folded))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._folded)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def heads(self, length: int) -> np.ndarray:
        """Return each word's prefix of ``length`` bytes (at most eight), packed into a uint64."""
        return (
            sliding_uint64_view(self._folded)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        sums = self.heads(8) + lengths.view(np.uint64) * GOLDEN
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = 8 * concat_ranges(
            np.ones_like(extra_chunk_counts), extra_chunk_counts
        )
        chunks = (
            sliding_uint64_view(self._folded)[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        sums[long_word_indices] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return mix64(sums)


class PhraseHasher:
    """Polynomial rolling hash over word hashes, using prefix sums to hash any phrase in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(word_hashes), _GOLDEN_INVERSE))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each phrase of ``lengths`` words beginning at ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )
