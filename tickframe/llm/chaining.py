"""Collinear chaining of seed matches between two word sequences, and alignment of the resulting chains.

A match is ``(target_start, source_start, length)``: both sequences contain the same ``length`` words at those offsets.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Match = tuple[int, int, int]

_NO_PREDECESSOR = (-math.inf, -1)


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries in logarithmic time. Values can only increase."""

    def __init__(self, size: int):
        self._tree = [_NO_PREDECESSOR] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        """Update the entry at ``index`` to the maximum of its current value and ``value``."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        """Return the maximum of the entries strictly before ``index``."""
        prefix_max = _NO_PREDECESSOR
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index -= index & -index
        return prefix_max


def build_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Split matches into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its number of matched words minus ``gap_cost`` for each word skipped in either sequence. The
    cost separates into one term for each end of a gap, so a sweep along the target finds each best predecessor with a
    single prefix-maximum query over the source.
    """
    matches = sorted(matches)
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    pending = sorted(
        range(len(matches)),
        key=lambda index: matches[index][0] + matches[index][2],
        reverse=True,
    )
    score_tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for target_start, source_start, length in matches:
        while (
            pending
            and (previous := matches[pending[-1]])[0] + previous[2] <= target_start
        ):
            index = pending.pop()
            gap_offset = gap_cost * (previous[0] + previous[1] + 2 * previous[2])
            score_tree.raise_to(
                bisect_left(source_ends, previous[1] + previous[2]),
                (scores[index] + gap_offset, index),
            )
        best_score, index = score_tree.before(bisect_right(source_ends, source_start))
        gain = best_score - gap_cost * (target_start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    visited = {None}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


class Passage(NamedTuple):
    """An alignment of ``target[start:end]`` to ``source[source_start:source_end]`` with ``edits`` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        """Return the sequence identity: the fraction of the longer span that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def _wavefronts(
    target: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest target offset for 0, 1, 2 ... edits (Ukkonen, 1985).

    Callers may prune diagonals by deleting them from the yielded dict.
    """
    wavefront = {0: 0}
    target_size = len(target)
    source_size = len(source)
    while wavefront:
        for diagonal, pos in wavefront.items():
            while (
                pos < target_size
                and pos + diagonal < source_size
                and target[pos] == source[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        prev_wavefront, wavefront = wavefront, {}
        for prev_diag, pos in prev_wavefront.items():
            for diagonal, next_pos in (
                (prev_diag, pos + 1),
                (prev_diag - 1, pos + 1),
                (prev_diag + 1, pos),
            ):
                if (
                    wavefront.get(diagonal, -1) < next_pos <= target_size
                    and next_pos + diagonal <= source_size
                ):
                    wavefront[diagonal] = next_pos


class Aligner(NamedTuple):
    """Seed-and-extend aligner in which a matched word scores one and an edit costs ``edit_cost``.

    An extension stops once its score falls more than ``max_drop`` below its best (X-drop). A chain is split at any
    gap that needs more than ``max_gap_edits`` edits.
    """

    edit_cost: float = 2.0
    max_drop: float = 8.0
    max_gap_edits: int = 12

    def _bridge(self, target: Sequence[int], source: Sequence[int]) -> int | None:
        """Return the edit distance of a gap, or None if it exceeds ``max_gap_edits``."""
        for edits, wavefront in zip(
            range(self.max_gap_edits + 1), _wavefronts(target, source)
        ):
            if wavefront.get(len(source) - len(target)) == len(target):
                return edits
        return None

    def _extend(
        self, target: Sequence[int], source: Sequence[int]
    ) -> tuple[int, int, int]:
        """Return the target length, source length and edit count of the best-scoring prefix alignment."""
        best_score, result = 0.0, (0, 0, 0)
        for edits, wavefront in enumerate(_wavefronts(target, source)):
            for diagonal, pos in list(wavefront.items()):
                score = pos + min(diagonal, 0) - (self.edit_cost + 1) * edits
                if score > best_score:
                    best_score = score
                    result = (pos, pos + diagonal, edits)
                elif score < best_score - self.max_drop:
                    del wavefront[diagonal]
        return result

    def align(
        self, chain: Sequence[Match], target: Sequence[int], source: Sequence[int]
    ) -> list[Passage]:
        """Merge a chain's matches into passages across gaps within ``max_gap_edits``, then extend both ends of each."""
        passages: list[Passage] = []
        for start, source_start, length in chain:
            curr = Passage(
                start, start + length, source_start, source_start + length, 0
            )
            if passages:
                prev = passages[-1]
                edits = self._bridge(
                    target[prev.end : start], source[prev.source_end : source_start]
                )
                if edits is not None:
                    curr = passages.pop()._replace(
                        end=curr.end,
                        source_end=curr.source_end,
                        edits=prev.edits + edits,
                    )
            passages.append(curr)

        def extend_passage(prev: Passage, curr: Passage, following: Passage) -> Passage:
            start, end, source_start, source_end, edits = curr
            left = self._extend(
                target[prev.end : start][::-1],
                source[prev.source_end : source_start][::-1],
            )
            right = self._extend(
                target[end : following.start],
                source[source_end : following.source_start],
            )
            edits += left[2] + right[2]
            return Passage(
                start - left[0],
                end + right[0],
                source_start - left[1],
                source_end + right[1],
                edits,
            )

        padded = [
            Passage(0, 0, 0, 0, 0),
            *passages,
            Passage(len(target), len(target), len(source), len(source), 0),
        ]
        return list(map(extend_passage, padded, passages, padded[2:]))
