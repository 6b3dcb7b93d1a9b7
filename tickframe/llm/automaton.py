"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings that share the same end positions.

    These are the state's longest substring and its suffixes that are longer than those of its suffix link.
    ``ends`` holds the final state of each input sequence. There are at most twice as many states as input symbols.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.ends = []
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)
            self.ends.append(state)

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.lengths) - 1

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self.lengths[state] + 1, ROOT, {})
        while state >= ROOT and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each input symbol."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def nearest(self, marked_states: set[int]) -> list[int]:
        """Return each state's nearest marked suffix-link ancestor (including itself), or the root if there is none."""
        ancestors = [ROOT] * len(self.lengths)
        for state in sorted(range(1, len(ancestors)), key=self.lengths.__getitem__):
            ancestors[state] = (
                state if state in marked_states else ancestors[self.links[state]]
            )
        return ancestors
