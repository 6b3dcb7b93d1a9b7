"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from tickframe.llm.arrays import dense_ranks
from tickframe.llm.texts import sliding_uint64_view


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size < 3:
        return np.array(
            sorted(range(size), key=lambda start: symbols[start:].tolist()), np.int64
        )
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    radix, rank_radix = int(text.max()) + 1, size + 2
    pairs = text[:-1] * radix + text[1:]
    if radix**2 * max(radix, rank_radix) >= 2**63:
        pairs = dense_ranks(pairs)[0]

    # Sort the sampled triples. An empty sentinel suffix may end the first half so comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triple_ranks, order = dense_ranks(pairs[sample] * radix + text[sample + 2])
    if triple_ranks[order[-1]] + 1 < len(sample):
        order = suffix_array(triple_ranks + 1)
    sample = sample[order][int(size % 3 == 1) :]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def make_one_symbol_keys(starts: np.ndarray) -> np.ndarray:
        return text[starts] * rank_radix + ranks[starts + 1]

    def make_two_symbol_keys(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * rank_radix + ranks[starts + 2]

    # Merge in the mod-0 suffixes. After one or two symbols, a mod-0 suffix and a sampled suffix both have known ranks.
    mod0 = np.arange(0, size, 3)
    mod0 = mod0[np.argsort(make_one_symbol_keys(mod0))]
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(mod0))
    positions += np.searchsorted(
        make_one_symbol_keys(sample.compress(is_mod1)), make_one_symbol_keys(mod0)
    )
    positions += np.searchsorted(
        make_two_symbol_keys(sample.compress(~is_mod1)), make_two_symbol_keys(mod0)
    )
    merged = np.full(size, -1)
    merged[positions] = mod0
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def shares_prefix(data: bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes equal those of the previous suffix.

    Every suffix must be at least ``length`` bytes long.
    """
    windows = sliding_uint64_view(data + bytes(8))
    candidates = np.arange(1, len(suffixes))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for offset in reversed(range(0, length, 8)):
        excess_bits = np.uint64(8 * max(offset + 8 - length, 0))
        matching = np.flatnonzero(
            (windows[offset:][previous] ^ windows[offset:][current]) << excess_bits == 0
        )
        if len(matching) < len(candidates):
            candidates = candidates[matching]
            previous = previous[matching]
            current = current[matching]
    mask = np.zeros(len(suffixes), bool)
    mask[candidates] = True
    return mask
