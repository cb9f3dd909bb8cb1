"""Suffix sorting and longest previous factors (LPF) for the suffixes within a single task.

Follows Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications"
(2008). A suffix's longest earlier match is with the nearest suffix in sorted order, on either side,
that has a smaller position.
"""

import numpy as np

_WORD_BYTES = 8
# The XOR of two big-endian words is below entry k if their first 8 - k bytes are equal.
_SHARED_BYTES = np.array([1 << 8 * k for k in range(_WORD_BYTES)], np.uint64)


def suffix_order(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sorted indices and the length of
    each suffix's longest common prefix (LCP) with its predecessor. Suffixes are compared one 64-bit
    word at a time, and only those still tied advance to the next word.
    """
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth)
    lcp[:1] = 0
    slots = order.copy()
    offsets = starts.astype(np.int64)
    is_tied = order[1:] > 0
    for compared_bytes in range(0, depth, _WORD_BYTES):
        keys = words[compared_bytes:].take(offsets)
        if depth - compared_bytes < _WORD_BYTES:
            keys &= ~np.uint64(0) << np.uint64(
                8 * (_WORD_BYTES - depth + compared_bytes)
            )
        if not (is_tied & (keys[1:] != keys[:-1])).any():
            continue
        targets, sources = _sorting_moves(keys, is_tied)
        keys[targets], offsets[targets] = keys[sources], offsets[sources]
        order[slots[targets]] = order[slots[sources]]

        splits = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        unmatched_bytes = np.searchsorted(
            _SHARED_BYTES, keys[splits] ^ keys[splits + 1], "right"
        )
        lcp[slots[splits + 1]] = compared_bytes + _WORD_BYTES - unmatched_bytes
        is_tied[splits] = False
        unresolved = np.flatnonzero(
            np.append(is_tied, False) | np.append(False, is_tied)
        )
        slots = slots[unresolved]
        offsets = offsets[unresolved]
        is_tied = is_tied[unresolved[:-1]]
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest earlier match length, or 0 if below ``min_length``."""
    left_lengths = _previous_smaller_match(positions, lcp, min_length)
    right_lengths = _previous_smaller_match(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _sorting_moves(
    keys: np.ndarray, is_tied: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source indices that sort each unsorted group of ties by key."""
    group_ids = np.concatenate([[0], np.cumsum(~is_tied)])
    is_unsorted = np.zeros(group_ids[-1] + 1, bool)
    is_unsorted[group_ids[1:][is_tied & (keys[1:] < keys[:-1])]] = True
    targets = np.flatnonzero(is_unsorted[group_ids])
    by_key = targets[np.argsort(keys[targets])]
    by_group = np.sort(group_ids[by_key] << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    return targets, by_key[by_group]


def _previous_smaller_match(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest suffix to its left that has a smaller position.

    Uses vectorized pointer jumping. Lengths below ``min_length`` are returned as 0.
    """
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(
        (lengths >= min_length) & (positions[pointers] >= positions)
    )
    while active.size:
        neighbours = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[neighbours])
        pointers[active] = pointers[neighbours]
        not_smaller = positions[pointers[active]] >= positions[active]
        active = active[not_smaller & (lengths[active] >= min_length)]
    return np.where(lengths >= min_length, lengths, 0)
