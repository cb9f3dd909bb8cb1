"""Word shingles and partition-based signatures for exact set similarity joins.

Shingles are hash-partitioned into groups, and each signature is the hash of one group's contents,
following Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Two sets that differ in ``d`` shingles differ in at most ``d`` groups. If each emits its first
``d + 1 + extra_overlap`` signatures in a global order, the two prefixes are therefore guaranteed to
share at least ``1 + extra_overlap``. The largest groups come first because unrelated texts rarely
match on them.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from funnelmart.llm.arrays import mix_bits, window_hashes

MAX_SPARE = 24


@dataclass(frozen=True)
class Similarity:
    """Defines texts as similar if the Jaccard index of their shingle sets meets the threshold.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than
    the shingle size yields a single shingle of all its words. A text with no words matches nothing.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.words < 1:
            raise ValueError("A shingle needs at least one word.")
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be a Fraction above 0 and at most 1.")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = window_hashes(hashes, min(self.words, len(words)))
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signatures(self, shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return ``(extra_overlap, signatures)`` for each size class the set participates in.

        Size classes are bounded by powers of two. A pair is matched in the class of its smaller
        set, so each set also probes the lower classes that could contain a similar set.
        """
        size, (numerator, denominator) = (
            len(shingles),
            self.threshold.as_integer_ratio(),
        )
        if not size:
            return []
        prefixes = []
        min_match_size = math.ceil(size * self.threshold)
        for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
            class_max_size = (1 << size_class) - 1
            class_max_diff = class_max_size * (denominator - numerator) // numerator
            if size <= class_max_size:
                max_diff = size * (denominator - numerator) // numerator
            else:
                max_diff = (
                    (size + class_max_size)
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
            extra_overlap = min(class_max_diff // 2, MAX_SPARE)
            ranked_signatures = _group_hashes(
                shingles, 2 * class_max_diff + 4, size_class
            )
            prefixes.append(
                (extra_overlap, ranked_signatures[: max_diff + 1 + extra_overlap])
            )
        return prefixes


def _group_hashes(shingles: np.ndarray, num_groups: int, size_class: int) -> np.ndarray:
    """Return a 56-bit content hash per group, sorted by descending group size and then by hash."""
    group_ids = (shingles % np.uint64(num_groups)).view(np.int64)
    sums = np.arange(size_class << 32, (size_class << 32) + num_groups, dtype=np.uint64)
    np.add.at(sums, group_ids, shingles)
    sort_keys = (mix_bits(sums) >> np.uint64(8)).view(np.int64)
    sort_keys -= np.minimum(np.bincount(group_ids, minlength=num_groups), 127) << 56
    sort_keys.sort()
    return sort_keys & (1 << 56) - 1
