"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays.

Uses the estimator from Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998): ``P(c | h) = discounted(h c) + weight(h) * P(c | h without its first character)``.
Text is normalised first: letters and marks are lowercased, and each run of other characters is
collapsed to a single space.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.arrays import lengths_to_offsets, flatten_bytes, mix_bits

# The base distribution is uniform over roughly the number of letters in Unicode.
ALPHABET = 1 << 17
_SPACE = ord(" ")


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams for a batch of texts, one ending at each normalised character."""

    distinct: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract the character n-grams from ``texts``.

        ``distinct`` has one row of code points per unique n-gram. ``sequence`` holds indices into
        ``distinct``, concatenated in text order.
        """
        texts = texts.cast(pa.string()).fill_null("")
        # Left-pad each text with spaces for the initial context, and append a trailing space.
        padded = pc.binary_join_element_wise(" " * order, texts, " ", "")
        code_points = np.frombuffer(
            str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        text_starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
        normalised, is_letter = _normalise_code_points(code_points)

        is_target = normalised != _SPACE
        is_target[1:] |= is_target[:-1].copy()
        keep_mask = is_target.copy()
        keep_mask[text_starts[:, None] + np.arange(order - 1)] = True
        normalised = normalised[keep_mask]
        hashes = normalised[: len(normalised) - order + 1].astype(np.uint64)
        for offset in range(1, order):
            hashes *= np.uint64(sys.maxunicode + 2)
            hashes += normalised[offset : offset + len(hashes)]
        ngram_starts = np.flatnonzero(is_target[keep_mask][order - 1 :])
        encoded = pa.array(hashes[ngram_starts]).dictionary_encode()
        sequence = encoded.indices.to_numpy().astype(np.intp)
        distinct_starts = np.empty(len(encoded.dictionary), np.intp)
        distinct_starts[sequence] = ngram_starts
        return cls(
            normalised[distinct_starts[:, None] + np.arange(order)],
            sequence,
            lengths_to_offsets(np.add.reduceat(is_target, text_starts, dtype=np.int64)),
            np.logical_or.reduceat(is_letter, text_starts),
        )

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct n-grams as strings, along with their counts."""
        strings = (
            np.ascontiguousarray(self.distinct)
            .view(f"<U{self.distinct.shape[1]}")
            .ravel()
        )
        return pa.array(strings, pa.string()), np.bincount(self.sequence)


@dataclass(frozen=True)
class SortedHashMap:
    """A map from string hashes to values that uses binary search for lookups."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for one language."""

    discounted: SortedHashMap
    weights: SortedHashMap

    @classmethod
    def of(
        cls, ngrams: Sequence[str], probabilities: np.ndarray, order: int
    ) -> "CharacterModel":
        """Build a model from n-grams and their discounted probabilities.

        A context's backoff weight is its remaining probability mass, so the distribution still
        sums to 1 after pruning.
        """
        padded = np.array([ngram.rjust(order, "\0") for ngram in ngrams], f"<U{order}")
        code_points = padded.view(np.uint32).reshape(-1, order)
        hashes = _row_hashes(code_points)
        sort_idx = np.argsort(hashes)
        context_hashes, inverse = np.unique(
            _row_hashes(code_points[sort_idx, :-1]), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(inverse, probabilities[sort_idx]), 1e-12
        )
        return cls(
            SortedHashMap(hashes[sort_idx], probabilities[sort_idx].astype(np.float32)),
            SortedHashMap(context_hashes, backoff_weights.astype(np.float32)),
        )


def probabilities(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return ``P(last character | context)`` for each model (row) and n-gram (column)."""
    estimates = np.full((len(models), len(ngrams)), 1 / ALPHABET)
    for start in reversed(range(ngrams.shape[1])):
        suffix_hashes, first_indices, inverse = np.unique(
            _row_hashes(ngrams[:, start:]), return_index=True, return_inverse=True
        )
        context_hashes = _row_hashes(ngrams[first_indices, start:-1])
        for estimate, model in zip(estimates, models):
            estimate *= model.weights.get(context_hashes, 1.0)[inverse]
            estimate += model.discounted.get(suffix_hashes, 0.0)[inverse]
    return estimates


def cross_entropies(models: Sequence[CharacterModel], ngrams: Grams) -> np.ndarray:
    """Return the cross-entropy in bits per character for each text (row) and model (column).

    Texts with no characters to score get 0.
    """
    lengths = np.diff(ngrams.bounds)
    entropies = np.zeros((len(lengths), len(models)))
    for model_idx, neg_log_probs in enumerate(
        -np.log2(probabilities(models, ngrams.distinct))
    ):
        totals = np.add.reduceat(
            neg_log_probs[ngrams.sequence], ngrams.bounds[:-1][lengths > 0]
        )
        entropies[lengths > 0, model_idx] = totals / lengths[lengths > 0]
    return entropies


def _normalise_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and a mask indicating which are letters."""
    code_points = code_points.astype(np.intp)
    distinct = np.flatnonzero(np.bincount(code_points)).tolist()
    normalised = np.full(distinct[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(distinct[-1] + 1, bool)
    for code_point in distinct:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalised[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalised[code_points], is_letter[code_points]


def _row_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes = mix_bits(hashes + column)
    return hashes
