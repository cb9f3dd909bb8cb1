"""A memory-bounded, per-task cache that maps words to token ids.

Words and ids are stored in contiguous buffers, indexed by an open-addressing hash table with
vectorized probing. Lookup time is proportional to the batch size, regardless of cache size. Words
are compared byte for byte, so a hash collision cannot return incorrect ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.arrays import flatten_bytes, mix_bits

MAX_WORDS = 2_000_000
MAX_BYTES = 64 * 1024 * 1024


class _RaggedArray:
    """Variable-length rows of one dtype, indexed from 1 in insertion order. Row 0 is empty."""

    def __init__(self, dtype: type, max_rows: int) -> None:
        self._values = np.empty(0, dtype)
        self._bounds = np.zeros(max_rows + 2, np.int32)
        self.count = 0

    @property
    def bounds(self) -> np.ndarray:
        return self._bounds[: self.count + 2]

    @property
    def values(self) -> np.ndarray:
        return self._values[: self.bounds[-1]]

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = len(self.values)
        end = len(self.values) + len(values)
        num_rows = len(offsets) - 1
        if end > len(self._values):
            resized = np.empty(2 * end, self._values.dtype)
            resized[:start] = self.values
            self._values = resized
        self._values[start:end] = values
        self._bounds[self.count + 2 :][:num_rows] = offsets[1:] - offsets[0] + start
        self.count += num_rows


class WordEncodingCache:
    """A cache that calls ``encode`` only on misses and resets when over its word or byte limit."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        max_words: int = MAX_WORDS,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        self._encode = encode
        self._max_words = max_words
        self._max_bytes = max_bytes
        self._forget(max_words)

    @property
    def nbytes(self) -> int:
        """The size of the cached words and ids. May exceed ``max_bytes`` by up to one batch."""
        return self._words.values.nbytes + self._ids.values.nbytes

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return a list of uint32 token ids per word. ``words`` must be distinct binary values."""
        if (
            self._words.count + len(words) > self._max_words
            or self.nbytes > self._max_bytes
        ):
            self._forget(max(self._max_words, len(words)))
        slots = self._probed(words)
        row_indices = self._numbers[slots]
        if (misses := np.flatnonzero(row_indices == 0)).size:
            new_words = words.take(misses)
            new_ids = self._encode(new_words)
            row_indices[misses] = self._words.count + 1 + np.arange(len(misses))
            # If new words collide on a slot, only one is indexed. The rest are re-encoded on reuse.
            self._numbers[slots[misses]] = row_indices[misses]
            self._words.extend(*flatten_bytes(new_words))
            self._ids.extend(new_ids.flatten().to_numpy(), new_ids.offsets.to_numpy())
        return pa.ListArray.from_arrays(self._ids.bounds, self._ids.values).take(
            row_indices
        )

    def _probed(self, words: pa.Array) -> np.ndarray:
        """Find each word's slot by linear probing, or the first empty slot if it is not cached."""
        buffers = [
            None,
            pa.py_buffer(self._words.bounds),
            pa.py_buffer(self._words.values),
        ]
        cached = pa.Array.from_buffers(pa.binary(), self._words.count + 1, buffers)
        slots = (_hashes(words) % np.uint64(len(self._numbers))).view(np.int64)
        pending = np.arange(len(words))
        while (pending := pending[self._numbers[slots[pending]] > 0]).size:
            mismatch = pc.not_equal(
                cached.take(self._numbers[slots[pending]]), words.take(pending)
            )
            pending = pending[mismatch.to_numpy(zero_copy_only=False)]
            slots[pending] = (slots[pending] + 1) % len(self._numbers)
        return slots

    def _forget(self, capacity: int) -> None:
        self._numbers = np.zeros(2 * capacity + 1, np.int32)
        self._words, self._ids = _RaggedArray(np.uint8, capacity), _RaggedArray(
            np.uint32, capacity
        )


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(words)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix_bits((positions << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return mix_bits(np.diff(prefix_sums[offsets]))
