"""Set overlap counting within one tile of a similarity search.

This module is pickled by value and sent to executors, so it must not depend on the rest of
``funnelmart``.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_k_in_tile(tile: pa.Table, by: Sequence[str], k: int) -> pa.Table:
    """Pair each set in the ``row`` block with the ``k`` most similar sets in the ``column`` block.

    Only sets that share a ``rare`` element are paired, and ``shared`` counts only rare elements.
    Pairs are ranked by Jaccard similarity over both ``rare`` and ``common`` elements.
    """
    sets = tile.sort_by("id")
    block = sets["block"].to_numpy()
    rare = _Lists.numbered(sets["rare"])
    common = _Lists.numbered(sets["common"])
    inverted_index = rare.inverted(np.flatnonzero(block == sets["column"].to_numpy()))
    sizes = rare.lengths + common.lengths
    pairs = []
    for query_idx in np.flatnonzero(block == sets["row"].to_numpy()):
        postings = inverted_index.joined(rare[query_idx])
        candidates, rare_overlap = np.unique(
            postings[postings != query_idx], return_counts=True
        )
        size_sum = sizes[query_idx] + sizes[candidates]
        min_similarity = rare_overlap / (size_sum - rare_overlap)
        threshold = np.partition(min_similarity, -k)[-k] if len(candidates) > k else 0
        max_overlap = rare_overlap + np.minimum(
            common.lengths[query_idx], common.lengths[candidates]
        )
        is_viable = max_overlap / (size_sum - max_overlap) >= threshold
        candidates, rare_overlap, size_sum = (
            candidates[is_viable],
            rare_overlap[is_viable],
            size_sum[is_viable],
        )
        overlap = rare_overlap + common.overlaps(query_idx, candidates)
        top_indices = np.argsort(-overlap / (size_sum - overlap), kind="stable")[:k]
        pairs.extend((query_idx, candidates[i], rare_overlap[i]) for i in top_indices)
    query_indices, candidates, rare_overlap = np.array(pairs, np.int64).reshape(-1, 3).T
    result = (
        sets.select([*by, "id"])
        .take(query_indices)
        .append_column("other_id", sets["id"].take(candidates))
    )
    return result.append_column("shared", pa.array(rare_overlap))


class _Lists:
    """A ragged array of integer lists, stored in one flat buffer."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.ends = lengths.cumsum()

    @classmethod
    def numbered(cls, column: pa.ChunkedArray) -> "_Lists":
        lists = column.combine_chunks()
        codes = lists.flatten().dictionary_encode(null_encoding="encode").indices
        return cls(codes.to_numpy(), lists.value_lengths().to_numpy().astype(np.int64))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.ends[index] - self.lengths[index] : self.ends[index]]

    def joined(self, indices: np.ndarray) -> np.ndarray:
        """Concatenate the lists at ``indices``."""
        lengths = self.lengths[indices]
        offsets = (self.ends[indices] - lengths.cumsum()).repeat(lengths)
        return self.values[offsets + np.arange(len(offsets))]

    def inverted(self, indices: np.ndarray) -> "_Lists":
        """Build an inverted index from each value to the lists at ``indices`` that contain it."""
        values = self.joined(indices)
        lengths = np.bincount(values, minlength=self.values.max(initial=0) + 1)
        return _Lists(indices.repeat(self.lengths[indices])[values.argsort()], lengths)

    def overlaps(self, index: int, indices: np.ndarray) -> np.ndarray | int:
        """Count the values that each list at ``indices`` shares with the list at ``index``."""
        if not self.lengths[index]:
            return 0
        list_ids = np.arange(len(indices)).repeat(self.lengths[indices])
        return np.bincount(
            list_ids[np.isin(self.joined(indices), self[index])], minlength=len(indices)
        )
