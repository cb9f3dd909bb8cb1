"""An R-tree of count vectors for set similarity search within a single task.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search using Tree Structure
Indexes" (2017). Each set's elements are hashed into buckets, and the bucket counts form a vector.
The overlap of two sets is at most the sum of their element-wise minima, so a bounding box's upper
corner gives an upper bound on the overlap between a query and any set in the box.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

GROUP_BITS = 7
LEAF_POINTS = 16
FAN_OUT = 4


@dataclass(frozen=True)
class _Node:
    points: np.ndarray
    upper: np.ndarray
    least_size: int
    greatest_size: int
    children: tuple["_Node", ...]


class CountVectorTree:
    """An index over non-empty sets of 64-bit hashes for Jaccard threshold queries."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(elements) for elements in sets])
        buckets_per_set = (
            (elements >> np.uint64(64 - GROUP_BITS)).view(np.int64) for elements in sets
        )
        counts = [
            np.bincount(buckets, minlength=1 << GROUP_BITS)
            for buckets in buckets_per_set
        ]
        self._vectors = np.array(counts, np.int32)
        self._root = self._bulk_loaded(np.arange(len(sets)))

    def is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether pairs with the given overlap and total size meet the Jaccard threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (size_sum - overlap) * numerator

    def candidates(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices along with their candidate matches.

        Candidates have a higher index and a different label, and pass the overlap bound. All sets
        traverse the tree as one batch. Labels that the caller merges during iteration prune the
        remaining search.
        """
        stack = [(self._root, self._root.points)]
        while stack:
            node, queries = stack.pop()
            queries, node_labels = (
                queries[queries > node.points.min()],
                labels[node.points],
            )
            if node_labels.min() == node_labels.max():
                queries = queries[labels[queries] != node_labels[0]]
            queries = self._within(
                queries, node.upper, node.least_size, node.greatest_size
            )
            if not queries.size:
                continue
            stack.extend((child, queries) for child in reversed(node.children))
            for point in () if node.children else node.points:
                eligible = queries[
                    (queries > point) & (labels[queries] != labels[point])
                ]
                size = self._sizes[point]
                if (
                    candidates := self._within(
                        eligible, self._vectors[point], size, size
                    )
                ).size:
                    yield point, candidates

    def _within(
        self, queries: np.ndarray, upper: np.ndarray, min_size: int, max_size: int
    ) -> np.ndarray:
        max_overlap = np.minimum(
            np.minimum(self._vectors[queries], upper).sum(axis=1), max_size
        )
        return queries[
            self.is_enough(
                max_overlap, self._sizes[queries] + np.maximum(min_size, max_overlap)
            )
        ]

    def _bulk_loaded(self, points: np.ndarray) -> _Node:
        """Bulk-load a subtree by splitting the points evenly along their widest dimension.

        Set size is treated as an additional dimension.
        """
        vectors = self._vectors[points]
        sizes = self._sizes[points]
        children = ()
        if len(points) > LEAF_POINTS:
            coords = np.column_stack([sizes, vectors])
            sorted_points = points[
                np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
            ]
            children = tuple(
                map(self._bulk_loaded, np.array_split(sorted_points, FAN_OUT))
            )
        return _Node(points, vectors.max(axis=0), sizes.min(), sizes.max(), children)


def similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, labels: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of sets whose exact Jaccard similarity meets the threshold.

    If ``labels`` is given, sets with the same label are treated as one connected component, and
    only pairs that link different components are verified and returned. A dense cluster then costs
    about one check per member.
    """
    tree = CountVectorTree(sets, threshold)
    sizes = np.array([len(elements) for elements in sets])
    universe, element_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(element_ids, np.cumsum(sizes)[:-1])
    is_member = np.zeros(len(universe), bool)
    merge_components = labels is not None
    labels = labels.copy() if merge_components else np.arange(len(sets))
    for point, candidates in tree.candidates(labels):
        is_member[encoded_sets[point]] = True
        is_shared = is_member[
            np.concatenate([encoded_sets[other] for other in candidates.tolist()])
        ]
        is_member[encoded_sets[point]] = False
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[tree.is_enough(overlaps, sizes[candidates] + sizes[point])]
        if merge_components and matches.size:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[point]
            matches = matches[first_indices]
        yield from ((point, other) for other in matches)
