"""Task-side substring deduplication: split texts into segments and find duplicates in a bucket.

A suffix's *anchor* is its minimizer: the minimum k-gram hash in its first ``min_bytes`` bytes. A
*segment* is the text spanned by consecutive suffixes with the same anchor. A *shuffle block* holds
the segments that one batch sends to one bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from funnelmart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    doubling_steps,
    flatten_bytes,
    mix_bits,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_size,
    window_hashes,
)
from funnelmart.llm.suffix_array import longest_previous_factors, suffix_order

# Columns that identify a corpus location, in the sort order that defines the first occurrence.
LOCATION_COLUMNS = ("no_id", "doc_id", "text_hash", "start")
# Segment metadata. ``recurs`` is true if the anchor occurs more than once within the segment.
_HEADER_DTYPE = np.dtype(
    {
        "names": [*LOCATION_COLUMNS, "length", "anchor", "recurs"],
        "formats": ["?", "<i8", "<i8", "<i4", "<i4", "<u4", "?"],
    }
)
_BATCH_BYTES = 4 * 1024 * 1024
_CACHE_BYTES = 32 * 1024
_SORT_BYTES = 128 * 1024

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SegmentPartitioner:
    """Splits texts into segments and hash-partitions them into buckets by anchor.

    Input rows have the location columns and ``data``. ``choices`` is the minimizer window size: the
    number of candidate k-grams for each anchor. A ``bitmap`` argument selects the buckets to emit.
    """

    min_bytes: int
    choices: int
    buckets: int
    dictionary: bytes

    def loads(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes that each batch would send to each bucket."""
        for _, headers, _, buckets in self._cut(batches):
            bucket_ids, inverse = np.unique(buckets, return_inverse=True)
            yield pa.record_batch(
                {"bucket": bucket_ids, "load": np.bincount(inverse, headers["length"])}
            )

    def rows(self, batches: Batches, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the selected segments as rows with the input schema."""
        for headers, texts, _ in self._wanted(batches, bitmap):
            yield _extract_locations(headers).append_column(
                "data", pa.array(texts, pa.binary())
            )

    def parcels(self, batches: Batches, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the selected segments as compressed shuffle blocks.

        The shared dictionary halves the size of even a single-segment block.
        """
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        for headers, texts, buckets in self._wanted(batches, bitmap):
            bucket_ids, counts = np.unique(buckets, return_counts=True)
            blocks = [
                slice(*bounds)
                for bounds in pairwise(lengths_to_offsets(counts).tolist())
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "heads": [headers[block].tobytes() for block in blocks],
                    "texts": [compress(b"".join(texts[block])) for block in blocks],
                }
            )

    def search(self, blocks: pa.Table, keep_first: bool) -> pa.Table:
        """Return a bucket's duplicate byte ranges as the location columns plus ``stop``.

        An anchor that occurs only once in the corpus cannot be part of a duplicate and is skipped.
        The remaining suffixes are sorted a few anchors at a time so the arrays fit in CPU cache.
        """
        headers, texts = self._unpacked(blocks)
        order = np.argsort(headers["anchor"])
        counts = np.unique(headers["anchor"], return_counts=True)[1]
        order = order[np.repeat(counts > 1, counts) | headers["recurs"][order]]
        bounds = np.append(
            np.unique(headers["anchor"][order], return_index=True)[1], len(order)
        )
        range_chunks = [headers[:0]]
        for anchors in slice_by_size(
            np.diff(lengths_to_offsets(headers["length"][order])[bounds]), _SORT_BYTES
        ):
            indices = order[bounds[anchors.start] : bounds[anchors.stop]]
            indices = indices[
                np.lexsort(
                    [headers[name][indices] for name in reversed(LOCATION_COLUMNS)]
                )
            ]
            range_chunks.append(
                self._repeated(headers[indices], texts.take(indices), keep_first)
            )
        ranges = np.concatenate(range_chunks)
        stops = pa.array(ranges["start"] + ranges["length"])
        return pa.Table.from_batches(
            [_extract_locations(ranges).append_column("stop", stops)]
        )

    def _repeated(
        self, headers: np.ndarray, texts: pa.Array, keep_first: bool
    ) -> np.ndarray:
        """Return a header for each duplicate byte range. Segments must be sorted by location."""
        data, bounds = flatten_bytes(texts)
        suffix_counts = headers["length"] - self.min_bytes + 1
        doc_keys = headers[list(LOCATION_COLUMNS[:-1])]
        doc_indices = lengths_to_offsets(doc_keys[1:] != doc_keys[:-1])
        order, lcp = suffix_order(
            data, concat_ranges(bounds[:-1], suffix_counts), self.min_bytes
        )
        positions = concat_ranges(doc_indices << 32 | headers["start"], suffix_counts)[
            order
        ]

        # Duplicate rows have the same positions, but each of their suffixes has a unique index.
        ranks = positions if keep_first else order
        has_match = longest_previous_factors(ranks, lcp, self.min_bytes) > 0
        if not keep_first:
            has_match |= longest_previous_factors(-ranks, lcp, self.min_bytes) > 0

        match_positions = np.sort(positions[has_match])
        is_range_start = (
            np.diff(match_positions, prepend=-self.min_bytes - 1) > self.min_bytes
        )
        first = match_positions[is_range_start]
        last = match_positions[np.roll(is_range_start, -1)]
        ranges = headers[np.searchsorted(doc_indices, first >> 32)]
        ranges["start"], ranges["length"] = (
            first & 0xFFFFFFFF,
            last - first + self.min_bytes,
        )
        return ranges

    def _unpacked(self, blocks: pa.Table) -> tuple[np.ndarray, pa.Array]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        headers = np.frombuffer(b"".join(blocks["heads"].to_pylist()), _HEADER_DTYPE)
        data = b"".join(
            decompressor.decompress(frame.as_py()) for frame in blocks["texts"]
        )
        return headers, binary_array(
            np.frombuffer(data, np.uint8), lengths_to_offsets(headers["length"])
        )

    def _wanted(
        self, batches: Batches, bitmap: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
        """Yield headers, texts and buckets of each batch's selected segments, sorted by bucket."""
        for data, headers, offsets, buckets in self._cut(batches):
            selected = np.flatnonzero(bitmap[buckets >> 3] >> (buckets & 7) & 1)
            selected = selected[np.argsort(buckets[selected], kind="stable")]
            text, spans = data.tobytes(), np.column_stack(
                [offsets, offsets + headers["length"]]
            )
            if selected.size:
                texts = [
                    text[start:stop] for start, stop in zip(*spans[selected].T.tolist())
                ]
                yield headers[selected], texts, buckets[selected]

    def _cut(self, batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each size-limited batch's bytes with its segments' headers, offsets and buckets."""
        for batch in rebatch_by_bytes(
            batches, "data", _BATCH_BYTES * self.choices // self.min_bytes
        ):
            data, bounds = flatten_bytes(batch["data"])
            anchors, is_last_kgram = self._anchors(data)
            is_boundary = np.ones(len(anchors) + 1, bool)
            is_boundary[1:-1] = anchors[1:] != anchors[:-1]
            # The anchor never changes within a run of identical bytes, so also split by size.
            is_boundary[:: _CACHE_BYTES if self.choices > 1 else 1] = True
            suffix_limits = bounds[1:] - self.min_bytes + 1
            is_boundary[bounds[:-1]] = is_boundary[suffix_limits] = True
            splits = np.flatnonzero(is_boundary)
            rows = np.searchsorted(bounds, splits[:-1], "right") - 1
            is_valid = splits[:-1] < suffix_limits[rows]
            offsets = splits[:-1][is_valid]
            rows = rows[is_valid]

            headers = np.empty(len(rows), _HEADER_DTYPE)
            for name in LOCATION_COLUMNS:
                headers[name] = batch[name].to_numpy(zero_copy_only=False)[rows]
            headers["start"] += offsets - bounds[rows]
            headers["length"] = np.diff(splits)[is_valid] + self.min_bytes - 1
            headers["anchor"] = anchors[offsets]
            headers["recurs"] = np.logical_or.reduceat(
                is_last_kgram & ~is_boundary[:-1], splits[:-1]
            )[is_valid]
            buckets = mix_bits(anchors[offsets]) % np.uint64(self.buckets)
            yield data, headers, offsets, buckets.astype(np.int64)

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's anchor and whether it is the hash of the window's last k-gram."""
        anchors = np.empty(len(data) - self.min_bytes + 1, np.uint64)
        is_last_kgram = np.empty(len(anchors), bool)
        for start in range(0, len(anchors), _CACHE_BYTES):
            stop = start + _CACHE_BYTES
            chunk = data[start : stop + self.min_bytes - 1]
            minima = hashes = window_hashes(chunk, self.min_bytes - self.choices + 1)
            for step in doubling_steps(self.choices):
                minima = np.minimum(minima[:-step], minima[step:])
            anchors[start:stop], is_last_kgram[start:stop] = (
                minima,
                minima == hashes[self.choices - 1 :],
            )
        return anchors, is_last_kgram


def _extract_locations(headers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: headers[name].copy() for name in LOCATION_COLUMNS})
