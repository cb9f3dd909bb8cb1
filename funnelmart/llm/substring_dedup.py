"""Remove long duplicate substrings using longest previous factors on a partitioned suffix array.

Two suffixes match only if their first ``min_bytes`` bytes are equal, in which case they have the
same anchor, or minimizer (see ``segments``). Suffixes are therefore partitioned into buckets by
anchor, and each bucket is an independent suffix array. Consecutive suffixes usually share an anchor
and are shuffled as one text segment, costing about three bytes per suffix instead of ``min_bytes``.

Bucket sizes are computed before the shuffle. Oversized buckets are processed recursively: identical
segments are deduplicated to their first occurrence by aggregation, and the remaining segments are
split again with a longer anchor. The final anchor covers the whole substring, which resolves any
remaining skew without missing duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from funnelmart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
)
from funnelmart.llm.compression import train_dictionary
from funnelmart.llm.documents import BROADCAST_BYTES, document_key, text_or_empty
from funnelmart.llm.segments import LOCATION_COLUMNS, SegmentPartitioner
from funnelmart.operators.joins import lookup
from funnelmart.scratch import Workspace, workspace, written

MIN_BYTES = 200
BUCKET_BYTES = 32 * 1024 * 1024
# Caps the bitmap of oversized buckets, which is sent to every task, at 16 MB.
MAX_BUCKETS = 1 << 27
# Number of texts, and bytes per text, used to train the shuffle compression dictionary.
_SAMPLE_TEXTS, _SAMPLE_BYTES = 4000, 1000
_BATCH_BYTES = 4 * 1024 * 1024
_PLACE_SCHEMA = "no_id boolean, doc_id long, text_hash long, start int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs earlier: in a document with a smaller id, or in the same document (overlaps included). If
    ``keep_first`` is false, any other occurrence counts. Matches never span document boundaries and
    are evaluated on the original input. Spans are maximal ``[start, stop)`` byte ranges and may
    split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    separate documents. Neither of two identical rows counts as earlier, so they are deduplicated
    against each other only if ``keep_first`` is false.
    """
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    candidates = texts.filter(octet_length("data") >= min_bytes).select(
        col("key.doc_id").isNull().alias("no_id"),
        coalesce("key.doc_id", lit(0)).alias("doc_id"),
        "key.text_hash",
        lit(0).alias("start"),
        "data",
    )
    sample = candidates.select(substring("data", 1, _SAMPLE_BYTES)).take(_SAMPLE_TEXTS)
    dictionary = train_dictionary([bytes(prefix) for (prefix,) in sample])
    with workspace(docs.sparkSession, "segments") as scratch:
        search = _DuplicateSearch(
            min_bytes, keep_first, bucket_bytes, dictionary, scratch
        )
        duplicate_spans = written(
            _merge_spans(search.runs(candidates, min_bytes - min_bytes // 8)),
            "repeated-spans",
        )

    texts_with_spans = lookup(texts, duplicate_spans, ["key"], "left", BROADCAST_BYTES)
    return texts_with_spans.withColumn("spans", coalesce("spans", array())).select(
        "key.doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        arrow_udf(_remove_spans, "binary")("data", "spans").alias("kept"),
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    min_bytes: int
    keep_first: bool
    bucket_bytes: int
    dictionary: bytes
    scratch: Workspace

    def runs(self, candidates: DataFrame, window_size: int) -> DataFrame:
        """Return the byte ranges of duplicate substrings in ``candidates``. Ranges may overlap."""
        partitioner = self._dealing(candidates, window_size)
        keep_first = self.keep_first
        oversized_bitmap = self._overfull(candidates, partitioner)

        def search_bucket(blocks: pa.Table) -> pa.Table:
            return partitioner.search(blocks, keep_first)

        blocks = candidates.mapInArrow(
            lambda batches: partitioner.parcels(batches, ~oversized_bitmap),
            "bucket long, heads binary, texts binary",
        )
        ranges = blocks.groupBy("bucket").applyInArrow(
            search_bucket, f"{_PLACE_SCHEMA}, stop int"
        )
        if not oversized_bitmap.any():
            return ranges
        skewed_segments = candidates.mapInArrow(
            lambda batches: partitioner.rows(batches, oversized_bitmap),
            f"{_PLACE_SCHEMA}, data binary",
        )
        return ranges.union(
            self._crowded_runs(self.scratch.written(skewed_segments), window_size)
        )

    def _crowded_runs(self, segments: DataFrame, window_size: int) -> DataFrame:
        """Return the duplicate byte ranges in segments from oversized buckets.

        Exact duplicate segments are emitted directly as ranges. The first occurrence of each
        distinct segment is then searched again with a longer anchor.
        """
        occurrences = segments.select(struct(*LOCATION_COLUMNS).alias("place"), "data")
        distinct = self.scratch.written(
            occurrences.groupBy("data").agg(
                F.min("place").alias("first"), count("*").alias("copies")
            )
        )
        repeated_segments = distinct.filter(col("copies") > 1)
        duplicates = lookup(
            occurrences, repeated_segments, ["data"], "inner", BROADCAST_BYTES
        )
        if self.keep_first:
            duplicates = duplicates.filter(col("place") != col("first"))
        ranges = duplicates.select("place.*", col("place.start") + octet_length("data"))
        if window_size == 1:
            return ranges
        return ranges.union(
            self.runs(distinct.select("first.*", "data"), max(1, window_size // 12))
        )

    def _dealing(self, candidates: DataFrame, window_size: int) -> SegmentPartitioner:
        """Build a partitioner with several buckets per task, targeting at most 25% average load."""
        total_bytes = candidates.agg(F.sum(octet_length("data"))).first()[0] or 0
        expected_bytes = total_bytes * (1 + 2 * self.min_bytes / (window_size + 1))
        num_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = min(
            int(4 * max(num_partitions, expected_bytes / self.bucket_bytes)),
            MAX_BUCKETS,
        )
        return SegmentPartitioner(
            self.min_bytes, window_size, num_buckets, self.dictionary
        )

    def _overfull(
        self, candidates: DataFrame, partitioner: SegmentPartitioner
    ) -> np.ndarray:
        """Return a bitmap of the buckets that are too large for a single task."""
        partial_sizes = candidates.mapInArrow(
            partitioner.loads, "bucket long, load double"
        )
        bucket_sizes = partial_sizes.groupBy("bucket").agg(F.sum("load").alias("load"))
        oversized = (
            bucket_sizes.filter(col("load") > self.bucket_bytes)
            .select("bucket")
            .toArrow()
        )
        is_oversized = np.zeros(partitioner.buckets, bool)
        is_oversized[oversized["bucket"].to_numpy()] = True
        return np.packbits(is_oversized, bitorder="little")


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges into a sorted ``spans`` array per ``key``."""
    key = struct(when(~col("no_id"), col("doc_id")).alias("doc_id"), "text_hash")
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(key.alias("key"), "start", "stop")
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("number", count_if("after_gap").over(window))
        .groupBy("key", "number")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    output_chunks = []
    for rows in slice_by_size(byte_lengths(texts), _BATCH_BYTES):
        data, bounds = flatten_bytes(texts[rows])
        flat_spans = spans[rows].flatten()
        span_counts = spans[rows].value_lengths().to_numpy()
        span_bounds = np.column_stack(
            [flat_spans.field("start"), flat_spans.field("stop")]
        )
        span_bounds = span_bounds + np.repeat(bounds[:-1], span_counts)[:, None]
        run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        cumulative_removed = lengths_to_offsets(run_lengths[1::2])[
            lengths_to_offsets(span_counts)
        ]
        output_chunks.append(binary_array(data[keep_mask], bounds - cumulative_removed))
    return pa.concat_arrays(output_chunks)
