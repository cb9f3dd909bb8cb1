"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). The pieces are hash-partitioned into groups of bounded size, and each
group is packed with best-fit decreasing. Nearly full bins are final. Underfull bins become the
items of the next level, which has fewer groups, until they fit in one group or no more bins merge.
Only lengths are shuffled during bin packing; token ids stay where the tokenizer wrote them.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from funnelmart.llm.documents import (
    document_id,
    small_batches,
    num_tokenization_tasks,
    text_or_empty,
)
from funnelmart.llm.tokenization import Encoder, Vocabulary
from funnelmart.scratch import Workspace, workspace, written

CAPACITY = 1024
GROUP_ITEMS = 50_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    items_per_group: int = GROUP_ITEMS,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    ``piece`` is a zero-based index and ``start`` is the token offset within the document. ``ids``
    holds ``length`` token ids as little-endian uint32, with ``ids_crc32`` as their checksum. Long
    documents are split into full-length pieces, except that the first may be shorter. A null or
    empty text yields one piece containing only the EOS token. Input rows are not deduplicated.
    """
    extra_columns = {"ids_crc32": crc32("ids"), "item": monotonically_increasing_id()}
    with small_batches(docs.sparkSession):
        pieces = written(
            _tokenize_into_pieces(docs, vocabulary, capacity).withColumns(
                extra_columns
            ),
            "pieces",
        )
    assignments = pack_items(pieces.select("item", "length"), capacity, items_per_group)
    return (
        pieces.join(assignments, "item")
        .drop("item")
        .withColumnRenamed("bin", "sequence_id")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences with their ``ids``, ``length`` and piece ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("length")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def pack_items(
    items: DataFrame,
    capacity: int,
    items_per_group: int = GROUP_ITEMS,
    target_fill_ratio: float = 0.995,
) -> DataFrame:
    """Assign a ``bin`` and ``offset`` to each ``item``.

    Items must be unique, with a ``length`` of at most ``capacity``. Each bin is identified by the
    id of its first item.
    """
    target_load = capacity * target_fill_ratio
    with workspace(items.sparkSession, "packing") as scratch:
        return written(
            _pack_level(items, capacity, items_per_group, target_load, scratch, 0),
            "places",
        )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin (the index of the bin's first item) and its offset in that bin."""
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        best_fit_idx = bisect_left(free_sizes, lengths[item])
        if best_fit_idx == len(free_sizes):
            free_size, bin_id = capacity, item
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_size
        free_size -= lengths[item]
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return bins, offsets


def _pack_level(
    items: DataFrame,
    capacity: int,
    items_per_group: int,
    target_load: float,
    scratch: Workspace,
    level: int,
) -> DataFrame:
    """Pack one level, then recursively merge its underfull bins."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths.tolist(), capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "load": loads[bins],
            }
        )

    num_items = items.count()
    num_groups = num_items // items_per_group + 1
    with_group = items.withColumn(
        "group", pmod(xxhash64("item", lit(level)), lit(num_groups))
    )
    assignments = scratch.written(
        with_group.groupBy("group").applyInArrow(
            pack_group, "item long, bin long, offset long, load long"
        )
    )
    underfull_bins = assignments.filter(
        (col("item") == col("bin")) & (col("load") < target_load)
    )
    num_underfull, min_load = underfull_bins.agg(count("*"), F.min("load")).first()
    if num_groups == 1 or not 1 < num_underfull < num_items or 2 * min_load > capacity:
        return assignments.drop("load")

    next_items = underfull_bins.select("item", col("load").alias("length"))
    merged = _pack_level(
        next_items, capacity, items_per_group, target_load, scratch, level + 1
    )
    return assignments.join(
        merged.toDF("bin", "parent", "shift"), "bin", "left"
    ).select(
        "item",
        coalesce("parent", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, encoded_docs in Encoder(vocabulary).encode_batches(batches):
            row_indices, piece_indices, starts, pieces = [], [], [], []
            for row_idx, token_ids in enumerate(encoded_docs):
                for piece_idx, end in enumerate(
                    reversed(range(len(token_ids), 0, -capacity))
                ):
                    row_indices.append(row_idx)
                    piece_indices.append(piece_idx)
                    starts.append(max(end - capacity, 0))
                    pieces.append(token_ids[starts[-1] : end].astype("<u4", copy=False))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": starts,
                    "length": [len(piece) for piece in pieces],
                    "ids": [piece.tobytes() for piece in pieces],
                }
            )

    texts = docs.select(document_id(), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    return texts.coalesce(
        num_tokenization_tasks(docs.sparkSession, total_bytes)
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
