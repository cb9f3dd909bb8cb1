import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from funnelmart.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    pack_items,
    build_sequences,
)
from funnelmart.llm.tokenization import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    generate_text,
    encode_documents,
)


def count_valid_bins(placements, capacity: int) -> int:
    """Assert that (bin, offset, length) placements are contiguous and within capacity; return the bin count."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        bins[bin_id].append((offset, length))
    for bin_items in bins.values():
        *offsets, total_length = accumulate(
            (length for _, length in bin_items), initial=0
        )
        assert [
            offset for offset, _ in bin_items
        ] == offsets and total_length <= capacity
    return len(bins)


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit_decreasing([2, 12, 9, 9], 20) == ([2, 1, 2, 2], [18, 0, 0, 9])


# Even an optimal packing of n uniformly distributed sizes wastes a fraction on the order of 1 / sqrt(n).
# Small items leave a half-empty bin in every group, and only merging reclaims that space.
@pytest.mark.parametrize(
    ("shortest", "longest", "group_items", "waste"),
    [(1, 100, 40, 0.08), (1, 100, 1000, 0.02), (1, 5, 40, 0.03), (60, 60, 40, 0.67)],
)
def test_merges_underfull_bins_across_small_groups(
    spark, shortest, longest, group_items, waste
):
    rng = random.Random(1)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)]
    items_df = spark.createDataFrame(enumerate(lengths), "item long, length long")
    placements = pack_items(items_df, 100, group_items).collect()

    assert sorted(row.item for row in placements) == list(range(3000))
    num_bins = count_valid_bins(
        [(row.bin, row.offset, lengths[row.item]) for row in placements], 100
    )
    assert num_bins <= (1 + waste) * sum(lengths) / 100


def test_pieces_and_sequences_preserve_all_token_ids(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 2)
    boundary_documents = [(n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_documents,
        *((n, generate_text(n, 7 * n)) for n in range(60)),
    ]
    packed_df = pack_documents(make_documents_df(spark, documents), vocabulary)

    expected = Counter()
    for (doc_id, _), token_ids in zip(
        documents, encode_documents(vocabulary, documents)
    ):
        bounds = [0, *range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024)]
        for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            expected[
                doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop])
            ] += 1
    assert (
        count_values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    assert count_valid_bins(
        count_values(packed_df, "sequence_id", "offset", "length"), 1024
    ) == len(sequences)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), Vocabulary.load("byte_bpe_50k.json", 2)
        ).collect()
        == []
    )
