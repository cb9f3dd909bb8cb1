"""Distributed k-way merge of sorted runs of lines that do not fit on one machine.

Splitters partition every run into the same ranges of roughly equal size. The slices in each range
are then merged with a loser tree (Knuth, "The Art of Computer Programming", 5.4.1), at one
comparison per line per tree level. Splitters are whole lines, so lines that share a prefix can
still be spread across partitions.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART_LINES = 200_000
# Caps the number of splitters and, together with the oversampling factor, the sample size.
MAX_PARTS = 50_000
_OVERSAMPLING = 16


def merge_runs(runs: DataFrame, lines_per_part: int = PART_LINES) -> DataFrame:
    """Merge materialised (``run``, ``line``) rows, assigning each line a ``part`` and ``position``.

    Each run's lines must be contiguous and in ascending order. Positions are zero-based within each
    part, and ordering by (``part``, ``position``) gives the global sort order. Duplicates are kept.
    """
    splitters = runs.sparkSession.sparkContext.broadcast(
        _sample_splitters(runs, lines_per_part)
    )

    def split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["run"].to_pylist(), batch["line"].to_pylist())
            slices = groupby(
                rows, lambda row: (row[0], bisect_right(splitters.value, row[1]))
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"part": part, "lines": [line for _, line in group]}
                    for (_, part), group in slices
                ]
            )

    def merge_slices(slices: pa.Table) -> pa.Table:
        merged = loser_tree_merge(
            [(line.as_py() for line in lines) for lines in slices["lines"]]
        )
        lines = pa.array(merged, pa.string())
        part_ids = pa.repeat(slices["part"][0], len(lines))
        return pa.table(
            {"part": part_ids, "position": np.arange(len(lines)), "line": lines}
        )

    slices = runs.mapInArrow(split_runs, "part long, lines array<string>")
    return slices.groupBy("part").applyInArrow(
        merge_slices, "part long, position long, line string"
    )


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge runs sorted in ascending order, raising ``ValueError`` if one is out of order."""
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    # Run r is leaf num_runs + r, and node n stores the loser of the match between 2n and 2n + 1.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if runs else None
    while runs and (line := heads[winner]) is not None:
        yield line
        heads[winner] = next(runs[winner], None)
        if heads[winner] is not None and heads[winner] < line:
            raise ValueError(f"A run is out of order after {line!r}.")
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_splitters(runs: DataFrame, lines_per_part: int) -> list[str]:
    num_lines = runs.count()
    shuffle_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Parts are hash-partitioned across tasks, so use several per task to avoid skew.
    num_parts = min(
        max(4 * shuffle_partitions, num_lines // lines_per_part + 1), MAX_PARTS
    )
    sample_size = num_parts * _OVERSAMPLING
    sample = (
        runs.select("line")
        .sample(min(1.0, sample_size / max(num_lines, 1)), seed=0)
        .collect()
    )
    step = max(1, len(sample) // num_parts)
    return sorted(row.line for row in sample)[step::step]
