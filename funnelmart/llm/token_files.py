"""Token id storage: one zstandard frame per document, compressed with a shared trained dictionary.

Short documents compress poorly on their own. The shared dictionary supplies the corpus's common id
sequences while keeping each document independently readable. An output directory contains:

- ``dictionary.zstd``: the dictionary, trained on serialized token id arrays;
- ``part-NNNNNN.tokens``: a header with the id dtype and the dictionary's SHA-256, followed by the
  frames, sorted by ascending ``doc_id`` within and across files;
- ``index``: a Parquet table with each ``doc_id``, its ``file``, its frame's ``offset`` and
  ``size``, its ``n_tokens``, and ``start``, the total token count of all preceding documents.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    substring,
    xxhash64,
)

from funnelmart import files
from funnelmart.llm.arrays import lengths_to_offsets, slice_by_size
from funnelmart.llm.compression import train_dictionary
from funnelmart.llm.documents import (
    document_id,
    small_batches,
    num_tokenization_tasks,
    text_or_empty,
)
from funnelmart.llm.task_files import created, open_input_file
from funnelmart.llm.tokenization import Encoder, Vocabulary
from funnelmart.operators.joins import null_safe_join
from funnelmart.scratch import temporary_copy

DICTIONARY_FILE = "dictionary.zstd"
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 2000
_MAGIC = b"TOKZ1"
_HEADER_FORMAT = "<5s3s32s"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    sample_size: int = SAMPLE_DOCUMENTS,
    compression_level: int = 3,
) -> None:
    """Tokenize each text in full, append the EOS token and write the ids to a new directory.

    The dictionary is trained on the first ``SAMPLE_CHARS`` characters of ``sample_size`` documents,
    and is empty if the sample is too small. The sample affects only the file sizes. Null text is
    encoded as just the EOS token. Null ids sort first, and rows with the same id are all written,
    ordered by text hash. The index is committed last.
    """
    if files.exists(docs.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    uri = files.as_uri(docs.sparkSession, output_dir)
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    id_type = vocabulary.id_type()
    num_docs, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    sample = texts.sample(min(1.0, 2 * sample_size / max(num_docs, 1)), seed=0)
    dictionary = _train_token_dictionary(sample, vocabulary, id_type, sample_size)
    with created(uri, DICTIONARY_FILE) as stream:
        stream.write(dictionary)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_type.encode(), hashlib.sha256(dictionary).digest()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.tokens"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        )
        with created(uri, name) as stream:
            stream.write(header)
            for batch, encoded_docs in Encoder(vocabulary).encode_batches(
                chain([first_batch], batches)
            ):
                frames = [
                    compressor.compress(ids.astype(id_type)) for ids in encoded_docs
                ]
                sizes = [len(frame) for frame in frames]
                offsets = stream.tell() + lengths_to_offsets(sizes)[:-1]
                stream.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [name] * len(frames),
                        "offset": offsets,
                        "size": sizes,
                        "n_tokens": [len(ids) for ids in encoded_docs],
                    }
                )

    sort_keys = ("doc_id", "text_hash", "row")
    sorted_texts = (
        texts.withColumns({"text_hash": xxhash64("text"), "row": spark_partition_id()})
        .repartitionByRange(
            num_tokenization_tasks(docs.sparkSession, total_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    schema = "doc_id long, file string, offset long, size long, n_tokens long"
    index_entries = sorted_texts.mapInArrow(write_partition, schema)
    with small_batches(docs.sparkSession), temporary_copy(index_entries) as frames:
        _with_start_offsets(frames).write.parquet(f"{output_dir}/index")


def read_token_files(
    spark: SparkSession, input_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    ``predicate`` filters the index so that only matching frames are read. Reading fails if a frame
    is corrupt or a file was written with a different dictionary.
    """
    uri = files.as_uri(spark, input_dir)
    with open_input_file(uri, DICTIONARY_FILE) as stream:
        dictionary = stream.read()

    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH):
                entries = batch[rows]
                token_arrays = list(
                    _decode_frames(uri, dictionary, entries.to_pylist())
                )
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"],
                        "start": entries["start"],
                        "n_tokens": [len(ids) for ids in token_arrays],
                        "ids": [ids.astype("<u4").tobytes() for ids in token_arrays],
                    }
                )

    index = spark.read.parquet(f"{input_dir}/index")
    filtered_index = index if predicate is None else index.filter(predicate)
    # Set the partition count explicitly so AQE does not size tasks based on the small index rows.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_index = filtered_index.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_index.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_token_dictionary(
    sample: DataFrame, vocabulary: Vocabulary, id_type: str, sample_size: int
) -> bytes:
    prefixes = sample.select(substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample_rows = prefixes.orderBy(xxhash64("text")).limit(sample_size).collect()
    encoded = Encoder(vocabulary).encode(
        pa.array([row.text for row in sample_rows], pa.string())
    )
    return train_dictionary([ids.astype(id_type).tobytes() for ids in encoded])


def _with_start_offsets(frames: DataFrame) -> DataFrame:
    """Add the global ``start`` token offset using prefix sums across files and within each file."""
    preceding_rows = (Window.unboundedPreceding, -1)
    file_totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_prefix_sum = F.sum("n_tokens").over(
        Window.orderBy("file").rowsBetween(*preceding_rows)
    )
    file_starts = file_totals.select(
        "file", coalesce(file_prefix_sum, lit(0)).alias("start")
    )
    frame_prefix_sum = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("offset").rowsBetween(*preceding_rows)
    )
    start = col("start") + coalesce(frame_prefix_sum, lit(0))
    return null_safe_join(frames, file_starts, ["file"]).withColumn("start", start)


def _decode_frames(
    uri: str, dictionary: bytes, entries: list[dict]
) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for name, frames in groupby(entries, itemgetter("file")):
        with open_input_file(uri, name) as stream:
            header = stream.read_at(struct.calcsize(_HEADER_FORMAT), 0)
            magic, id_type, dictionary_hash = struct.unpack(_HEADER_FORMAT, header)
            if (
                magic != _MAGIC
                or dictionary_hash != hashlib.sha256(dictionary).digest()
            ):
                raise ValueError(
                    f"{name} was not written with the dictionary in {uri}."
                )
            for frame in frames:
                serialized = decompressor.decompress(
                    stream.read_at(frame["size"], frame["offset"])
                )
                yield np.frombuffer(serialized, id_type.decode())
