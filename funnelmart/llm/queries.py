"""Queries that run each operator with production settings on a directory of Parquet tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
)

from funnelmart.llm.decontamination import contamination_report
from funnelmart.llm.exact_dedup import content_hash, exact_duplicates
from funnelmart.llm.jaccard_join import near_duplicate_groups
from funnelmart.llm.language_id import train_language_identifier
from funnelmart.llm.packing import pack_documents
from funnelmart.llm.sharding import Topology, placement, shard_manifest
from funnelmart.llm.shingles import Similarity
from funnelmart.llm.substring_dedup import remove_duplicate_substrings
from funnelmart.llm.token_files import read_token_files, write_token_files
from funnelmart.llm.tokenization import Vocabulary
from funnelmart.llm.toxicity import sample_labelled_examples, train_toxicity_model
from funnelmart.llm.warc import index_archives, resolve_revisits, write_archives
from funnelmart.scratch import new_scratch_path

EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
TOPOLOGY = Topology.uniform(regions=2, racks_per_region=3, shards_per_rack=4)


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to its canonical copy and the hash of its normalised text."""
    return exact_duplicates(
        read_table(spark, sf_dir, "documents"), {"text_sha256": content_hash()}
    )


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement across 24 shards, and its shard after scaling to 25."""
    return shard_manifest(read_table(spark, sf_dir, "documents"), TOPOLOGY).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        placement(col("doc_id"), TOPOLOGY.grown())["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return contamination_report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, EOS_TOKEN_ID)
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary).drop(
        "ids"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as compressed token ids, read them back and return per-document metadata."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(STORAGE_TOKENIZER, EOS_TOKEN_ID)
    write_token_files(read_table(spark, sf_dir, "documents"), vocabulary, output_dir)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings and return per-document stats."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    similarity = Similarity(words=3, threshold=Fraction(9, 10))
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), similarity)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    prediction = train_language_identifier(docs.filter(~is_holdout)).predict(
        col("text")
    )
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), inline(array(prediction))
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_holdout)
    score = train_toxicity_model(sample_labelled_examples(docs, train_labels)).score(
        col("text")
    )
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def warc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return their merged index with revisits resolved."""
    output_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    return resolve_revisits(index_archives(spark, output_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the ``doc_id`` string modulo ``of`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
