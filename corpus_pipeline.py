"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four only filter rows; the last
returns document chunks with their token ids and sequence positions. Every stage's output is
materialized to Parquet and read back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.llm.decontamination import drop_contaminated
from funnelmart.llm.exact_dedup import drop_exact_duplicates
from funnelmart.llm.jaccard_join import drop_near_duplicates
from funnelmart.llm.language_id import drop_rejected, train_language_identifier
from funnelmart.llm.packing import pack_documents
from funnelmart.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, read_table
from funnelmart.llm.tokenization import Vocabulary
from funnelmart.scratch import workspace, written


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents in other languages.

    Null texts and texts with no letters are dropped. Rows without a ``lang`` are still classified.
    """
    return drop_rejected(docs, train_language_identifier(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the highest id per group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster.

    Documents are clustered by Jaccard similarity on 5-word shingles, with a threshold of 0.8.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, Vocabulary.load(PACKING_TOKENIZER, EOS_TOKEN_ID))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.written(stage(spark, docs, sf_dir))
        return written(last_stage(spark, docs, sf_dir), last_name)
