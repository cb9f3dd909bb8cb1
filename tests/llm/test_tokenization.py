import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad
from tokenizers import Tokenizer

from funnelmart.llm.documents import ARROW_BATCH_BYTES, small_batches
from funnelmart.llm.tokenization import Encoder, Vocabulary

FRAGMENTS = [
    *" \n\t\r\xa0\x85 　́'éΣİ中😀1.,\uffff",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "unsplit"]
)
def pair(request) -> tuple[Encoder, Tokenizer]:
    if request.param == "unsplit":
        tokenizer = Tokenizer.from_str(
            Vocabulary.load("word_bpe_49k.json", 2).definition
        )
        tokenizer.pre_tokenizer = None
    else:
        tokenizer = Tokenizer.from_str(Vocabulary.load(request.param, 2).definition)
    return Encoder(Vocabulary(tokenizer.to_str(), 2)), tokenizer


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXTS, max_size=5))
def test_cached_word_encoding_matches_full_text_tokenization(pair, texts):
    encoder, tokenizer = pair
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])

    assert [token_ids.tolist() for token_ids in encoded] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_arrow_batch_limit_applies_only_inside_context_manager(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts_df = spark.range(1000, numPartitions=1).select(lpad("id", 10_000, "x"))
        return (
            texts_df.mapInArrow(get_batch_sizes, "size long")
            .agg(F.max("size"))
            .first()[0]
        )

    with small_batches(spark):
        assert get_max_batch_bytes() < 1.1 * ARROW_BATCH_BYTES
    assert get_max_batch_bytes() >= 10_000_000
