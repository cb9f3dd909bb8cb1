import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm import word_memory
from funnelmart.llm.word_memory import WordEncodingCache

BATCHES = st.lists(
    st.lists(st.binary(max_size=4), unique=True, max_size=30), max_size=8
)


def spelled(words: pa.Array) -> pa.Array:
    """Encode each word as one token ID per byte."""
    return pa.array(
        [list(word) for word in words.to_pylist()], pa.large_list(pa.uint32())
    )


def ids_of(cache: WordEncodingCache, words: list[bytes]) -> list[list[int]]:
    return cache.ids_of(pa.array(words, pa.binary())).to_pylist()


@settings(deadline=None, database=None)
@given(batches=BATCHES, max_words=st.integers(1, 60), max_bytes=st.integers(0, 500))
def test_token_ids_are_correct_across_cache_resets(batches, max_words, max_bytes):
    cache = WordEncodingCache(spelled, max_words, max_bytes)

    for words in batches * 2:
        assert ids_of(cache, words) == [list(word) for word in words]


def test_cached_words_are_not_reencoded():
    encode_calls = []

    def encode_spy(words: pa.Array) -> pa.Array:
        encode_calls.append(words.to_pylist())
        return spelled(words)

    cache = WordEncodingCache(encode_spy)
    for words in ([b"one", b"two"], [b"two", b"three", b"one"], [b"three"]):
        ids_of(cache, words)

    assert encode_calls == [[b"one", b"two"], [b"three"]]


def test_token_ids_are_correct_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_memory, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordEncodingCache(spelled)
    words = [b"ab", b"ba", b"", b"abc"]

    for _ in range(6):
        assert ids_of(cache, words) == [list(word) for word in words]


def test_cache_size_stays_bounded_with_long_words():
    cache = WordEncodingCache(spelled, max_bytes=100_000)

    for i in range(200):
        ids_of(cache, [b"%04d" % i * 1000])
        assert cache.nbytes <= 100_000 + 5 * 4000
