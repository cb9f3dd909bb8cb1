"""Tokenize text using a ``tokenizers`` file, encoding each distinct word only once per task."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from funnelmart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    rebatch_by_bytes,
)
from funnelmart.llm.word_memory import WordEncodingCache

BATCH_BYTES = 1024 * 1024
WORDS_PER_CALL = 500
# A Unicode noncharacter, registered as a delimiter token so one call can encode many words.
_SEPARATOR = "\uffff"
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_PROBE_TEXT = (
    "It's 1,024 words  of text.\n\n  On\ttwo \nlines; été d'or, e.g. isn't it... ? "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the end-of-sequence (EOS) token id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, name: str, end_id: int, tokenizer_dir: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def tokenizer(self) -> Tokenizer:
        """Create a tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_type(self) -> str:
        """Return the smallest little-endian NumPy dtype (uint16 or uint32) that fits every id."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return "<u2" if max_id < 1 << 16 else "<u4"


class Encoder:
    """Produces the token ids of ``encode(text, add_special_tokens=False)`` plus the EOS token.

    Most tokenizers never merge across word boundaries. For these, texts are split into words and
    only uncached words are passed to the tokenizer. Other tokenizers fall back to whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._end_id = vocabulary.end_id
        word_encoder = _WordEncoder(vocabulary)
        self._by_word = True
        self._memory = WordEncodingCache(word_encoder.together)
        self._by_word = (
            self.encode(pa.array([word_encoder.probe]))[0][:-1].tolist()
            == word_encoder.probe_ids
        )
        self._memory = WordEncodingCache(
            word_encoder.together if self._by_word else word_encoder.one_by_one
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield size-limited batches, each with the token ids of its non-null ``text`` values."""
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            yield batch, self.encode(batch["text"])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each non-null text."""
        data, bounds = flatten_bytes(texts)
        splits = (
            _find_word_boundaries(data, bounds) if self._by_word else np.unique(bounds)
        )
        words = binary_array(data, splits).dictionary_encode()
        ids = self._memory.ids_of(words.dictionary).take(words.indices)
        end_offsets = ids.offsets.to_numpy()[np.searchsorted(splits, bounds[1:])]
        ids_with_eos = np.insert(ids.flatten().to_numpy(), end_offsets, self._end_id)
        return np.split(ids_with_eos, end_offsets + np.arange(1, len(end_offsets) + 1))[
            :-1
        ]


class _WordEncoder:
    """Encodes words with the underlying tokenizer, plus an unsplit ``probe`` text for reference."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._separating = vocabulary.tokenizer()
        self._plain: Tokenizer | None = None
        added_tokens = [
            token.content
            for token in self._separating.get_added_tokens_decoder().values()
        ]
        self.probe = " ".join([*added_tokens, _PROBE_TEXT])
        self.probe_ids = self._separating.encode(
            self.probe, add_special_tokens=False
        ).ids
        self._separating.add_tokens([_SEPARATOR])

    def one_by_one(self, words: pa.Array) -> pa.Array:
        self._plain = self._plain or self._vocabulary.tokenizer()
        texts = words.cast(pa.string()).to_pylist()
        encodings = self._plain.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def together(self, words: pa.Array) -> pa.Array:
        chunks = (
            words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded_chunks = [
            self._in_one_call(chunk.cast(pa.string())) for chunk in chunks
        ]
        return pa.chunked_array(encoded_chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _in_one_call(self, words: pa.Array) -> pa.Array:
        word_list = pa.ListArray.from_arrays([0, len(words)], words)
        joined = pc.binary_join(word_list, _SEPARATOR)[0].as_py()
        if joined.count(_SEPARATOR) >= len(words):
            return self.one_by_one(words)
        (encoding,) = self._separating.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separators = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        lengths = np.diff(separators, prepend=-1, append=len(ids)) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(ids, separators)
        )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and unambiguous word endings."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # U+00C0 to U+07FF are two bytes in UTF-8, and none of them is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
