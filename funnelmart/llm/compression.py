"""Zstandard dictionary training, so short values compress almost as well as long ones."""

import zstandard

DICTIONARY_BYTES = 110 * 1024


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a compression dictionary. Return empty bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=512, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
