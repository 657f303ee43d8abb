"""Tokenize a batch of texts into words, so that expensive work runs once per distinct word."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.ragged import Ragged

# Fibonacci hashing constant (2^64 / golden ratio): multiplying mixes each bit into the higher bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    return encoded.dictionary, word_ids.where(pc.binary_length(words).to_numpy() > 0)


def to_code_points(words: pa.Array) -> Ragged:
    """Return the lowercase code points of each word, padded with a 0 on both sides.

    Characters other than letters and combining marks are also mapped to 0.
    """
    padded = "".join([f" {word} " for word in words.to_pylist()])
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.bincount(codes).astype(np.uint64)
    for code in np.flatnonzero(lowercase_lookup):
        is_letter = unicodedata.category(chr(code))[0] in "LM"
        lowercase_lookup[code] = ord(chr(code).lower()[0]) if is_letter else 0
    return Ragged.of_lengths(
        lowercase_lookup[codes], pc.utf8_length(words).to_numpy() + 2
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mix to 64-bit hashes so that they do not cancel out when summed."""
    mixed = hashes * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= MULTIPLIER
    return mixed
