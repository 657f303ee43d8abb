"""Word cache hits and misses are handled efficiently and return the correct token ids."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from cupel.llm.queries import TOKENIZER_FILE
from cupel.llm.ragged import Ragged
from cupel.llm.tokenizing import CachingTokenizer
from cupel.llm.word_cache import WordCache
from tests.llm.corpus import generate_text

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")


@pytest.mark.parametrize("slot_bits", [1, 21])
def test_cache_returns_correct_rows_despite_slot_collisions(slot_bits):
    similar_words = [f"same-start-{middle}-same-ending" for middle in "abc"]
    words = Ragged.of_binary(
        pa.array([*similar_words, "a", "a\0", "é", *generate_text(0, 70_000).split()])
    )
    cache = WordCache(np.uint8, slot_bits)
    offsets = np.arange(len(words) + 1)
    for _ in range(2):
        rows = cache.expand(words, offsets, Ragged.of_binary)
        assert np.array_equal(rows.values, words.values)
        assert np.array_equal(rows.offsets, words.offsets)


@pytest.mark.parametrize("length", [1, 7, 8, 9, 15, 16, 17, 255, 256])
def test_cache_distinguishes_words_differing_by_one_byte(length):
    cache, word = WordCache(np.uint8, 1), "a" * length
    variants = [
        word[:pos] + byte + word[pos + 1 :]
        for pos in range(length + 1)
        for byte in "abcd\0"
    ]
    for variant in variants:
        for text in (word, variant):
            rows = cache.expand(
                Ragged.of_binary(pa.array([text])), np.arange(2), Ragged.of_binary
            )
            assert rows[0].tobytes() == text.encode()


def test_encoding_short_text_does_not_copy_cache():
    tokenizer = CachingTokenizer(TOKENIZER_JSON)
    short_text = pa.array(["red cat"])
    tokenizer.encode(pa.array([generate_text(0, 100_000)]))
    expected = tokenizer.encode(short_text)
    tracemalloc.start()
    try:
        ids = tokenizer.encode(short_text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(ids[0]) == list(expected[0])
    assert peak_bytes < 50_000


def test_plain_alphabetic_words_skip_normalization_and_pre_tokenization():
    tokenizer = CachingTokenizer(TOKENIZER_JSON)
    text = generate_text(0, 500, "aeinstäßóжя中")
    tokenizer._tokenizer = Mock(wraps=tokenizer._tokenizer)
    ids = tokenizer.encode(pa.array([text]))
    assert list(ids[0]) == Tokenizer.from_str(TOKENIZER_JSON).encode(text).ids
    tokenizer._tokenizer.encode_batch_fast.assert_not_called()


def test_unicode_letters_match_full_text_encoding():
    letters = "".join(filter(str.isalpha, map(chr, range(0x11000))))
    isolated_and_embedded = " ".join(f"{letter} 가{letter}e" for letter in letters)
    texts = [
        isolated_and_embedded,
        generate_text(0, 5000, letters),
        generate_text(0, 500, "각가aΣİ"),
    ]
    ids = CachingTokenizer(TOKENIZER_JSON).encode(pa.array(texts))
    reference = Tokenizer.from_str(TOKENIZER_JSON)
    assert all(
        np.array_equal(ids[row], reference.encode(text).ids)
        for row, text in enumerate(texts)
    )


def test_multi_character_normalizer_is_applied_to_every_word():
    reference = Tokenizer.from_str(TOKENIZER_JSON)
    text = "a photograph"
    reference.normalizer = normalizers.Sequence(
        [reference.normalizer, normalizers.Replace("ph", "f")]
    )
    tokenizer = CachingTokenizer(reference.to_str())
    assert tokenizer.by_word
    assert list(tokenizer.encode(pa.array([text]))[0]) == reference.encode(text).ids
