"""Encode texts as token ids, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cupel.llm.ragged import Ragged, factorize
from cupel.llm.word_cache import WordCache

# The word cache is cleared once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000

_ENCODE_BATCH_SIZE = 256
_WORDS_PER_LINE = 64
# Detects whether a tokenizer preserves case or whitespace, or merges letters with punctuation.
_PROBE_TEXT = "It's THE  end,of\tsnake_case (A/B) e.g.\n\n Été: x=1!? Don't. "
_LETTER, _PUNCTUATION = 1, 2
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
).lower()
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Within an alphabetic word, these steps process each character independently.
_PER_CHARACTER_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
# The only letters below U+10000 that NFC composes with a preceding letter.
_HANGUL_JAMO = range(0x1100, 0x1200)


class CachingTokenizer:
    """Adds a word cache to the tokenizer in the JSON ``definition``, producing identical ids.

    If a tokenizer ignores case and whitespace and never merges a letter with trailing punctuation,
    a word's ids are independent of context and can be cached. Other tokenizers, and texts that
    contain a special token, fall back to full-text tokenization.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.min_scalar_type(self.vocabulary_size)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = "|".join(rf"\Q{token.content}\E" for token in added_tokens)
        separators = (
            token.content
            for token in added_tokens
            if not (token.normalized or token.single_word)
        )
        self._separator = min(separators, key=len, default=None)
        supports_fast_path = _BareModel.suits(self._tokenizer)
        self._model = (
            _BareModel(self._tokenizer, self.id_type) if supports_fast_path else None
        )
        self._known = WordCache(self.id_type)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._looked_up(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_word:
            return self._whole(texts)
        ids = self._looked_up(texts)
        has_special_token = pc.match_substring_regex(
            texts, self._special, ignore_case=True
        )
        if not (self._special and has_special_token.true_count):
            return ids
        rows = np.arange(len(texts))
        rows[np.array(has_special_token)] = len(texts) + np.arange(
            has_special_token.true_count
        )
        return Ragged.stacked([ids, self._whole(texts.filter(has_special_token))]).take(
            rows
        )

    def _whole(self, texts: pa.Array) -> Ragged:
        return _encode_texts(self._tokenizer, texts, self.id_type)

    def _each(self, words: pa.Array) -> Ragged:
        """Encode like ``_whole``, but pass words of plain letters directly to the model."""
        if self._model is None:
            return self._in_lines(words)
        mapped_words = self._model.spell(words)
        needs_fallback = np.array(pc.match_substring(mapped_words, " "), bool)
        is_plain = ~needs_fallback & (pc.binary_length(mapped_words).to_numpy() > 0)
        parts = [
            self._model.encode(mapped_words.filter(is_plain)),
            self._in_lines(words.filter(~is_plain)),
        ]
        return Ragged.stacked(parts).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _in_lines(self, words: pa.Array) -> Ragged:
        """Encode like ``_whole``, but batch words into lines to amortize the per-input overhead.

        The tokenizer splits on special tokens before any other step, so each word is still
        tokenized independently.
        """
        if not (self._separator and len(words)):
            return self._whole(words)
        encoded_lines = self._whole(_join_into_lines(words, self._separator))
        separator_id = self._tokenizer.token_to_id(self._separator)
        ids = np.insert(encoded_lines.values, encoded_lines.offsets[1:], separator_id)
        word_ends = np.flatnonzero(ids == separator_id)
        if len(word_ends) != len(words):
            return self._whole(words)
        return Ragged(ids, np.append(0, word_ends + 1)).where(ids != separator_id)

    def _looked_up(self, texts: pa.Array) -> Ragged:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known = WordCache(self.id_type)
        text_bytes = Ragged.of_binary(texts)
        words = _words(text_bytes)
        text_offsets = np.searchsorted(words.offsets, text_bytes.offsets)
        return self._known.expand(
            words,
            text_offsets,
            lambda uncached: self._each(pc.ascii_ltrim(uncached, " ")),
        )


class _BareModel:
    """Runs a tokenizer's model without its preprocessing, which is slower than the model itself."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._spellings = _CharacterMap(tokenizer)
        self._id_type = id_type
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the model marks word ends and only ``_PER_CHARACTER_STEPS`` precede it."""
        stages = {
            "normalizers": tokenizer.normalizer,
            "pretokenizers": tokenizer.pre_tokenizer,
        }
        if (
            getattr(tokenizer.model, "end_of_word_suffix", None) != "</w>"
            or None in stages.values()
        ):
            return False
        configs = {
            name: json.loads(stage.__getstate__()) for name, stage in stages.items()
        }
        steps = (
            step.items()
            for name, config in configs.items()
            for step in config.get(name, [config])
        )
        return all(
            any(step >= allowed.items() for allowed in _PER_CHARACTER_STEPS)
            for step in steps
        )

    def spell(self, words: pa.Array) -> pa.Array:
        """Map plain letters to the model's alphabet and replace other characters with spaces."""
        text = Ragged.of_binary(words).values.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unique_codes, indices = factorize(code_points, code_points.max(initial=0) + 1)
        alphabet = pa.array(
            [self._spellings[code] for code in unique_codes.tolist()], pa.string()
        )
        chars = Ragged.of_binary(alphabet.take(indices))
        word_offsets = Ragged.of_lengths(
            code_points, pc.utf8_length(words).to_numpy()
        ).offsets
        return (
            Ragged(chars.values, chars.offsets[word_offsets])
            .to_binary()
            .view(pa.string())
        )

    def encode(self, mapped_words: pa.Array) -> Ragged:
        """Return the token ids of plain-letter words already mapped by ``spell``."""
        ids = _encode_texts(
            self._tokenizer, _join_into_lines(mapped_words, " "), self._id_type
        ).values
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(mapped_words):
            return _encode_texts(self._tokenizer, mapped_words, self._id_type)
        return Ragged(ids, np.append(0, word_ends + 1))


class _CharacterMap(dict):
    """Maps a code point to its model input if it is a plain letter, and to a space otherwise.

    A plain letter is unchanged by normalization and never splits a word, whatever letters
    surround it.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        char, self[code] = chr(code), " "
        may_compose = code in _HANGUL_JAMO or code > 0xFFFF
        if (
            char.isalpha()
            and not may_compose
            and self._normalizer.normalize_str(char) == char
        ):
            pre_tokens = self._splitter.pre_tokenize_str(f"a{char}")
            if len(pre_tokens) == 1:
                self[code] = pre_tokens[0][0][1:]
        return self[code]


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array, id_type: np.dtype) -> Ragged:
    ids = []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
        ids += [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(ids), id_type), list(map(len, ids))
    )


def _join_into_lines(words: pa.Array, separator: str) -> pa.Array:
    offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
    groups = pa.ListArray.from_arrays(offsets.astype(np.int32), words)
    return pc.binary_join(groups, pa.scalar(separator, words.type))


def _words(texts: Ragged) -> Ragged:
    """Split each text before ASCII whitespace and between an ASCII letter and trailing punctuation.

    ASCII letters are lowercased. Words keep their leading space so that no bytes need to be moved.
    """
    class_table = np.zeros(256, np.uint8)
    class_table[list(string.ascii_lowercase.encode())] = _LETTER
    class_table[list(string.punctuation.encode())] = _PUNCTUATION
    normalized = texts.values.tobytes().translate(_ASCII_NORMALIZATION_TABLE)
    values = np.frombuffer(normalized, np.uint8)
    char_classes = np.frombuffer(normalized.translate(class_table.tobytes()), np.uint8)
    is_boundary = np.append(values == ord(" "), True)
    is_boundary[1:-1] |= (char_classes[:-1] == _LETTER) & (
        char_classes[1:] == _PUNCTUATION
    )
    is_boundary[texts.offsets] = True
    return Ragged(values, np.flatnonzero(is_boundary))
