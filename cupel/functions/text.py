"""Natural-language tokenization and object-store key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts from U+3040 upward, including kana and ideographs, do not separate words with spaces.
_TOKEN_PATTERN = r"[\x{0}-\x{303F}&&\p{L}]+|\p{L}"


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words, or single letters for scripts written without spaces.

    Any non-letter character is a delimiter. Null text returns an empty array.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def decode_key(encoded: Column) -> Column:
    """URL-decode a form-encoded key once: ``+`` becomes a space and ``%XX`` a UTF-8 byte.

    Some producers send unencoded keys, so a ``%`` not followed by two hex digits is kept as is.
    """
    return F.url_decode(F.regexp_replace(encoded, r"%(?![0-9A-Fa-f]{2})", "%25"))


def base_name(key: Column) -> Column:
    """Return the part of a key after the last ``/``, or the whole key if it has none."""
    return F.substring_index(key, "/", -1)
