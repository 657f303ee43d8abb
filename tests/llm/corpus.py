"""Helpers that build small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size group shard slot count digest score label key block start content words ids rank "
    "verdict threshold chosen docs _slice"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "aeioulnrst") -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``DOCUMENTS_SCHEMA`` DataFrame from rows that may omit trailing nulls.

    Also adds ``CONFLICTING_COLUMNS``, which must not affect an operator's results.
    """
    conflicting_columns = {
        name: F.create_map(F.lit("a"), F.lit(1)) for name in CONFLICTING_COLUMNS
    }
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_columns)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
