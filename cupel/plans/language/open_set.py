"""Open-set language detection for about sixty languages, without labelled training data.

The lexicon labels unambiguous messages: those in a script used by a single language, or whose
words and letters vote for one language by a margin. All other messages are scored against every
language by the spelling model. Low-confidence predictions fall back to the corpus vocabulary, but
only if it covers most of a message's words. Language frequency in the corpus is never a prior.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint_to_parquet
from cupel.operators.joins import lookup_join
from cupel.plans.language.lexicon import WORLD_LANGUAGES, Lexicon
from cupel.plans.language.model import UNKNOWN
from cupel.plans.language.spelling import predict_by_spelling, fold_to_ascii

# File names and identifiers are Latin in every language, so a small share of non-Latin letters is
# enough to treat a message as non-Latin.
_MIN_SCRIPT_SHARE = 0.1
# Required vote margin over the runner-up. A single word is too often a name or an abbreviation.
_MIN_VOTE_MARGIN = 2
# Spelling predictions are confident at or above the high margin and discarded below the low one.
_HIGH_SPELLING_MARGIN = 25.0
_LOW_SPELLING_MARGIN = 2.0
_N_HASH_BUCKETS = 512
_WORD_PATTERN = r"[\p{L}\p{M}]+"
# Matches a prefix such as "fix(ui):", and words containing digits, dots, slashes or underscores.
_NON_PROSE_PATTERN = (
    r"\A[a-z]+(\([^)]*\))?!?:|(?<!\S)[!-~]*([0-9_/]|[a-z]\.[a-z])[!-~]*"
)


def detect_languages(df: DataFrame, lexicon: Lexicon = WORLD_LANGUAGES) -> DataFrame:
    """Add the ``language`` of ``message``, and its ``evidence``: 'lexicon', 'spelling' or 'corpus'.

    Messages with no letters or too little signal are 'unknown' and have null evidence. Each
    distinct message is classified once.
    """
    messages = df.select("message").dropna().distinct()
    labelled = _with_lexicon_label(messages, lexicon).select(
        "message", "_telling", "lang"
    )
    scored = checkpoint_to_parquet(
        predict_by_spelling(labelled, "_telling", lexicon), "language-guesses"
    )
    confident_lang = F.when(F.col("lead") >= _HIGH_SPELLING_MARGIN, F.col("guess"))
    candidates = [
        (
            "lexicon",
            F.when(F.coalesce(confident_lang, "lang") == F.col("lang"), F.col("lang")),
        ),
        ("spelling", confident_lang),
        ("corpus", F.col("familiar")),
        ("spelling", F.when(F.col("lead") >= _LOW_SPELLING_MARGIN, F.col("guess"))),
    ]
    corpus_labels = _classify_by_vocabulary(
        scored.withColumn("settled", F.coalesce(confident_lang, "lang"))
    )
    predictions = scored.join(corpus_labels, "message", "left").select(
        "message",
        F.coalesce(*(language for _, language in candidates), F.lit(UNKNOWN)).alias(
            "language"
        ),
        F.coalesce(
            *(F.when(language.isNotNull(), source) for source, language in candidates)
        ).alias("evidence"),
    )
    return lookup_join(df, predictions, ["message"]).fillna({"language": UNKNOWN})


def label_by_lexicon(df: DataFrame, lexicon: Lexicon = WORLD_LANGUAGES) -> DataFrame:
    """Add ``lang`` where the lexicon identifies ``message`` unambiguously, and null elsewhere."""
    return _with_lexicon_label(df, lexicon).select(*df.columns, "lang")


def _classify_by_vocabulary(scored: DataFrame) -> DataFrame:
    """Classify unresolved messages by word overlap with messages that have a ``settled`` language.

    The top language must cover more than half of a message's distinct words. Ties yield null.
    """
    tokenized = scored.withColumns(
        {
            "key": F.xxhash64("message"),
            "words": F.array_distinct(
                F.regexp_extract_all("_telling", F.lit(_WORD_PATTERN), 0)
            ),
        }
    )
    word = F.explode("words").alias("word")
    words = tokenized.select("key", "settled", F.size("words").alias("n"), word)
    vocabulary = (
        words.select("word", F.col("settled").alias("familiar")).dropna().distinct()
    )
    matches = lookup_join(
        words.where(F.isnull("settled")), vocabulary, ["word"], "inner"
    )
    counts = (
        matches.groupBy("key", "n", "familiar")
        .count()
        .where(2 * F.col("count") > F.col("n"))
    )
    ranking = F.sort_array(F.collect_list(F.struct("count", "familiar")), asc=False)
    first = F.get(ranking, 0)
    second = F.get(ranking, 1)
    top_language = F.when(
        ~first["count"].eqNullSafe(second["count"]), first["familiar"]
    )
    predictions = counts.groupBy("key").agg(top_language.alias("familiar"))
    return tokenized.join(predictions, "key").select("message", "familiar")


def _with_lexicon_label(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``lang`` (see ``label_by_lexicon``) and ``_telling``, the cleaned main-script text."""
    lower = F.col("_lower")
    non_latin = F.col("_foreign")
    votes = F.col("_votes")
    n_letters = F.length(F.regexp_replace(lower, r"\P{L}+", ""))
    is_non_latin = (non_latin != "") & (
        F.length(non_latin) >= n_letters * _MIN_SCRIPT_SHARE
    )
    is_latin = F.col("_by_script").isNull()
    resolved_by_script = ~F.col("_by_script").isin(list(lexicon.specimens))
    without_latin = F.regexp_replace(lower, r"\p{IsLatin}+", " ")
    scoring_text = (
        F.when(is_latin, lower).when(resolved_by_script, "").otherwise(without_latin)
    )
    prose = F.regexp_replace(F.lower("message"), _NON_PROSE_PATTERN, " ")

    def build_sort_key(index: Column) -> Column:
        n_votes = F.size(votes) - F.size(F.array_remove(votes, index))
        return F.struct(n_votes.alias("n"), (-index).alias("priority"))

    first = F.get("_ranking", 0)
    second = F.get("_ranking", 1)
    top_language = F.get(F.lit(lexicon.languages), -first["priority"])
    margin = first["n"] - F.coalesce(second["n"], F.lit(0))
    label = F.when(margin >= _MIN_VOTE_MARGIN, top_language).when(
        resolved_by_script, F.col("_by_script")
    )
    return (
        df.withColumn("_lower", prose)
        .withColumn(
            "_foreign", F.regexp_replace(lower, r"[\p{ASCII}\P{L}\p{IsLatin}]+", "")
        )
        .withColumn(
            "_by_script",
            F.when(is_non_latin, _detect_script_language(non_latin, lexicon.scripts)),
        )
        .withColumn("_telling", scoring_text)
        .withColumn("_votes", _language_votes(F.col("_telling"), lexicon))
        .withColumn(
            "_ranking",
            F.sort_array(F.transform(F.array_distinct(votes), build_sort_key), False),
        )
        .withColumn("lang", label)
    )


def _detect_script_language(letters: Column, scripts: Mapping[str, str]) -> Column:
    def prepend_case(fallback: Column, script: str) -> Column:
        return F.when(letters.rlike(rf"\p{{Is{script}}}"), scripts[script]).otherwise(
            fallback
        )

    return reduce(prepend_case, reversed(list(scripts)), F.lit(None))


def _language_votes(text: Column, lexicon: Lexicon) -> Column:
    """Return one index into ``lexicon.languages`` per matching (word or letter, language) pair.

    People often type without accents, so each word also matches in its ASCII-folded form.
    """
    word_variants = {
        language: f"{words} {fold_to_ascii(words)}".split()
        for language, words in lexicon.words.items()
    }
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    letters = F.regexp_extract_all(text, F.lit(r"\P{ASCII}"), 0)
    return F.concat(
        _lookup_tokens(words, word_variants, lexicon.languages),
        _lookup_tokens(letters, lexicon.letters, lexicon.languages),
    )


def _lookup_tokens(
    tokens: Column, vocabularies: Mapping[str, Iterable[str]], languages: list[str]
) -> Column:
    """Return the indices of the languages whose vocabulary contains each distinct token.

    Spark map lookups are linear scans, so the lookup table is split into small hash buckets.
    """
    buckets: list[dict[str, list[int]]] = [{} for _ in range(_N_HASH_BUCKETS)]
    for language, vocabulary in vocabularies.items():
        for token in dict.fromkeys(vocabulary):
            bucket = buckets[zlib.crc32(token.encode()) % _N_HASH_BUCKETS]
            bucket.setdefault(token, []).append(languages.index(language))
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    lookup = F.from_json(F.lit(buckets_json), "array<map<string,array<int>>>")
    matches = F.transform(
        F.array_distinct(tokens),
        lambda token: lookup[
            F.pmod(F.crc32(token), F.lit(_N_HASH_BUCKETS)).cast("int")
        ][token],
    )
    return F.flatten(F.array_compact(matches))
