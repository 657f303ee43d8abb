"""Detect message language from character n-grams using naive Bayes with a uniform prior."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.plans.language.lexicon import Lexicon

N_FEATURES = 1 << 15
_SMOOTHING = 0.05
# Upweight non-ASCII letters so that they effectively rule out languages that do not use them.
_LETTER_WEIGHT = 3


def predict_by_spelling(df: DataFrame, text_column: str, lexicon: Lexicon) -> DataFrame:
    """Add the predicted language (``guess``) and its margin (``lead``) for lowercase text.

    The margin is the log-likelihood ratio between the top two languages. The model is trained on
    one row per language, built from the lexicon, so the class prior is uniform.
    """
    languages = [name for name in lexicon.languages if name in lexicon.specimens]
    if len(languages) < 2:
        return df.withColumns({"guess": F.lit(None).cast("string"), "lead": F.lit(0.0)})
    training_data = {
        "_label": range(len(languages)),
        text_column: [_known(lexicon, name) for name in languages],
    }
    training_df = df.sparkSession.createDataFrame(pa.table(training_data)).coalesce(1)
    classifier = NaiveBayes(
        smoothing=_SMOOTHING,
        featuresCol="_features",
        labelCol="_label",
        rawPredictionCol="_scores",
        predictionCol="_index",
        probabilityCol="",
    )
    scored = classifier.fit(_with_features(training_df, text_column)).transform(
        _with_features(df, text_column)
    )
    ranked = scored.withColumn(
        "_ranked", F.sort_array(vector_to_array("_scores"), asc=False)
    )
    prediction = F.lit(languages)[F.col("_index").cast("int")].alias("guess")
    margin = (F.col("_ranked")[0] - F.col("_ranked")[1]).alias("lead")
    return ranked.select(*df.columns, prediction, margin)


def fold_to_ascii(text: str) -> str:
    """Strip diacritics and drop any words that still contain non-ASCII characters."""
    decomposed = unicodedata.normalize(
        "NFD", text.translate(str.maketrans("łđıø", "ldio"))
    )
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    return " ".join(word for word in unaccented.split() if word.isascii())


def _known(lexicon: Lexicon, language: str) -> str:
    """Build a language's training text, adding ASCII-folded words as people often omit accents."""
    words = f"{lexicon.specimens[language]} {lexicon.words.get(language, '')}".lower()
    return " ".join([words, fold_to_ascii(words), *lexicon.letters.get(language, "")])


def _with_features(df: DataFrame, text_column: str) -> DataFrame:
    padded_text = F.regexp_replace(
        F.concat(F.lit(" "), text_column, F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    patterns = [
        r"(?=(..))",
        r"(?=(.\S.))",
        r"(?=(.\S\S.))",
        *[r"(\P{ASCII})"] * _LETTER_WEIGHT,
    ]
    ngrams = F.concat(
        *(F.regexp_extract_all("_spaced", F.lit(pattern), 1) for pattern in patterns)
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, inputCol="_sequences", outputCol="_features"
    )
    return hashing_tf.transform(
        df.withColumn("_spaced", padded_text).withColumn("_sequences", ngrams)
    )
