"""Naive Bayes language classifier trained on hashed tokens and suffixes of labelled messages.

Feature hashing keeps the model size independent of the vocabulary, so the model can be shipped
with each task and inference is a projection: no join or shuffle, regardless of input size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import run_concurrently, limit_aggregation_partitions
from cupel.functions.text import tokens
from cupel.operators.cleaning import all_not_null
from cupel.operators.shaping import union_widening

UNKNOWN = "unknown"
# The model holds one double per feature and language: 512 KiB per language.
N_FEATURES = 1 << 16
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """The languages seen in training, and a classifier that predicts an index into them."""

    languages: tuple[str, ...]
    classifier: NaiveBayesModel | None

    @classmethod
    def learn(cls, samples: DataFrame) -> LanguageModel:
        """Train a model on the rows where both ``message`` and ``lang`` are non-null."""
        labelled = filter_labelled(samples)
        languages = tuple(
            sorted(row.lang for row in labelled.select("lang").distinct().collect())
        )
        if not languages:
            return cls((), None)

        label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        estimator = NaiveBayes(
            smoothing=_SMOOTHING,
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_index",
            rawPredictionCol="",
            probabilityCol="",
        )
        train_df = _with_features(limit_aggregation_partitions(labelled)).withColumn(
            "_label", label
        )
        return cls(languages, estimator.fit(train_df))

    def classify(self, df: DataFrame, output_col: str = "language") -> DataFrame:
        """Add the predicted language of ``message``; 'unknown' if it is null or has no letters."""
        if self.classifier is None:
            return df.withColumn(output_col, F.lit(UNKNOWN))
        predicted = F.lit(list(self.languages))[F.col("_index").cast("int")]
        language = F.when(F.size("_tokens") > 0, predicted).otherwise(UNKNOWN)
        classified = self.classifier.transform(_with_features(df))
        return classified.select(*df.columns, language.alias(output_col))


def filter_labelled(samples: DataFrame) -> DataFrame:
    """Return the samples with a non-null ``message`` and ``lang``."""
    return samples.where(all_not_null("message", "lang"))


def cross_validate(samples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return an out-of-fold prediction per labelled sample."""
    with_folds = filter_labelled(samples).withColumn(
        "fold", F.pmod("sample_id", F.lit(n_folds)).cast("int")
    )

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        model = LanguageModel.learn(with_folds.where(~in_fold))
        return model.classify(with_folds.where(in_fold), "predicted")

    fold_jobs = (partial(predict_fold, fold) for fold in range(n_folds))
    predictions = run_concurrently(samples.sparkSession, *fold_jobs)
    is_correct = (F.col("predicted") == F.col("lang")).alias("is_correct")
    return union_widening(predictions).select(
        "sample_id", "fold", "lang", "predicted", is_correct
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count samples by true and predicted language."""
    return predictions.groupBy("lang", "predicted").agg(F.count("*").alias("n_samples"))


def build_token_profile(samples: DataFrame) -> DataFrame:
    """Return each token's most frequent language by sample count, breaking ties alphabetically."""
    token = F.explode(F.array_distinct(tokens(F.col("message")))).alias("token")
    votes = (
        filter_labelled(samples).select(token, "lang").groupBy("token", "lang").count()
    )
    return votes.groupBy("token").agg(
        F.min_by("lang", F.struct(-F.col("count"), "lang")).alias("language"),
        F.max("count").alias("n_votes"),
        F.sum("count").alias("n_samples"),
        F.count("*").alias("n_languages"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``_features`` by hashing each token and its two-letter suffix.

    Suffixes capture script and morphology even for out-of-vocabulary words.
    """
    suffixes = F.transform(
        "_tokens", lambda token: F.concat(F.lit("-"), F.substring(token, -2, 2))
    )
    with_terms = df.withColumn("_tokens", tokens(F.col("message"))).withColumn(
        "_terms", F.concat("_tokens", suffixes)
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="_terms", outputCol="_features"
    )
    return hashing_tf.transform(with_terms)
