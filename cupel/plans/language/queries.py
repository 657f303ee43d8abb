"""Entry points for the language jobs. Each takes a Spark session and a data directory.

Jobs that write tables store them in ``folder`` (by default a new directory under
``spark.checkpoint.dir``) and return the stored data. Reruns are idempotent.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cupel.execution import make_unique_path
from cupel.plans.archive.gold import hourly_table
from cupel.plans.archive.silver import silver_events
from cupel.plans.language import commits, model, open_set
from cupel.sinks.table import Table
from cupel.sources.inputs import read_input

log = logging.getLogger(__name__)


def language_token_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the most frequent language of each token in the labelled messages."""
    folder = folder or make_unique_path(spark, "gold")
    table = Table(spark, f"{folder}/token_profile")
    return table.store(model.build_token_profile(_read_samples(spark, data_dir)))


def commit_language_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each commit message with a model trained on the labelled samples."""
    trained_model = model.LanguageModel.learn(_read_samples(spark, data_dir))
    return trained_model.classify(
        commits.explode_commit_messages(_build_silver(spark, data_dir))
    )


def commit_language_open_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each commit message among about sixty languages, without labelled samples."""
    return open_set.detect_languages(
        commits.explode_commit_messages(_build_silver(spark, data_dir))
    )


def world_commit_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the unlabelled ``world_commits`` table with its language, or 'unknown'."""
    return open_set.detect_languages(read_input(spark, data_dir, "world_commits"))


def events_by_language(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the gold table of event and commit counts by hour and message language."""
    trained_model = model.LanguageModel.learn(_read_samples(spark, data_dir))
    table = hourly_table(
        spark, folder or make_unique_path(spark, "gold"), "events_by_language"
    )
    return table.store(
        commits.count_events_by_language(_build_silver(spark, data_dir), trained_model)
    )


def language_model_evaluation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cross-validate the model and return an out-of-fold prediction per labelled sample.

    The confusion matrix is stored alongside the predictions, and logged.
    """
    folder = folder or make_unique_path(spark, "evaluation")
    out_of_fold = model.cross_validate(_read_samples(spark, data_dir))
    predictions = Table(spark, f"{folder}/language_predictions").store(out_of_fold)
    confusion_matrix = Table(spark, f"{folder}/language_confusion").store(
        model.compute_confusion_matrix(predictions)
    )
    for row in sorted(confusion_matrix.collect()):
        log.info(
            "%s predicted as %s: %d samples", row.lang, row.predicted, row.n_samples
        )
    return predictions


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "message_samples")


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_events(read_input(spark, data_dir, "archive_events"))
