"""Score texts for toxicity with a CNN and flag them using per-language thresholds.

The network is trained on a bounded sample. Spark then scores held-out labelled texts and counts
them by language, label and logit. Those counts are used to calibrate logits into probabilities and
to select the threshold that minimizes errors for each language. Texts are matched to labels by id
and hash, so the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import checkpoint_to_parquet
from cupel.llm.documents import sanitize_utf8
from cupel.llm.model_files import read_arrays, write_arrays
from cupel.llm.text_cnn import TextCnn, fit_text_cnn, sigmoid
from cupel.llm.training import (
    SampleBound,
    draw_balanced_sample,
    get_calibration_fold,
    fit_isotonic_regression,
    text_fingerprint,
)
from cupel.operators.joins import lookup_join
from cupel.sources import filesystem

SAMPLE_BOUND = SampleBound(n_rows=20_000, n_bytes=24 << 20)
DEFAULT_THRESHOLD = 0.5
# Candidate values for the per-language threshold.
THRESHOLDS = [step / 100 for step in range(1, 100)]
# Penalty, in errors, for moving a threshold to 0 or 1. Keeps small samples near the default.
MIN_ERRORS_TO_ADJUST_THRESHOLD = 3
LOGIT_LEVELS = np.linspace(-20, 20, 161)
# Calibration prior: the pseudo-count per logit level given to the network's raw probability.
PRIOR_TEXTS = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier with per-language thresholds.

    ``chances`` holds the calibrated probability of toxicity at each of the ``LOGIT_LEVELS``.
    ``thresholds`` has the columns ``lang`` and ``threshold``.
    """

    network: TextCnn
    chances: np.ndarray
    thresholds: DataFrame

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using the full text as the only input."""
        return _lookup_by_logit(self.network, text, self.chances)

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, the language's ``threshold`` and ``flagged`` per document.

        Every row gets a result, regardless of its id. Null text is scored as an empty string. A
        null ``lang`` is treated as its own language, and languages not seen during calibration use
        the default threshold. A score equal to the threshold is flagged.
        """
        lang = F.col("lang").cast("string")
        scored = documents.select("doc_id", lang, self.score("text").alias("score"))
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        return lookup_join(scored, self.thresholds, ["lang"]).select(
            "doc_id",
            "score",
            threshold.alias("threshold"),
            (F.col("score") >= threshold).alias("flagged"),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SAMPLE_BOUND,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    The training sample is deduplicated and limited by ``bound``; ``lang`` is only used to select
    thresholds. The model depends only on the rows and ``seed``, not on row order. Rows with a null
    id or label are ignored, and with no labelled rows every text scores 0.5.
    """
    label = F.col("toxic").cast("boolean").cast("int").alias("label")
    valid_labels = labels.select("doc_id", label).dropna()
    fingerprints = documents.select("doc_id", text_fingerprint()).join(
        valid_labels, "doc_id"
    )
    sample = draw_balanced_sample(documents, fingerprints, bound)
    network = fit_text_cnn(sample["text"], sample["label"].to_numpy(), seed)

    fractional_level = _lookup_by_logit(
        network, "text", np.arange(len(LOGIT_LEVELS))
    ).alias("place")
    holdout = get_calibration_fold(documents).select(
        "doc_id", F.col("lang").cast("string"), fractional_level
    )
    # Round towards the opposite label, so binning never makes a wrong prediction look correct.
    level = (
        F.when(F.col("label") == 1, F.floor("place"))
        .otherwise(F.ceil("place"))
        .alias("level")
    )
    counts = checkpoint_to_parquet(
        holdout.join(valid_labels, "doc_id").groupBy("lang", "label", level).count(),
        "levels",
    )
    probabilities = _calibrate_probabilities(counts)
    scored = counts.withColumn(
        "score", F.get(F.lit(probabilities.tolist()), F.col("level").cast("int"))
    )
    return ToxicityModel(
        network,
        probabilities,
        checkpoint_to_parquet(_select_thresholds(scored), "thresholds"),
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save a model to a new directory so that later batches are scored consistently."""
    write_arrays(
        spark, f"{model_dir}/weights", {**vars(model.network), "chances": model.chances}
    )
    model.thresholds.write.parquet(f"{model_dir}/thresholds")


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``."""
    arrays = read_arrays(spark, f"{model_dir}/weights")
    probabilities = arrays.pop("chances")
    thresholds = spark.read.parquet(filesystem.literal(f"{model_dir}/thresholds"))
    return ToxicityModel(TextCnn(**arrays), probabilities, thresholds)


def _lookup_by_logit(
    network: TextCnn, text: Column | str, level_values: np.ndarray
) -> Column:
    """Interpolate ``level_values``, defined over ``LOGIT_LEVELS``, at the text's logit."""

    @F.arrow_udf("double")
    def interpolate(texts: pa.Array) -> pa.Array:
        return pa.array(np.interp(network.logits(texts), LOGIT_LEVELS, level_values))

    return interpolate(sanitize_utf8(text))


def _calibrate_probabilities(counts: DataFrame) -> np.ndarray:
    n_texts = np.full(len(LOGIT_LEVELS), float(PRIOR_TEXTS))
    n_toxic = n_texts * sigmoid(LOGIT_LEVELS)
    for level, label, count in (
        counts.groupBy("level", "label").agg(F.sum("count")).collect()
    ):
        n_texts[level] += count
        n_toxic[level] += count * label
    return fit_isotonic_regression(n_toxic, n_texts)


def _select_thresholds(counts: DataFrame) -> DataFrame:
    candidates = counts.withColumn("threshold", F.explode(F.lit(THRESHOLDS)))
    is_misclassified = (F.col("score") >= F.col("threshold")) != (F.col("label") == 1)
    n_errors = F.sum(F.when(is_misclassified, F.col("count")).otherwise(0))
    penalty = (
        2
        * MIN_ERRORS_TO_ADJUST_THRESHOLD
        * F.abs(F.col("threshold") - DEFAULT_THRESHOLD)
    )
    costs = candidates.groupBy("lang", "threshold").agg(
        (n_errors + penalty).alias("cost")
    )
    best_threshold = F.min_by("threshold", F.struct("cost", "threshold"))
    return costs.groupBy("lang").agg(best_threshold.alias("threshold"))
