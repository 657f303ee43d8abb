"""Tests for the language and toxicity models, evaluated on held-out texts."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cupel.llm import language_id, text_cnn
from cupel.llm.language_id import (
    load_language_model,
    save_language_model,
    train_language_model,
)
from cupel.llm.queries import document_languages, toxicity_scores
from cupel.llm.ragged import Ragged
from cupel.llm.toxicity import (
    load_toxicity_model,
    save_toxicity_model,
    train_toxicity_model,
)
from cupel.llm.training import (
    SampleBound,
    draw_balanced_sample,
    get_calibration_fold,
    text_fingerprint,
)
from tests.llm.corpus import (
    documents,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_rows, create_df

ALPHABETS = {"aa": "aeilnrs", "bb": "aoukmtp", "cc": "абвгдео"}


def predict_languages(model, df):
    return [
        prediction for (prediction,) in collect_rows(df.select(model.identify("text")))
    ]


@pytest.fixture(scope="module")
def languages(spark):
    labels = [*ALPHABETS] * 100
    rows = [
        (i, generate_text(i, 40, ALPHABETS[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    rows += [(None, None, "aa"), (1, "12 34", "zz"), (2, "no label", None), *rows[:5]]
    return train_language_model(documents(spark, rows))


def test_language_model_training_has_bounded_peak_memory():
    labels = [*ALPHABETS] * 1000
    texts = [generate_text(i, 200, ALPHABETS[lang]) for i, lang in enumerate(labels)]
    sample = pa.table({"text": texts, "label": labels})
    tracemalloc.start()
    try:
        model = language_id._fit(sample, np.random.default_rng(0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    embedding_bytes = 4 * language_id.DIMENSIONS * 2**language_id.BUCKET_BITS
    assert peak_bytes < 2 * embedding_bytes
    assert (
        model._verdicts(pa.array(texts[:30]), 0.5).field("lang").to_pylist()
        == labels[:30]
    )


def test_training_sample_is_bounded_balanced_and_disjoint_from_calibration_fold(spark):
    rows = [
        (generate_text(i, 20), "rare" if i % 20 == 0 else "common") for i in range(600)
    ]
    labelled_df = create_df(
        spark, "text string, label string", [*rows, *rows, ("x" * 10_000, "rare")]
    )
    fingerprints_df = labelled_df.select(text_fingerprint(), "label")
    sample = draw_balanced_sample(labelled_df, fingerprints_df, SampleBound(40, 4_000))
    texts = sample["text"].to_pylist()
    assert 30 <= len(set(texts)) == len(texts) <= 40 and sum(map(len, texts)) <= 4_000
    assert sample["label"].to_pylist().count("rare") >= 10
    assert not set(texts) & {
        text for text, _ in collect_rows(get_calibration_fold(labelled_df))
    }


def test_identifies_language_of_unseen_texts(spark, languages):
    texts = [
        generate_text(-1000, 15, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    predictions = predict_languages(languages, create_documents_df(spark, texts))
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert all(0.8 < score <= 1 for _, score, _ in predictions)


def test_language_model_save_and_load_preserves_predictions(spark, languages, tmp_path):
    model_dir = str(tmp_path / "model [1]")
    save_language_model(spark, languages, model_dir)
    docs_df = create_documents_df(
        spark,
        [None, *(generate_text(-7, 3, alphabet) for alphabet in ALPHABETS.values())],
    )
    assert predict_languages(
        load_language_model(spark, model_dir), docs_df
    ) == predict_languages(languages, docs_df)


def test_language_model_does_not_truncate_long_texts(spark, languages):
    text = (
        generate_text(1, 5_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 400_000, ALPHABETS["bb"])
    )
    assert (
        predict_languages(languages, create_documents_df(spark, [text]))[0][0] == "bb"
    )


def test_learns_embedding_for_every_subword_in_training_sample(spark):
    rows = [
        (i, generate_text(i, 600, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 3)
    ]
    labelled_df = documents(spark, rows)
    calibration_texts = {
        text
        for (text,) in collect_rows(get_calibration_fold(labelled_df).select("text"))
    }
    words = [
        word
        for _, text, _ in rows
        if text not in calibration_texts
        for word in text.split()
    ]
    trained_buckets = np.flatnonzero(
        train_language_model(labelled_df).embeddings.any(axis=0)
    )
    assert np.array_equal(
        trained_buckets, np.unique(language_id._hash_subwords(pa.array(words)).values)
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, languages):
    *no_letters, unknown_language = predict_languages(
        languages, create_documents_df(spark, [None, "", " 1 + 2 ", "中文 字"])
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert unknown_language[0] in ALPHABETS and unknown_language[2]
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("FFFE")).cast("string").alias("text")
    )
    assert predict_languages(languages, invalid_utf8_df) == [("und", 0.0, True)]


def test_rejects_ambiguous_language_predictions(spark):
    rng = random.Random(0)
    rows = [(i, generate_text(i, 40, ALPHABETS["aa"]), "aa") for i in range(200)]
    rows += [
        (i, generate_text(i, 40, ALPHABETS["cc"]), rng.choice("wxyz"))
        for i in range(200, 1000)
    ]
    model = train_language_model(documents(spark, rows))
    texts = [generate_text(5000, 40, ALPHABETS[lang]) for lang in ("aa", "cc")]
    assert [
        rejected
        for *_, rejected in predict_languages(model, create_documents_df(spark, texts))
    ] == [False, True]


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert predict_languages(model, create_documents_df(spark, ["some text"])) == [
        ("und", 0.0, True)
    ]
    assert predict_languages(model, create_documents_df(spark, [])) == []


def test_language_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    report = document_languages(spark, sample_dir).collect()
    assert len(report) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in report
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in report]) < 0.02


def fit_toxicity_model(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = create_df(
        spark, "doc_id long, text string, lang string, toxic int", rows_with_ids
    )
    return train_toxicity_model(labelled_df, labelled_df)


def generate_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, seed % 17, 'aeln')} {phrase} {generate_text(seed + 10**6, 10, 'aeln')}"


@pytest.fixture(scope="module")
def toxicity(spark):
    # The toxic phrase is synthetic; its words are non-toxic on their own or in reverse order.
    non_toxic = [(phrase, 0) for phrase in ("blarg zork", "zork", "blarg", "")]
    phrases = [("zork blarg", 1), ("zork blarg", 1), *non_toxic] * 200
    rows = [
        (generate_text_with_phrase(i, phrase), "aa", toxic)
        for i, (phrase, toxic) in enumerate(phrases)
    ]
    return fit_toxicity_model(spark, [*rows, (None, None, 0), ("x", "aa", None)])


def test_toxicity_model_is_sensitive_to_word_order(spark, toxicity):
    texts = [
        generate_text_with_phrase(5000, phrase)
        for phrase in ("ZORK, blarg!", "blarg zork", "")
    ]
    assert sorted(
        collect_rows(
            toxicity.classify(create_documents_df(spark, texts)).select(
                "doc_id", "flagged"
            )
        )
    ) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_toxicity_model_save_and_load_preserves_scores_and_thresholds(
    spark, toxicity, tmp_path
):
    model_dir = str(tmp_path / "model [1]")
    save_toxicity_model(spark, toxicity, model_dir)
    loaded_model = load_toxicity_model(spark, model_dir)
    docs_df = documents(
        spark, [(0, None), (1, "zork blarg", "aa"), (2, "blarg zork", "aa")]
    )
    assert sorted(collect_rows(loaded_model.classify(docs_df))) == sorted(
        collect_rows(toxicity.classify(docs_df))
    )
    assert set(collect_rows(loaded_model.thresholds)) == set(
        collect_rows(toxicity.thresholds)
    )


def test_scores_edge_case_rows_independently_without_truncation(spark, toxicity):
    long_text = generate_text(1, 300_000, "aeln") + " zork blarg"
    rows = [
        (0, None),
        (1, "", "zz"),
        (2, "ale zork"),
        (3, "blarg ale"),
        (4, long_text),
        (4, long_text),
    ]
    predictions = toxicity.classify(documents(spark, [*rows, (None, "lane")])).collect()
    assert len(predictions) == 7 and [
        row.doc_id for row in predictions if row.flagged
    ] == [4, 4]
    scores = {row.doc_id: row.score for row in predictions}
    assert 0 <= scores[0] == scores[1] < 0.5 and {
        row.threshold for row in predictions
    } == {0.5}


def test_toxicity_threshold_is_calibrated_per_language(spark):
    # A synthetic word that is toxic in one language and non-toxic in the other.
    examples = [
        ("zork", "strict", 1),
        ("zork", "lax", 0),
        ("", "strict", 0),
        ("", "lax", 0),
    ] * 150
    rows = [
        (f"{i} some {word} text", lang, toxic)
        for i, (word, lang, toxic) in enumerate(examples)
    ]
    model = fit_toxicity_model(spark, rows)
    docs_df = documents(
        spark, [(0, "some zork text", "strict"), (1, "some zork text", "lax")]
    )
    strict, lax = sorted(model.classify(docs_df).collect())
    assert strict.score == lax.score and strict.flagged and not lax.flagged


def test_toxicity_score_is_one_half_without_training_data(spark):
    model = fit_toxicity_model(spark, [])
    assert model.classify(create_documents_df(spark, ["any text"])).first().score == 0.5
    assert model.classify(create_documents_df(spark, [])).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0])
    texts = pa.array(["one two three four", "four five"])
    hashes = text_cnn._hash_words(texts)
    vocabulary = np.unique(hashes.values)
    network = text_cnn._init_network(vocabulary, rng.normal(size=len(vocabulary)), rng)
    network.embeddings[:-1] = rng.normal(size=(len(vocabulary), text_cnn.DIMENSIONS))
    network.output[:] = rng.normal(0, 0.1, network.output.shape)
    dense_gradients, embedding_indices, sparse_gradients = text_cnn._compute_gradients(
        network, network.rows(hashes), labels
    )
    embedding_gradients = np.zeros(network.embeddings.shape)
    np.add.at(embedding_gradients, embedding_indices, sparse_gradients)

    def compute_loss():
        return np.sum(
            np.logaddexp(0, network.logits(texts)) - labels * network.logits(texts)
        )

    for weights, gradient in (network.filters, dense_gradients[0]), (
        network.embeddings,
        embedding_gradients,
    ):
        loss_before = compute_loss()
        weights[:-1] += 1e-3 * gradient[:-1]
        assert compute_loss() - loss_before == pytest.approx(
            1e-3 * np.sum(gradient[:-1] ** 2), rel=0.1
        )


def test_ragged_array_supports_empty_rows():
    ragged = Ragged.of_lengths(np.array([1, 0, 1]), [0, 2, 0, 1, 0])
    assert ragged.reduce(np.add).tolist() == [0, 1, 0, 1, 0]
    expanded = ragged.expand(Ragged.of_lengths(np.array([7, 8]), [0, 2]))
    assert expanded.to_lists().to_pylist() == [[], [7, 8], [], [7, 8], []]


def test_toxicity_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    report = toxicity_scores(spark, data_dir).where("held_out").collect()
    labels, predictions = np.array(
        [
            (ground_truth[row.doc_id], row.predicted)
            for row in report
            if row.doc_id in ground_truth
        ]
    ).T
    assert (labels & predictions).sum() > 0.9 * max(labels.sum(), predictions.sum())
