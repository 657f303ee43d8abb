"""Tests for language detection, evaluated on held-out messages."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

import pytest

from cupel.plans.archive.silver import silver_events
from cupel.plans.language import commits, open_set, queries
from cupel.plans.language.lexicon import Lexicon
from cupel.plans.language.model import (
    UNKNOWN,
    LanguageModel,
    compute_confusion_matrix,
    cross_validate,
    filter_labelled,
)
from cupel.sources.inputs import read_input
from cupel.sources.schemas import ARCHIVE_EVENTS, MESSAGE_SAMPLES
from tests.builders import event, push_payload
from tests.foreign_messages import HELD_OUT
from tests.support import assert_rows_equal, collect_rows, create_df

# Synthetic commit messages in languages that are absent from the sample tables.
_FOREIGN_MESSAGES = {
    "it": "Corretto un errore nella pagina delle impostazioni",
    "nl": "Fout in het menu opgelost en een test toegevoegd",
    "pl": "Dodano obsługę błędów oraz nowy plik",
    "tr": "Giriş sayfası için yeni bir test eklendi",
    "id": "Memperbaiki tombol yang tidak muncul di halaman utama",
    "vi": "Sửa lỗi khi người dùng không đăng nhập được",
    "sv": "Lade till stöd för att spara och öppna filer",
    "cs": "Oprava chyby při načítání stránky",
    "ro": "Adăugare pagină nouă pentru setări și teste",
    "hu": "Hiba javítása az új bejelentkezési oldalon",
    "fi": "Korjattu virhe ja lisätty uusi testi",
    "uk": "Виправлено помилку у формі входу",
    "el": "Διόρθωση σφάλματος στο README",
    "ar": "إصلاح خطأ في صفحة الدخول",
    "fa": "رفع مشکل در صفحه ورود",
    "he": "תיקון באג בטופס",
    "hi": "लॉगिन पेज में गलती को ठीक किया",
    "th": "แก้ไขข้อผิดพลาดใน main.py",
    "ko": "login.js 오류 수정",
    "ka": "შეცდომის გასწორება",
}


@pytest.fixture(scope="module")
def samples(spark, sample_dir):
    return read_input(spark, sample_dir, "message_samples")


@pytest.fixture(scope="module")
def model(samples):
    return LanguageModel.learn(samples)


def create_messages_df(spark, *messages):
    return create_df(spark, "message string", [(message,) for message in messages])


def test_cross_validation_accuracy_is_high_for_every_language(
    spark, sample_dir, samples
):
    predictions = collect_rows(queries.language_model_evaluation(spark, sample_dir))
    assert len(predictions) == filter_labelled(samples).count()
    results_by_lang = defaultdict(list)
    for sample_id, fold, lang, predicted, is_correct in predictions:
        assert (fold, is_correct) == (sample_id % 5, lang == predicted)
        results_by_lang[lang].append(is_correct)
    assert min(map(mean, results_by_lang.values())) > 0.9


def test_cross_validation_does_not_leak_labels(spark):
    rows = [
        (0, "one word", "en"),
        (1, "one word", "en"),
        (-1, "singular", "xx"),
        (2, "42", "en"),
    ]
    predictions_df = cross_validate(create_df(spark, MESSAGE_SAMPLES, rows))
    assert_rows_equal(
        compute_confusion_matrix(predictions_df),
        [("en", "en", 2), ("xx", "en", 1), ("en", UNKNOWN, 1)],
    )


def test_classify_ignores_case_and_returns_unknown_only_without_letters(spark, model):
    messages_df = create_messages_df(
        spark, None, "", "1.2.3 🎉", "corrige el formulario", "CORRIGE EL FORMULARIO"
    )
    assert [language for _, language in collect_rows(model.classify(messages_df))] == [
        UNKNOWN
    ] * 3 + ["es"] * 2


def test_classify_does_not_truncate_long_messages(spark, model):
    ((_, language),) = collect_rows(
        model.classify(create_messages_df(spark, "1234 " * 50_000 + "добавил форму"))
    )
    assert language == "ru"


def test_model_without_labelled_samples_predicts_unknown(spark):
    empty_model = LanguageModel.learn(
        create_df(spark, MESSAGE_SAMPLES, [(1, "no label", None)])
    )
    assert collect_rows(empty_model.classify(create_messages_df(spark, "fix"))) == [
        ("fix", UNKNOWN)
    ]


def test_event_is_counted_once_per_language(spark, model):
    multilingual_event = event(
        "1",
        payload=push_payload("fix the cache", "add the tests", "добавил форму", None),
    )
    rows = [
        multilingual_event,
        multilingual_event,
        event(None, None, payload=push_payload("fix the cache")),
        event("2"),
    ]
    silver_df = silver_events(create_df(spark, ARCHIVE_EVENTS, rows))
    hour = (2020, 1, 1, 10)
    expected = [(*hour, "en", 2, 4), (*hour, "ru", 2, 2), (*hour, UNKNOWN, 2, 2)]
    assert_rows_equal(
        commits.count_events_by_language(silver_df, model),
        [*expected, (*[None] * 4, "en", 1, 1)],
    )
    assert commits.explode_commit_messages(silver_df, keep_empty=True).count() == 10


def test_hourly_breakdown_matches_commit_level_predictions(spark, sample_dir):
    predictions = collect_rows(queries.commit_language_detect(spark, sample_dir))
    breakdown = collect_rows(queries.events_by_language(spark, sample_dir))
    assert {row[:5]: row[6] for row in breakdown} == Counter(
        (*row[:4], row[7]) for row in predictions
    )


def test_open_set_detects_languages_without_labels(spark, samples):
    foreign_df = create_df(
        spark,
        "truth string, message string",
        [*_FOREIGN_MESSAGES.items(), (UNKNOWN, "1.0 …")],
    )
    eval_df = (
        filter_labelled(samples)
        .selectExpr("lang AS truth", "message")
        .union(foreign_df)
    )
    results_by_lang = defaultdict(list)
    for label, _, predicted, evidence in collect_rows(
        open_set.detect_languages(eval_df)
    ):
        assert (evidence is None) == (predicted == UNKNOWN)
        results_by_lang[label].append(predicted == label)
    assert [
        label for label, results in results_by_lang.items() if mean(results) < 0.9
    ] == []
    # Allow for label noise: about 2% of the samples are mislabelled.
    assert mean(sum(results_by_lang.values(), [])) > 0.96


def test_open_set_detects_unseen_languages_in_short_messages(spark, samples):
    # The commit hashes and file names are synthetic.
    low_signal_rows = [
        (UNKNOWN, text) for text in ("a", "wip: 3f9a2c1", "src/app_main.py")
    ]
    eval_df = create_df(
        spark, "truth string, message string", [*HELD_OUT, *low_signal_rows]
    )
    predictions_df = open_set.detect_languages(
        samples.selectExpr("NULL AS truth", "message").union(eval_df)
    )
    results = collect_rows(
        predictions_df.where("truth IS NOT NULL").select("truth", "language")
    )
    assert (
        mean(label == predicted for label, predicted in results if label != UNKNOWN)
        > 0.85
    )
    assert [predicted for label, predicted in results if label == UNKNOWN] == [
        UNKNOWN
    ] * 3


def test_world_commit_predictions_are_balanced_across_all_languages(spark, sample_dir):
    predictions_df = queries.world_commit_languages(spark, sample_dir)
    counts = Counter(dict(collect_rows(predictions_df.groupBy("language").count())))
    assert counts.total() == read_input(spark, sample_dir, "world_commits").count()
    language_codes = (
        "ar bg bn ca cs da de el en es et fa fi fr he hi hr hu id it ja ko lt lv nl pl pt ro ru sv "
        "sw th tr uk vi zh"
    ).split()
    assert all(
        0.75 < counts[code] * len(language_codes) / counts.total() < 1.25
        for code in language_codes
    )


def test_custom_lexicon_labels_only_unambiguous_messages(spark):
    lexicon = Lexicon({"Greek": "el"}, {"eo": "ĉĝŭ"}, {"eo": "la kaj", "la": "la et"})
    messages_df = create_messages_df(
        spark, "la ĉefa paĝo", "la et", "alpha α beta gamma", "α", None
    )
    actual = collect_rows(open_set.label_by_lexicon(messages_df, lexicon))
    assert [language for _, language in actual] == ["eo", None, None, "el", None]


def test_open_set_detection_preserves_all_commits(spark, odd_dir):
    predictions_df = queries.commit_language_open_set(spark, odd_dir)
    commits_df = commits.explode_commit_messages(
        silver_events(read_input(spark, odd_dir, "archive_events"))
    )
    assert_rows_equal(predictions_df.drop("language", "evidence"), commits_df)
