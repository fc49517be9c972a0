"""Test language identification for held-out accuracy and edge-case handling."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from titlemill.errors import SettingsError
from titlemill.llm import language, queries

LANGUAGES = ["en", "de", "fr"]


@pytest.fixture(scope="module")
def model(spark):
    labels = LANGUAGES * 10
    texts = [generate_text(seed, 80, lang) for seed, lang in enumerate(labels)]
    return language.train_language_model(
        documents(spark, [*texts, None, "abc"], lang=[*labels, "xx", None])
    )


def test_held_out_documents_are_identified(spark, supplied_dir):
    labels = dict(
        collect_tuples(
            queries.read_table(spark, supplied_dir, "documents").select(
                "doc_id", "lang"
            )
        )
    )
    rows = collect_tuples(queries.predicted_languages(spark, supplied_dir))
    assert {row[0]: row[1] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [
                lang_pred == labels[doc_id]
                for doc_id, held_out, lang_pred, _ in rows
                if held_out
            ]
        )
        > 0.97
    )


def test_edge_case_texts_get_known_language_or_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12345 !?"]
    predictions_df = language.identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert model.languages == ("de", "en", "fr")
    assert predictions_df.count() == len(texts)
    for text, lang_pred, score, extra in collect_tuples(
        predictions_df.select("text", "lang_pred", "score", "row")
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            (lang_pred in LANGUAGES and 1 / 3 <= score <= 1)
            if has_letters
            else (lang_pred, score) == ("und", 0)
        )
        assert extra == "extra"


def test_drops_texts_in_unknown_languages(spark, model):
    known = [
        generate_text(seed, num_words, lang)
        for seed, lang in enumerate(LANGUAGES, 100)
        for num_words in (5, 500)
    ]
    known.append(generate_text(0, 100) + " 日本語のテキスト https://example.org/4711")
    unknown = [
        "日本語のテキストです。" * 30,
        "Это просто выдуманный текст. " * 30,
        "xqzv jjkp vvbx zzqd " * 30,
    ]
    filtered_df = language.filter_by_language_score(
        documents(spark, known + unknown), model
    )
    assert_same_rows(filtered_df.select("text"), [(text,) for text in known])


def test_prediction_uses_full_text_and_ignores_adjacent_rows(model):
    long_text = generate_text(1, 20_000, "en") + " " + generate_text(2, 60_000, "de")
    batch_predictions = model.predict(pa.array(["ge", long_text, "ge"])).to_pylist()
    assert batch_predictions[1]["lang_pred"] == "de"
    assert (
        batch_predictions[0]
        == batch_predictions[2]
        == model.predict(pa.array(["ge"]))[0].as_py()
    )


def test_tie_resolves_to_first_language_and_is_filtered_as_low_confidence(spark):
    docs = documents(spark, ["same", "same"], lang=["b", "a"])
    tied_model = language.train_language_model(docs)
    assert (
        collect_tuples(
            language.identify_languages(docs, tied_model).select("lang_pred", "score")
        )
        == [("a", 0.5)] * 2
    )
    assert language.filter_by_language_score(docs, tied_model).count() == 0


def test_model_without_labels_predicts_undetermined_and_drops_only_letterless_texts(
    spark,
):
    docs = documents(spark, ["words", "123", None])
    empty_model = language.train_language_model(docs)
    assert (
        collect_tuples(
            language.identify_languages(docs, empty_model).select("lang_pred", "score")
        )
        == [("und", 0)] * 3
    )
    assert collect_tuples(
        language.filter_by_language_score(docs, empty_model).select("text")
    ) == [("words",)]
    assert language.identify_languages(documents(spark, []), empty_model).count() == 0


def test_rejects_more_languages_than_model_supports(spark):
    with pytest.raises(SettingsError, match="at most 2 languages"):
        language.train_language_model(
            documents(spark, LANGUAGES, lang=LANGUAGES), language.NgramHasher(bits=24)
        )
