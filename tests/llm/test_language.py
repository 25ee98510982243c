"""Tests for language identification on three synthetic languages."""

import random
from collections import Counter

import pytest

from cardloom.llm.language import identify_languages, learn_dictionaries
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset, to_records

VOCABULARIES = {
    "aa": generate_text(1, 300).split(),
    "bb": generate_text(2, 300).split(),
    "el": generate_text(3, 300, "αβγδεζηθ").split(),
}


def generate_language_text(lang, seed, num_words=40):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in VOCABULARIES
        for seed in range(90 if lang == "bb" else 60)
    ]
    return learn_dictionaries(
        make_documents_df(spark, [*rows, *make_edge_case_rows(), (1, "123", "digits")]),
        texts_per_language=50,
    )


def test_learns_only_languages_with_letters_in_frequency_order(dictionaries):
    assert list(dictionaries) == ["bb", "aa", "el"]


def test_classifies_unseen_texts_ignoring_case_and_punctuation(spark, dictionaries):
    expected_langs = list(VOCABULARIES) * 10
    texts = [
        generate_language_text(lang, 1000 + n, 12).upper().replace(" ", "!! ")
        for n, lang in enumerate(expected_langs)
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), dictionaries
    )
    assert to_multiset(predictions_df.select("doc_id", "lang")) == Counter(
        enumerate(expected_langs)
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rows = [
        (
            1,
            f"{generate_language_text('aa', 1, 30) * 200} {generate_language_text('bb', 1, 900)}",
        ),
        (2, generate_text(4, 200, "жзийклмн")),
    ]
    mixed, unknown = (
        identify_languages(make_documents_df(spark, rows), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert mixed.lang == "bb"
    assert unknown.lang == "und" and unknown.best in VOCABULARIES


def test_classifies_all_edge_case_rows(spark, dictionaries):
    predictions = to_records(
        identify_languages(
            make_documents_df(spark, [*make_edge_case_rows(), (1, "12 € 🧾 ²")]),
            dictionaries,
        )
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        [1, *(row[0] for row in make_edge_case_rows())]
    )
    assert {row["doc_id"] for row in predictions if row["best"] == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["best"] == "und")
        for row in predictions
    )


def test_empty_input_returns_no_dictionaries_or_rows(spark, dictionaries):
    assert learn_dictionaries(make_documents_df(spark, [])) == {}
    assert (
        identify_languages(make_documents_df(spark, [(1, "words")]), {}).first().lang
        == "und"
    )
    assert (
        identify_languages(make_documents_df(spark, []), dictionaries).collect() == []
    )
