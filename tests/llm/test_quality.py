"""Tests for the quality classifier on clean and corrupted synthetic text."""

from collections import Counter

import numpy as np
import pytest

from cardloom.llm.quality import drop_low_quality, fit_bradley_terry, score_quality
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df, to_records

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:4]} " * 60,
]
ROWS = [
    (
        n,
        (
            generate_text(n, 40 + n % 90)
            if n % 5
            else TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
        ),
    )
    for n in range(300)
]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_drops_unlabelled_corrupt_text_and_keeps_clean_text_despite_label_noise(
    spark, as_if_large
):
    labels = [(n, int(n % 5 > 0 and n % 31 > 0)) for n in range(150)] + [
        (None, 1),
        (151, None),
        (152, 0),
        (152, 1),
    ]
    docs = make_documents_df(spark, ROWS)
    assert to_multiset(
        drop_low_quality(docs, make_df(spark, LABEL_SCHEMA, [*labels, (777, 0)]))
    ) == to_multiset(docs.filter("doc_id % 5 > 0"))


def test_ranks_from_preferences_only_and_applies_quantile_cutoff(spark):
    pairs = [(n + 1, n) for n in range(0, 150, 5)] + [(None, 1), (777, 1)]
    preferences_df = make_df(spark, "better bigint, worse bigint", pairs)
    scored = to_records(
        score_quality(
            make_documents_df(spark, [*ROWS, *make_edge_case_rows()]),
            preferences=preferences_df,
            drop_share=0.1,
        )
    )
    assert Counter(row["doc_id"] for row in scored) == Counter(
        row[0] for row in [*ROWS, *make_edge_case_rows()]
    )
    assert all(
        0 <= row["score"] <= 1 and row["accepted"] == (row["score"] >= 0.5)
        for row in scored
    )
    rejected_ids = [row["doc_id"] for row in scored if not row["accepted"]]
    assert 0.08 * len(scored) <= len(rejected_ids) <= 0.1 * len(scored)
    assert not [
        doc_id for doc_id in rejected_ids if doc_id in range(300) and doc_id % 5
    ]
    assert len({row["score"] for row in scored if row["doc_id"] in (9001, 9002)}) == 1


@pytest.mark.parametrize("rows", [ROWS[:9], []], ids=["one class", "empty table"])
def test_accepts_all_documents_when_training_data_is_insufficient(spark, rows):
    scored_df = score_quality(
        make_documents_df(spark, rows), make_df(spark, LABEL_SCHEMA, [(1, 0)])
    )
    assert to_multiset(scored_df) == Counter((doc_id, 0.5, True) for doc_id, _ in rows)
