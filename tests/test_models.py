"""Tests for model accuracy on holdout data, target leakage and edge-case inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from cardloom import jobs
from cardloom.sources.catalog import LABELS, TRANSACTIONS
from tests.awkward_bank import DAYS, make_edge_case_tables
from tests.support import to_multiset, run_sql, read_job_sql, write_tables

HOLDOUT_FILTER = "coalesce(occurred_at >= '2025-05-01', true)"


def compute_roc_auc(scored_df, source_dir):
    """Compute ROC AUC (the probability that a fraud outscores a legitimate row) using the rank-sum formula."""
    sql = f"SELECT line_no, target = '1' AS fraud FROM ({read_job_sql(jobs.fusion_unified)}) WHERE target IN ('0', '1')"
    pdf = pd.merge(
        scored_df.select("line_no", "score").toArrow().to_pandas(),
        run_sql(sql, source_dir).to_pandas(),
    )
    fraud_count = pdf.fraud.sum()
    return (pdf.score.rank()[pdf.fraud].mean() - (fraud_count + 1) / 2) / (
        len(pdf) - fraud_count
    )


def collect_scores(df):
    return dict(df.select("line_no", "score").collect())


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, awkward_bank, tmp_path):
    train_ids_sql = f"SELECT id FROM card_transactions WHERE NOT {HOLDOUT_FILTER}"
    train_labels = run_sql(
        f"FROM fraud_labels WHERE transaction_id IN ({train_ids_sql})", awkward_bank
    )
    masked_dir = write_tables(
        tmp_path, make_edge_case_tables() | {LABELS.table: train_labels}
    )
    baseline_scores = collect_scores(jobs.fraud_score_model(spark, awkward_bank))
    assert collect_scores(jobs.fraud_score_model(spark, masked_dir)) == pytest.approx(
        baseline_scores, abs=1e-6
    )
    assert (
        len(baseline_scores)
        == run_sql(
            f"FROM card_transactions WHERE {HOLDOUT_FILTER}", awkward_bank
        ).num_rows
    )
    assert all(0 <= score <= 1 for score in baseline_scores.values())


def test_anomaly_scores_are_finite_and_equal_for_duplicates(
    spark, awkward_bank, as_if_large
):
    scores_by_line = collect_scores(
        jobs.transaction_anomaly_scores(spark, awkward_bank)
    )
    assert all(map(math.isfinite, scores_by_line.values()))
    sql = "SELECT list(line_no) FROM card_transactions GROUP BY card_id, occurred_at, amount, channel"
    for duplicate_line_nos in run_sql(sql, awkward_bank)[0].to_pylist():
        assert len({scores_by_line[line_no] for line_no in duplicate_line_nos}) == 1


def test_mcc_holdout_accuracy_meets_threshold(spark, medium_bank):
    rows = jobs.mcc_predict(spark, medium_bank).collect()
    assert all(row.predicted_mcc and 0 <= row.confidence <= 1 for row in rows)
    assert (
        np.mean([row.predicted_mcc == row.mcc for row in rows if row.code_known])
        >= 0.85
    )


def test_holdout_mcc_does_not_leak_into_predictions(spark, awkward_bank, tmp_path):
    masked = run_sql(
        f"SELECT * REPLACE (if({HOLDOUT_FILTER}, NULL, mcc) AS mcc) FROM card_transactions",
        awkward_bank,
    )
    masked_dir = write_tables(
        tmp_path, make_edge_case_tables() | {TRANSACTIONS.table: masked}
    )
    baseline_df, masked_df = (
        jobs.mcc_predict(spark, source_dir) for source_dir in (awkward_bank, masked_dir)
    )
    assert baseline_df.where("predicted_mcc IS NULL OR code_known IS NULL").isEmpty()
    assert to_multiset(baseline_df.drop("mcc", "code_known")) == to_multiset(
        masked_df.drop("mcc", "code_known")
    )


@pytest.mark.parametrize("bank", ["medium_bank", "awkward_bank"])
def test_user_segments_converge_to_compact_clusters(spark, request, tmp_path, bank):
    users = (
        jobs.user_segments(spark, request.getfixturevalue(bank), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    features = [
        np.log1p(users.row_count),
        np.log1p(users.mean_amount),
        users.online_share,
        users.night_share,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    assert set(users.segment) == set(range(5))

    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == users.segment) >= 0.95
    assert (
        squared_distances[users.index, users.segment].sum() <= 0.55 * (points**2).sum()
    )
    stored_centroids = (
        spark.read.parquet(str(tmp_path / "segment_means")).orderBy("segment").collect()
    )
    assert np.allclose([row.point for row in stored_centroids], centroids)


@pytest.mark.parametrize(
    "job",
    [
        jobs.fraud_score_model,
        jobs.transaction_anomaly_scores,
        jobs.mcc_predict,
        jobs.user_segments,
    ],
)
def test_models_handle_empty_training_data(spark, empty_bank, blank_bank, job):
    assert job(spark, empty_bank).collect() == []
    rows = job(spark, blank_bank).collect()
    assert len(rows) == (0 if job is jobs.user_segments else len(DAYS))
    assert all(math.isfinite(row.score) for row in rows if "score" in row)
