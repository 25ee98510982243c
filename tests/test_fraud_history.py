"""Tests that the fraud history job limits its scans on synthetic payments, with and without key skew."""

import random
from datetime import datetime, timedelta

import pytest

from cardloom import jobs
from cardloom.sources.catalog import LABELS, TRANSACTIONS
from cardloom.storage import stage
from tests.support import (
    assert_matches_sql,
    count_rows_read,
    make_source_table,
    read_job_sql,
    write_tables,
)

ROWS = 1000


def write_bank(folder, hot_keys):
    """Write payments and labels with duplicate IDs, tied timestamps and nulls.

    ``hot_keys`` maps each skewed column to the value used for about 20% of its rows.
    """
    rng = random.Random(1)
    timestamps = [
        None,
        *(datetime(2025, 3, 8) + timedelta(hours=hour) for hour in range(40)),
    ]

    def sample_key(column, cardinality):
        return (
            hot_keys[column]
            if column in hot_keys and rng.random() < 0.2
            else rng.choice([None, *range(cardinality)])
        )

    payments = [
        {"id": sample_key("id", 2 * ROWS), "occurred_at": rng.choice(timestamps)}
        | {column: sample_key(column, 80) for column in ("card_id", "merchant_id")}
        for _ in range(ROWS)
    ]
    payments += [
        {"id": txn_id, "card_id": 1, "merchant_id": 1, "occurred_at": timestamps[5]}
        for txn_id in (7, None, None)
    ]
    targets = ["0", "0", "1", "1", "", None]
    labels = [
        {
            LABELS.key: sample_key(LABELS.key, ROWS),
            "target": rng.choice(targets),
            "labelled_at": rng.choice(timestamps),
        }
        for _ in range(ROWS)
    ]
    tables = {
        TRANSACTIONS.table: make_source_table(TRANSACTIONS, *payments),
        LABELS.table: make_source_table(LABELS, *labels),
    }
    return write_tables(folder, tables)


@pytest.mark.parametrize(
    ("hot", "most_read"),
    [
        ({}, 8 * ROWS),
        ({"card_id": None}, 11 * ROWS),
        ({"card_id": 1, "merchant_id": 2, LABELS.key: 7}, 13 * ROWS),
    ],
)
def test_timeline_is_sampled_once_and_copied_only_for_hot_keys(
    spark, tmp_path, as_if_large, hot, most_read
):
    bank, results = write_bank(tmp_path, hot), []
    rows_read = count_rows_read(
        spark,
        lambda: results.append(stage(jobs.known_fraud_history(spark, bank), "history")),
    )
    assert_matches_sql(results[0], read_job_sql(jobs.known_fraud_history), bank)
    assert rows_read < most_read
