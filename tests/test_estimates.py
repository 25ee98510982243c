"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from cardloom import jobs
from cardloom.operators.bloom import build_filter, with_membership
from cardloom.sinks.files import write_table
from tests.support import (
    to_multiset,
    list_part_files,
    to_records,
    run_sql,
    read_job_sql,
)

JOIN_KEY_PAIRS = {
    "labels": ("card_transactions.id", "fraud_labels.transaction_id"),
    "cards": ("card_transactions.card_id", "payment_cards.id"),
    "users": ("payment_cards.user_id", "card_users.id"),
    "codes": ("card_transactions.mcc", "mcc_codes.mcc"),
}


@pytest.fixture(params=["medium_bank", "awkward_bank", "blank_bank", "empty_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def value_counts(qualified_column, bank):
    table, column = qualified_column.split(".")
    return {
        value: count
        for (value,), count in to_multiset(
            run_sql(f"SELECT {column}::VARCHAR FROM {table}", bank)
        ).items()
    }


def get_fused_rows(bank):
    category_expr = "coalesce(mcc_description, 'N/A') AS category"
    month_expr = "coalesce(strftime(occurred_at, '%Y-%m'), 'unknown') AS month"
    return to_records(
        run_sql(
            f"SELECT *, {category_expr}, {month_expr} FROM ({read_job_sql(jobs.fusion_unified)})",
            bank,
        )
    )


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def test_approx_key_overlap_is_within_error_bounds(spark, bank):
    estimates = jobs.approx_key_overlap(spark, bank).collect()
    assert sorted(row.lookup for row in estimates) == sorted(JOIN_KEY_PAIRS)
    for row in estimates:
        left_keys, right_keys = (
            value_counts(column, bank).keys() - {None}
            for column in JOIN_KEY_PAIRS[row.lookup]
        )
        assert (row.left_keys, row.right_keys) == pytest.approx(
            (len(left_keys), len(right_keys)), rel=0.03
        )
        assert row.shared_keys == pytest.approx(
            len(left_keys & right_keys), abs=0.03 * len(left_keys | right_keys)
        )


def test_approx_hot_keys_are_within_error_bounds(spark, bank):
    estimates = jobs.approx_hot_keys(spark, bank).collect()
    for column in ("card_id", "merchant_id", "mcc"):
        counts = value_counts(f"card_transactions.{column}", bank)
        total = sum(counts.values())
        reported = {row.key_value: row for row in estimates if row.key_name == column}
        assert {value for value, count in counts.items() if count >= 0.01 * total} - {
            None
        } <= reported.keys()
        for value, row in reported.items():
            assert value is not None and counts[value] >= 0.005 * total
            assert row.estimated_rows == pytest.approx(counts[value], abs=0.005 * total)
            assert row.total_rows == total


def test_label_screen_has_no_false_negatives(spark, bank):
    labelled_ids = {
        int(value)
        for value in value_counts("fraud_labels.transaction_id", bank).keys() - {None}
    }
    screened_df = jobs.approx_label_screen(spark, bank)
    assert to_multiset(screened_df.drop("maybe_labelled")) == to_multiset(
        run_sql("SELECT line_no, id FROM card_transactions", bank)
    )
    flags = dict(screened_df.select("id", "maybe_labelled").collect())
    assert flags.pop(None, False) is False
    assert all(flags[key] for key in flags.keys() & labelled_ids)
    unlabelled_ids = flags.keys() - labelled_ids
    assert sum(flags[key] for key in unlabelled_ids) <= max(
        5, 0.02 * len(unlabelled_ids)
    )


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, tmp_path, as_if_large
):
    bloom_df = write_table(
        build_filter(spark.range(0, 400_000, 2), "id"), str(tmp_path / "filter")
    )
    assert sum(path.stat().st_size for path in list_part_files(tmp_path)) < 3 * 200_000
    flagged_df = with_membership(spark.range(400_000), "id", bloom_df, "flag").filter(
        "flag"
    )
    counts = dict(flagged_df.groupBy(flagged_df.id % 2).count().collect())
    assert counts[0] == 200_000
    assert counts[1] < 0.005 * 200_000
