"""Test reports on small synthetic inputs against hand-computed results, covering each boundary condition."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardloom import jobs
from cardloom.sources.catalog import SOURCES
from tests.support import to_records, make_source_table, write_tables

START = datetime(2025, 3, 8)
TICK = timedelta(microseconds=1)


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def make_payment(occurred_at, amount=1, **overrides):
    defaults = {
        "card_id": 1,
        "merchant_id": 1,
        "status": "approved",
        "delivered_on": START.date(),
    }
    return (
        defaults | {"occurred_at": occurred_at, "amount": Decimal(amount)} | overrides
    )


def make_label(transaction_id, target, labelled_at=None):
    return {
        "transaction_id": transaction_id,
        "target": target,
        "labelled_at": labelled_at,
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, columns, **rows):
        source_dir = write_tables(
            tmp_path,
            {
                source.table: make_source_table(source, *rows.get(source.kind, []))
                for source in SOURCES
            },
        )
        result_df = (
            job(spark, source_dir).select(*columns.split()).orderBy(*columns.split())
        )
        return [tuple(row.values()) for row in to_records(result_df)]

    return run_report


def test_refunds_are_deduplicated_and_accumulated_per_purchase(report):
    refunds = [
        make_payment(hours_after_start(1), -60, id=7),
        make_payment(hours_after_start(1), -60, id=7),
        make_payment(hours_after_start(2), -40),
        make_payment(hours_after_start(3), "-0.01"),
    ]
    rows = [
        make_payment(hours_after_start(0), -5),
        make_payment(hours_after_start(0), 100),
        *refunds,
        make_payment(hours_after_start(4), 10),
        make_payment(hours_after_start(5), -10),
    ]
    assert report(
        jobs.refund_origins,
        "line_no purchase_line_no refunded_so_far outcome",
        transactions=rows,
    ) == [
        (1, None, 5, "no_purchase"),
        (4, 2, 60, "covered"),
        (5, 2, 100, "covered"),
        (6, 2, Decimal("100.01"), "exceeds_purchase"),
        (8, 7, 10, "covered"),
    ]


def test_closed_card_interval_includes_start_and_excludes_end(report):
    cards = [
        {"id": 1, "status": status, "updated_at": hours_after_start(n)}
        for n, status in enumerate(["active", "blocked", "active"])
    ]
    rows = [
        make_payment(hours_after_start(1) - TICK),
        make_payment(hours_after_start(1), 2),
        make_payment(hours_after_start(2) - TICK, 3),
        make_payment(hours_after_start(2)),
        make_payment(hours_after_start(1), status="declined"),
    ]
    assert report(
        jobs.closed_card_use,
        "row_count amount_total first_use",
        transactions=rows,
        cards=cards,
    ) == [(2, 5, hours_after_start(1))]


def test_lateness_counts_calendar_days(report):
    rows = [
        make_payment(hours_after_start(23)),
        make_payment(hours_after_start(0)),
        make_payment(hours_after_start(0) - TICK),
        make_payment(hours_after_start(0), delivered_on=date(2025, 4, 1)),
        make_payment(None),
    ]
    columns = "days_late row_count share_delivered"
    assert report(jobs.delivery_lateness, columns, transactions=rows) == [
        (0, 2, 0.5),
        (1, 1, 0.75),
        (24, 1, 1),
    ]


def test_corrections_follow_delivery_order_and_ignore_duplicates(report):
    correction = make_payment(
        hours_after_start(0), 7, id=1, memo="", delivered_on=date(2025, 3, 9)
    )
    rows = [
        correction,
        make_payment(hours_after_start(0), 5, id=1),
        make_payment(hours_after_start(0), 5, id=1),
        make_payment(hours_after_start(0), 8),
        make_payment(hours_after_start(0), 9),
    ]
    columns = "line_no corrects_line_no changed_columns amount_change"
    assert report(jobs.transaction_corrections, columns, transactions=rows) == [
        (1, 3, "amount,memo", 2)
    ]


def test_mcc_repair_requires_unique_lookup_match(report):
    rows = [
        make_payment(None, mcc=code)
        for code in ("5411", " 5411.0", "5411.5", "00742", None)
    ]
    codes = [{"mcc": code} for code in ("5411", "0742", "742")]
    assert report(
        jobs.mcc_repair, "mcc outcome repaired_mcc", transactions=rows, codes=codes
    ) == [
        (" 5411.0", "repaired", "5411"),
        ("00742", "ambiguous", None),
        ("5411.5", "unknown", None),
    ]


def test_card_history_adds_version_when_values_revert(report):
    versions = [(0, "a"), (1, "a"), (2, "lost in a tie"), (2, None), (3, "a")]
    cards = [
        {"id": 1, "status": status, "updated_at": hours_after_start(n)}
        for n, status in versions
    ] + [{"id": 1, "status": "x"}]
    assert report(
        jobs.card_history,
        "version_no status valid_from valid_to is_current",
        cards=cards,
    ) == [
        (1, "a", hours_after_start(0), hours_after_start(2), False),
        (2, None, hours_after_start(2), hours_after_start(3), False),
        (3, "a", hours_after_start(3), None, True),
    ]


def test_limit_breach_requires_balance_above_limit_and_resets_monthly(report):
    rows = [
        make_payment(hours_after_start(0), 100),
        make_payment(hours_after_start(0), 1),
        make_payment(hours_after_start(1), -50),
        make_payment(hours_after_start(2), 60),
        make_payment(datetime(2025, 4, 1), 100),
    ]
    cards = [
        {"id": 1, "credit_limit": Decimal(1)},
        {"id": 1, "credit_limit": Decimal(100)},
    ]
    columns = "tx_month crossing_line_no rows_over peak_balance closing_balance"
    assert report(jobs.card_limit_usage, columns, transactions=rows, cards=cards) == [
        ("2025-03", 2, 2, 111, 111)
    ]


def test_label_coverage_distinguishes_labelled_from_decided_rows(report):
    rows = [make_payment(hours_after_start(1), id=tx_id) for tx_id in range(4)] + [
        make_payment(None)
    ]
    labels = [
        make_label(0, "0"),
        make_label(0, "1", hours_after_start(48)),
        make_label(1, "0", hours_after_start(-1)),
        make_label(2, " 1"),
    ]
    columns = "tx_month labelled_rows decided_rows rate_with_default rate_decided median_delay_days max_delay_days"
    assert report(jobs.label_coverage, columns, transactions=rows, labels=labels) == [
        ("2025-03", 3, 2, 0.25, 0.5, 0.5, 2),
        ("unknown", 0, 0, 0, None, None, None),
    ]


def test_fraud_risk_propagates_over_unweighted_edges(report):
    rows = [
        make_payment(None, id=1),
        make_payment(None),
        make_payment(None, card_id=2),
        make_payment(None, card_id=3, merchant_id=2),
    ]
    risks = report(
        jobs.fraud_risk_spread,
        "node_kind node_id risk",
        transactions=rows,
        labels=[make_label(1, "1")],
    )
    assert [risk for *_, risk in risks] == pytest.approx([0.575, 0.425, 0, 0.5, 0])


def test_fraud_cases_are_sessionized_with_72_hour_gap(report):
    frauds = [
        make_payment(hours_after_start(0), 5, id=1),
        make_payment(hours_after_start(72), 9, id=2, status="declined"),
        make_payment(hours_after_start(144) + TICK, 7, id=3),
    ]
    other_payments = [
        make_payment(hours_after_start(0)),
        make_payment(hours_after_start(9), id=4),
        make_payment(hours_after_start(9), id=5),
        make_payment(hours_after_start(72)),
        make_payment(hours_after_start(72) + TICK),
        make_payment(hours_after_start(0) - TICK),
    ]
    labels = [
        make_label(1, "1", hours_after_start(99)),
        make_label(2, "1", hours_after_start(80)),
        make_label(3, "1"),
        make_label(4, "0"),
        make_label(5, "pending"),
    ]
    columns = "case_no ended_at fraud_count loss reported_at undecided_count"
    assert report(
        jobs.fraud_cases,
        columns,
        transactions=[
            make_payment(hours_after_start(100), id=1),
            *frauds,
            *other_payments,
        ],
        labels=labels,
    ) == [
        (1, hours_after_start(72), 2, 5, hours_after_start(80), 3),
        (2, hours_after_start(144) + TICK, 1, 7, None, 0),
    ]


def test_fraud_history_is_point_in_time_correct(report):
    timestamps = [
        hours_after_start(1),
        hours_after_start(1),
        hours_after_start(2),
        hours_after_start(2) + TICK,
        hours_after_start(4),
        None,
    ]
    rows = [make_payment(ts, id=tx_id) for tx_id, ts in enumerate(timestamps)] + [
        make_payment(hours_after_start(2), card_id=None)
    ]
    labels = [
        make_label(0, "1", hours_after_start(0)),
        make_label(0, "1", hours_after_start(2)),
        make_label(0, "0", hours_after_start(2)),
        make_label(0, None, hours_after_start(3)),
        make_label(1, "1"),
    ]
    columns = "line_no card_decided card_frauds merchant_frauds"
    counts = [
        row[1:]
        for row in report(
            jobs.known_fraud_history, columns, transactions=rows, labels=labels
        )
    ]
    assert counts == [
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 1),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 1),
    ]


def test_drift_baseline_uses_28_day_lookback(report):
    deliveries = {0: ["a", "a", "a", None], 28: ["a", ""], 57: ["a"]}
    rows = [
        make_payment(None, city=city, delivered_on=hours_after_start(24 * day).date())
        for day in deliveries
        for city in deliveries[day]
    ]
    columns = "column_name delivered_on baseline_rows distance unseen_rows"
    drift = report(jobs.delivery_drift, columns, transactions=rows)
    assert [row[2:] for row in drift if row[0] == "city"] == [
        (0, None, None),
        (4, 0.5, 1),
        (0, None, None),
    ]
