"""Running totals, trailing totals and as-of joins match brute-force results on skewed keys."""

import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest

from cardloom.operators.as_of import MAX_SHORT_HISTORY_VERSIONS, as_of_join
from cardloom.operators.running import (
    max_before,
    min_after,
    running_sum,
    with_row_numbers,
    with_running,
)
from cardloom.operators.trailing import TrailingSum, trailing_totals
from tests.awkward_bank import TIMESTAMPS
from tests.support import to_multiset, make_df, get_largest_partition_share

SCHEMA = "line_no bigint, key bigint, at timestamp_ntz, value bigint"


def make_random_rows(count, seed=1):
    rng = random.Random(seed)
    keys = [0] * 20 + [*range(1, 20), None]
    return [
        (
            line_no,
            rng.choice(keys),
            rng.choice(TIMESTAMPS),
            rng.choice([None, -3, 1, 8]),
        )
        for line_no in range(count)
    ]


def test_running_aggregates_span_partition_boundaries(spark, as_if_large):
    rows = make_random_rows(400)
    aggregates = {
        "sum": running_sum("value"),
        "before": max_before("line_no"),
        "after": min_after("line_no"),
    }
    result_df = with_running(
        make_df(spark, SCHEMA, rows), ["key"], ["line_no"], aggregates
    )

    expected = Counter()
    for line_no, key, _, _ in rows:
        values_by_line = {
            other_line: value
            for other_line, other_key, _, value in rows
            if other_key == key
        }
        values = [
            value
            for other_line, value in values_by_line.items()
            if other_line <= line_no and value is not None
        ]
        prev_line = max(
            (other_line for other_line in values_by_line if other_line < line_no),
            default=None,
        )
        next_line = min(
            (other_line for other_line in values_by_line if other_line > line_no),
            default=None,
        )
        expected[line_no, sum(values) if values else None, prev_line, next_line] += 1
    assert to_multiset(result_df.select("line_no", *aggregates)) == expected


def test_hot_key_is_distributed_evenly_across_partitions(spark, as_if_large):
    df = spark.range(8000).selectExpr("id", "1 AS key")
    assert (
        get_largest_partition_share(
            with_running(df, ["key"], ["id"], {"sum": running_sum("id")})
        )
        < 0.2
    )


def test_row_numbers_have_no_gaps(spark, as_if_large):
    numbered_df = with_row_numbers(
        spark.range(0, 3000, 3).repartition(5).orderBy("id"), "number"
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (3 * n, n + 1) for n in range(1000)
    ]


def test_trailing_totals_include_window_start_and_exclude_current_timestamp(
    spark, either_size
):
    rows = [row for row in make_random_rows(300) if None not in row[:3]]
    window_duration = timedelta(hours=1)
    result_df = trailing_totals(
        make_df(spark, SCHEMA, rows),
        row_id="line_no",
        key="key",
        time="at",
        totals={"total": TrailingSum("value", window_duration)},
        previous_as="previous",
    )

    expected = Counter()
    for line_no, key, at, _ in rows:
        prior_events = [
            (ts, value or 0)
            for _, other_key, ts, value in rows
            if other_key == key and ts < at
        ]
        total = sum(value for ts, value in prior_events if ts >= at - window_duration)
        expected[
            line_no, key, at, total, max((ts for ts, _ in prior_events), default=None)
        ] += 1
    assert to_multiset(result_df) == expected


@pytest.mark.parametrize(
    "version_count", [MAX_SHORT_HISTORY_VERSIONS, 4 * MAX_SHORT_HISTORY_VERSIONS]
)
def test_as_of_join_selects_effective_version(spark, as_if_large, version_count):
    facts = make_random_rows(200)
    versions = make_random_rows(version_count, seed=2)
    result_df = as_of_join(
        make_df(spark, SCHEMA, facts),
        make_df(spark, SCHEMA, versions),
        on="key",
        at="at",
        key="key",
        valid_from="at",
        columns={"line_no": "version", "value": "version_value"},
    )

    expected = Counter()
    for line_no, key, at, _ in facts:
        eligible_versions = [
            (valid_from, version, value)
            for version, version_key, valid_from, value in versions
            if None not in (key, at, valid_from)
            and version_key == key
            and valid_from <= at
        ]
        _, version, value = max(eligible_versions, default=(None, None, None))
        expected[line_no, version, value] += 1
    assert (
        to_multiset(result_df.select("line_no", "version", "version_value")) == expected
    )


def test_as_of_join_sorts_facts_only_for_keys_with_long_history(spark):
    facts_df = spark.range(40).selectExpr(
        "id AS line_no", "nullif(id % 4, 3) AS key", "id AS at"
    )
    versions_df = spark.range(MAX_SHORT_HISTORY_VERSIONS + 2).selectExpr(
        "id AS line_no", "if(id = 0, 1L, 0L) AS key", "id AS at"
    )
    with patch(
        "cardloom.operators.as_of.with_running", wraps=with_running
    ) as with_running_spy:
        joined_df = as_of_join(
            facts_df,
            versions_df,
            on="key",
            at="at",
            key="key",
            valid_from="at",
            columns={"at": "since"},
        )
    timeline_df = with_running_spy.call_args.args[0]
    assert set(to_multiset(timeline_df.select("key"))) == {(0,)}
    expected_valid_from = {at: at for at in range(4, 40, 4)} | {
        at: 0 for at in range(1, 40, 4)
    }
    assert to_multiset(joined_df.select("at", "since")) == Counter(
        (at, expected_valid_from.get(at)) for at in range(40)
    )
