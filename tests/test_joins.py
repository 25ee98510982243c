"""Tests that joins match a reference nested loop join, regardless of partitioning strategy."""

from collections import Counter

import pytest

from cardloom.operators.joins import (
    find_hot_keys,
    find_hot_keys_by_column,
    keyed_join,
    prefilter_by_keys,
    shuffle_join,
)
from cardloom.storage import stage
from tests.support import (
    to_multiset,
    make_df,
    get_largest_partition_share,
    get_physical_plan,
    settings,
)

LEFT = [
    (key, line_no) for line_no, key in enumerate([1] * 20 + [None] * 10 + [2, 2, 3, 4])
]
RIGHT = [
    (1, "a"),
    (1, "b"),
    (2, "c"),
    (2, "c"),
    (2, None),
    (None, "d"),
    (4, None),
    (5, "e"),
]


def nested_loop_join(how):
    rows = Counter()
    for key, line_no in LEFT:
        matches = [
            value for right_key, value in RIGHT if key is not None and right_key == key
        ]
        if how in ("left", "inner"):
            rows.update(
                (key, line_no, value) for value in matches or [None] * (how == "left")
            )
        elif bool(matches) == (how == "left_semi"):
            rows[key, line_no] += 1
    return rows


@pytest.fixture
def sides(spark):
    return make_df(spark, "key bigint, line_no bigint", LEFT), make_df(
        spark, "key bigint, value string", RIGHT
    )


def make_skewed_df(spark, hot_key):
    return spark.range(6000).selectExpr(
        "id AS line_no", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "left_hot", [{}, {None: 4}, {"1": 16, "3": 4, "99": 4, None: 16}]
)
def test_salting_does_not_change_join_result(sides, as_if_large, how, left_hot):
    assert to_multiset(shuffle_join(*sides, "key", how, left_hot)) == nested_loop_join(
        how
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_handles_hot_keys_on_both_sides(sides, either_size, how):
    assert to_multiset(
        keyed_join(*sides, "key", how, right_repeats=True)
    ) == nested_loop_join(how)


def test_null_key_placeholder_never_matches(spark, as_if_large):
    left_df = spark.range(0, 50, numPartitions=1).selectExpr(
        "CAST(NULL AS bigint) AS key", "id AS line_no"
    )
    placeholders_df = spark.range(50).selectExpr(
        "CAST(hash(0, id) AS bigint) AS key", "'wrong' AS value"
    )
    joined_df = shuffle_join(
        stage(left_df, "left"), placeholders_df, "key", "left", {None: 4}
    )
    assert to_multiset(joined_df.select("key", "value")) == {(None, None): 50}


@pytest.mark.parametrize(("hot_key", "found"), [("7", ["7"]), ("NULL", [None])])
def test_hot_key_is_detected_and_spread_across_partitions(
    spark, as_if_large, hot_key, found
):
    left_df = make_skewed_df(spark, hot_key)
    right_df = spark.range(6000).selectExpr("id AS key", "id AS value")
    assert list(find_hot_keys(left_df, "key")) == found
    assert get_largest_partition_share(left_df.join(right_df, "key", "left")) > 0.33
    assert get_largest_partition_share(keyed_join(left_df, right_df, "key")) < 0.2


def test_more_frequent_keys_get_more_salt_buckets(spark, as_if_large):
    df = spark.range(6000).selectExpr(
        "CASE WHEN id < 3000 THEN 1 WHEN id < 3500 THEN 2 ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == {"1": 64, "2": 16}


def test_finds_hot_keys_per_column_from_shared_sample(spark, as_if_large):
    df = make_skewed_df(spark, 7).selectExpr(
        "*", "if(line_no < 500, NULL, string(line_no)) AS code"
    )
    assert find_hot_keys_by_column(df, ["key", "line_no", "code"]) == {
        "key": {"7": 64},
        "line_no": {},
        "code": {None: 16},
    }


def test_salts_hot_key_in_single_input_partition_without_line_numbers(
    spark, as_if_large
):
    left_df = make_skewed_df(spark, 7).toDF("card", "key").coalesce(1)
    assert (
        get_largest_partition_share(
            keyed_join(stage(left_df, "left"), spark.range(6000).toDF("key"), "key")
        )
        < 0.2
    )


def test_salts_hot_key_on_right_side(spark, as_if_large):
    joined_df = keyed_join(
        spark.range(6000).toDF("key"),
        make_skewed_df(spark, 7),
        "key",
        "inner",
        right_repeats=True,
    )
    assert get_largest_partition_share(joined_df) < 0.2


def test_broadcasts_only_within_size_threshold(spark):
    left_df = spark.range(100_000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            keyed_join(left_df, spark.range(100).toDF("key"), "key")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            keyed_join(left_df, spark.range(10_000).toDF("key"), "key")
        )


def test_aggregated_side_is_not_reshuffled_for_null_keys(spark, as_if_large):
    right_df = make_skewed_df(spark, 7).groupBy("key").count()
    assert (
        get_physical_plan(
            keyed_join(make_skewed_df(spark, "NULL"), right_df, "key")
        ).count("Exchange")
        == 2
    )


def test_prefilter_pushes_small_batch_key_range_down_to_large_table_scan(spark):
    large_df = stage(spark.range(50_000).toDF("key"), "large")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = prefilter_by_keys(
            large_df,
            make_df(spark, "key bigint", [(40,), (40,), (None,), (45,)]),
            "key",
        )
        assert "GreaterThanOrEqual(key,40)" in get_physical_plan(filtered_df)
        assert to_multiset(filtered_df) == {(40,): 1, (45,): 1}
        assert prefilter_by_keys(
            large_df, make_df(spark, "key bigint", [(None,)]), "key"
        ).isEmpty()
        assert prefilter_by_keys(large_df, large_df, "key") is large_df
