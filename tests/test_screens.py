"""Bitmap-based filtering returns the same rows as a semi join or anti join."""

from collections import Counter

import pytest

from cardloom.operators.screens import prefilter, prefilter_any, semi_join, anti_join
from tests.support import to_multiset, make_df, get_physical_plan

VALUES = [None, -(2**63), 2**63 - 1, *range(-70, 70), 4090, 4091, 4096, 10**6, 10**12]


@pytest.mark.parametrize(
    "listed",
    [[None], [-5, 0, 0, 58, 59, 4090, None, 10**6], [-(2**63), 7, 10**12, 2**63 - 1]],
)
def test_semi_and_anti_joins_are_exact_for_dense_and_sparse_keys(
    spark, as_if_large, monkeypatch, listed
):
    monkeypatch.setattr("cardloom.operators.screens.BITS_PER_HASHED_KEY", 1)
    df = make_df(spark, "line_no bigint, key bigint", enumerate(VALUES))
    keys_df = make_df(spark, "key bigint", [(key,) for key in listed])
    matched = Counter(
        (line_no, key)
        for line_no, key in enumerate(VALUES)
        if key is not None and key in listed
    )
    assert to_multiset(semi_join(df, keys_df, "key")) == matched
    assert (
        to_multiset(anti_join(df, keys_df, "key"))
        == Counter(enumerate(VALUES)) - matched
    )


def test_prefilter_has_few_false_positives_for_sparse_keys(spark, as_if_large):
    df = spark.range(5000).selectExpr("shiftleft(id, 40) AS key")
    candidates_df, unmatched_df, is_exact = prefilter(
        df, df.filter("key % 10 = 0"), "key"
    )
    assert not is_exact
    assert 1000 <= candidates_df.count() < 1150
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)


def test_prefilter_any_does_not_duplicate_rows_matching_multiple_keys(
    spark, either_size
):
    matched = [
        (1, 7, "a"),
        (1, 7, "a"),
        (1, None, None),
        (None, 7, "b"),
        (2, 8, ""),
        (None, None, "a"),
    ]
    unmatched = [(2, 8, "b"), (None, None, None), (7, 1, "A")]
    df = make_df(
        spark, "id bigint, card bigint, code string", matched + unmatched
    ).selectExpr("*", "id AS shop")
    keys_by_column = {
        "code": make_df(spark, "code string", [("a",), ("",), (None,)]),
        "id": make_df(spark, "id bigint", [(1,), (3,), (None,)]),
        "card": make_df(spark, "card bigint", [(7,), (9,)]),
        "shop": make_df(spark, "shop bigint", []),
    }
    assert to_multiset(prefilter_any(df, keys_by_column).drop("shop")) == Counter(
        matched
    )
    assert prefilter_any(df, {}).isEmpty()
