"""Tests for fusion policies: duplicate keys, join key comparison, column name conflicts and unmatched rows."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import NumberFormatException

from cardloom import FusionError, Lookup, SourceFolder, enrich, fuse, unify
from cardloom.operators.lookups import find_usable_lookups
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.storage import stage
from tests.support import (
    to_multiset,
    make_df,
    get_largest_partition_share,
    get_physical_plan,
    settings,
)


@pytest.fixture
def payments(spark):
    rows = [
        (1, 10, "approved"),
        (2, 20, "declined"),
        (3, 99, "approved"),
        (4, None, "approved"),
    ]
    return make_df(spark, "id bigint, card_id bigint, status string", rows)


@pytest.fixture
def cards(spark):
    rows = [
        (5, 10, 7, None),
        (2, 10, 8, "active"),
        (3, 20, None, "blocked"),
        (4, None, 8, "expired"),
    ]
    df = make_df(
        spark, "line_no bigint, id bigint, user_id bigint, status string", rows
    )
    return lambda **options: Lookup("cards", df, "id", "card_id", **options)


@pytest.fixture
def users(spark):
    df = make_df(
        spark,
        "line_no bigint, id bigint, name string",
        [(1, 7, "seven"), (2, 8, "eight"), (3, None, "-")],
    )
    return lambda **options: Lookup(
        "users", df, "id", "user_id", via="cards", **options
    )


def test_keeps_entire_last_record_and_applies_defaults_only_to_unmatched_rows(
    payments, cards, either_size
):
    lookup = cards(
        columns={"status": "card"}, defaults={"status": "N/A"}, found="found"
    )
    assert to_multiset(
        fuse(payments, [lookup]).select("id", "card", "found")
    ) == Counter(
        [(1, None, True), (2, "blocked", True), (3, "N/A", False), (4, "N/A", False)]
    )


def test_keeps_all_matches_across_chained_lookups(payments, cards, users, either_size):
    fused_df = fuse(payments, [cards(columns=[], repeats="all"), users()])
    assert to_multiset(fused_df.select("id", "name")) == Counter(
        [(1, "seven"), (1, "eight"), (2, None), (3, None), (4, None)]
    )


def test_unmatched_card_has_no_user_even_with_null_safe_keys(
    payments, cards, users, either_size
):
    fused_df = fuse(payments, [cards(columns=[], keys="cell"), users(keys="cell")])
    assert to_multiset(fused_df.select("id", "name")) == Counter(
        [(1, "seven"), (2, "-"), (3, None), (4, "eight")]
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ("text", {"01": "padded", "1": "plain", "": "empty", "x": "word"}),
        ("filled", {"01": "padded", "1": "plain", "x": "word"}),
        ("cell", {"01": "padded", "1": "plain", "": "null", None: "null", "x": "word"}),
        ("integer", {"01": "plain", "1": "plain"}),
    ],
)
def test_join_key_policies(spark, keys, expected):
    code_rows = [
        (1, "01", "padded"),
        (2, "1", "plain"),
        (3, "", "empty"),
        (4, None, "null"),
        (5, "x", "word"),
    ]
    lookup = Lookup(
        "codes",
        make_df(spark, "line_no bigint, mcc string, text string", code_rows),
        "mcc",
        "mcc",
        keys=keys,
    )
    fact_df = make_df(
        spark, "mcc string", [("01",), ("1",), (" 1",), ("",), (None,), ("x",)]
    )
    assert (
        dict(fuse(fact_df, [lookup]).filter("text IS NOT NULL").collect()) == expected
    )


@pytest.mark.parametrize("repeats", ["last", "all"])
def test_null_safe_integer_keys_distinguish_null_from_zero_without_string_cast(
    spark, either_size, repeats
):
    fact_df = stage(
        make_df(spark, "card_id int", [(0,), (None,), (1,), (2,)] * 5), "fact"
    )
    card_rows = [(1, 0, None), (2, None, 0), (3, 1, 5)]
    cards_df = stage(
        make_df(spark, "line_no bigint, id bigint, user_id bigint", card_rows), "cards"
    )
    users_df = make_df(
        spark,
        "line_no bigint, id bigint, name string",
        [(1, 0, "zero"), *[(2, None, "blank")] * 3],
    )
    lookups = [
        Lookup(
            "cards", cards_df, "id", "card_id", columns=[], keys="cell", repeats=repeats
        ),
        Lookup(
            "users",
            users_df,
            "id",
            "user_id",
            via="cards",
            keys="cell",
            repeats=repeats,
        ),
    ]
    fused_df = fuse(fact_df, lookups)
    assert to_multiset(fused_df) == {
        (0, "blank"): 15 if repeats == "all" else 5,
        (None, "zero"): 5,
        (1, None): 5,
        (2, None): 5,
    }
    assert "coalesce(cast(id" not in get_physical_plan(fused_df)


def test_null_safe_join_salts_hot_null_key(spark, cards, as_if_large):
    fact_df = spark.range(6000).selectExpr(
        "id AS line_no", "if(id % 3 = 0, NULL, id) AS card_id"
    )
    fused_df = fuse(fact_df, [cards(keys="cell")])
    assert fused_df.filter("status = 'expired'").count() == 2000
    assert get_largest_partition_share(fused_df) < 0.2


def test_fact_table_is_sampled_once_for_all_large_lookups(
    payments, cards, users, as_if_large
):
    lookups = [cards(columns=[]), Lookup("owners", users().rows, "id", "id")]
    with patch.object(
        type(payments), "sample", autospec=True, side_effect=type(payments).sample
    ) as sample_spy:
        fuse(payments, lookups)
    assert sample_spy.call_count == 1


def test_invalid_key_cast_raises_unless_lenient(spark, payments):
    labels_df = make_df(
        spark,
        "line_no bigint, ref string, target string",
        [(1, "001", "1"), (2, "tx-2", "0")],
    )
    lenient_df = fuse(
        payments, [Lookup("labels", labels_df, "ref", "id", keys="lenient")]
    )
    assert dict(lenient_df.select("id", "target").collect()) == {
        1: "1",
        2: None,
        3: None,
        4: None,
    }
    with pytest.raises(NumberFormatException):
        fuse(
            payments, [Lookup("labels", labels_df, "ref", "id", keys="typed")]
        ).collect()


@pytest.mark.parametrize(
    ("on_clash", "name"), [("suffix", "status_right"), ("prefix", "cards_status")]
)
def test_renames_conflicting_columns(payments, cards, on_clash, name):
    assert fuse(payments, [cards()], on_clash).columns == [
        "id",
        "card_id",
        "status",
        "user_id",
        name,
    ]


def test_matched_value_overwrites_even_when_null(payments, cards):
    fused_df = fuse(payments, [cards()], "overwrite")
    assert dict(fused_df.select("id", "status").collect()) == {
        1: None,
        2: "blocked",
        3: "approved",
        4: "approved",
    }


def test_overwrite_casts_mismatched_types_to_string(payments, cards):
    fused_df = fuse(payments, [cards(columns={"user_id": "status"})], "overwrite")
    assert dict(fused_df.select("id", "status").collect()) == {
        1: "7",
        2: None,
        3: "approved",
        4: "approved",
    }


def test_supports_special_characters_in_column_names(spark, either_size):
    fact_df = spark.range(1).selectExpr("id AS `card.no`", "'x' AS `a``b`")
    lookup_df = spark.range(1).selectExpr(
        "id AS line_no", "id AS `the id`", "'y' AS `limit (eur.)`"
    )
    fused_df = fuse(fact_df, [Lookup("cards", lookup_df, "the id", "card.no")])
    assert fused_df.first().asDict() == {"card.no": 0, "a`b": "x", "limit (eur.)": "y"}


def test_rejects_invalid_lookup_definitions(payments, cards, users):
    error_cases = {
        "Two output columns are named status": lambda: [cards()],
        "unknown columns colour": lambda: [cards(columns=["colour"])],
        "Two lookups are named cards": lambda: [cards(columns=[]), cards(columns=[])],
        "reached through cards": lambda: [users()],
        "'first' is not one of": lambda: [cards(repeats="first")],
    }
    for message, make_lookups in error_cases.items():
        with pytest.raises(FusionError, match=message):
            fuse(payments, make_lookups())


def test_skipping_lookup_also_skips_its_dependents(payments, cards, users):
    usable, skipped = find_usable_lookups(payments.drop("card_id"), [cards(), users()])
    assert not usable
    assert "no column card_id" in skipped["cards"]
    assert "reached through cards" in skipped["users"]


def test_prunes_unused_tables_and_columns(spark, small_bank):
    sources = SourceFolder(spark, small_bank)
    plan = get_physical_plan(
        enrich(sources[TRANSACTIONS], sources, ["brand"]).select("brand")
    )
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<card_id:bigint>" in plan
    assert "ReadSchema: struct<line_no:bigint,id:bigint,brand:string>" in plan


def test_transactions_are_shuffled_twice_when_only_mcc_codes_are_broadcast(
    spark, medium_bank
):
    sources = SourceFolder(spark, medium_bank)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        plan = get_physical_plan(unify(sources[TRANSACTIONS], sources))
    plan_above_fact_scan = plan[: plan.index("FileScan")]
    assert plan_above_fact_scan.count("Exchange hashpartitioning") == 2


def test_small_batch_joins_large_lookups_without_shuffle(spark):
    large_df = stage(
        spark.range(100_000).selectExpr("id AS line_no", "id", "id + 1 AS next"),
        "large",
    )
    lookups = [
        Lookup("cards", large_df, "id", "card_id", columns={"next": "user_id"}),
        Lookup("users", large_df, "id", "next", via="cards", columns={"next": "score"}),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        fused_df = fuse(
            make_df(spark, "card_id bigint", [(5,), (None,), (-1,)]), lookups
        )
        assert "hashpartitioning" not in get_physical_plan(fused_df)
        assert to_multiset(fused_df) == Counter(
            [(5, 6, 7), (None, None, None), (-1, None, None)]
        )
