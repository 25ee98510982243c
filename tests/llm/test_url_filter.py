"""Tests for explicit and mined URL filtering rules. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from cardloom.llm.queries import URL_RULES
from cardloom.llm.url_filter import RuleMiningConfig, filter_urls, mine_rules
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df, get_physical_plan

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"
EXPECTED_BY_URL = {
    "https://WWW.Example.com/en/1?x=/y#z": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.www.example.com/en/": (
        "a.b.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://awww.example.com/en/a\nb": (
        "awww.example.com",
        "/en/a\nb",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "a/b?://É.NET/fr/://example.com/": (
        "É.net",
        "/fr/://example.com/",
        "net/fr/",
        "block",
    ),
    "x://tie.test": ("tie.test", "", "tie.test", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x://"
    + "a." * 50_000
    + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
}


def make_labelled_df(spark, rows):
    return make_df(spark, "url string, blocked int", rows)


def test_longest_matching_explicit_rule_takes_precedence(spark, as_if_large):
    extra_rules = [
        ("tie.test", "", "allow"),
        ("TIE.test", None, "block"),
        (None, "/", "block"),
        ("com", "/en", None),
    ]
    pages = [
        *enumerate(EXPECTED_BY_URL),
        (None, None),
        *[(2, "http://example.com/en/")] * 20,
    ]
    rules_df = make_df(spark, RULE_SCHEMA, [*URL_RULES, *extra_rules])
    result_df = filter_urls(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)),
        rules_df,
        make_labelled_df(spark, []),
    )
    assert "Python" not in get_physical_plan(result_df)
    assert to_multiset(result_df) == Counter(
        (page_id, *EXPECTED_BY_URL[url], None) for page_id, url in pages
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng = random.Random(0)
    baskets = [set(rng.sample("abcdefgh", 4)) for _ in range(500)]
    blocked = [
        {"a", "b"} <= items or {"c", "d", "e"} <= items or rng.random() < 0.1
        for items in baskets
    ]
    rows = [
        (f"x:///{'/'.join(items)}/{n}", int(flag))
        for n, (items, flag) in enumerate(zip(baskets, blocked))
    ]
    expected = {}
    for items in (
        itemset
        for size in range(1, 5)
        for itemset in itertools.combinations("abcdefgh", size)
    ):
        flags = [flag for basket, flag in zip(baskets, blocked) if set(items) <= basket]
        if (
            sum(flags) >= 8
            and sum(flags) / len(flags) >= 0.9
            and not any(set(r) < set(items) for r in expected)
        ):
            expected[items] = pytest.approx(
                (sum(flags) / sum(blocked), sum(flags) / len(flags))
            )
    labelled_df = make_labelled_df(
        spark, [*rows, *rows[:50], (None, 1), ("x:///a", None)]
    )
    rules = mine_rules(labelled_df, RuleMiningConfig(0.01, 8, 0.9)).collect()
    assert {
        tuple(item[-1] for item in rule["items"]): (rule.support, rule.confidence)
        for rule in rules
    } == expected
    assert {("a", "b"), ("c", "d", "e")} <= set(expected)


def test_mined_rules_block_only_unlisted_urls_and_scale_to_long_query_strings(spark):
    query_string = generate_text(1, 60).replace(" ", "&")
    hosts = ["free-bets", "free-books", "fair-bets", "fair-books"]
    examples = [
        (f"x://{host}.test/{n}?{query_string}", int(host == "free-bets"))
        for host in hosts
        for n in range(9)
    ]
    urls = [
        "x://bets.free.example.org/",
        "x://free-books.test/",
        "x://a.test/free/bets",
        "x://free-bets.example.com/",
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, enumerate(urls))
    rules_df = make_df(spark, RULE_SCHEMA, URL_RULES)
    result_df = filter_urls(pages_df, rules_df, make_labelled_df(spark, examples))
    assert result_df.orderBy("page_id").select("verdict", "mined_rule").collect() == [
        ("block", "host:bets host:free"),
        *[("allow", None)] * 3,
    ]


def test_higher_ranked_tracking_tokens_do_not_mask_rule(spark):
    tracking_query = "?utm_source=news&utm_medium=email&utm_campaign=spring&ref=feed"
    allowed_counts = {"free-books": 100, "fair-bets": 100, "fair-books": 20}
    examples = [(f"x://free-bets.test/{n}{tracking_query}", 1) for n in range(100)]
    examples += [
        (f"x://{host}.test/{n}", 0)
        for host, count in allowed_counts.items()
        for n in range(count)
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        enumerate(f"x://{host}.test/" for host in ["free-bets", *allowed_counts]),
    )
    result_df = filter_urls(
        pages_df, make_df(spark, RULE_SCHEMA, []), make_labelled_df(spark, examples)
    )
    assert result_df.orderBy("page_id").select("verdict", "mined_rule").collect() == [
        ("block", "host:bets host:free"),
        *[("allow", None)] * 3,
    ]


def test_mines_all_minimal_rules_from_mixed_size_baskets(spark, either_size):
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdefghijkl", rng.randint(3, 11))) for _ in range(300)]
    baskets = [
        items
        | {correlated for token, correlated in ["ax", "ay", "bz"] if token in items}
        for items in baskets
    ]
    blocked = [
        {"a", "b"} <= items or {"c", "d", "e", "f"} <= items or rng.random() < 0.1
        for items in baskets
    ]
    rows = [
        (f"x:///{'/'.join(items)}/{n}", int(flag))
        for n, (items, flag) in enumerate(zip(baskets, blocked))
    ]
    expected = {}
    for items in (
        frozenset(itemset)
        for n in range(1, 16)
        for itemset in itertools.combinations("abcdefghijklxyz", n)
    ):
        flags = [flag for basket, flag in zip(baskets, blocked) if items <= basket]
        if (
            sum(flags) >= 5
            and sum(flags) / len(flags) >= 0.95
            and not any(rule < items for rule in expected)
        ):
            expected[items] = pytest.approx(
                (sum(flags) / sum(blocked), sum(flags) / len(flags))
            )
    rules = mine_rules(make_labelled_df(spark, rows)).collect()
    assert len(rules) == len(expected)
    assert {
        frozenset(item[-1] for item in r["items"]): (r.support, r.confidence)
        for r in rules
    } == expected
    assert {frozenset("ab"), frozenset("yz"), frozenset("cdef")} <= set(expected)


def test_rule_length_can_exceed_short_basket_size(spark):
    tokens = "abcdefghi"
    rows = [(f"x:///{'/'.join(tokens)}/{n}", 1) for n in range(5)]
    rows += [(f"x:///{'/'.join(tokens.replace(missing, ''))}", 0) for missing in tokens]
    rules = mine_rules(make_labelled_df(spark, rows)).collect()
    assert [rule["items"] for rule in rules] == [[f"path:{token}" for token in tokens]]


def test_empty_inputs_return_no_rows(spark):
    assert (
        filter_urls(
            make_df(spark, PAGE_SCHEMA, []), make_df(spark, RULE_SCHEMA, [])
        ).collect()
        == []
    )
