"""Tests for source mixing against hand-computed targets and a full sort by sampling hash."""

from collections import Counter, defaultdict

import pytest

from cardloom.llm import mixing
from cardloom.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import make_documents_df, make_edge_case_rows, split_words
from tests.support import to_multiset, get_physical_plan, to_records


def make_source_rows(source, num_units):
    return [
        (doc_id, "word " * (1 + doc_id % 19), None, source)
        for doc_id in range(19 * num_units)
    ]


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    rows = [
        *make_source_rows("B", 1),
        *make_source_rows("a", 4),
        *make_source_rows("é", 30),
        *make_source_rows(None, 16),
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), (5, 2, 1))
    assert "Python" not in get_physical_plan(plan_df)
    # The budget is 51 units of 190 words. "B" is capped at 3, which pushes "a" past its cap of 12;
    # the remaining 36 are split 1:5.
    targets = dict(plan_df.selectExpr("source", "target / 190").distinct().collect())
    assert targets == pytest.approx({"B": 3, "a": 12, "é": 6, None: 30})


def test_thresholds_match_full_sort_and_samples_nest_across_budgets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    docs = make_documents_df(
        spark,
        [
            *make_source_rows("hot", 60),
            *make_source_rows("small", 5),
            *make_source_rows("unwanted", 1),
        ],
    )
    sampling_hashes = {
        (row[0], row[1]): row[2]
        for row in docs.select("source", "doc_id", mixing._sampling_hash(0)).collect()
    }
    mixes = defaultdict(list)
    for row in to_records(
        plan_mix(docs, {"hot": 4, "small": 1, None: 9}, [0.1, 0.7, 1.5])
    ):
        mixes[row["source"], row["budget"]].append(row)
    for (source, _), rows in mixes.items():
        rows.sort(key=lambda row: sampling_hashes[source, row["doc_id"]])
        epochs, remaining = divmod(rows[0]["target"], rows[0]["source_size"])
        for row in rows:
            assert row["copies"] == epochs + (2 * remaining >= row["size"])
            remaining -= row["size"]
    for source in ("hot", "small"):
        for small, medium, large in zip(
            *(mixes[source, budget] for budget in (0.1, 0.7, 1.5))
        ):
            assert small["copies"] <= medium["copies"] <= large["copies"] <= 3
    assert {row["copies"] for row in mixes["unwanted", 1.5]} == {0}


def test_edge_case_rows_are_sized_and_sampled_as_planned_after_repartition(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    plan = to_records(plan_mix(docs, (1,)))
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected_sizes
    assert {row["copies"] for row in plan if row["source"] == ""} == {0}
    mixed = to_multiset(mix_sources(docs.repartition(3), (1,)))
    assert set(mixed) <= set(to_multiset(docs))
    planned_counts = Counter(
        (row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])
    )
    assert Counter((row[0], row[3]) for row in mixed.elements()) == planned_counts


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), (1,)).collect() == []
