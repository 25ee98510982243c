"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from cardloom.llm import near_dedup
from cardloom.llm.bottom_k import SimilarityConfig
from cardloom.llm.near_dedup import drop_near_duplicates, near_copies
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    get_min_id,
)
from tests.support import to_multiset


def compute_expected(rows, threshold_pct):
    shingle_sets = [get_shingles(text) for _, text, *_ in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    result = Counter()
    for index, group in enumerate(groups):
        min_id = get_min_id(rows[member][0] for member in group)
        canonical_index = min(member for member in group if rows[member][0] == min_id)
        result[
            rows[index][0], len(shingle_sets[index]), min_id, index == canonical_index
        ] += 1
    return result


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["of", "and", f"new{seed}"])
    return " ".join(words)


def assign_shuffled_ids(texts):
    return list(zip(random.Random(0).sample(range(len(texts)), len(texts)), texts))


def test_groups_match_all_pairs_reference(spark):
    long_words = generate_text(1, 700).split()
    boundary_words = generate_text(2, 104).split()
    texts = [
        *(" ".join(long_words[start : start + 200]) for start in range(0, 400, 12)),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:89], boundary_words[16:])
        ),
        *(
            apply_random_edits(
                generate_text(3 + seed % 9, 30 + 40 * (seed % 9)), seed, seed % 5
            )
            for seed in range(90)
        ),
        *(
            "One two",
            "one\n TWO",
            "one two three",
            "É",
            "é",
            "x " * 50,
            "x " * 5,
            "x " * 4,
        ),
    ]
    rows = [*assign_shuffled_ids(texts), *make_edge_case_rows()]
    assert to_multiset(
        near_copies(make_documents_df(spark, rows), SimilarityConfig(0.85))
    ) == compute_expected(rows, 85)


def test_finds_matches_across_tiles_of_large_group(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 12)
    distant_variants = [
        apply_random_edits(generate_text(1, 150), seed, 5) for seed in range(30)
    ]
    texts = [
        *distant_variants,
        *(
            apply_random_edits(text, 100 + seed, 1)
            for seed, text in enumerate(distant_variants)
        ),
    ]
    rows = assign_shuffled_ids(
        texts
        + [
            apply_random_edits(generate_text(1, 150), seed, 1 + seed % 4)
            for seed in range(200, 260)
        ]
    )
    assert to_multiset(near_copies(make_documents_df(spark, rows))) == compute_expected(
        rows, 80
    )


def test_prunes_boilerplate_matches_without_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 16)
    candidate_counts = []
    original_across_tiles = near_dedup._across_tiles
    monkeypatch.setattr(
        near_dedup,
        "_across_tiles",
        lambda *args: candidate_counts.append(args[0].count())
        or original_across_tiles(*args),
    )
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(0, 150)} {generate_text(doc_id, 22)}")
            for doc_id in range(1, 200)
        ],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(docs)
    assert candidate_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert near_copies(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 0.1, 1.5])
def test_rejects_threshold_unsupported_by_sketch(threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(threshold)
