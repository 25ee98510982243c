"""Tests for exact deduplication against a reference that groups documents by text."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import exact_dedup, golomb
from cardloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_min_id,
)
from tests.support import to_multiset

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
    "ab",
]
ROWS = [
    *(
        (doc_id, "the hot text" if doc_id % 3 == 0 else generate_text(doc_id % 400, 6))
        for doc_id in range(600)
    ),
    *enumerate(WHITESPACE_VARIANTS, 1000),
    *make_edge_case_rows(),
]


def compute_expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            get_min_id(ids),
            len(ids),
            i == ids.index(get_min_id(ids)),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60)) | st.lists(st.integers(0, 5)))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 20, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 21.6


@pytest.mark.parametrize(
    "spare_bits", [10, -6], ids=["few false alarms", "nothing but false alarms"]
)
def test_duplicate_groups_match_reference(spark, as_if_large, spare_bits):
    assert to_multiset(
        find_exact_duplicates(make_documents_df(spark, ROWS).repartition(5), spare_bits)
    ) == compute_expected(ROWS)


def test_verifies_only_candidate_duplicates(spark, monkeypatch):
    verified_counts = []
    original_verify = exact_dedup._verify
    monkeypatch.setattr(
        exact_dedup,
        "_verify",
        lambda df: verified_counts.append(df.count()) or original_verify(df),
    )
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id % 990, 6)) for doc_id in range(1000)]
    ).repartition(4)
    assert to_multiset(drop_exact_duplicates(docs)) == to_multiset(
        docs.filter("doc_id < 990")
    )
    assert 20 <= verified_counts[0] < 30


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
