"""Tests for scaled fingerprints against the full shingle sets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from cardloom.llm.fingerprints import (
    as_hex,
    containment,
    containment_in_collection,
    fingerprint,
    fingerprint_documents,
    merge,
    resemblance,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)
from tests.support import make_df


def compute_reference_fingerprint(shingles, scale=8):
    hashes = sorted(
        xxh3_64_intdigest(" ".join(shingle).encode()) >> 1 for shingle in shingles
    )
    return tuple([value for value in hashes if value < 2**63 // scale] or hashes[:1])


def compare_pairs(spark, pairs, *operations):
    pairs_df = make_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(fingerprint(col(name)).alias(name) for name in pairs_df.columns)
    )
    return fingerprints_df.select(
        *(operation(col("one"), col("other")) for operation in operations)
    ).collect()


def test_keeps_all_hashes_below_threshold(spark):
    rows = [
        (1, generate_text(1, 500)),
        (2, generate_text(1, 500).upper()),
        (3, "short"),
        *make_edge_case_rows(),
    ]
    actual = Counter(
        (doc_id, tuple(hashes))
        for doc_id, hashes in fingerprint_documents(
            make_documents_df(spark, rows)
        ).collect()
    )
    assert actual == Counter(
        (doc_id, compute_reference_fingerprint(get_shingles(text)))
        for doc_id, text, *_ in rows
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    long_text = f"{generate_text(1, 25_000)} {generate_text(2, 1000)} {generate_text(3, 25_000)}"
    pairs = [
        (generate_text(2, 1000), long_text),
        (f"{generate_text(2, 1000)} {generate_text(4, 1000)}", long_text),
        (generate_text(4, 1000), long_text),
    ]
    contained, half_contained, disjoint = compare_pairs(
        spark, pairs, containment, resemblance
    )
    assert contained == (1, pytest.approx(0.02, abs=0.006))
    assert half_contained[0] == pytest.approx(0.5, abs=0.1)
    assert disjoint == (0, 0)


def test_empty_and_short_texts_resemble_only_equivalent_texts(spark):
    pairs = [(None, ""), ("", "word"), ("word", "WORD"), ("word", "other")]
    assert compare_pairs(spark, pairs, resemblance, containment) == [
        (1, 1),
        (0, 1),
        (1, 1),
        (0, 0),
    ]


def test_merge_returns_fingerprint_of_union(spark):
    pairs = [
        (generate_text(1, 300), generate_text(2, 300)),
        (generate_text(1, 300), "word"),
        ("word", "other"),
        (None, None),
    ]
    operations = (
        merge,
        lambda *cols: merge(*cols, scale=64),
        lambda *cols: as_hex(merge(*cols)),
    )
    for (left, right), (merged, downsampled, hex_string) in zip(
        pairs, compare_pairs(spark, pairs, *operations)
    ):
        union = get_shingles(left) | get_shingles(right)
        assert (tuple(merged), tuple(downsampled)) == (
            compute_reference_fingerprint(union),
            compute_reference_fingerprint(union, 64),
        )
        assert hex_string == "".join(f"{value:016X}" for value in merged)


def test_collection_containment_spans_multiple_documents(spark, as_if_large):
    collection_df = fingerprint_documents(
        make_documents_df(spark, [(n, generate_text(n % 5, 900)) for n in range(10)])
    )
    rows = [
        (1, f"{generate_text(1, 400)} {generate_text(2, 400)}"),
        (2, generate_text(9, 400)),
        (None, None),
    ]
    actual = dict(
        containment_in_collection(
            fingerprint_documents(make_documents_df(spark, rows)), collection_df
        ).collect()
    )
    assert actual == {1: pytest.approx(1, abs=0.03), 2: 0, None: 1}


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
