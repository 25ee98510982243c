"""Tests for token-length histogram statistics against values computed from the raw lengths."""

from collections import Counter

from cardloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_token_ids,
)
from tests.support import to_multiset, to_records

ROWS = [
    *((doc_id, generate_text(doc_id % 30, 90 * (doc_id % 30))) for doc_id in range(50)),
    *make_edge_case_rows(),
]


def test_histogram_statistics_match_raw_lengths(spark):
    lengths = sorted(len(get_token_ids(text)) for _, text, *_ in ROWS)
    histogram_df = length_histogram(make_documents_df(spark, ROWS))
    rows = to_records(histogram_df)
    assert {row["length"]: row["documents"] for row in rows} == Counter(lengths)
    for row in rows:
        assert (row["total_documents"], row["total_tokens"]) == (
            len(lengths),
            sum(lengths),
        )
        assert row["truncated_tokens"] == sum(
            min(length, row["length"]) for length in lengths
        )
        assert row["quantile"] == sum(
            length <= row["length"] for length in lengths
        ) / len(lengths)

    limits = {0, 1, 2048, 4096, lengths[30], lengths[30] + 1, lengths[-1], 2**62}
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert to_multiset(truncated_totals(histogram_df, list(limits))) == Counter(
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(length > limit for length in lengths),
        )
        for limit in limits
    )
    quantiles = [0, 0.25, 20 / len(lengths), 0.5, 0.99, 1]
    assert to_multiset(length_quantiles(histogram_df, quantiles)) == Counter(
        (q, next(n for rank, n in enumerate(lengths, 1) if rank / len(lengths) >= q))
        for q in quantiles
    )


def test_empty_input_returns_no_rows(spark):
    histogram_df = length_histogram(make_documents_df(spark, []))
    assert histogram_df.collect() == truncated_totals(histogram_df, [8]).collect() == []
