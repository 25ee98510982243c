"""Upserts of synthetic batches avoid redundant scans and handle duplicate, null and sparse ids."""

from collections import Counter
from datetime import date

import pytest

from cardloom.plans.upkeep.upsert import CurrentTransactions
from cardloom.sources.catalog import LOOKUP_SOURCES, TRANSACTIONS
from tests.support import to_multiset, make_df, count_rows_read


def merge(spark, table, first_line_no, ids, day=1):
    rows = (
        {"line_no": n, "id": key, "delivered_on": date(2025, 1, day)}
        for n, key in enumerate(ids, first_line_no)
    )
    lookups = {source: make_df(spark, source.schema, []) for source in LOOKUP_SOURCES}
    table.merge(make_df(spark, TRANSACTIONS.schema, rows), lookups)


def test_merge_avoids_extra_scan_for_id_range(spark, tmp_path, as_if_large):
    table = CurrentTransactions(spark, str(tmp_path))
    merge(spark, table, 0, range(10))
    # New rows are scanned for ids, versions, quarantine and line numbers; versions are then sampled and enriched.
    assert (
        count_rows_read(spark, lambda: merge(spark, table, 10, range(5, 1005))) < 5500
    )
    assert count_rows_read(spark, lambda: table.rows().collect()) < 2500
    assert to_multiset(table.rows().select("version_count")) == {(1,): 1000, (2,): 5}


@pytest.mark.parametrize("far", [9, 2**62])
def test_merge_keeps_one_row_per_id_with_duplicate_null_and_late_ids(
    spark, tmp_path, as_if_large, monkeypatch, far
):
    monkeypatch.setattr("cardloom.sinks.store.MAX_LAYERS", 3)
    table = CurrentTransactions(spark, str(tmp_path))
    merge(spark, table, 0, [1, 2, 3, far], day=5)
    merge(spark, table, 10, [None, None])
    assert table.rows().count() == 4
    merge(spark, table, 20, [1, 4, 4, 5, far, far, None], day=6)
    merge(spark, table, 30, [2, 5], day=4)
    merge(spark, table, 30, [2, 5], day=4)
    expected = [(1, 20, 2), (2, 1, 2), (3, 2, 1), (4, 22, 2), (5, 23, 2), (far, 25, 3)]
    assert to_multiset(
        table.rows().select("id", "line_no", "version_count")
    ) == Counter(expected)
    assert to_multiset(table.quarantined().select("line_no")) == {
        (10,): 1,
        (11,): 1,
        (26,): 1,
    }
