"""Tests for filtering rows by row address."""

import pyarrow.parquet as pq
import pytest

from cardloom.llm.marks import (
    with_row_addresses,
    filter_by_addresses,
    exclude_addresses,
)
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_df,
    get_physical_plan,
    settings,
)

SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def stored(spark, tmp_path):
    for part in range(2):
        rows = [(doc_id, str(doc_id)) for doc_id in range(part, 400, 2)]
        pq.write_table(
            make_arrow_table(SCHEMA, rows),
            tmp_path / f"{part}.parquet",
            row_group_size=70,
        )
    return spark.read.parquet(str(tmp_path))


def test_filter_avoids_shuffle_and_is_independent_of_split_size(spark, stored):
    addressed_df = with_row_addresses(stored.filter("doc_id != 3"))
    filtered_df = filter_by_addresses(
        addressed_df, addressed_df.filter("doc_id % 3 = 0")
    ).select("row.*")
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert sorted(filtered_df.inputFiles()) == sorted(stored.inputFiles())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert to_multiset(filtered_df) == {
            (n, str(n)): 1 for n in range(0, 400, 3) if n != 3
        }


def test_returns_same_rows_when_arrow_cannot_read_shared_directory(stored, monkeypatch):
    monkeypatch.setattr("cardloom.llm.marks._arrow_location", lambda directory: None)
    addressed_df = with_row_addresses(stored)
    assert to_multiset(
        exclude_addresses(addressed_df, addressed_df.filter("doc_id % 3 = 0")).select(
            "row.*"
        )
    ) == to_multiset(stored.filter("doc_id % 3 > 0"))


def test_rows_derived_from_same_source_row_get_unique_addresses(
    spark, stored, tmp_path
):
    duplicate_keys_df = make_df(spark, "doc_id bigint", [(1,), (1,)])
    for df in (
        stored.join(duplicate_keys_df, "doc_id"),
        spark.read.parquet(str(tmp_path), str(tmp_path)),
    ):
        assert set(
            to_multiset(with_row_addresses(df).select("block", "place")).values()
        ) == {1}
