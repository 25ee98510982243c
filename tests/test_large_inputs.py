"""Tests that jobs avoid unnecessary shuffles and keep partition sizes bounded on large inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from cardloom import jobs
from cardloom.operators.fusion import fuse
from cardloom.operators.joins import compute_range_bounds
from cardloom.operators.lookups import Lookup
from cardloom.operators.running import with_row_numbers
from cardloom.storage import stage
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_largest_partition_share,
    get_physical_plan,
    count_rows_read,
    read_job_sql,
    write_texts,
)

WRITING_FUSIONS = [
    jobs.fusion_all_columns,
    jobs.fusion_typed_suffix,
    jobs.fusion_of_partner_files,
    jobs.fusion_unified,
    jobs.fusion_from_csv,
    jobs.fusion_overwrite,
    jobs.fusion_packed,
    jobs.fusion_of_available_sources,
]


def find_exchanges(df):
    return re.findall(r"\bExchange .*", get_physical_plan(df))


def get_fixed_partition_counts(df):
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


@pytest.fixture
def ten_rows_per_task(as_if_large, monkeypatch):
    monkeypatch.setattr("cardloom.operators.sizing.ROWS_PER_TASK", 10)


@pytest.mark.parametrize("hot_key", ["2000", "NULL"])
def test_fuse_produces_balanced_range_partitions_with_one_shuffle_per_side(
    spark, as_if_large, hot_key
):
    fact_df = spark.range(6000).selectExpr(
        "id AS line_no", f"if(id % 3 = 0, {hot_key}, id) AS card_id"
    )
    cards = Lookup(
        "cards",
        spark.range(5000).selectExpr("id", "-id AS value"),
        "id",
        "card_id",
        repeats="unique",
    )
    fused_df = fuse(fact_df, [cards], ranged_by=["card_id", "line_no"])
    assert len(find_exchanges(fused_df)) == 2
    assert get_largest_partition_share(fused_df) < 0.2
    rows = fused_df.withColumn("part", spark_partition_id()).collect()
    assert sorted(row.line_no for row in rows) == list(range(6000))
    assert all(
        row.value == (-row.card_id if row.card_id in range(5000) else None)
        for row in rows
    )
    partition_ids = [
        part_id
        for _, part_id in sorted(
            (row.card_id, row.part) for row in rows if row.card_id is not None
        )
    ]
    assert partition_ids == sorted(partition_ids)


def test_computes_balanced_range_bounds_sized_by_row_count_in_one_scan(
    spark, monkeypatch
):
    monkeypatch.setattr("cardloom.operators.sizing.ROWS_PER_TASK", 10_000)
    df = stage(spark.range(200_000), "keys")
    bounds = []
    assert (
        200_000
        <= count_rows_read(spark, lambda: bounds.extend(compute_range_bounds(df, "id")))
        < 210_000
    )
    assert 17 <= len(bounds) <= 22
    assert (
        max(high - low for low, high in zip([0, *bounds], [*bounds, 200_000])) < 15_000
    )
    assert compute_range_bounds(df.limit(0), "id") == compute_range_bounds(
        df.selectExpr("bigint(NULL) AS id").limit(900), "id"
    )


def test_revised_table_is_read_without_shuffle(spark, awkward_bank, as_if_large):
    result_df = jobs.revise_unified_table(spark, awkward_bank)
    assert not find_exchanges(result_df)
    assert get_physical_plan(result_df).count("FileScan parquet [line_no") == 2
    assert_matches_sql(result_df, read_job_sql(jobs.revise_unified_table), awkward_bank)


def test_csv_fusion_avoids_unnecessary_shuffles(spark, tmp_path, as_if_large):
    folder = write_texts(
        tmp_path, {"transactions.csv": 'id,memo\n1,"two\nlines"\n2,one\n'}
    )
    with patch(
        "cardloom.sources.csv_records.with_row_numbers", wraps=with_row_numbers
    ) as row_numbers_spy:
        result_df = jobs.fusion_unified(spark, folder)
    assert not re.search(
        "SortMergeJoin .*LeftAnti", get_physical_plan(row_numbers_spy.call_args.args[0])
    )
    assert not find_exchanges(result_df)
    assert to_multiset(result_df.select("line_no", "memo")) == {
        (1, "two\nlines"): 1,
        (2, "one"): 1,
    }


def test_unmatched_label_detection_bounds_partition_size(
    spark, awkward_bank, ten_rows_per_task
):
    result_df = jobs.fusion_label_fields(spark, awkward_bank)
    id_count = (
        spark.read.parquet(f"{awkward_bank}/card_transactions.parquet")
        .filter("id IS NOT NULL")
        .count()
    )
    assert max(get_fixed_partition_counts(result_df), default=0) >= id_count / 10
    assert_matches_sql(result_df, read_job_sql(jobs.fusion_label_fields), awkward_bank)


def test_column_profile_bounds_partition_size(spark, awkward_bank, ten_rows_per_task):
    result_df = jobs.unified_column_profile(spark, awkward_bank)
    assert max(get_fixed_partition_counts(result_df), default=0) >= 30
    assert_matches_sql(
        result_df, read_job_sql(jobs.unified_column_profile), awkward_bank
    )


def test_variant_diff_bounds_partition_size(spark, awkward_bank, ten_rows_per_task):
    result_df = jobs.fusion_variant_diff(spark, awkward_bank)
    assert max(get_fixed_partition_counts(result_df), default=0) >= 60
    assert "REPARTITION_BY_NUM" in find_exchanges(result_df)[0]
    assert_matches_sql(result_df, read_job_sql(jobs.fusion_variant_diff), awkward_bank)


def test_upsert_finds_existing_rows_without_shuffle(spark, awkward_bank, as_if_large):
    with patch("cardloom.plans.upkeep.upsert.stage", wraps=stage) as stage_spy:
        result_df = jobs.unified_upsert(spark, awkward_bank)
    assert not any(
        "SortMergeJoin" in get_physical_plan(call.args[0])
        for call in stage_spy.call_args_list
    )
    assert not find_exchanges(result_df)
    assert_matches_sql(result_df, read_job_sql(jobs.unified_upsert), awkward_bank)
