"""Tests for the shared work folder and incrementally loaded tables."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cardloom.sinks.store import Store
from cardloom.storage import (
    checkpoint,
    get_shared_folder,
    short_lived_work,
    create_work_folder,
)
from tests.support import to_multiset, make_df


def commit(store, values_by_id):
    load = store.begin()
    load.write(
        "rows",
        make_df(store.spark, "id bigint, value bigint", values_by_id.items()).coalesce(
            1
        ),
    )
    load.commit()


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_short_lived_work_removes_only_its_own_folders(spark):
    existing_dir = to_local_path(create_work_folder(spark, "earlier"))
    with short_lived_work(spark):
        scoped_dir = to_local_path(create_work_folder(spark, "inside"))
        assert scoped_dir.exists()
    assert existing_dir.exists()
    assert not scoped_dir.exists()


def test_short_lived_work_cleans_up_checkpoints(spark):
    checkpoints_before = set(to_local_path(get_shared_folder(spark)).rglob("rdd-*"))
    with short_lived_work(spark):
        assert checkpoint(spark.range(3)).count() == 3
    assert (
        set(to_local_path(get_shared_folder(spark)).rglob("rdd-*"))
        == checkpoints_before
    )


def test_rows_are_published_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def stage_load(row_id):
        load = Store(spark, str(tmp_path)).begin()
        load.publish("rows", spark.range(row_id, row_id + 1, numPartitions=1))
        return load

    for row_id in range(34):
        stage_load(row_id).commit()
    stage_load(34)
    with monkeypatch.context() as crash_after_commit_marker:
        crash_after_commit_marker.setattr(Store, "publish", lambda store: None)
        stage_load(34).commit()
    Store(spark, str(tmp_path)).publish()
    assert sorted(pq.read_table(tmp_path / "rows")["id"].to_pylist()) == list(range(35))


def test_load_is_visible_only_after_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    reader = Store(spark, str(tmp_path))
    commit(writer, {1: 1})
    old_snapshot = reader.view()
    load = writer.begin()
    load.write("rows", make_df(spark, "id bigint, value bigint", [(1, None), (2, 2)]))
    assert to_multiset(reader.view().current("rows", "id")) == {(1, 1): 1}
    load.commit()
    assert to_multiset(reader.view().current("rows", "id")) == {(1, None): 1, (2, 2): 1}
    assert to_multiset(old_snapshot.current("rows", "id")) == {(1, 1): 1}


def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardloom.sinks.store.MAX_LAYERS", 3)
    store = Store(spark, str(tmp_path))
    batches = [
        {n: n for n in range(5000)},
        *({0: -step, -step: step} for step in range(1, 6)),
    ]
    for batch in batches:
        commit(store, batch)
        store.compact("rows", "id")

    snapshot = Store(spark, str(tmp_path)).view()
    assert snapshot.layers("rows")[0] == 1
    assert len(snapshot.layers("rows")) <= 3
    upserts = [pair for batch in batches for pair in batch.items()]
    assert sorted(to_multiset(snapshot.current("rows", "id")).elements()) == sorted(
        dict(upserts).items()
    )
