import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from reelspark.session import run_concurrently, create_literal_df
from reelspark.sources.scratch import materialize, create_scratch_folder, scratch_scope
from reelspark.sources.warehouse import Changes, Partitioning, Warehouse
from tests.support import rows, stopped_before_commit


def test_commit_is_atomic_across_tables(spark, target):
    Warehouse(spark, target).commit(
        Changes(replace={"a": spark.range(1), "b": spark.range(1)})
    )
    failing_df = spark.range(2).select(
        raise_error("bad row").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="bad row"):
        Warehouse(spark, target).commit(
            Changes(replace={"a": spark.range(2), "b": failing_df})
        )
    with stopped_before_commit():
        Warehouse(spark, target).commit(
            Changes(append={"a": spark.range(2)}), run="second"
        )
    reopened = Warehouse(spark, target)
    assert rows(reopened.read("a")) == rows(reopened.read("b")) == [(0,)]
    assert not reopened.has_run("second")


def test_reads_use_snapshot_isolation(spark, target):
    warehouse = Warehouse(spark, target, {"a": spark.range(1)})
    warehouse.commit(Changes(append={"a": spark.range(1, 2)}))
    snapshot_df = warehouse.read("a")
    warehouse.commit(Changes(replace={"a": snapshot_df.where("id > 0")}))
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(Warehouse(spark, target).read("a")) == [(1,)]


def test_rejects_conflicting_commit_from_concurrent_writer(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.commit(Changes(replace={"a": spark.range(1)}))
    with pytest.raises(FileExistsError):
        second_writer.commit(Changes(replace={"a": spark.range(2)}))


def test_rejects_unknown_tables_and_schema_mismatches(spark, target):
    warehouse = Warehouse(spark, target, {"a": spark.range(1)})
    with pytest.raises(LookupError):
        warehouse.read("b")
    with pytest.raises(ValueError, match="columns of a"):
        warehouse.commit(Changes(append={"a": spark.range(1).toDF("other")}))


def test_upsert_rewrites_only_affected_partitions(spark, target):
    warehouse = Warehouse(
        spark, target, {"a": spark.range(100).withColumn("value", lit(0))}
    )
    expected = dict.fromkeys(range(100), 0)

    def upsert(updates, num_buckets, deleted_keys=None):
        updates_df = create_literal_df(spark, updates.items(), "id bigint, value int")
        partitioning = Partitioning(f"id_of_{num_buckets}", col("id") % num_buckets)
        staged = warehouse.stage_upsert(
            "a", updates_df, ["id"], partitioning, deleted_keys
        )
        warehouse.commit(Changes(replace={"a": staged}))
        expected.update(updates)
        assert rows(warehouse.read("a")) == sorted(expected.items())
        return set(warehouse.folders()["a"])

    old_folders = upsert({1: 1, 200: 1}, num_buckets=8)
    new_folders = upsert({1: 2}, num_buckets=8)
    assert (
        len(old_folders) == len(new_folders) == 8
        and len(new_folders - old_folders) == 1
    )
    del expected[5]
    upsert({2: 3}, num_buckets=8, deleted_keys=spark.range(5, 6))
    assert len(upsert({3: 4}, num_buckets=3)) == 3


def test_patches_write_only_changed_rows_until_compacted(spark, target, monkeypatch):
    monkeypatch.setattr("reelspark.sources.warehouse.MOST_PATCHES", 2)
    Warehouse(spark, target).commit(
        Changes({"a": spark.range(100).withColumn("value", lit(0))})
    )
    expected = dict.fromkeys(range(100), 0)
    row_counts = []
    for updates in ({1: 1, 200: 1}, {1: 2}, {2: 3}, {1: None}):
        warehouse = Warehouse(spark, target)
        updates_df = create_literal_df(spark, updates.items(), "id bigint, value int")
        warehouse.commit(Changes({"a": warehouse.stage_patch("a", updates_df, "id")}))
        expected.update(updates)
        assert rows(Warehouse(spark, target).read("a")) == sorted(expected.items())
        row_counts.append(
            [spark.read.parquet(folder).count() for folder in warehouse.folders()["a"]]
        )
    assert row_counts == [[100, 2], [100, 2, 1], [101], [101, 1]]


@pytest.mark.parametrize("compacted", [False, True])
def test_patched_table_is_readable_with_plain_spark(spark, target, compacted):
    warehouse = Warehouse(spark, target)
    warehouse.commit(Changes({"a": spark.range(3).withColumn("value", lit(0))}))
    for updates in ({1: 5, 7: 1}, {1: 2, 2: None}):
        updates_df = create_literal_df(spark, updates.items(), "id bigint, value int")
        warehouse.commit(Changes({"a": warehouse.stage_patch("a", updates_df, "id")}))
    warehouse.commit(Changes(append={"a": spark.range(8, 9)}))
    if compacted:
        warehouse.compact("a", min_folders=2)
    raw_df = spark.read.option("mergeSchema", True).parquet(*warehouse.folders()["a"])
    latest_row = expr("max_by(struct(*), coalesce(_batch, 0)) AS row")
    latest_df = raw_df.groupBy("id").agg(latest_row).select("row.*").drop("_batch")
    expected = [(0, 0), (1, 2), (2, None), (7, 1), (8, None)]
    assert rows(latest_df) == rows(Warehouse(spark, target).read("a")) == expected


def test_rejects_patches_without_batch_numbers(spark, target):
    manifest_dir = Path(target, "manifests")
    manifest_dir.mkdir(parents=True)
    manifest = {
        "version": 1,
        "runs": [],
        "tables": {"a": {"patches": ["data/changed"]}},
    }
    (manifest_dir / "000000000001.json").write_text(json.dumps(manifest))
    with pytest.raises(ValueError, match="without batch numbers"):
        Warehouse(spark, target)


@pytest.mark.parametrize("split", [False, True])
def test_compaction_merges_each_appended_folder_once(spark, target, split):
    warehouse = Warehouse(spark, target)
    folder_history = []
    for row_id in range(7):
        batch_df = spark.range(row_id, row_id + 1)
        staged = (
            warehouse.stage_split(batch_df, col("id") >= 0)[0] if split else batch_df
        )
        warehouse.commit(Changes(append={"a": staged}))
        warehouse.compact("a", min_folders=3)
        folder_history.append(warehouse.folders()["a"])
    assert [len(folders) for folders in folder_history] == [1, 2, 1, 2, 3, 2, 3]
    assert folder_history[2][0] in folder_history[-1]
    assert rows(Warehouse(spark, target).read("a")) == rows(spark.range(7))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    existing_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = list(
            run_concurrently(
                spark, lambda _: create_scratch_folder(spark), range(2)
            ).values()
        )
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert (
        Path(existing_folder).is_dir() and Path(create_scratch_folder(spark)).is_dir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
