"""Tests for versioned tables and scratch storage."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from rollbook.errors import NoSuchVersion, VersionConflict
from rollbook.models.predictions import predict_alumni
from rollbook.plans.dispatch import action_worklist
from rollbook.plans.intake import intake_from_files
from rollbook.sources import versioned
from rollbook.sources.versioned import VersionedTable
from rollbook.storage.scratch import materialize, scratch_scope, stores_result
from rollbook.streaming.signups import stream_signup_volume
from tests.support import assert_rows, column, collect_rows, settings


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "odd [name]* 100%")


def ids(df):
    return sorted(row.id for row in df.collect())


def make_key_value_df(spark, id_range, value):
    return spark.range(*id_range, numPartitions=1).withColumn("value", lit(value))


def test_read_unshared_skips_folders_shared_between_versions(spark, location):
    table = VersionedTable(spark, location)
    table.put("old", make_key_value_df(spark, (0, 3), "a"))
    table.put("new", make_key_value_df(spark, (3, 5), "a"))
    table.put("new", make_key_value_df(spark, (4, 6), "b"))
    assert [ids(df) for df in table.read_unshared(2, 3)] == [[3, 4], [4, 5]]
    assert [ids(df) for df in table.read_unshared(3, 3)] == [[], []]

    # A patch can update rows in any folder, including shared ones.
    updates_df = make_key_value_df(spark, (0, 1), "c")
    table.upsert(updates_df, ["id"])
    before_df, after_df = table.read_unshared(3, 4)
    assert after_df.exceptAll(before_df).collect() == updates_df.collect()


def test_failed_write_leaves_data_and_version_number_unchanged(spark, location):
    table = VersionedTable(spark, location)
    table.publish(spark.range(2))
    failing_df = spark.range(40, numPartitions=4).filter(
        assert_true(col("id") < 39).isNull()
    )
    with pytest.raises(PySparkException):
        table.publish(failing_df)

    reopened_table = VersionedTable(spark, location)
    assert ids(reopened_table.read()) == [0, 1]
    assert reopened_table.publish(spark.range(1)).number == 2


def test_restore_keeps_every_version_readable(spark, location):
    table = VersionedTable(spark, location)
    table.publish(spark.range(1))
    table.publish(table.read().union(spark.range(5, 6)))
    table.restore(1)
    assert [ids(table.read(version)) for version in (1, 2, 3)] == [[0], [0, 5], [0]]
    assert [version.number for version in table.lineage()] == [3, 1]


def test_missing_version_raises_no_such_version(spark, location):
    table = VersionedTable(spark, location)
    with pytest.raises(NoSuchVersion):
        table.read()
    table.publish(spark.range(1))
    with pytest.raises(NoSuchVersion):
        table.restore(2)


def test_stale_writer_raises_version_conflict(spark, location):
    first_writer = VersionedTable(spark, location)
    stale_writer = VersionedTable(spark, location)
    first_writer.publish(spark.range(1))
    with pytest.raises(VersionConflict):
        stale_writer.publish(spark.range(9))
    assert ids(VersionedTable(spark, location).read()) == [0]


def test_put_overwrites_only_matching_label_and_evolves_schema(spark, location):
    table = VersionedTable(spark, location)
    table.put("monday", spark.range(0, 2))
    table.put("tuesday", spark.range(2, 3))
    table.put("monday", make_key_value_df(spark, (7, 8), "new"))
    assert column(table.read(), "value", by="id") == {2: None, 7: "new"}


def test_log_compacts_old_batches_and_overwrites_replayed_batch(
    spark, location, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LOGGED_BATCHES", 3)
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5, 6, 6):
        VersionedTable(spark, location).log(
            f"batch {batch_id}", make_key_value_df(spark, (batch_id, batch_id + 1), "")
        )
    table = VersionedTable(spark, location)
    assert ids(table.read()) == list(range(7))
    assert len(table.folders) == 3


def test_latest_version_is_resolved_for_any_version_number(spark, location):
    for version in range(1, 20):
        assert VersionedTable(spark, location).seal().number == version


def test_compaction_preserves_upserts(spark, location, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    table = VersionedTable(spark, location)
    table.publish(make_key_value_df(spark, (0, 4), "a"))
    table.upsert(
        make_key_value_df(spark, (1, 5), "b").withColumn("gone", col("id") < 3),
        ["id"],
        "gone",
    )
    table.upsert(make_key_value_df(spark, (2, 4), "c"), ["id"])
    assert column(table.read(), "value", by="id") == {0: "a", 2: "c", 3: "c", 4: "b"}
    table.upsert(make_key_value_df(spark, (3, 4), "d"), ["id"])
    assert len(table.head.patches) == 1
    assert column(table.read(), "value", by="id") == {0: "a", 2: "c", 3: "d", 4: "b"}


def test_small_patches_are_compacted_without_rewriting_base_data(
    spark, location, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    table = VersionedTable(spark, location)
    base_parts = table.publish(make_key_value_df(spark, (0, 100), "a")).parts
    table.upsert(
        make_key_value_df(spark, (0, 2), "b").withColumn("gone", lit(True)),
        ["id"],
        "gone",
    )
    for value in "cde":
        table.upsert(make_key_value_df(spark, (1, 3), value), ["id"])
    assert table.head.parts == base_parts and len(table.head.patches) == 2
    assert column(table.read().filter("id < 4"), "value", by="id") == {
        1: "e",
        2: "e",
        3: "a",
    }


def test_read_buckets_prunes_scan_for_small_batch(spark, location):
    table = VersionedTable(spark, location)
    with settings(spark, {"parquet.block.size": "4096"}):
        table.log(
            "old", versioned.with_bucket(spark.range(50_000, numPartitions=1), "id")
        )
    batch_df = versioned.with_bucket(spark.range(15), "id")
    pruned_df = table.read_buckets(batch_df)
    assert set(range(15)) <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000


def test_stores_result_deletes_intermediate_tables(spark):
    intermediate_files = []

    @stores_result
    def duplicate_rows():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows().count() == 6
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    )


def test_unused_folders_excludes_shared_and_uncommitted_folders(spark, location):
    table = VersionedTable(spark, location)
    df = make_key_value_df(spark, (0, 2), "a")
    table.publish(df)
    replaced_folders = table.folders
    staged_splits = table.stage_split(df, col("id"), "half")
    table.commit_whole({"first": [staged_splits["0"]]}, df.schema)
    table.upsert(df, ["id"])
    table.stage(df)
    assert table.unused_folders(keep=1) == replaced_folders
    assert table.unused_folders(keep=3) == table.unused_folders(keep=9) == []


def test_annotation_columns_are_hidden_by_default(spark, location):
    table = VersionedTable(spark, location)
    table.publish(make_key_value_df(spark, (0, 1), "why"), annotations=["value"])
    assert table.read().columns == ["id"]
    assert table.read(annotated=True).columns == ["id", "value"]


def test_table_is_readable_after_move(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "here")).publish(spark.range(2))
    shutil.move(tmp_path / "here", tmp_path / "there")
    assert ids(VersionedTable(spark, str(tmp_path / "there")).read()) == [0, 1]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_dir = get_data_dir(materialize(spark.range(1)))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert ids(outer_df) == [0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_data_dir(outer_df).is_relative_to(checkpoint_dir.removeprefix("file:"))


@pytest.fixture(scope="module")
def cluster_folder(spark, tmp_path_factory):
    """Return a ViewFS path, accessible only through Hadoop, to simulate cluster storage."""
    mount_target = tmp_path_factory.mktemp("shared").as_uri()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", mount_target
    )
    return "viewfs://cluster/shared"


@pytest.mark.parametrize(
    "query", [intake_from_files, action_worklist, stream_signup_volume, predict_alumni]
)
def test_jobs_use_cluster_checkpoint_dir(spark, built_tables, cluster_folder, query):
    tables_dir = str(built_tables / "awkward")
    expected = collect_rows(query(spark, tables_dir).drop("score"))
    cluster_session = spark.newSession()
    with settings(
        cluster_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        cluster_session.conf.set("spark.checkpoint.dir", cluster_folder)
    actual_df = query(cluster_session, tables_dir)
    assert any(file.startswith(cluster_folder) for file in actual_df.inputFiles())
    assert_rows(actual_df.drop("score"), expected)
