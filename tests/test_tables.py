"""Test that table commits are atomic and that writers delete only their own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claque.plans import workspace
from claque.plans.runs import Run
from claque.sources.tables import IdempotencyKey, Table
from tests.support.compare import SPARK_ERRORS, settings


def ids(table, partitions=None):
    return sorted(
        row.id for row in Table(table.spark, table.path).read(partitions).collect()
    )


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_create_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(0).schema)
    assert ids(table) == []
    table.append(spark.range(2))
    table.create(spark.range(0).schema)
    assert ids(table) == [0, 1]


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, change):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SPARK_ERRORS):
        change(table, spark.range(8).filter("assert_true(id < 7) IS NULL"))
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert ids(table) == [0, 1]


def test_append_is_applied_once_per_idempotency_key(spark, tmp_path):
    for key in [
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 1),
        IdempotencyKey("b"),
        IdempotencyKey("a"),
    ]:
        table = Table(spark, str(tmp_path))
        table.append(spark.range(1), key)
    assert ids(table) == [0, 0, 0]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    stale_writer = Table(spark, str(tmp_path))
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert ids(writer) == [0]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).toDF("other"))


def test_replaces_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition=F.col("id") % 3)
    table.replace(spark.range(6))
    untouched = table.folders(["0"])
    replaced = table.folders(["1", "2"])
    table.replace_partitions(spark.range(7, 8), ["1", "2"])
    assert (ids(table), ids(table, ["1"]), table.folders(["0"])) == (
        [0, 3, 7],
        [7],
        untouched,
    )
    assert table.superseded() == replaced
    with pytest.raises(ValueError, match="is partitioned"):
        Table(spark, str(tmp_path)).replace(spark.range(1))


@pytest.mark.parametrize(("partitioned", "folders"), [(True, 2), (False, 1)])
def test_compaction_preserves_rows_and_idempotency_keys(
    spark, tmp_path, partitioned, folders
):
    table = Table(
        spark, str(tmp_path), partition=F.col("id") % 2 if partitioned else None
    )
    for batch_id in (0, 1, 2, 4):
        table.append(
            spark.range(batch_id, batch_id + 1), IdempotencyKey("stream", batch_id)
        )
    table.compact(most_folders=2)
    assert (ids(table), len(table.folders())) == ([0, 1, 2, 4], folders)
    assert table.has(IdempotencyKey("stream", 4))


def test_writer_cleans_up_only_its_own_folders(spark, tmp_path):
    (tmp_path / "1-notes.txt").write_text("keep")
    previous_writer = Table(spark, str(tmp_path))
    previous_writer.replace(spark.range(1))
    table, written_folders = Table(spark, str(tmp_path)), []
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
        written_folders += table.folders()
    assert [Path(folder).exists() for folder in written_folders] == [
        False,
        False,
        True,
        True,
    ]
    assert table.superseded() == [*previous_writer.folders(), written_folders[2]]
    assert (tmp_path / "1-notes.txt").exists()


def test_run_resumes_only_if_incomplete_with_same_parameters(spark, tmp_path):
    processed_sources = []

    def attempt(source, fails):
        with Run(spark, str(tmp_path), {"source": source}) as run:
            assert run.stage(
                "first", lambda: processed_sources.append(source) or [1]
            ) == [1]
            run.stage("second", lambda: 1 / (not fails))

    for source in "aab":
        with pytest.raises(ZeroDivisionError):
            attempt(source, fails=True)
    attempt("b", fails=False)
    assert processed_sources == ["a", "b"]
    attempt("b", fails=False)
    assert processed_sources == ["a", "b", "b"]


def test_intermediate_results_use_configured_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            saved = workspace.save(spark.range(4), size=F.count("*"))
    assert (Path(saved.folder.path).parent, saved.figures) == (tmp_path, {"size": 4})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
