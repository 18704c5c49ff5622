"""Tests for atomic commits to versioned tables and for materialized intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.operators.paths import shortest_paths
from starforge.schemas import BIGINT, STRING, schema_of
from starforge.sources.versioned import AppendLog, KeyedTable
from starforge.storage.files import Storage
from starforge.storage.scratch import Workspace, materialize, get_shared_folder
from tests.support import assert_rows, frame

SCHEMA = schema_of(k=BIGINT, v=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "k long, v string", values)


def test_commit_replaces_only_rows_with_matching_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    assert_rows(table.read(), [])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    initial_df = table.read()
    table.commit(rows((1, "e"), (3, "f"), (3, "f")))
    table.commit(rows((1, "g"), (None, "h")))
    assert_rows(table.read(), [(1, "g"), (2, "c"), (3, "f"), (3, "f"), (None, "h")])
    assert_rows(initial_df, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.commit(rows((1, "old")))
    table.commit(rows((1, "half written"), (2, "half written")))
    (max(tmp_path.glob("*.changes")) / "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, "old")])

    with pytest.raises(Exception, match="stopped"):
        table.commit(
            rows((1, "new")).withColumn("v", F.raise_error("stopped").cast("string"))
        )
    assert_rows(table.read(), [(1, "old")])
    table.commit(rows((1, "new")))
    assert_rows(table.read(), [(1, "new")])


def test_commit_is_idempotent_per_version(spark, tmp_path, rows):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    assert log.commit(rows((1, "a")), version=1)
    assert not log.commit(rows((1, "a")), version=1)
    assert log.commit(rows((1, "a")), version=2)
    assert_rows(log.read(), [(1, "a")] * 2)


def test_commits_are_compacted_into_snapshot(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_changes=2)
    for i in range(4):
        table.commit(rows((0, f"step {i}"), (i + 1, "once")))
    assert_rows(table.read(), [(0, "step 3"), *[(k, "once") for k in (1, 2, 3, 4)]])

    obsolete = {Path(folder).name for folder in table.obsolete_folders()}
    assert len(obsolete) == 3
    assert not obsolete & {Path(file).parent.name for file in table.read().inputFiles()}


def test_append_log_commits_and_compacts_without_listing(
    spark, tmp_path, rows, monkeypatch
):
    log = AppendLog(spark, str(tmp_path), SCHEMA, max_changes=2)
    log.commit(rows((0, "v")))
    with monkeypatch.context() as patch:
        patch.delattr(Storage, "list_folder")
        for i in range(1, 22):
            log.commit(rows((i, "v")))
    live = {Path(file).parent.name for file in log.read().inputFiles()}
    assert len(live) == 4 and not live & {
        Path(folder).name for folder in log.obsolete_folders()
    }

    # Simulate a truncated manifest.
    (tmp_path / "_live").write_text('["0000')
    assert_rows(log.read(), [(i, "v") for i in range(22)])


def test_workspace_removes_only_its_own_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    external_df = materialize(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        first_df = workspace.hold(spark.range(3))
        second_df = workspace.hold(spark.range(4))
        workspace.release(first_df, external_df)
        assert (
            len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
            and second_df.count() == 4
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths and external_df.count() == 2
    with pytest.raises(ValueError, match="Not a temporary folder"):
        Storage(spark).remove_temporary_folder(str(tmp_path))


@pytest.mark.parametrize("loop", [shortest_paths, connected_components])
def test_iterative_operator_keeps_only_final_checkpoint(spark, loop):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    edges_df = frame(
        spark, "source long, target long", [(node, node + 1) for node in range(20)]
    )
    assert loop(edges_df).count() > 20
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
