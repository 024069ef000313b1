"""Tests for run directories, batch tables and lookups in shared storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from kinemill.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from kinemill.sources import storage
from kinemill.sources.batches import BatchTable, newest
from kinemill.sources.steps import Steps
from kinemill.sources.storage import (
    get_latest_run,
    new_run,
    read_json,
    run_once,
    write_json,
)
from kinemill.sources.tables import create_small_table

SCHEMA = "name string, amount int"


def test_failed_run_is_cleaned_up_and_previous_run_is_preserved(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "someone else's.done").write_text("kept")
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, output_dir)
    with new_run(spark, output_dir) as run_dir:
        write_json(spark, f"{run_dir}/result.json", {"état": "good"})
    paths_before = sorted(tmp_path.rglob("*"))

    with pytest.raises(OSError), new_run(spark, output_dir) as run_dir:
        write_json(spark, f"{run_dir}/result.json", {"état": "partial"})
        raise OSError("stopped")
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert read_json(spark, f"{get_latest_run(spark, output_dir)}/result.json") == {
        "état": "good"
    }


def test_interrupted_run_is_deleted_and_killed_run_is_ignored(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), new_run(
        spark, str(tmp_path)
    ) as interrupted_dir:
        write_json(spark, f"{interrupted_dir}/result.json", {})
        raise KeyboardInterrupt
    assert not Path(interrupted_dir).exists()
    with new_run(spark, str(tmp_path)) as completed_dir:
        write_json(spark, f"{completed_dir}/result.json", {})
    (tmp_path / "000000007-killed-run").mkdir()
    assert get_latest_run(spark, str(tmp_path)) == completed_dir


def test_run_once_reruns_only_if_superseded_or_partially_written(spark, tmp_path):
    executed_keys = []

    def run(run_key):
        def write_result(run_dir):
            executed_keys.append(run_key)
            write_json(spark, f"{run_dir}/result.json", {"of": run_key})

        run_dir = run_once(spark, str(tmp_path), run_key, write_result)
        assert run_dir == get_latest_run(spark, str(tmp_path))
        assert read_json(spark, f"{run_dir}/result.json") == {"of": run_key}
        return run_dir

    def fail_before_completion_marker(run_key):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
            patch.setattr(storage.VersionedFolder, "finish", Mock(side_effect=OSError))
            run(run_key)

    assert run("a") == run("a") != run("b") != run("a")
    fail_before_completion_marker("c")
    run("c")
    (tmp_path / "000000004-d-run").mkdir()
    run("d")
    assert executed_keys == ["a", "b", "a", "c", "d"]


def test_step_is_idempotent_and_recovers_from_failure_between_moves(spark, tmp_path):
    attempts, original_move = [], storage.move

    def write_outputs(output_dir):
        attempts.append(len(attempts))
        for name in "ab":
            write_json(spark, f"{output_dir}/{name}", {"attempt": attempts[-1]})
        return ["résumé", None]

    def failing_move(spark, path, new_path):
        if not path.endswith("/a"):
            raise OSError("stopped by the test")
        original_move(spark, path, new_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move", failing_move)
        Steps(spark, str(tmp_path)).once("step", write_outputs)
    for _ in range(2):
        assert Steps(spark, str(tmp_path)).once("step", write_outputs) == [
            "résumé",
            None,
        ]
    assert [
        read_json(spark, f"{tmp_path}/{name}")["attempt"] for name in "ab"
    ] == attempts


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert storage.create_scratch_dir(spark).startswith(
        spark.sparkContext.getCheckpointDir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._get_local_fallback_dir("yarn")


def test_batches_are_written_idempotently_as_parquet_and_latest_supersedes(
    spark, tmp_path
):
    table = BatchTable(spark, table_dir := f"{tmp_path}/[odd] name", SCHEMA, "name")
    assert (table.last_batch(), table.read().count()) == (-1, 0)
    batches = [
        [],
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [],
        [(None, 7)] * 2,
    ]
    for batch_id, rows in enumerate(batches):
        table.append(
            batch_id, create_small_table(spark, rows, SCHEMA), row_count=10**batch_id
        )
        table.append(batch_id, create_small_table(spark, [("retried", 0)], SCHEMA))
        assert (table.last_batch(), table.of_batch(batch_id).count()) == (
            batch_id,
            len(rows),
        )
    with pytest.raises(Exception, match="stopped"):
        table.append(
            5, spark.sql("SELECT 'c' AS name, int(raise_error('stopped')) AS amount")
        )
    assert sorted(row.amount for row in newest(table.read(), "name").collect()) == [
        4,
        5,
        7,
        7,
    ]
    assert sorted(pq.read_table(table_dir)["batch"].to_pylist()) == [
        1,
        1,
        1,
        1,
        2,
        4,
        4,
    ]


def test_pruning_by_key_scans_smaller_fraction_as_table_grows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, "name")
    scan_fractions = []
    keys_df = spark.range(30).selectExpr("string(id) AS name")
    for batch_id, row_count in enumerate((30_000, 400_000, 5_000_000)):
        batch_df = spark.range(row_count).selectExpr(
            "string(id DIV 500) AS name", "1 AS amount"
        )
        table.append(batch_id, batch_df, row_count)
        pruned_df = table.pruned_to(keys_df)
        assert pruned_df.join(keys_df, "name").count() == 30 * 500 * (batch_id + 1)
        scan_fractions.append(pruned_df.count() / table.read().count())
    assert scan_fractions[0] > 1.3 * scan_fractions[1] > 3 * scan_fractions[2]


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, configure, capsys, limit, join
):
    configure(BROADCAST_BYTES_SETTING, limit)
    lookup = Lookup(create_small_table(spark, [("a", 1), (None, 2)], SCHEMA), ["name"])
    joined_df = lookup.join(
        create_small_table(spark, zip(["a", None, None, "b"]), "name string")
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert sorted(row.amount for row in joined_df.collect()) == [1, 2, 2]
