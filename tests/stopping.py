"""Test helpers for simulating a job crash and inspecting its output."""

from collections.abc import Callable
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kinemill.sources import storage


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def kill_and_rerun_twice(job: Callable[[], DataFrame], output_dir: Path) -> list:
    """Crash a job mid-write, then assert two reruns return the same rows and leave one output."""
    original_write = DataFrameWriter.csv

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("killed by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="killed by the test"
    ):
        patch.setattr(DataFrameWriter, "csv", write_then_fail)
        patch.setattr(storage, "_removed_on_failure", lambda *_: nullcontext())
        job()
    mtimes_after_crash = get_file_mtimes(output_dir)
    assert not any(path.suffix in (".csv", ".done") for path in mtimes_after_crash)

    rows = job().collect()
    mtimes_after_rerun = get_file_mtimes(output_dir)
    assert mtimes_after_crash.items() <= mtimes_after_rerun.items()
    assert sorted(map(repr, job().collect())) == sorted(map(repr, rows))
    assert get_file_mtimes(output_dir) == mtimes_after_rerun
    assert sum(path.is_dir() for path in output_dir.iterdir()) == 1
    return rows
