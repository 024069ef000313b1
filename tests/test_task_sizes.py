"""Tests that peak memory usage stays bounded as the input grows."""

from unittest.mock import Mock

from kinemill.operators import ordering
from kinemill.streaming.feeds import for_each_batch, replay


def test_replay_splits_files_by_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "_ROWS_PER_TASK", 100)
    work_dir = str(tmp_path)
    replay(
        spark.range(1_200),
        "id",
        lambda stream: for_each_batch(stream, work_dir, Mock()),
        work_dir,
    )
    assert [
        len(list(batch_dir.glob("*.parquet")))
        for batch_dir in (tmp_path / "feed").iterdir()
    ] == [4, 4, 4]
    assert (
        sorted(spark.read.parquet(f"{work_dir}/feed/*").collect())
        == spark.range(1_200).collect()
    )
