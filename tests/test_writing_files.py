"""Tests for writing many small files with custom file names."""

from unittest.mock import Mock

from pyspark.sql import DataFrameWriter

from kinemill.sources.folders import write_files


def test_writes_files_across_arrow_batches_without_partition_directories(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    configure("spark.sql.execution.arrow.useLargeVarTypes", "true")
    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", Mock(side_effect=AssertionError)
    )
    lines_df = spark.range(200).selectExpr(
        "'a/' || id % 20 || '.gz' AS path",
        "id AS position",
        "IF(id < 20, NULL, 'é' || id) AS line",
    )
    write_files(lines_df, str(tmp_path), header="h")
    assert [path.name for path in tmp_path.iterdir()] == ["a"]
    assert {
        path.name: path.read_text("utf-8") for path in (tmp_path / "a").iterdir()
    } == {
        f"{file_index}.gz": "h\n\n"
        + "".join(f"é{position}\n" for position in range(file_index + 20, 200, 20))
        for file_index in range(20)
    }
