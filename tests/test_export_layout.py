"""Tests for export file counts and shuffle behaviour."""

from unittest.mock import Mock

import pytest

from kinemill.plans.common import recordings
from kinemill.sources import reports
from kinemill.sources.storage import materialize
from tests.comparing import assert_same_rows
from tests.made_up import make_trial


@pytest.mark.parametrize("scattered", [False, True])
def test_export_shuffles_only_when_subjects_span_partitions(
    spark, tables, monkeypatch, capsys, tmp_path, scattered
):
    rows = [
        row
        for name in ("a", "b", None)
        for row in make_trial(name, 40, subject_id=name)
    ]
    samples = recordings(spark, tables(imu_samples=rows))
    samples = materialize(
        samples.repartition(8, "line_no" if scattered else "subject_id")
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(
        reports, "write_csv", write_spy := Mock(wraps=reports.write_csv)
    )
    reports.export_by_subject(samples, folder := str(tmp_path / "export"))

    write_spy.call_args.args[0].explain()
    assert ("Exchange" in capsys.readouterr().out) == scattered
    assert len(list(tmp_path.glob("export/*/*.csv"))) == 3
    assert_same_rows(reports.read_export(spark, folder), samples, tolerance=0)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
