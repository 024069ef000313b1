"""Tests for logger file ingestion, exports and reports. All data, valid or not, is synthetic."""

import csv
import json
import re
from functools import partial
from pathlib import Path

import pytest

from kinemill.errors import DataWarning, MissingColumnsError
from kinemill.plans import evaluation, ingest, profiles
from kinemill.plans.common import recordings
from kinemill.sources.folders import TextFolder, write_files
from kinemill.sources.reports import read_export
from kinemill.sources.storage import get_latest_run
from kinemill.sources.tables import read_table
from kinemill.sources.uploads import restore_uploaded_files
from tests.comparing import assert_same_rows, to_records
from tests.made_up import INF, make_trial
from tests.stopping import kill_and_rerun_twice


@pytest.fixture(scope="module")
def inbox(spark, awkward, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("inbox") / "50% full #1 [a+b]")
    restore_uploaded_files(read_table(spark, awkward, "recording_files"), folder)
    return folder


def list_output_files(spark, output_dir, pattern):
    return sorted(Path(get_latest_run(spark, str(output_dir))).glob(pattern))


def read_csv_rows(path):
    with path.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def test_listing_includes_each_file_once(spark, inbox):
    files = (path for path in Path(inbox).rglob("*") if path.is_file())
    expected = sorted(
        (str(path.relative_to(inbox)), path.stat().st_size) for path in files
    )
    assert (
        sorted(TextFolder(spark, inbox, "").listing.drop("modified").collect())
        == expected
    )


def test_ingest_keeps_extra_columns_and_reports_missing_columns(spark, inbox, tmp_path):
    with pytest.warns(DataWarning, match="mag_low_x"):
        ingest.ingest_folder(spark, inbox, str(tmp_path))
    (table_path,) = list_output_files(spark, tmp_path, "imu_samples.parquet")
    sample = (
        spark.read.parquet(str(table_path))
        .filter("source_file = '_b/extra.csv'")
        .first()
    )
    assert (sample.rpe, sample.extra_columns) == (1.5, {"RPE": "8"})
    reports = list_output_files(spark, tmp_path, "rejected_files/*.csv")
    rejected = dict(row for report in reports for row in read_csv_rows(report)[1:])
    assert rejected.keys() == {"b/100%.csv", "b/empty.csv", "breaks.csv"}
    assert rejected["b/100%.csv"] == "label"


def test_strict_mode_error_lists_files_and_missing_columns(
    spark, awkward, inbox, tmp_path
):
    with pytest.raises(
        MissingColumnsError, match="3 of the files: b/100%.csv lacks label;"
    ):
        ingest.ingest_folder(spark, inbox, str(tmp_path), strict=True)
    reports = list_output_files(spark, tmp_path / "stopped", "rejected_files/*.csv")
    assert sum(len(read_csv_rows(report)[1:]) for report in reports) == 3
    with pytest.raises(MissingColumnsError, match="b/100%.csv lacks label;"):
        ingest.required_columns_check(spark, awkward, strict=True)


@pytest.mark.parametrize("job", [ingest.ingest_folder, ingest.ingest_folder_leniently])
@pytest.mark.parametrize("name", ["", "empty", "absent"])
def test_ingest_raises_without_csv_files(spark, tmp_path, job, name):
    (tmp_path / "empty").mkdir()
    (tmp_path / "notes.txt").write_text("no recording")
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / name))


def test_label_column_missing_from_all_files_defaults_to_unknown(spark, tmp_path):
    (tmp_path / "a.csv").write_text("trial_id,label\nt,walk\n")
    (tmp_path / "b.csv").write_text("trial_id\nu\n")
    samples = ingest.ingest_folder_leniently(spark, str(tmp_path))
    assert sorted(
        samples.select("trial_id", "label", "subject_id", "rpe").collect()
    ) == [
        ("t", "walk", "unknown", None),
        ("u", None, "unknown", None),
    ]
    assert ingest.ingest_folder(spark, str(tmp_path)).count() == 0


def test_write_files_orders_lines_across_tasks_and_never_overwrites(spark, tmp_path):
    lines = spark.range(40_000).selectExpr(
        "'long.csv' path", "-id position", "string(id) line"
    )
    write_files(lines, str(tmp_path), header="number")
    with pytest.raises(FileExistsError):
        write_files(lines, str(tmp_path))
    (path,) = tmp_path.iterdir()
    assert path.read_text().split() == ["number", *map(str, reversed(range(40_000)))]


@pytest.mark.parametrize("path", ["../outside.csv", "/absolute.csv"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    lines = spark.sql(f"SELECT '{path}' AS path, 0 AS position, 'x' AS line")
    with pytest.raises(ValueError, match="plain relative path"):
        write_files(lines, str(tmp_path / "inside"))
    assert list(tmp_path.iterdir()) == []


def test_export_round_trips_and_supersedes_previous_export(spark, tables, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        '"',
        'a,"b"',
        "\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "#",
        "~",
    ]
    texts += ["\t再測定 ", "../up", "a/b", "a_b", "A_b", "x" * 5_000]
    numbers = [None, INF, -INF, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    overrides = dict.fromkeys(
        ("trial_id", "subject_id", "load_level"), texts.__getitem__
    )
    samples = [
        row | {name: get_value(i) for name, get_value in overrides.items()}
        for i, row in enumerate(
            make_trial("t", len(texts), acc_up_x=lambda i: numbers[i % 6])
        )
    ]
    previous_folder = tables(imu_samples=make_trial("earlier", 3))
    export = partial(ingest.export_subject_files, spark, previous_folder, str(tmp_path))
    kill_and_rerun_twice(export, tmp_path)
    folder = tables(imu_samples=samples)
    ingest.export_subject_files(spark, folder, str(tmp_path))

    assert len(list_output_files(spark, tmp_path, "subjects/subject=*")) == len(texts)
    assert_same_rows(
        read_export(spark, str(tmp_path)), recordings(spark, folder), tolerance=0
    )


def test_ingesting_multiple_exports_does_not_duplicate_rows(spark, tables, tmp_path):
    for row_count in (3, 5, 5):
        ingest.export_subject_files(
            spark, tables(imu_samples=make_trial("t", row_count)), str(tmp_path)
        )
    assert ingest.ingest_folder(spark, str(tmp_path)).count() == 5


def test_profile_is_written_as_single_nested_json_document(spark, awkward, tmp_path):
    rows = to_records(profiles.profile_recordings(spark, awkward, str(tmp_path)))
    (path,) = list_output_files(spark, tmp_path, "profile_recordings/*.json")
    document = json.loads(path.read_text(encoding="utf-8"))
    for row in rows:
        section = document[row["section"]]
        if isinstance(section, list):
            section = {entry["value"]: entry["row_count"] for entry in section}
        assert section[row["item"]] == row["amount"]
    assert (
        read_csv_rows(list_output_files(spark, tmp_path, "trial_stats/*.csv")[0])[0][0]
        == "trial_id"
    )


def test_reports_are_written_per_model_and_split(spark, awkward, tmp_path):
    evaluation.class_report(spark, awkward, str(tmp_path))
    reports = list_output_files(spark, tmp_path, "class_report/*/*.json")
    documents = [json.loads(path.read_text(encoding="utf-8")) for path in reports]
    assert (
        len({(report["model_id"], report["split_name"]) for report in documents}) == 6
    )
    for report in documents:
        assert report["accuracy"] == pytest.approx(report["weighted_avg"]["recall"])
        assert report["classes"]["e"]["support"] == 0

    cells = evaluation.confusion_counts(spark, awkward, str(tmp_path))
    counts = {row[2:4]: row[4] for row in cells.collect() if row[:2] == (1, "test")}
    (matrix_path,) = list_output_files(
        spark, tmp_path, "confusion_counts/model_id=1/split_name=test/part-*"
    )
    classes = ["a", "b", 'c,"d"', "e", "z"]
    assert read_csv_rows(matrix_path) == [
        ["true_class", *classes],
        *(
            [actual, *(str(counts[actual, predicted]) for predicted in classes)]
            for actual in classes
        ),
    ]
