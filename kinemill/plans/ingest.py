"""Jobs that validate, ingest, clean and export logger recordings."""

from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import RejectedFilesError
from kinemill.functions.numbers import is_finite
from kinemill.functions.sql import columns
from kinemill.plans.common import recordings, run_fingerprint
from kinemill.schema import CHANNELS
from kinemill.sources import uploads
from kinemill.sources.recordings import (
    RecordingFolder,
    absent_optional_columns,
    accepted,
    check_headers,
    coercion_counts,
    stop_on_rejected,
)
from kinemill.sources.reports import export_by_subject, read_export, write_csv
from kinemill.sources.storage import new_run, run_once, create_scratch_dir
from kinemill.sources.tables import read_table


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Recursively load CSV files into one sample table and write a report of rejected files.

    With `strict`, the job fails if any file is missing a required column. The report of all such
    files is then written under `stopped` in the output directory.
    """
    source = RecordingFolder(spark, input_dir)
    try:
        with new_run(spark, output_dir) as run_dir:
            source.store(f"{run_dir}/imu_samples.parquet", strict)
            write_csv(source.rejected_files(), f"{run_dir}/rejected_files")
    except RejectedFilesError as error:
        with new_run(spark, output_dir and f"{output_dir}/stopped") as run_dir:
            write_csv(error.files, f"{run_dir}/rejected_files")
        raise
    return read_table(spark, run_dir, "imu_samples")


def ingest_folder_leniently(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively load CSV files into one sample table, allowing missing columns."""
    source = RecordingFolder(spark, input_dir)
    with new_run(spark, output_dir) as run_dir:
        source.store_leniently(f"{run_dir}/imu_samples.parquet")
    return read_table(spark, run_dir, "imu_samples")


def _restore_inbox(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = create_scratch_dir(spark)
    uploads.restore_uploaded_files(
        read_table(spark, data_dir, "recording_files"), scratch_dir
    )
    return scratch_dir


def _latest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.select_csv_uploads(
        uploads.get_latest_uploads(read_table(spark, data_dir, "recording_files"))
    )


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Restore files from the uploads table to a scratch directory and ingest the valid ones."""
    return ingest_folder(spark, _restore_inbox(spark, data_dir), output_dir, strict)


def ingest_csv_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore files from the uploads table to a scratch directory and ingest every CSV file."""
    return ingest_folder_leniently(spark, _restore_inbox(spark, data_dir), output_dir)


def required_columns_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List missing required columns per uploaded file. With `strict`, fail if there are any."""
    validation_df = check_headers(
        _latest_csv_uploads(spark, data_dir).select("source_file", "header")
    )
    if strict:
        stop_on_rejected(validation_df)
    return validation_df.drop("header").withColumnRenamed("source_file", "file_path")


def optional_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing optional columns per valid file. Some features depend on these columns."""
    valid_files_df = accepted(_latest_csv_uploads(spark, data_dir))
    return absent_optional_columns(valid_files_df).withColumnRenamed(
        "source_file", "file_path"
    )


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each numeric column that could and could not be cast to numbers."""
    valid_files_df = accepted(_latest_csv_uploads(spark, data_dir))
    return coercion_counts(uploads.to_parser_input(valid_files_df))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with missing values as null, default labels and normalized motion phases."""
    return recordings(spark, data_dir)


def export_subject_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the recordings as CSV by subject, read them back and return per-subject totals.

    The export is skipped if the recordings are unchanged. Otherwise it supersedes the previous one.
    """

    def write_export(run_dir: str) -> None:
        export_by_subject(recordings(spark, data_dir), f"{run_dir}/subjects")

    run_dir = run_once(
        spark, output_dir, run_fingerprint(spark, data_dir, "export"), write_export
    )

    def count_cells_sql(predicate_template: str) -> str:
        return " + ".join(
            f"count_if({predicate_template.format(channel)})" for channel in CHANNELS
        )

    subject_aggs = columns(
        row_count="sum(rows)",
        trial_count="count(trial_id)",
        missing_cells="sum(missing)",
        infinite_cells="sum(infinite)",
        load_level_chars="coalesce(sum(characters), 0)",
    )
    trial_aggs = columns(
        rows="count(*)",
        missing=count_cells_sql("{} IS NULL"),
        infinite=count_cells_sql(f"NOT {is_finite('{}')}"),
        characters="sum(length(load_level))",
    )
    exported_df = read_export(spark, f"{run_dir}/subjects")
    trial_totals_df = exported_df.groupBy("subject_id", "trial_id").agg(*trial_aggs)
    return trial_totals_df.groupBy("subject_id").agg(*subject_aggs)
