"""Helpers for the table of uploaded logger files, which can hold multiple versions per path."""

from pyspark.sql import DataFrame

from kinemill.functions import csv_text
from kinemill.functions.sql import columns
from kinemill.operators.joins import Lookup
from kinemill.sources.folders import write_files
from kinemill.sources.recordings import CSV_SUFFIX


def select_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Filter to CSV uploads, rename `file_path` to `source_file` and add a `header` column."""
    return uploads.filter(f"endswith(file_path, '{CSV_SUFFIX}')").selectExpr(
        "file_path AS source_file",
        "* EXCEPT (file_path)",
        f"{csv_text.first_line('content')} AS header",
    )


def get_latest_versions(uploads: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Return the `modified_at` and `upload_id` of the latest upload for each path."""
    # Versions can arrive out of order, so modification time takes precedence over arrival order.
    latest_agg = columns(newest="max(struct(modified_at, upload_id))")
    return uploads.groupBy(path_col).agg(*latest_agg).select(path_col, "newest.*")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path, chosen without reading the `content` column."""
    latest_versions = get_latest_versions(uploads, "file_path")
    outdated_ids = uploads.select("upload_id").join(
        latest_versions, "upload_id", "left_anti"
    )
    return Lookup(outdated_ids, ["upload_id"]).join(uploads, "left_anti")


def to_parser_input(uploads: DataFrame) -> DataFrame:
    """Convert the output of `select_csv_uploads` to the input schema of `parse_samples`."""
    return uploads.selectExpr(
        "source_file",
        "header",
        "0L AS first_line_no",
        f"{csv_text.split_lines('content')} AS lines",
    )


def restore_uploaded_files(uploads: DataFrame, folder: str) -> None:
    """Write the latest upload for each path as a newline-terminated file under `folder`."""
    content_expr = (
        r"IF(endswith(content, '\n'), left(content, length(content) - 1), content)"
    )
    files = get_latest_uploads(uploads).selectExpr(
        "file_path AS path", "0 AS position", f"{content_expr} AS line"
    )
    write_files(files, folder)
