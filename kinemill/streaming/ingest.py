"""Incremental ingestion of new, re-sent and revised logger files into the sample table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kinemill.functions.sql import columns
from kinemill.operators.cleaning import clean
from kinemill.operators.joins import Lookup
from kinemill.schema import SAMPLE_SCHEMA
from kinemill.sources.batches import BatchTable
from kinemill.sources.recordings import check_headers, parse_samples
from kinemill.sources.storage import staged
from kinemill.sources.uploads import (
    to_parser_input,
    select_csv_uploads,
    get_latest_versions,
)
from kinemill.streaming.feeds import for_each_batch

_VERSION_KEY = ("source_file", "modified_at", "upload_id")
_LOG_SCHEMA = """source_file string, modified_at timestamp, upload_id bigint,
    missing_count int, missing_columns string, accepted boolean"""


class UploadIngest:
    """A streaming job that stores the samples of each path's latest upload, if it is valid.

    Each micro-batch appends the samples of uploads that are the latest for their path, then logs
    all of its uploads. The log records which batch holds each path's current samples.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._log = BatchTable(spark, f"{folder}/uploads", _LOG_SCHEMA, "source_file")
        schema = f"{SAMPLE_SCHEMA}, extra_columns map<string, string>"
        self._samples = BatchTable(spark, f"{folder}/samples", schema)

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer, ready to start. Uploads may arrive out of order."""
        return for_each_batch(
            check_headers(select_csv_uploads(uploads)), self._folder, self._ingest
        )

    def results(self) -> DataFrame:
        """Return the current samples."""
        latest_agg = columns(batch="max(struct(modified_at, upload_id, batch)).batch")
        current_batches = self._log.read().groupBy("source_file").agg(*latest_agg)
        samples = Lookup(current_batches, current_batches.columns).join(
            self._samples.read(), "left_semi"
        )
        return samples.drop("batch")

    def upload_log(self) -> DataFrame:
        """Return all logged CSV uploads with their missing required columns and validation status."""
        return self._log.read()

    def _ingest(self, batch: DataFrame, batch_id: int) -> None:
        if self._log.holds(batch_id):
            return
        with staged(self._spark, batch) as uploads:
            logged_versions = self._log.pruned_to(uploads).select(*_VERSION_KEY)
            latest_versions = get_latest_versions(
                uploads.select(*_VERSION_KEY).union(logged_versions)
            )
            latest_in_batch = Lookup(
                latest_versions.join(uploads, "upload_id", "left_semi"), ["upload_id"]
            )
            valid_uploads = latest_in_batch.join(
                uploads.filter("accepted"), "left_semi"
            )
            self._samples.append(
                batch_id, clean(parse_samples(to_parser_input(valid_uploads)))
            )
            self._log.append(batch_id, uploads, uploads.count())
