"""Tests that streams and incremental loads recover from failures at critical write points."""

from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from kinemill.operators.feature_sets import DEGRADATION
from kinemill.operators.features import window_features
from kinemill.operators.ordering import BLOCK_ROWS_SETTING
from kinemill.plans import features_sql, ingest_sql, live_sql
from kinemill.plans.common import recordings
from kinemill.schema import LIVE_SCHEMA
from kinemill.session import run_concurrently
from kinemill.settings import WindowShape
from kinemill.sources.batches import BatchTable
from kinemill.sources.tables import read_table
from kinemill.streaming.feeds import read_feed
from kinemill.streaming.health import HealthMonitor, trial_health
from kinemill.streaming.ingest import UploadIngest
from kinemill.streaming.refresh import FeatureStore
from kinemill.streaming.windows import WindowStream
from tests import made_up
from tests.comparing import query_duckdb, assert_same_rows
from tests.made_up import make_ticks, make_trial
from tests.stopping import get_file_mtimes

POSTURE_WINDOW = WindowShape(75, 38)
IS_EARLY = "received_at < TIMESTAMP '2026-03-02 08:03:20Z'"


@contextmanager
def stopped_at_append(error, survivors=0, after_writing=False):
    """Let `survivors` table appends succeed, then fail just before or after the next one."""
    original_append = BatchTable.append
    call_counter = count()

    def failing_append(*args):
        should_fail = next(call_counter) >= survivors
        if after_writing or not should_fail:
            original_append(*args)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "append", failing_append)
        yield


def corrupt_files(paths):
    """Overwrite files with invalid content so that reads fail, and return the file count."""
    return len([path.write_text("spoilt by the test") for path in list(paths)])


def find_files_without_trial(trial_id, table_dir):
    """Return the table's Parquet files that contain no rows for the given trial."""
    files = table_dir.rglob("*.parquet")
    return [
        path
        for path in files
        if trial_id not in pq.read_table(path)["trial_id"].to_pylist()
    ]


def run_with_injected_failures(
    job_factory, source_df, first_batch_filter, feed_dir, table_count
):
    """Stream the matching rows, then the rest, failing before and after each table write."""

    def process_available():
        stream = read_feed(source_df.sparkSession, str(feed_dir), source_df.schema)
        job_factory().writer(stream).trigger(
            availableNow=True
        ).start().awaitTermination()

    source_df.filter(first_batch_filter).write.parquet(str(feed_dir))
    process_available()
    source_df.filter(f"NOT ({first_batch_filter})").write.mode("append").parquet(
        str(feed_dir)
    )
    with stopped_at_append(StreamingQueryException):
        process_available()
    for successful_appends in range(table_count):
        with stopped_at_append(
            StreamingQueryException, successful_appends, after_writing=True
        ):
            process_available()
    process_available()
    return job_factory()


def test_windows_are_emitted_exactly_once_despite_failures(spark, awkward, tmp_path):
    job = run_with_injected_failures(
        lambda: WindowStream(spark, str(tmp_path / "job"), POSTURE_WINDOW),
        read_table(spark, awkward, "live_samples"),
        IS_EARLY,
        tmp_path / "feed",
        table_count=4,
    )
    with stopped_at_append(OSError, survivors=1):
        job.close()
    job.close()
    job.close()
    assert_same_rows(job.results(), query_duckdb(awkward, live_sql.LIVE_WINDOWS))


def test_handles_overlapping_time_ranges_across_micro_batches(spark, awkward, tmp_path):
    samples = pq.read_table(f"{awkward}/live_samples.parquet")
    (feed_dir := tmp_path / "feed").mkdir()
    for part in range(3):
        pq.write_table(
            samples.take(list(range(part, len(samples), 3))),
            feed_dir / f"{part}.parquet",
        )

    def process_available(job):
        stream = read_feed(spark, str(feed_dir), LIVE_SCHEMA, batch_bytes=1)
        query = job.writer(stream).trigger(availableNow=True).start()
        query.awaitTermination()
        assert len(query.recentProgress) == 3

    window_job = WindowStream(spark, str(tmp_path / "windows"), POSTURE_WINDOW)
    health_job = HealthMonitor(spark, str(tmp_path / "health"))
    run_concurrently(
        spark,
        partial(process_available, window_job),
        partial(process_available, health_job),
    )
    window_job.close()
    assert_same_rows(window_job.results(), query_duckdb(awkward, live_sql.LIVE_WINDOWS))
    assert_same_rows(health_job.results(), query_duckdb(awkward, live_sql.TRIAL_HEALTH))
    assert_same_rows(
        health_job.results(), trial_health(read_table(spark, awkward, "live_samples"))
    )


def test_health_monitor_does_not_double_count_on_retry(spark, awkward, tmp_path):
    job = run_with_injected_failures(
        lambda: HealthMonitor(spark, str(tmp_path / "job")),
        read_table(spark, awkward, "live_samples"),
        IS_EARLY,
        tmp_path / "feed",
        table_count=2,
    )
    assert_same_rows(job.results(), query_duckdb(awkward, live_sql.TRIAL_HEALTH))


def test_ingest_handles_out_of_order_uploads(spark, awkward, tmp_path):
    job = run_with_injected_failures(
        lambda: UploadIngest(spark, str(tmp_path / "job")),
        read_table(spark, awkward, "recording_files"),
        "upload_id >= 10",
        tmp_path / "feed",
        table_count=2,
    )
    assert_same_rows(
        job.results().drop("extra_columns"),
        query_duckdb(awkward, ingest_sql.INGESTED_SAMPLES),
    )
    rejected_df = (
        job.upload_log().filter("NOT accepted").select("upload_id", "missing_count")
    )
    assert sorted(rejected_df.collect()) == [(3, 1), (4, 21), (11, 20)]


def test_incremental_load_recomputes_only_affected_trials(spark, tables, tmp_path):
    unchanged = make_trial("untouched", 300)
    second_part = make_trial(None, 250, source_file="second half.csv")
    first_part = make_trial(
        None,
        make_ticks(70, 1),
        source_file="first.csv",
        timestamp_ms=lambda i: i - 99.0,
    )
    misnamed, renamed = (
        make_trial(name, 200, source_file="revised.csv") for name in ("typo", "fixed")
    )

    def load(rows):
        store = FeatureStore(spark, str(tmp_path), DEGRADATION)
        store.load(recordings(spark, tables(imu_samples=rows)))
        return store

    load(unchanged + second_part + misnamed)
    with stopped_at_append(OSError, survivors=1):
        load(first_part + renamed)
    store = load(first_part + renamed)

    full_data_dir = tables(imu_samples=unchanged + second_part + first_part + renamed)
    assert_same_rows(
        store.results(), query_duckdb(full_data_dir, features_sql.DEGRADATION_FEATURES)
    )
    rewritten_df = spark.read.parquet(f"{tmp_path}/features").filter("batch = 1")
    assert {row.trial_id for row in rewritten_df.collect()} == {None, "fixed"}

    mtimes_before = get_file_mtimes(tmp_path)
    load(unchanged + renamed)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_load_prunes_unrelated_batches_and_buckets(spark, tables, tmp_path):
    initial_rows = [row for name in "abcdefghijklmnop" for row in make_trial(name, 600)]
    unrelated_rows = make_trial("z", 200)
    new_rows = make_trial("a", make_ticks(100, 1), source_file="a later.csv")
    store = FeatureStore(spark, str(tmp_path), DEGRADATION)
    for rows in (initial_rows, unrelated_rows):
        store.load(recordings(spark, tables(imu_samples=rows)))

    assert corrupt_files(find_files_without_trial("a", tmp_path / "samples")) >= 4
    store.load(recordings(spark, tables(imu_samples=new_rows)))
    full_data_dir = tables(imu_samples=initial_rows + unrelated_rows + new_rows)
    assert_same_rows(
        store.results(), query_duckdb(full_data_dir, features_sql.DEGRADATION_FEATURES)
    )


def test_trial_is_reprocessed_from_its_own_buckets_after_interrupted_close(
    spark, tables, tmp_path
):
    other_rows = [
        row
        for i in range(1, 17)
        for row in made_up.make_live_readings(str(i), 600, 1_000 * i, 0.02)
    ]
    late_row, *trial_rows = made_up.make_live_readings("a", 500, 0)[100:]
    job = WindowStream(spark, str(tmp_path), POSTURE_WINDOW)
    feed_dir = f"{tmp_path}/feed"

    def process_batch(rows):
        read_table(spark, tables(live_samples=rows), "live_samples").write.parquet(
            feed_dir, "append"
        )
        stream = read_feed(spark, feed_dir, LIVE_SCHEMA)
        job.writer(stream).trigger(availableNow=True).start().awaitTermination()

    early_rows = [
        row | {"received_at": row["received_at"] - timedelta(days=1)}
        for row in other_rows + trial_rows
    ]
    process_batch(early_rows)
    with stopped_at_append(OSError, survivors=2):
        job.close()
    assert corrupt_files(find_files_without_trial("a", tmp_path / "readings")) == 3
    process_batch([late_row])
    job.close()
    full_data_dir = tables(live_samples=[*early_rows, late_row])
    assert_same_rows(job.results(), query_duckdb(full_data_dir, live_sql.LIVE_WINDOWS))


def test_batch_of_active_trials_lists_only_previous_batch_files(
    spark, tables, tmp_path
):
    rows = made_up.make_live_readings("a", 40, 0, step_s=30.0)
    job = WindowStream(spark, str(tmp_path), WindowShape(8, 4))
    feed_dir = f"{tmp_path}/feed"

    def process_batch(rows):
        read_table(spark, tables(live_samples=rows), "live_samples").write.parquet(
            feed_dir, "append"
        )
        stream = read_feed(spark, feed_dir, LIVE_SCHEMA)
        job.writer(stream).trigger(availableNow=True).start().awaitTermination()

    process_batch(rows[:15])
    process_batch(rows[14:30])
    # Add a conflicting partition directory so that any listing of the first batch fails.
    for table in ("readings", "windows/open", "windows/trials"):
        (conflicting_dir := tmp_path / table / "batch=000000000" / "stray=1").mkdir()
        corrupt_files([conflicting_dir / "part.parquet"])
    process_batch(rows[29:])
    job.close()
    with pytest.raises(Exception, match="(?i)conflicting"):
        job.results()
    (conflicting_dir / "part.parquet").unlink()
    assert sorted(row.window_start_idx for row in job.results().collect()) == [
        *range(0, 33, 4)
    ]
