"""Tests for sample ordering and windowing, especially on data skewed toward one trial."""

import re
from collections import Counter

import pytest

from kinemill.errors import MissingColumnsError
from kinemill.functions.numbers import FILL_MISSING
from kinemill.operators.custom import custom_features
from kinemill.operators.datasets import align_features_to_models, feature_names
from kinemill.operators.feature_sets import (
    DEGRADATION,
    DEGRADATION_FILTERED,
    ORIENTATION_FEATURES,
    POSTURE,
    POSTURE_FILTERED,
    VIBRATION,
)
from kinemill.operators.features import window_features
from kinemill.operators.ordering import (
    BLOCK_ROWS_SETTING,
    number_in_blocks,
    number_rows,
)
from kinemill.operators.windows import cut_windows, filter_by_motion_phase
from kinemill.plans import profiles, signals, signals_sql
from kinemill.plans.common import recordings, build_shared_timeline
from kinemill.plans.ingest_sql import CLEAN_SAMPLES
from kinemill.schema import ANGLES, axis_columns
from kinemill.settings import Settings, WindowShape
from kinemill.sources.tables import read_table
from tests.comparing import query_duckdb, assert_same_rows, to_records
from tests.made_up import make_trial


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_emits_only_complete_windows(spark, tables):
    lengths = (74, 75, 112, 113, 600)
    data_dir = tables(
        imu_samples=[
            row for length in lengths for row in make_trial(str(length), length)
        ]
    )
    counts = Counter(
        row["trial_id"] for row in to_records(signals.posture_windows(spark, data_dir))
    )
    assert [counts[str(length)] for length in lengths] == [0, 1, 1, 2, 14]


def test_window_shape_is_derived_from_settings():
    assert Settings().posture_window() == WindowShape(75, 38)
    assert Settings().posture_window(to_rows=int) == WindowShape(75, 37)
    assert Settings(sampling_hz=100).degradation_window() == WindowShape(400, 200)
    assert Settings(posture_overlap=0.999).posture_window().stride == 1


@pytest.mark.parametrize(
    "change",
    [
        {"posture_overlap": 1},
        {"posture_seconds": 0},
        {"tree_counts": ()},
        {"max_depth": 0},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        Settings(**change).posture_window()


def test_motion_phase_ties_are_broken_by_first_occurrence(spark, tables):
    phases = ["place_down", "idle", "idle", "place_down"]
    samples_df = recordings(
        spark, tables(imu_samples=make_trial("t", 4, motion_phase=phases.__getitem__))
    )
    (window,) = to_records(cut_windows(samples_df, WindowShape(4, 2)).aggregate())
    assert (window["motion_phase"], window["motion_phase_purity"]) == (
        "place_down",
        0.5,
    )


@pytest.mark.parametrize("clock", ["id", "0", "IF(id % 2 = 0, NULL, id DIV 1000)"])
def test_splits_skewed_group_regardless_of_timestamp_distribution(
    spark, configure, clock
):
    configure(BLOCK_ROWS_SETTING, 1_000)
    df = spark.range(30_000).selectExpr(
        "id", "IF(id < 20000, NULL, id % 50) k", f"{clock} t"
    )
    numbered_rows = to_records(number_in_blocks(df, ["k"], ["t", "id"], "place"))
    assert (
        max(Counter((row["k"], row["block_start"]) for row in numbered_rows).values())
        < 2_500
    )
    counts_by_key = Counter()
    for row in sorted(
        numbered_rows, key=lambda row: (row["t"] is not None, row["t"] or 0, row["id"])
    ):
        assert row["place"] == counts_by_key[row["k"]]
        counts_by_key[row["k"]] += 1
    assert counts_by_key.total() == 30_000


def test_partitions_are_sized_by_row_count_regardless_of_compression(spark):
    df = spark.range(3_000_000).selectExpr("id DIV 500 AS k", "id % 500 AS t")
    numbered_df = number_rows(df, ["k"], ["t"], "place").where("place = t")
    partition_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 320_000


def test_numbers_rows_without_partition_keys(spark, configure):
    configure(BLOCK_ROWS_SETTING, 100)
    df = spark.range(2_000).selectExpr("id", "-id AS backwards")
    numbered_rows = to_records(number_rows(df, [], ["backwards"], "place"))
    assert [row["id"] + row["place"] for row in numbered_rows] == [1_999] * 2_000


def test_row_numbering_scales_to_split_point_count_of_largest_tables(spark, configure):
    configure(BLOCK_ROWS_SETTING, 8)
    numbered_df = number_rows(spark.range(240_000), [], ["id"], "place")
    assert numbered_df.where("place = id").count() == 240_000


def test_shared_timeline_is_reused_for_short_and_long_windows(
    spark, awkward, configure
):
    configure(BLOCK_ROWS_SETTING, 100)
    samples_df = recordings(spark, awkward)
    timeline = build_shared_timeline(samples_df, Settings())
    for shape in (WindowShape(75, 38), WindowShape(200, 100)):
        assert timeline.divided(samples_df, shape) is timeline
        ticks_sql = signals_sql.window_ticks_sql(
            CLEAN_SAMPLES, shape.size, shape.stride
        )
        expected = query_duckdb(awkward, signals_sql.window_metadata_sql(ticks_sql))
        assert_same_rows(cut_windows(samples_df, shape, timeline).aggregate(), expected)


def test_feature_alignment_avoids_join_regardless_of_layout_count(
    spark, awkward, capsys
):
    features_df = spark.sql(
        "SELECT 't' trial_id, 0L window_start_idx, 2D acc_up_x_max, 3D pitch_up_mean"
    )
    feature_cols = features_df.columns[2:]
    models_df = read_table(spark, awkward, "model_versions")
    for batch_size in (3, 1_000):
        aligned_df = align_features_to_models(
            features_df, feature_cols, models_df, batch_size
        )
        assert "Join" not in get_query_plan(aligned_df, capsys)
        assert sorted(
            aligned_df.select("model_id", "feature_vector", "filled_count").collect()
        ) == [
            (1, [3, 0, 2, 0, 0, 2, 0], 4),
            (2, [], 0),
            (3, [3], 0),
        ]


@pytest.mark.parametrize(("seconds", "overlap"), [(0.2, 0.0), (0.5, 0.8), (0.02, 0.5)])
def test_non_default_window_shapes_match_reference_sql(
    spark, awkward, seconds, overlap
):
    settings = Settings(posture_seconds=seconds, posture_overlap=overlap)
    shape = settings.posture_window()
    ticks_sql = signals_sql.window_ticks_sql(CLEAN_SAMPLES, shape.size, shape.stride)
    expected = query_duckdb(awkward, signals_sql.window_metadata_sql(ticks_sql))
    assert_same_rows(signals.posture_windows(spark, awkward, settings), expected)


@pytest.mark.parametrize("block_rows", [250, 65_536])
def test_features_shuffle_samples_once_and_use_python_only_for_fft_and_filters(
    spark, awkward, configure, capsys, block_rows
):
    configure(BLOCK_ROWS_SETTING, block_rows)
    cases = (
        (POSTURE, 0),
        (DEGRADATION, 1),
        (POSTURE_FILTERED, 1),
        (DEGRADATION_FILTERED, 2),
    )
    for feature_set, expected_python_nodes in cases:
        plan = get_query_plan(
            window_features(recordings(spark, awkward, ()), feature_set), capsys
        )
        assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
        plan = get_query_plan(
            window_features(recordings(spark, awkward), feature_set), capsys
        )
        label_exchange, sample_exchange = re.findall(
            r"\(\d+\) Exchange\nInput (.*)", plan
        )
        assert (
            "line_no" in sample_exchange
            and "line_no" not in label_exchange
            and "null AS _labels" in plan
        )
        assert (
            len(re.findall(r"\(\d+\) \w*(?:Python|InArrow|InPandas)", plan))
            == expected_python_nodes
        )
        assert "SortAggregate" not in plan


@pytest.mark.parametrize("block_rows", [40, 65_536])
def test_annotations_are_shuffled_once_per_block_regardless_of_change_frequency(
    spark, tables, configure, block_rows
):
    configure(BLOCK_ROWS_SETTING, block_rows)
    # Alternate the same value between two columns; a hash that skips nulls would miss the change.
    values = ("x", None)
    alternating_labels = dict(
        risk_label=lambda i: values[i % 2], load_level=lambda i: values[1 - i % 2]
    )
    rows = make_trial("steady", 900, load_level="a long remark " * 300) + make_trial(
        "moving", 200, **alternating_labels
    )
    data_dir = tables(imu_samples=rows + make_trial(None, 300, load_level=str))
    windows = cut_windows(recordings(spark, data_dir), WindowShape(6, 3))
    steady_df = windows.samples.where("trial_id = 'steady'")
    label_count, block_count = steady_df.selectExpr(
        "count(_labels)", "count(DISTINCT block_start)"
    ).first()
    assert label_count == block_count
    ticks_sql = signals_sql.window_ticks_sql(CLEAN_SAMPLES, 6, 3)
    expected = query_duckdb(data_dir, signals_sql.window_metadata_sql(ticks_sql))
    assert_same_rows(windows.aggregate(), expected)
    assert_same_rows(windows.pack().drop("ticks"), expected)


def test_unused_columns_are_pruned(spark, awkward, capsys):
    plan = get_query_plan(profiles.orientation_coverage(spark, awkward), capsys)
    read_schema = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    required_cols = {
        "trial_id",
        "subject_id",
        "timestamp_ms",
        "source_file",
        "line_no",
        *ANGLES,
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_cols


def test_phase_filter_keeps_all_by_default_and_none_for_empty_list(spark, study):
    windows_df = signals.posture_windows(spark, study)
    assert filter_by_motion_phase(windows_df).count() == 560
    assert filter_by_motion_phase(windows_df, []).count() == 0
    assert (
        filter_by_motion_phase(windows_df, ["idle"], min_purity=62 / 75).count() == 80
    )


def test_orientation_is_optional_for_posture_and_lower_sensor_for_vibration(
    spark, tables
):
    samples_df = recordings(spark, tables(imu_samples=make_trial("t", 200))).drop(
        *ANGLES
    )
    features_df = window_features(samples_df, POSTURE)
    assert tuple(feature_names(features_df)) == POSTURE.features
    assert {
        row[name] for row in to_records(features_df) for name in ORIENTATION_FEATURES
    } == {None}

    upper_only_df = samples_df.drop(*axis_columns("gyro_low"))
    assert window_features(upper_only_df, VIBRATION).first().upper_lower_gyro_corr == 0
    with pytest.raises(MissingColumnsError, match="gyro_low_x"):
        window_features(upper_only_df, POSTURE)


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="median"):
        FILL_MISSING.statistic("median", "x")


def test_custom_feature_function_receives_full_rows_in_timestamp_order(spark, tables):
    def compute_features(rows, sampling_hz):
        return {
            "first line": rows["line_no"][0],
            "label": len(rows["label"][0]) * sampling_hz,
        }

    reversed_rows = make_trial("t", 6, timestamp_ms=lambda i: -20.0 * i)
    samples_df = recordings(spark, tables(imu_samples=reversed_rows))
    output_cols = ["first line", "label", "left out"]
    features_df = custom_features(
        samples_df, compute_features, output_cols, WindowShape(4, 2), 50
    )
    assert sorted(features_df.select(*output_cols).collect()) == [
        (4.0, 200.0, None),
        (6.0, 200.0, None),
    ]
