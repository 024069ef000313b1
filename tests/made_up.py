"""Synthetic recordings, uploads and predictions for tests, including malformed data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kinemill.schema import (
    ANGLES,
    CHANNELS,
    LABEL_TO_CLASS,
    LOGGED_COLUMNS,
    MOTION_PHASES,
    NUMERIC_COLUMNS,
    READINGS,
    REQUIRED_COLUMNS,
    SESSION_PHASES,
)
from kinemill.settings import Settings

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2026, 3, 2, 8, tzinfo=UTC)
CLASSES = sorted(set(LABEL_TO_CLASS.values()))
SMALL_FOREST = Settings(tree_counts=(4, 12), max_depth=6)
HEADER = ",".join(REQUIRED_COLUMNS)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TICK_TYPES = dict.fromkeys(READINGS, _DOUBLE)
_COLUMN_TYPES = {
    "imu_samples": {
        name: _DOUBLE if name in NUMERIC_COLUMNS else _TEXT for name in LOGGED_COLUMNS
    }
    | {"source_file": _TEXT, "line_no": _LONG},
    "recording_files": dict(
        upload_id=_LONG, file_path=_TEXT, modified_at=_TIME, content=_TEXT
    ),
    "live_samples": dict(reading_id=_LONG, trial_id=_TEXT, subject_id=_TEXT)
    | dict(event_time=_TIME, received_at=_TIME, **_TICK_TYPES),
    "ready_windows": dict(
        window_id=_LONG, posted_at=_TIME, subject_id=_TEXT, request=_TEXT
    )
    | {"ticks": pa.list_(pa.struct(_TICK_TYPES))},
    "logged_predictions": dict(prediction_id=_LONG, model_id=_LONG, split_name=_TEXT)
    | dict(motion_phase=_TEXT, true_class=_TEXT, predicted_class=_TEXT)
    | {"probabilities": pa.list_(_DOUBLE)},
    "model_versions": dict(model_id=_LONG, variant=_TEXT, n_estimators=pa.int32())
    | dict(classes=pa.list_(_TEXT), feature_cols=pa.list_(_TEXT)),
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, types in _COLUMN_TYPES.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(types))
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def make_ticks(
    count: int, seed: int = 0, style: int = 0, orientation: bool = True
) -> list[dict]:
    """Generate noisy sine waves with offsets, amplitudes and frequencies seeded by `style`."""
    names = READINGS if orientation else CHANNELS
    offset, amplitude, freq_hz = np.random.default_rng(style).uniform(
        0.5, 6, (3, len(names))
    )
    waves = offset + amplitude * np.sin(
        2 * np.pi * freq_hz * np.arange(count)[:, None] / 50
    )
    noisy = waves + np.random.default_rng(seed).normal(0, 0.4, waves.shape)
    return [dict(zip(names, values)) for values in noisy.round(3).tolist()]


def make_trial(
    trial_id: str | None, readings: int | list[dict], **columns: object
) -> list[dict]:
    """Build the samples for a single-file trial. Callable column values receive the row index."""
    defaults = {
        "trial_id": trial_id,
        "subject_id": "s0",
        "timestamp_ms": lambda i: 20.0 * i,
        "label": "walk",
        "risk_label": "low",
        "session_phase": "fresh_baseline",
        "rpe": 2.0,
        "load_level": "light",
        "label_quality": "clean",
        "motion_phase": "idle",
        "source_file": f"{trial_id}.csv",
        "line_no": lambda i: i + 1,
    }
    return [
        tick
        | {
            name: val(i) if callable(val) else val
            for name, val in (defaults | columns).items()
        }
        for i, tick in enumerate(
            make_ticks(readings) if isinstance(readings, int) else readings
        )
    ]


def make_study(
    subjects: int = 5, rows: int = 600, orientation: bool = False
) -> list[dict]:
    """Build one trial per subject and activity, with two activities per session phase."""
    return [
        sample
        for subject in range(subjects)
        for activity, label in enumerate(LABEL_TO_CLASS)
        for sample in make_trial(
            f"s{subject}_{label}",
            make_ticks(rows, 100 * subject + activity, activity, orientation),
            subject_id=f"s{subject}",
            label=label,
            session_phase=SESSION_PHASES[activity % 4],
            rpe=(2.0, 5.0, 8.0, 4.0)[activity % 4],
            motion_phase=lambda i: MOTION_PHASES[i // 100 % 8],
            source_file=f"site {subject % 2}/s{subject}/{label}.csv",
        )
    ]


def make_live_readings(
    trial_id: str | None, count: int, first_id: int, step_s: float = 0.5
) -> list[dict]:
    """Build readings that reach the gateway one second after their event time."""
    return [
        tick
        | {
            "reading_id": first_id + i,
            "trial_id": trial_id,
            "subject_id": f"wearer {first_id}",
            "event_time": BASE_TIME + timedelta(seconds=i * step_s),
            "received_at": BASE_TIME + timedelta(seconds=i * step_s + 1),
        }
        for i, tick in enumerate(make_ticks(count, first_id, style=first_id // 1_000))
    ]


def make_csv_line(**fields: str) -> str:
    """Build a CSV data row matching `HEADER`."""
    defaults = {
        name: "1.5" if name in NUMERIC_COLUMNS else "text" for name in REQUIRED_COLUMNS
    }
    return ",".join((defaults | fields).values())


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables, covering every data quality issue the jobs must tolerate."""
    rng = np.random.default_rng(7)
    return {
        "imu_samples": _corrupt_rows(_make_edge_case_samples(), rng),
        "recording_files": _make_edge_case_uploads(),
        "live_samples": _make_edge_case_readings(rng),
        "ready_windows": _make_edge_case_requests(rng),
        "logged_predictions": _make_edge_case_predictions(rng),
        "model_versions": _make_edge_case_models(),
    }


def _corrupt_rows(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    for i in rng.choice(len(rows), len(rows) // 100 + 1):
        rows[i][READINGS[rng.integers(len(READINGS))]] = (None, NAN, NAN, INF, -INF)[
            i % 5
        ]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_edge_case_samples() -> list[dict]:
    phases = (" Lift_Up\t", "\u00a0IDLE\u2003", "", None, "jump", "place_down\n")
    timestamps = (None, NAN, INF, -INF, -0.0, 0.0, 40.0)
    constant_channels = dict.fromkeys(CHANNELS, 0.1)
    null_columns = dict.fromkeys(LOGGED_COLUMNS[1:])
    return [
        *make_study(subjects=4, rows=400, orientation=True),
        *make_trial("long", 2_000, motion_phase=lambda i: phases[i // 70 % 6]),
        *make_trial(
            "long",
            make_ticks(300, 1),
            source_file="_sorts first.csv",
            subject_id="S0",
            rpe=INF,
        ),
        *make_trial(
            None,
            320,
            subject_id=None,
            timestamp_ms=lambda i: timestamps[i % 7],
            rpe=NAN,
        ),
        *make_trial(
            "stuck",
            420,
            timestamp_ms=5.0,
            load_level=' "7,5" kg \\ très ',
            **constant_channels,
        ),
        *make_trial(
            "stuck ", 210, label="Walk", label_quality="Clean", session_phase=None
        ),
        *make_trial("\U0001f600", 100, source_file="\U0001f600.csv", timestamp_ms=None),
        *make_trial(
            "\U0001f600",
            make_ticks(130, 2),
            source_file="\uff5e.csv",
            timestamp_ms=None,
        ),
        *make_trial(
            "late angle", 330, pitch_low=lambda i: 3.0 if i > 250 else None, rpe=3.0
        ),
        *make_trial("no angles", 240, rpe=6.0, **dict.fromkeys(ANGLES)),
        *make_trial("nothing", 205, **null_columns),
        *make_trial("single", 1),
    ]


def _make_edge_case_uploads() -> list[dict]:
    numbers = (
        " 1.5 ",
        "+.25",
        "5.",
        "1e-2",
        "1e999",
        "-INF",
        "+Infinity",
        "1d",
        "0x1A",
        "NAN",
    )
    numbers += ('"0,75"', '"2"', "", "NA", '"null"', " ", "\t1", "1 2", ".")
    texts = (
        '"a,b"',
        '"say ""hi"""',
        'mid"dle',
        '"open, never closed',
        " NA",
        '""',
        '"x"y',
        "a\rb",
    )
    lines = [make_csv_line(rpe=number) for number in numbers]
    lines += [make_csv_line(load_level=text) for text in texts]
    lines += [HEADER, " ", make_csv_line() + ",surplus", make_csv_line()[:30]]
    reversed_header = ",".join(f'"{name}"' for name in reversed(LOGGED_COLUMNS))
    uploads = [
        ("a/odd values.csv", 0, f"\ufeff\r\n{HEADER}\r\n\r\n" + "\r\n".join(lines)),
        (
            "a/倉庫/_hidden.csv",
            0,
            f"{reversed_header}\n{','.join(map(str, range(31)))}\n",
        ),
        (
            "_b/extra.csv",
            0,
            f"{HEADER},RPE,rpe,motion_phase\n{make_csv_line()},8,9, Idle \n",
        ),
        (
            "b/100%.csv",
            0,
            HEADER.replace(",label,", ", label,") + f"\n{make_csv_line()}",
        ),
        ("b/empty.csv", 0, ""),
        ("b/header only.csv", 0, HEADER + "\r"),
        ("b/shouting.CSV", 0, f"{HEADER}\n{make_csv_line()}"),
        ("shrinks.csv", 1, "\n".join([HEADER, *lines[:3]])),
        ("breaks.csv", 1, f"{HEADER}\n{make_csv_line()}"),
        ("newest first.csv", 9, f"{HEADER}\n{make_csv_line(label='new')}"),
        ("shrinks.csv", 1, f"{HEADER}\n{make_csv_line(label='revised')}"),
        ("breaks.csv", 2, "trial_id\nlost"),
        (
            "newest first.csv",
            3,
            f"{HEADER}\n{make_csv_line(label='old')}\n{make_csv_line()}",
        ),
        ("notes.txt", 0, "not a recording"),
        ("b/copy.csv.bak", 0, f"{HEADER}\n{make_csv_line()}"),
    ]
    return [
        dict(
            upload_id=i,
            file_path=path,
            modified_at=BASE_TIME + timedelta(days),
            content=content,
        )
        for i, (path, days, content) in enumerate(uploads)
    ]


def _make_edge_case_readings(rng: np.random.Generator) -> list[dict]:
    readings = make_live_readings("steady", 900, 0) + make_live_readings(
        None, 420, 1_000, 1.0
    )
    readings += make_live_readings("brief", 230, 2_000, 0.02) + make_live_readings(
        "tied", 90, 3_000, 0.0
    )
    delays = (-30, 20, 59.999999, 60, 60.000001, 900)
    for reading in readings:
        if rng.random() < 0.1:
            reading["received_at"] = reading["event_time"] + timedelta(
                0, rng.choice(delays)
            )
        if rng.random() < 0.1:
            reading["subject_id"] = None
    readings = _corrupt_rows(readings, rng)
    return readings + readings[:60]


def _make_edge_case_requests(rng: np.random.Generator) -> list[dict]:
    windows = [
        None,
        [],
        [None],
        [None] * 20,
        make_ticks(30) + [None],
        make_ticks(1) * 40,
    ]
    windows += [
        _corrupt_rows(make_ticks(count, count), rng)
        for count in (1, 2, 3, 4, 15, 16, 25, 75, 601)
    ]
    windows += [make_ticks(200), make_ticks(200)]
    return [
        dict(
            window_id=2 * i + offset, posted_at=BASE_TIME, request=request, ticks=window
        )
        for i, window in enumerate(windows)
        for offset, request in enumerate(("posture", "degradation"))
    ]


def _make_edge_case_predictions(rng: np.random.Generator) -> list[dict]:
    options = {
        "model_id": (1, 1, 2, 99),
        "split_name": ("validation", "test", "Test ü"),
        "motion_phase": ("idle", "lift_up", None),
        "true_class": ("a", "a", "b", 'c,"d"', None),
        "predicted_class": ("a", "b", "e"),
        "probabilities": (
            [0.2, 0.3, 0.4, 0.1],
            [0.0, 1.5, NAN, -1.0],
            [None, INF],
            [],
            None,
        ),
    }
    return [
        {"prediction_id": i}
        | {name: values[rng.integers(len(values))] for name, values in options.items()}
        for i in range(300)
    ]


def _make_edge_case_models() -> list[dict]:
    feature_cols = [
        "pitch_up_mean",
        "gone",
        "acc_up_x_max",
        None,
        "rpe",
        "acc_up_x_max",
        "JERK_UP_MAX",
    ]
    model_specs = [
        (["a", "b", "z"], feature_cols),
        (["b", None, "a", "b"], []),
        ([], feature_cols[:1]),
    ]
    return [
        dict(
            model_id=i + 1,
            variant="raw",
            n_estimators=10,
            classes=classes,
            feature_cols=names,
        )
        for i, (classes, names) in enumerate(model_specs)
    ]
