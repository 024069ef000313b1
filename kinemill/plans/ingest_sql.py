"""DuckDB reference queries used to validate the ingest jobs."""

from kinemill.schema import (
    CHANNELS,
    LOGGED_COLUMNS,
    MOTION_PHASES,
    NUMERIC_COLUMNS,
    OPTIONAL_GROUPS,
    REQUIRED_COLUMNS,
)

_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in NUMERIC_COLUMNS
)
_NORMALIZED_PHASE = (
    r"lower(regexp_replace(motion_phase, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g'))"
)


def _clean_samples_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE (
        {_NAN_TO_NULL},
        coalesce(label, 'unknown') AS label,
        coalesce(session_phase, 'unknown') AS session_phase,
        coalesce(label_quality, 'unknown') AS label_quality,
        if({_NORMALIZED_PHASE} IN {MOTION_PHASES}, {_NORMALIZED_PHASE}, 'unknown') AS motion_phase)
    FROM {relation}"""


CLEAN_SAMPLES = _clean_samples_sql("imu_samples")

LEAN_SAMPLES = f"""
    SELECT * REPLACE ({_NAN_TO_NULL}, coalesce(label_quality, 'unknown') AS label_quality)
    FROM imu_samples WHERE trial_id IS NOT NULL"""

SUBJECT_TOTALS = f"""
    SELECT subject_id, count(*) AS row_count, count(DISTINCT trial_id) AS trial_count,
        sum(len(list_filter(cells, lambda x: x IS NULL)))::BIGINT AS missing_cells,
        sum(len(list_filter(cells, lambda x: isinf(x))))::BIGINT AS infinite_cells,
        sum(coalesce(length(load_level), 0))::BIGINT AS load_level_chars
    FROM (SELECT *, [{", ".join(CHANNELS)}] AS cells FROM ({CLEAN_SAMPLES}))
    GROUP BY subject_id"""


def _fields(line_expr: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: if(f[1] = '"',
            replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f))"""


_FILES = rf"""
    SELECT file_path, lines, coalesce({_fields("lines[1]")}, []) AS header,
        list_filter({list(REQUIRED_COLUMNS)}, lambda name: NOT list_contains(header, name))
            AS absent
    FROM (
        SELECT file_path,
            list_filter(
                list_transform(
                    string_split(regexp_replace(content, '^\x{{FEFF}}', ''), chr(10)),
                    lambda line: rtrim(line, chr(13))),
                lambda line: line <> '') AS lines
        FROM recording_files WHERE suffix(file_path, '.csv')
        QUALIFY row_number() OVER (
            PARTITION BY file_path ORDER BY modified_at DESC, upload_id DESC) = 1)"""

REQUIRED_COLUMNS_CHECK = f"""
    SELECT file_path, len(absent)::INT AS missing_count,
        coalesce(array_to_string(absent, ','), '') AS missing_columns, len(absent) = 0 AS accepted
    FROM ({_FILES})"""

_OPTIONAL_COLUMN_VALUES = ", ".join(
    f"('{name}', '{group}')"
    for group, names in OPTIONAL_GROUPS.items()
    for name in names
)
OPTIONAL_COLUMNS_AUDIT = f"""
    SELECT file_path, column_name, column_group
    FROM ({_FILES}) JOIN (VALUES {_OPTIONAL_COLUMN_VALUES}) optional(column_name, column_group)
        ON NOT list_contains(header, column_name)
    WHERE len(absent) = 0"""

_DATA_LINES = f"""
    SELECT file_path, header, absent, line_no,
        list_transform({_fields("line")}, lambda f:
            if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'), NULL, f))
            AS fields
    FROM (
        SELECT file_path, header, absent,
            unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS line_no
        FROM ({_FILES}))"""


def _number(field_expr: str) -> str:
    pattern = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *"
    cast_expr = f"try_cast(ltrim({field_expr}, ' +') AS DOUBLE)"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), {cast_expr}, NULL)"


def _cast_field(name: str) -> str:
    field_expr = f"fields[list_position(header, '{name}')]"
    return f"{_number(field_expr) if name in NUMERIC_COLUMNS else field_expr} AS {name}"


_PARSED = f"""
    SELECT {", ".join(map(_cast_field, LOGGED_COLUMNS))}, file_path AS source_file, line_no
    FROM ({_DATA_LINES})"""

INGESTED_SAMPLES = _clean_samples_sql(f"({_PARSED} WHERE len(absent) = 0)")

_UNKNOWN_IF_COLUMN_ABSENT = ", ".join(
    f"if('{name}' IN (FROM logged), {name}, 'unknown') AS {name}"
    for name in (
        "trial_id",
        "subject_id",
        "label",
        "risk_label",
        "session_phase",
        "load_level",
    )
)
LENIENTLY_INGESTED_SAMPLES = f"""
    WITH logged AS (SELECT unnest(header) FROM ({_FILES}))
    SELECT * REPLACE (
        {_UNKNOWN_IF_COLUMN_ABSENT}, coalesce(label_quality, 'unknown') AS label_quality)
    FROM ({_PARSED})"""

NUMERIC_COERCION_AUDIT = f"""
    SELECT column_name,
        count(*) FILTER (place IS NULL) AS absent_count,
        count(*) FILTER (place IS NOT NULL AND field IS NULL) AS blank_count,
        count(*) FILTER (isfinite(number)) AS finite_count,
        count(*) FILTER (isinf(number)) AS infinite_count,
        count(*) FILTER (field IS NOT NULL AND number IS NULL) AS junk_count
    FROM (
        SELECT column_name, list_position(header, column_name) AS place, fields[place] AS field,
            {_number("field")} AS number
        FROM (SELECT *, unnest({list(NUMERIC_COLUMNS)}) AS column_name FROM ({_DATA_LINES}))
        WHERE len(absent) = 0)
    GROUP BY column_name"""
