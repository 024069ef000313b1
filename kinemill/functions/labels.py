"""SQL expressions for sample and window labels."""

from kinemill.functions.numbers import finite
from kinemill.functions.sql import literal
from kinemill.schema import LABEL_TO_CLASS, MOTION_PHASES, UNKNOWN

# Only windows that an annotator marked as clean are used to train or evaluate a model.
HAS_CLEAN_LABEL = "label_quality = 'clean'"


def motion_phase(raw_phase: str) -> str:
    """Normalize a phase's case and surrounding whitespace. Unrecognized values become `UNKNOWN`."""
    vocabulary = ", ".join(map(literal, MOTION_PHASES))
    phase_pattern = literal(rf"(?U)\A\s*({'|'.join(MOTION_PHASES)})\s*\z")
    return f"""CASE
        WHEN {raw_phase} IN ({vocabulary}) THEN {raw_phase}
        WHEN lower({raw_phase}) RLIKE {phase_pattern} THEN regexp_extract(lower({raw_phase}), {phase_pattern})
        ELSE '{UNKNOWN}'
    END"""


def encode_phase(phase: str) -> str:
    """Encode a normalized motion phase as an integer, which is cheaper to shuffle and compare."""
    branches = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(MOTION_PHASES)
    )
    return f"CASE {phase} {branches} ELSE {MOTION_PHASES.index(UNKNOWN)} END"


def dominant_phase_aggs(
    phase_code: str, position: str, weight: str = "1"
) -> dict[str, str]:
    """Build aggregates for the most frequent phase and its share. Ties go to the earliest phase."""
    phase_counts = ", ".join(
        f"""struct(-sum(IF({phase_code} = {code}, {weight}, 0)) AS negated_rows,
                   min(IF({phase_code} = {code}, {position}, NULL)) AS first_seen,
                   '{name}' AS name)""" for code, name in enumerate(MOTION_PHASES)
    )
    dominant_phase = f"least({phase_counts})"
    return {
        "motion_phase": f"{dominant_phase}.name",
        "motion_phase_purity": f"-{dominant_phase}.negated_rows / sum({weight})",
    }


def train_class(label: str) -> str:
    """Map an activity label to its training class, or null if it has none."""
    branches = " ".join(
        f"WHEN '{name}' THEN '{target}'" for name, target in LABEL_TO_CLASS.items()
    )
    return f"CASE {label} {branches} END"


def exertion_band(rpe: str) -> str:
    """Bucket perceived exertion (RPE) for comparison with scores. Not used for training."""
    return f"""CASE
        WHEN {finite(rpe)} IS NULL THEN '{UNKNOWN}'
        WHEN {rpe} <= 3 THEN 'fresh'
        WHEN {rpe} <= 6 THEN 'medium_fatigue'
        ELSE 'fatigue_like'
    END"""
