"""Run a job from the command line, with `python -m kinemill` or `spark-submit`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from kinemill.plans import (
    both_models,
    datasets,
    degradation,
    evaluation,
    features,
    ingest,
    live,
    people,
    posture,
    profiles,
    signals,
    spectra,
    training,
)
from kinemill.session import start_session
from kinemill.settings import Settings

_JOB_MODULES = (
    training,
    ingest,
    profiles,
    signals,
    spectra,
    features,
    datasets,
    posture,
    degradation,
    both_models,
    people,
    evaluation,
    live,
)
_MAX_DISPLAY_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public `kinemill.plans` functions that take `spark` first and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    return (
        signature.return_annotation is DataFrame
        and next(iter(signature.parameters)) == "spark"
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Settings)]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(valid_names)}"
        )
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="kinemill",
        description="Posture and movement-degradation analytics for wearable motion sensors.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=discover_jobs(), metavar="job")
    parser.add_argument(
        "folder", help="the folder of Parquet tables, or of logger CSV files"
    )
    parser.add_argument(
        "--output-dir", help="where the job keeps its tables, reports and models"
    )
    parser.add_argument(
        "--model-dir", help="the output folder of an earlier training job"
    )
    parser.add_argument(
        "--result", help="a new folder for the result as Parquet; else it is shown"
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="change a setting, as in seed=7 or tree_counts=[50,100]",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job, and write or display its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    options = {
        "output_dir": args.output_dir,
        "model_dir": args.model_dir,
        "settings": args.set and Settings(**dict(args.set)),
    }
    job_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(start_session(), args.folder, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
