"""Exceptions and warnings for invalid or insufficient input data."""

import warnings

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A file or table is missing a column that the job requires."""


class RejectedFilesError(MissingColumnsError):
    """Some files lack required columns. The message names a few, and `files` lists them all."""

    def __init__(self, message: str, files: DataFrame) -> None:
        super().__init__(message)
        self.files = files


class NotEnoughDataError(ValueError):
    """Too few usable windows remain to build a training set or fit a model."""


class DataWarning(UserWarning):
    """A non-fatal data issue makes the job's result less reliable or less complete."""


def warn(message: str) -> None:
    """Issue a `DataWarning`."""
    warnings.warn(message, DataWarning, stacklevel=2)
