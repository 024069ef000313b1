"""Predefined jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the Parquet tables in `kinemill.schema.TABLE_SCHEMAS`. Jobs that write files
also take an `output_dir`, which defaults to a scratch directory in shared storage.
"""
