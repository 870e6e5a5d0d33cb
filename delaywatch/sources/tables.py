"""Loading the tables a job reads from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so a job that needs
    two columns of ``report_lines`` reads only those.
    """
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files that a stream has written to ``path`` so far; no rows if it has written none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
