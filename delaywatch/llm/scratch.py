"""Intermediate tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaywatch.session import new_run_dir


class Scratch:
    """Writes tables of one run as Parquet and reads them back.

    A written table cuts the lineage: what follows reads files, so a lost
    executor sends no task back to the source, and nothing is computed twice.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.made: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run has written and no longer needs."""
        if name in self.made:
            self.made.remove(name)
            jvm = self.spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
