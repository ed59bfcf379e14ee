"""Intermediate tables in the cluster's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthwise.sources.tables import new_output_dir


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = "1000"  # texts that Spark hands to Python at once, so that a batch of long ones stays small


class Stored:
    """A table written once; `frame` reads it back and `drop` removes it when nothing needs it any more."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = new_output_dir(self.spark, name)
        before = self.spark.conf.get(BATCH)
        self.spark.conf.set(BATCH, TEXTS)
        try:
            df.write.parquet(self.path)
        finally:
            self.spark.conf.set(BATCH, before)
        self.frame = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back."""
    return Stored(df, name).frame


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for shuffles that must not be coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
