"""Reading the report tables and naming shared output folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as `<folder>/<name>.parquet` (a file or a folder of parquet parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that must write intermediate or result tables put them there, so
    that the files survive the loss of any executor. Only a session that runs in a
    single local process may leave the setting out; it gets a scratch folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/monthwise-{name}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def keep_result(df: DataFrame, name: str, work_dir: str) -> DataFrame:
    """Store `df` in a fresh folder, then remove `work_dir`, which `new_output_dir` gave this run for what `df` reads."""
    spark = df.sparkSession
    out = new_output_dir(spark, name)
    df.write.parquet(out)
    remove_own(spark, work_dir)
    return spark.read.schema(df.schema).parquet(out)
