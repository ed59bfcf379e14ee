"""A Spark session configured for the report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "monthwise", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC time."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per Spark context).

    Operators that run Python on executors (the Unicode normaliser, the model
    fits) need it; the package is zipped and distributed with `addPyFile`.
    """
    import os
    import tempfile
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    fd, path = tempfile.mkstemp(prefix="monthwise-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*")):
            if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(path)
    _SHIPPED.add(key)
