"""Which delivery of each report file is current, and the rows it carries.

A file (`source`) may be delivered several times: a mid-year report later
replaced by the full year, or a corrected re-send. The delivery with the
latest `received_at` (ties to the larger `delivery_id`) is current. Some
deliveries were loaded twice, so their rows appear twice; a row is identified
by `(delivery_id, row_idx)` in the matrix and `(delivery_id, row_idx, col_idx)`
among workbook cells.

Resolution is an aggregate per source (partially aggregated before the
shuffle, so a source with very many rows costs no more than one row per
map task) followed by an equi-join on `delivery_id`; adaptive execution
broadcasts the small side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.expressions import file_name, report_year, year_from_source


def current_deliveries(rows: DataFrame) -> DataFrame:
    """(source, delivery_id, received_at) of the current delivery of every source in `rows`."""
    return rows.groupBy("source").agg(
        F.max_by(F.struct("delivery_id", "received_at"), F.struct("received_at", "delivery_id")).alias("c")
    ).select("source", F.col("c.delivery_id").alias("delivery_id"), F.col("c.received_at").alias("received_at"))


def current_rows(rows: DataFrame, row_keys: list[str]) -> DataFrame:
    """Rows of the current delivery of each source, a row repeated under the same keys counted once."""
    cur = current_deliveries(rows).select("source", "delivery_id")
    return rows.join(cur, ["source", "delivery_id"], "left_semi").dropDuplicates(["delivery_id", *row_keys])


def current_matrix_rows(matrix: DataFrame) -> DataFrame:
    """Current, de-duplicated rows of the CSV report matrix, with `year` from the file name."""
    return current_rows(matrix, ["row_idx"]).withColumn("year", report_year(matrix))


def current_cells(cells: DataFrame) -> DataFrame:
    """Current, de-duplicated cells of the workbook deliveries."""
    return current_rows(cells, ["row_idx", "col_idx"])


def latest_deliveries(uploads: DataFrame, cells: DataFrame, matrix: DataFrame) -> DataFrame:
    """One row per delivered file: current delivery, number of deliveries and readability."""
    notices = uploads.select("source", "delivery_id", "received_at", "site_code", "file_format").dropDuplicates(
        ["delivery_id"]
    )
    per_source = notices.groupBy("source").agg(
        F.max_by(
            F.struct("delivery_id", "received_at", "site_code", "file_format"),
            F.struct("received_at", "delivery_id"),
        ).alias("c"),
        F.count_distinct("delivery_id").alias("deliveries"),
    )
    with_content = (
        cells.select("delivery_id", F.lit("xlsx").alias("file_format"))
        .union(matrix.select("delivery_id", F.lit("csv")))
        .distinct()
        .withColumn("readable", F.lit(True))
    )
    out = per_source.select(
        "source",
        F.col("c.site_code").alias("site_code"),
        F.col("c.file_format").alias("file_format"),
        F.col("c.delivery_id").alias("current_delivery_id"),
        F.col("c.received_at").alias("received_at"),
        "deliveries",
        (F.col("deliveries") - 1).alias("superseded"),
    )
    out = out.join(
        with_content.withColumnRenamed("delivery_id", "current_delivery_id"), ["current_delivery_id", "file_format"], "left"
    )
    return out.select(
        "source", "site_code", "file_format", "current_delivery_id", "received_at", "deliveries", "superseded",
        F.coalesce("readable", F.lit(False)).alias("readable"),
    )


def report_year_by_source(uploads: DataFrame) -> DataFrame:
    """Each delivered file's report year, read from its file name only."""
    return uploads.select("source").distinct().select(
        "source", file_name("source").alias("file_name"), year_from_source("source").alias("year")
    )


def late_report_deliveries(uploads: DataFrame, grace_days: int = 90) -> DataFrame:
    """Deliveries that arrived more than `grace_days` after the end of their report year.

    `days_after` counts whole days from 1 January of the following year; a
    delivery is a re-send when its file had an earlier delivery.
    """
    d = uploads.select("delivery_id", "source", "site_code", "received_at").dropDuplicates(["delivery_id"])
    d = d.withColumn("year", year_from_source("source")).where(F.col("year").isNotNull())
    first = d.groupBy("source").agg(F.min(F.struct("received_at", "delivery_id")).alias("first"))
    d = d.withColumn(
        "year_end", F.make_timestamp_ntz(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    )
    secs = F.expr("timestampdiff(MICROSECOND, year_end, CAST(received_at AS TIMESTAMP_NTZ))")
    d = d.withColumn("days_after", F.floor(secs / 86400000000).cast("int"))
    d = d.join(first, "source")
    is_resend = F.struct("received_at", "delivery_id") != F.col("first")
    return d.where(F.col("days_after") > grace_days).select(
        "delivery_id", "source", "site_code", "year", "received_at", "days_after", is_resend.alias("is_resend")
    )
