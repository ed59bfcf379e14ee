"""The central monthly fact table: one value per facility, indicator, year and month.

A CSV report matrix has one line per indicator and one text column per month.
The build keeps the current delivery of each file and the cells that read as
plain numbers, adds up the values of every current line of a facility,
indicator and year (a facility may send several files per year, such as one
per hospital ward), and then turns the twelve months into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.constants import MATRIX_FULL_COLUMNS, MATRIX_SHORT_COLUMNS
from monthwise.functions.expressions import clean_label, has_label, plain_number, report_year, with_calendar
from monthwise.operators.deliveries import current_deliveries, current_matrix_rows

FACT_COLUMNS = ["site_code", "service", "year", "month", "date", "month_name", "quarter", "semester", "value"]
FACT_SCHEMA = (
    "site_code string, service string, month int, date date, month_name string, quarter string, "
    "semester string, value double, year int"
)
YEAR_KEY = ["site_code", "service", "year"]
MONTHS = [f"m{m}" for m in range(1, 13)]


def month_texts() -> list[Column]:
    """The text of months 1 to 12 of a matrix line: the short-name column, else the full-name column (months 9-12)."""
    full = {m: [F.col(c)] for m, c in MATRIX_FULL_COLUMNS.items()}
    return [F.coalesce(F.col(short), *full.get(m, [])) for m, short in enumerate(MATRIX_SHORT_COLUMNS, start=1)]


def _by_month(columns: list[Column], name: str) -> Column:
    """One row for each month, from twelve columns."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("month"), c.alias(name)) for m, c in enumerate(columns, start=1)]))


def month_text_cells(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot a matrix to (keep..., month, text): one row per month and line."""
    return rows.select(*keep, _by_month(month_texts(), "text"))


def monthly_rows(years: DataFrame) -> DataFrame:
    """Unpivot one row per facility, indicator and year (`m1` to `m12`) to one row per month that has a value."""
    keep = [c for c in years.columns if c not in MONTHS]
    return years.select(*keep, _by_month([F.col(m) for m in MONTHS], "value")).where(F.col("value").isNotNull())


def labelled_matrix_rows(matrix: DataFrame) -> DataFrame:
    """Current, de-duplicated matrix lines with a cleaned, non-empty label in `service`."""
    rows = current_matrix_rows(matrix).where(has_label("service")).withColumn("service_raw", F.col("service"))
    return rows.withColumn("service", clean_label("service_raw"))


def monthly_values(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Counted month cells of labelled lines: (keep..., month, value)."""
    cells = month_text_cells(rows, keep)
    return cells.select(*keep, "month", plain_number("text").alias("value")).where(F.col("value").isNotNull())


def yearly_facts(matrix: DataFrame) -> DataFrame:
    """(site_code, service, year, m1..m12) from CSV report matrices, current deliveries only; months without a number are null.

    Repeated lines (same delivery_id and row_idx) are identical copies and count once. A line stays one row until all lines are
    added up, so that keys are shuffled and held in memory once a year instead of once a month. Both aggregates are
    hash aggregates and share one shuffle on a key that no single file can make hot.
    """
    cur = current_deliveries(matrix).select("source", "delivery_id")
    rows = matrix.join(cur, ["source", "delivery_id"], "left_semi").withColumn("year", report_year(matrix))
    rows = rows.where(F.col("year").isNotNull() & has_label("service")).select(
        *YEAR_KEY, "delivery_id", "row_idx", *[plain_number(t).alias(m) for t, m in zip(month_texts(), MONTHS)]
    )
    rows = rows.where(F.coalesce(*MONTHS).isNotNull()).withColumn("service", clean_label("service")).repartition(*YEAR_KEY)
    once = rows.groupBy(*YEAR_KEY, "delivery_id", "row_idx").agg(*[F.max(m).alias(m) for m in MONTHS])
    return once.groupBy(*YEAR_KEY).agg(*[F.sum(m).alias(m) for m in MONTHS])


def build_monthly_facts(matrix: DataFrame) -> DataFrame:
    """Monthly fact table from CSV report matrices (current deliveries only)."""
    return with_calendar(monthly_rows(yearly_facts(matrix))).select(*FACT_COLUMNS)


def write_monthly_facts(facts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a monthly fact table as parquet partitioned by year."""
    facts.write.mode(mode).partitionBy("year").parquet(path)


def read_monthly_facts(spark, path: str) -> DataFrame:
    """Read back a stored monthly fact table with its columns in their usual order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def delivery_month_values(matrix: DataFrame) -> DataFrame:
    """Monthly values of every delivery on its own: (source, delivery_id, service, month, value)."""
    rows = matrix.dropDuplicates(["delivery_id", "row_idx"])
    rows = rows.where(has_label("service")).withColumn("service", clean_label("service"))
    vals = monthly_values(rows, ["source", "delivery_id", "service"])
    return vals.groupBy("source", "delivery_id", "service", "month").agg(F.sum("value").alias("value"))
