"""National facts, alerts, scorecards, staff transfers and the history of figures: what must always hold."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.history import facts_known_at, monthly_fact_history
from monthwise.plans import jobs
from monthwise.sources.tables import new_output_dir, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def national(spark, folder):
    return jobs.national_monthly_facts(spark, folder)


def test_values_add_up_to_both_inputs(spark, folder, national):
    inputs = [jobs.build_monthly_facts(spark, folder), jobs.workbook_monthly_facts(spark, folder)]
    expected = sum(t.agg(F.sum("value")).first()[0] for t in inputs)
    assert national.agg(F.sum("value")).first()[0] == pytest.approx(expected)
    assert national.groupBy("site_code", "service", "year", "month").count().where("count > 1").count() == 0


def test_history_reproduces_every_state(spark, folder):
    matrix = read_table(spark, folder, "report_matrix")
    out = new_output_dir(spark, "test-history")
    monthly_fact_history(matrix).write.parquet(out)
    history = spark.read.parquet(out)
    arrivals = sorted(r[0] for r in matrix.select("received_at").distinct().collect())
    for t in [arrivals[len(arrivals) * k // 5] for k in range(5)] + [arrivals[-1]]:
        then = matrix.where(F.col("received_at") <= F.lit(str(t)).cast("timestamp_ntz"))
        assert_same_rows(facts_known_at(history, str(t)).toPandas(), build_monthly_facts(then).toPandas())
    now = history.where("known_until is null").drop("known_from", "known_until")
    assert_same_rows(now.toPandas(), build_monthly_facts(matrix).select(*now.columns).toPandas())


def test_history_of_corrections(spark):
    """A figure that is corrected, repeated, withdrawn and reported again, all made up for the test."""
    months = ["janvier", "fevrier", "mars", "avril", "mai", "juin", "juillet", "aout", "septem", "octob", "novem", "decem"]
    texts = months + ["septembre", "octobre", "novembre", "decembre"]
    schema = "source string, delivery_id long, received_at timestamp_ntz, site_code string, row_idx long, service string, "
    sent = [("a/2020.csv", 1, 1, "5"), ("a/2020.csv", 2, 2, "7"), ("a/2020.csv", 3, 3, "7"), ("a/2020.csv", 4, 4, None), ("a/2020.csv", 5, 5, "7"),
            ("b/2020.csv", 6, 5, "1"), ("b/2020.csv", 7, 5, "2")]
    rows = [(s, d, None, "x", 0, "Toux", v, *[None] * 15, day) for s, d, day, v in sent]
    table = spark.createDataFrame(rows, schema + ", ".join(f"{c} string" for c in texts) + ", day int")
    table = table.withColumn("received_at", F.expr("make_timestamp_ntz(2021, 1, day, 0, 0, 0)")).drop("day")
    got = monthly_fact_history(table).orderBy("known_from").collect()
    assert [(r.known_from.day, r.known_until and r.known_until.day, r.value) for r in got] == [(1, 2, 5.0), (2, 4, 7.0), (5, None, 9.0)]
