"""Rows that ordinary tables lack: constant ratios, unusual letters, empty tables, emptied reports."""

import datetime as dt

from monthwise.functions.expressions import clean_label
from monthwise.operators.deliveries import latest_deliveries
from monthwise.operators.efficiency import efficiency_outliers, efficiency_review
from monthwise.operators.facts import build_monthly_facts
from monthwise.plans import jobs
from monthwise.plans.reports import EXPORT_DATASETS, export_results
from monthwise.sources.tables import new_output_dir, read_table
from monthwise.streaming.report_stream import ReportStream, matrix_stream

DAY = dt.datetime(2020, 1, 1)


def _fits(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsIn")


def test_constant_ratio_is_normal(spark):
    rows = [("S", 2020, m, dt.date(2020, m, 1), 3.0, 7.0, 7.0 / 3.0) for m in range(1, 13)]
    eff = spark.createDataFrame(
        rows, "site_code string, year int, month int, date date, consultants double, consultations double, efficiency double"
    )
    for banded in (efficiency_outliers(eff), efficiency_review(eff)):
        assert {r.band for r in banded.collect()} == {"normal"}


def test_labels_come_in_composed_form(spark):
    labels = spark.createDataFrame([("\u212bngstr\u00f6m ",), ("e\u0301te\u0301",), ("plain",), (" ",), (None,)], "label string")
    assert [r[0] for r in labels.select(clean_label("label")).collect()] == ["\u00c5ngstr\u00f6m", "\u00e9t\u00e9", "plain", None, None]


def test_empty_matrix_exports_empty_tables(spark, sf_dir):
    nothing = read_table(spark, sf_dir, "report_matrix").limit(0)
    got = export_results(spark, nothing, new_output_dir(spark, "test-empty-export")).collect()
    assert {r.dataset: r.rows for r in got} == dict.fromkeys(EXPORT_DATASETS, 0)


def test_workbook_needs_cells_to_be_readable(spark):
    uploads = spark.createDataFrame(
        [("a.xlsx", 1, DAY, "S", "xlsx"), ("b.csv", 2, DAY, "S", "csv")],
        "source string, delivery_id long, received_at timestamp_ntz, site_code string, file_format string",
    )
    ids = spark.createDataFrame([(1,), (2,)], "delivery_id long")
    got = {r.source: r.readable for r in latest_deliveries(uploads, ids.limit(0), ids).collect()}
    assert got == {"a.xlsx": False, "b.csv": True}


def test_refused_workbooks_are_those_without_valid_coverage(spark, sf_dir):
    refused = {r.source for r in jobs.rejected_workbooks(spark, sf_dir).collect()}
    valid = {r.source for r in jobs.key_service_coverage(spark, sf_dir).where("valid").collect()}
    files = {r.source for r in jobs.latest_deliveries(spark, sf_dir).where("file_format = 'xlsx'").collect()}
    assert refused and valid and refused | valid == files and not refused & valid


def test_stream_removes_what_a_new_delivery_empties(spark, sf_dir):
    matrix = read_table(spark, sf_dir, "report_matrix")
    first = matrix.where("janvier is not null").limit(1).cache()
    source = first.first().source
    rows = matrix.where(matrix.source == source)
    folder, root = new_output_dir(spark, "test-empty-in"), new_output_dir(spark, "test-empty-state")
    rows.write.parquet(folder)
    state = ReportStream(spark, root)
    state.run(matrix_stream(spark, folder, matrix.schema), state.upsert_facts)
    assert state.facts().count() == build_monthly_facts(rows).count() > 0
    blank = {c: "cast(null as string)" for c, t in matrix.dtypes if t == "string" and c not in ("source", "site_code", "service")}
    newer = rows.selectExpr(
        *(f"{blank[c]} as {c}" if c in blank else "delivery_id + 1000000000 as delivery_id" if c == "delivery_id"
          else "received_at + interval 20 years as received_at" if c == "received_at" else c for c in matrix.columns)
    )
    newer.write.mode("append").parquet(folder)
    again = ReportStream(spark, root)  # as after a restart
    again.run(matrix_stream(spark, folder, matrix.schema), again.upsert_facts)
    assert again.facts().count() == 0
