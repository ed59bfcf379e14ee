"""The end-to-end runs produce their tables over the smallest scale."""

import os

import pytest

from monthwise.plans import jobs


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_batch_analysis_summarises_every_facility_year(spark, small_dir):
    out = jobs.analyse_activity_batch(spark, small_dir).toPandas()
    facts = jobs.build_monthly_facts(spark, small_dir).select("site_code", "year").distinct().count()
    assert len(out) == facts
    assert (out.months.between(1, 12)).all() and (out.high_months >= 0).all()


def test_insights_carry_the_expected_metrics(spark, small_dir):
    out = jobs.insights_report(spark, small_dir).toPandas()
    assert {"expected_change", "series_forecast", "mean_efficiency", "improvement_potential",
            "annual_savings"} <= set(out.metric)
    assert list(out.columns) == ["site_code", "year", "service", "metric", "value"]


def test_dashboard_sections(spark, small_dir):
    out = jobs.activity_dashboard_report(spark, small_dir).toPandas()
    assert {"family_kpis", "category_share", "demand_total", "demand_trend", "family_forecast", "efficiency", "savings"} <= set(out.section)
    shares = out[out.section == "category_share"].groupby(["site_code", "year"]).value.sum()
    assert ((shares - 1).abs() < 1e-9).all()


def test_export_manifest_counts_what_was_written(spark, small_dir):
    out = {r.dataset: r.rows for r in jobs.export_results(spark, small_dir).collect()}
    assert set(out) == {"raw", "monthly", "forecasts", "efficiency", "kpis"}
    assert out["monthly"] == jobs.build_monthly_facts(spark, small_dir).count()
