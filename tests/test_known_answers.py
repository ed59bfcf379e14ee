"""Small tables built by the tests, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import efficiency as ef
from monthwise.operators import forecast as fc


@pytest.fixture(scope="module")
def eff(spark):
    c = [100.0, 100.0, 50.0, 50.0, 25.0]
    v = [100.0, 200.0, 100.0, 150.0, 100.0]
    rows = [("S", 2023, m + 1, dt.date(2023, m + 1, 1), c[m], v[m]) for m in range(5)]
    facts = spark.createDataFrame(
        [(s, "Nombre de consultants", y, m, d, cc) for s, y, m, d, cc, _ in rows]
        + [(s, "Nombre de consultations", y, m, d, vv) for s, y, m, d, _, vv in rows]
        # A month with no consultants keeps its row with a null ratio.
        + [("S", "Nombre de consultants", 2023, 6, dt.date(2023, 6, 1), 0.0),
           ("S", "Nombre de consultations", 2023, 6, dt.date(2023, 6, 1), 40.0)],
        "site_code string, service string, year int, month int, date date, value double",
    )
    return ef.monthly_efficiency(facts)


def test_ratios_and_zero_consultants(eff):
    got = {r.month: r.efficiency for r in eff.collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 2.0, 4: 3.0, 5: 4.0, 6: None}


def test_stats(eff):
    r = ef.efficiency_stats(eff).first()
    assert r.months == 5 and r.mean_efficiency == pytest.approx(2.4)
    assert r.std_efficiency == pytest.approx(1.140175, abs=1e-6) and r.cv == pytest.approx(0.475073, abs=1e-6)


def test_bands(eff):
    sigma = {r.month: r.band for r in ef.efficiency_outliers(eff).collect()}
    assert sigma == {1: "low", 2: "normal", 3: "normal", 4: "normal", 5: "high"}
    ratio = {r.month: r.band for r in ef.efficiency_outliers(eff, rule="ratio").collect()}
    assert ratio[4] == "high" and ratio[5] == "high"


def test_reallocation(eff):
    adj = {r.month: r.adjustment for r in ef.reallocation_monthly(eff).collect()}
    expected = {1: -58.3333, 2: -16.6667, 3: -8.3333, 4: 12.5, 5: 16.6667}
    assert all(adj[m] == pytest.approx(v, abs=1e-4) for m, v in expected.items())
    tot = ef.reallocation_total(eff).first()
    assert tot.current == 325 and tot.change == pytest.approx(-54.166667, abs=1e-6)


def test_potential_and_savings(eff):
    p = ef.improvement_potential(eff).first()
    assert p.best_efficiency == 4 and p.potential == pytest.approx(0.666667, abs=1e-6)
    m = ef.savings_modelled(eff).first()
    assert m.reduction == pytest.approx(108.333333, abs=1e-6) and m.annual_savings == pytest.approx(1_300_000)
    a = ef.savings_actual(eff).first()
    assert a.reduction == pytest.approx(162.5) and a.annual_savings == pytest.approx(1_950_000)
    q = ef.savings_percentile(eff).first()
    assert (q.pooled, q.target, q.potential) == (pytest.approx(2), pytest.approx(3), pytest.approx(0.5))
    assert q.annual_savings == pytest.approx(1_300_000)


def test_ensemble_renormalises_over_available_models(spark):
    rows = [("S", "x", "trend_seasonal", 1, dt.date(2024, 1, 1), 100.0, None, None, "ok"),
            ("S", "x", "arima", 1, dt.date(2024, 1, 1), 200.0, None, None, "ok"),
            ("S", "x", "forest", 1, dt.date(2024, 1, 1), 170.0, None, None, "ok"),
            ("S", "y", "trend_seasonal", 1, dt.date(2024, 1, 1), 100.0, None, None, "ok"),
            ("S", "y", "arima", 1, dt.date(2024, 1, 1), None, None, None, "failed"),
            ("S", "y", "forest", 1, dt.date(2024, 1, 1), 170.0, None, None, "ok"),
            ("S", "z", "arima", 1, dt.date(2024, 1, 1), None, None, None, "failed")]
    f = spark.createDataFrame(rows, fc.FORECAST_SCHEMA)
    got = {r.service: (r.yhat, r.status) for r in fc.ensemble(f).collect()}
    assert got["x"][0] == pytest.approx(151) and got["y"][0] == pytest.approx(130)
    assert got["z"] == (None, "failed")


def test_accuracy_leaves_out_zero_actuals(spark):
    d = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    f = spark.createDataFrame([("S", "x", "m", i + 1, d[i], y, None, None, "ok") for i, y in enumerate([110.0, 5.0, 40.0])],
                              fc.FORECAST_SCHEMA)
    held = spark.createDataFrame([("S", "x", d[i], a) for i, a in enumerate([100.0, 0.0, 50.0])],
                                 "site_code string, service string, date date, value double")
    r = fc.forecast_accuracy(f, held).first()
    assert r.mape == pytest.approx(15.0) and r.n == 2
