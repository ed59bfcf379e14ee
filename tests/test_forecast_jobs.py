"""Laws of the forecasting jobs over the report tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from monthwise.operators import forecast as fc
from monthwise.operators.facts import build_monthly_facts
from monthwise.plans import jobs
from monthwise.sources.tables import read_table


@pytest.fixture(scope="module")
def facts(spark, sf_dir):
    return build_monthly_facts(read_table(spark, sf_dir, "report_matrix"))


@pytest.fixture(scope="module")
def all_series(spark, sf_dir):
    return jobs.forecast_all_series(spark, sf_dir).toPandas()


def test_models_respect_gates_and_steps(all_series, facts):
    elig = fc.forecast_eligibility(facts).toPandas().set_index(["site_code", "service"])
    for (site, service, model), g in all_series.groupby(["site_code", "service", "model"]):
        assert sorted(g.step) == [1, 2, 3, 4, 5, 6]
        e = elig.loc[(site, service)]
        assert e.eligible
        if model == "arima":
            assert e.arima_ok


def test_intervals_contain_forecasts(all_series):
    ok = all_series[(all_series.status == "ok") & all_series.model.isin(["trend_seasonal", "arima"])]
    assert len(ok) > 0
    assert (ok.lower <= ok.yhat + 1e-9).all() and (ok.yhat <= ok.upper + 1e-9).all()
    ar = ok[ok.model == "arima"].sort_values("step")
    for _, g in ar.groupby(["site_code", "service"]):
        assert np.all(np.diff((g.upper - g.lower).to_numpy()) >= -1e-6)


def test_ensemble_lies_between_models(all_series):
    models = all_series[(all_series.model != "ensemble") & (all_series.status == "ok")]
    lo = models.groupby(["site_code", "service", "step"]).yhat.min()
    hi = models.groupby(["site_code", "service", "step"]).yhat.max()
    ens = all_series[(all_series.model == "ensemble") & (all_series.status == "ok")].set_index(
        ["site_code", "service", "step"]).yhat
    assert len(ens) > 0
    assert ((ens >= lo.loc[ens.index] - 1e-9) & (ens <= hi.loc[ens.index] + 1e-9)).all()


def test_report_date_is_month_end(all_series):
    r = all_series.report_date.astype("datetime64[ns]")
    assert ((r + np.timedelta64(1, "D")).dt.day == 1).all()


def test_forest_stays_within_training_range(spark, facts):
    f = fc.fit_all_series(fc.series_values(facts), ["forest"]).where("status = 'ok'")
    rng = facts.groupBy("site_code", "service").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bad = f.join(rng, ["site_code", "service"]).where(
        (F.col("yhat") < F.greatest(F.lit(0.0), F.col("lo")) - 1e-9) | (F.col("yhat") > F.col("hi") + 1e-9))
    assert f.count() > 0 and bad.count() == 0


def test_importances_sum_to_one_or_zero(spark, sf_dir):
    imp = jobs.feature_importance(spark, sf_dir).toPandas()
    sums = imp.groupby(["site_code", "service"]).importance.sum()
    assert ((sums - 1).abs().lt(1e-9) | sums.eq(0)).all()
    assert (imp.groupby(["site_code", "service"]).size() == 6).all()


def test_partitioning_does_not_change_fits(spark, facts):
    v = fc.series_values(facts)
    a = fc.fit_all_series(v.repartition(3), partitions=5).toPandas()
    b = fc.fit_all_series(v.repartition(17).orderBy(F.rand(1)), partitions=13).toPandas()
    assert_same_rows(a, b)


def test_facilities_with_one_series_each_share_their_fits(spark):
    month = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("m")
    rows = spark.range(12).select(F.concat(F.lit("s"), "id").alias("site_code"), F.lit("visits").alias("service"), "id", month)
    values = rows.select("site_code", "service", F.add_months(F.lit("2020-01-01").cast("date"), F.col("m")).alias("date"),
                         (F.col("m") % 5 + F.col("id") / 3).alias("value"))
    fitted = fc.fit_all_series(values, partitions=2)
    assert "FlatMapGroupsInPandas" not in fitted._jdf.queryExecution().toString()
    alone = fc.fit_all_series(values.where("site_code = 's7'"), partitions=2).toPandas()
    both = fitted.where("site_code = 's7'").toPandas()
    order = ["model", "step"]
    assert both.sort_values(order).yhat.tolist() == alone.sort_values(order).yhat.tolist()


def test_holdout_accuracy_laws(spark, sf_dir):
    acc = jobs.forecast_accuracy_holdout(spark, sf_dir).toPandas()
    assert len(acc) > 0
    assert (acc.mape.dropna() >= 0).all()
    assert acc[acc.n == 0].mape.isna().all()
    assert set(acc.model) <= {"trend_seasonal", "arima", "forest", "ensemble"}


def test_family_forecast_rows(spark, sf_dir):
    fam = jobs.forecast_family_series(spark, sf_dir).toPandas()
    ok = fam[fam.status == "ok"]
    assert len(ok) > 0 and (ok.lower <= ok.yhat + 1e-9).all() and (ok.yhat <= ok.upper + 1e-9).all()
    assert (fam[fam.kind == "forecast"].groupby(["site_code", "family"]).size() == 6).all()


def test_horizons_share_one_fit(spark, sf_dir):
    got = jobs.forecast_family_series_horizon(spark, sf_dir).toPandas()
    assert len(got) > 0 and (got["step"] <= got["horizon"]).all() and set(got["horizon"]) == set(range(1, 13))
    ok = got[got["status"] == "ok"]
    assert (ok["lower"] <= ok["yhat"]).all() and (ok["yhat"] <= ok["upper"]).all()
    key = ["site_code", "family", "date"]
    assert (ok.groupby(key)["yhat"].nunique() == 1).all()
    dashboard = jobs.forecast_family_series(spark, sf_dir).where("kind = 'forecast' and status = 'ok'").toPandas()
    both = ok[ok["horizon"] == 6].merge(dashboard, on=key, suffixes=("", "_dashboard"))
    assert len(both) == len(dashboard) == (ok["horizon"] == 6).sum()
    assert ((both["yhat"] - both["yhat_dashboard"]).abs() <= 1e-6 * both["yhat"].abs()).all()
