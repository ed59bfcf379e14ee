"""The choice among forecasting models and the model pooled over all series."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.forecast import forecast_features
from monthwise.operators.pooled_demand import pooled_demand
from monthwise.sources.tables import new_output_dir, read_table


@pytest.fixture(scope="module")
def facts(spark, sf_dir):
    path = new_output_dir(spark, "test-choice")
    build_monthly_facts(read_table(spark, sf_dir, "report_matrix")).write.parquet(path)
    return spark.read.parquet(path)


def naive_errors(facts):
    """(site_code, service) -> (mape, n) of last year's value over the three past half-years, in plain Python."""
    out = {}
    for key, s in facts.toPandas().sort_values("date").groupby(["site_code", "service"]):
        dates, values = [pd.Timestamp(d) for d in s["date"]], s["value"].tolist()
        errors = []
        for test in (1, 2, 3):
            cut = len(values) - 6 * test
            if len(values) < 18 or cut < 12:
                continue
            seen = dict(zip(dates[:cut], values[:cut]))
            for d, v in list(zip(dates, values))[cut : cut + 6]:
                guess = seen.get(d - pd.DateOffset(years=1))
                if v and guess is not None and d <= dates[cut - 1] + pd.DateOffset(months=6):
                    errors.append(abs(v - guess) / abs(v))
        if errors:
            out[key] = (100 * sum(errors) / len(errors), len(errors))
    return out


def test_pooled_model_looks_back_only(facts):
    predicted = pooled_demand(facts).cache()
    errors = predicted.agg(F.sum(F.abs(F.col("value") - F.col("yhat"))), F.sum(F.abs(F.col("value") - F.col("lag1")))).first()
    assert predicted.count() >= 400 and errors[0] < errors[1]
    month = predicted.agg(F.max("date")).first()[0].replace(month=4)
    later = facts.withColumn("value", F.when(F.col("date") >= month, F.col("value") * 7 + 100).otherwise(F.col("value")))
    until = lambda df: df.where(F.col("date") <= month).drop("value").toPandas()
    assert_same_rows(until(pooled_demand(later)), until(predicted))


def test_pooled_model_needs_an_earlier_year(facts):
    assert pooled_demand(facts.where("year = 2020")).count() == 0
    assert pooled_demand(facts.where("false")).count() == 0


def test_causal_features_leave_out_the_month_itself(facts):
    got = forecast_features(facts, causal=True).toPandas().sort_values(["site_code", "service", "date"])
    series = {k: s["value"].tolist() for k, s in facts.toPandas().sort_values("date").groupby(["site_code", "service"])}
    assert len(got) == sum(max(0, len(v) - 3) for v in series.values())
    for r in got.itertuples():
        v, t = series[r.site_code, r.service], r.trend
        assert (r.lag1, r.lag2, r.value) == (v[t - 1], v[t - 2], v[t]) and r.ma3 == pytest.approx(sum(v[t - 3 : t]) / 3)
