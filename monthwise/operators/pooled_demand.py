"""One demand model for the series of all facilities together.

Series differ in size by orders of magnitude, so the model learns how a month compares with the level of its series before it:
values are divided by that level, and rows count by it, so that errors weigh as they do in patients. The fit is a linear
regression with Huber's loss, which single mistyped values do not sway; Spark ML runs it over all partitions at once.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.forecast import FEATURES, SERIES, forecast_features


def _scaled(features: DataFrame) -> DataFrame:
    """Predictors relative to `level`, the largest of the recent values; a series at rest has level 1."""
    level = F.greatest("lag1", "lag2", "ma3", F.lit(1.0))
    scaled = features.withColumn("level", level)
    relative = {c: F.col(c) / F.col("level") for c in ("lag1", "lag2", "ma3")}
    years = F.least(F.col("trend") / 12, F.lit(20.0))
    names = [f"x_{c}" for c in FEATURES]
    scaled = scaled.select("*", *((relative.get(c, years if c == "trend" else F.col(c))).alias(n) for c, n in zip(FEATURES, names)))
    return VectorAssembler(inputCols=names, outputCol="x").transform(scaled).drop(*names)


def fit_demand(features: DataFrame) -> LinearRegressionModel:
    """Fit the next month of all series at once, from causal features with their `value`."""
    rows = _scaled(features).withColumn("share", F.col("value") / F.col("level"))
    fit = LinearRegression(featuresCol="x", labelCol="share", weightCol="level", loss="huber", epsilon=1.1, maxIter=100)
    return fit.fit(rows.select("x", "share", "level"))


def predict_demand(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Add `yhat`, never below zero, to causal features."""
    predicted = model.setPredictionCol("share").transform(_scaled(features))
    return predicted.withColumn("yhat", F.greatest(F.col("share") * F.col("level"), F.lit(0.0))).drop("x", "share", "level")


def pooled_demand(facts: DataFrame) -> DataFrame:
    """Next-month predictions for every month of the latest year, by a model trained on all years before it.

    Facts of a single year have nothing to train on and give no rows.
    """
    features = forecast_features(facts, causal=True)
    latest = facts.agg(F.max(F.year("date"))).first()[0]
    columns = [*SERIES, "date", "lag1", "lag2", "ma3", "value"]
    earlier = features.where(F.year("date") < F.lit(latest))
    if latest is None or not earlier.head(1):
        return features.where("false").select(*columns, F.lit(0.0).alias("yhat"))
    return predict_demand(fit_demand(earlier), features.where(F.year("date") == latest)).select(*columns, "yhat")
