"""Demand forecasting for every indicator series at once.

A series is one `(site_code, service)` of the monthly fact table across years.
The relational steps (eligibility, gap filling, lag features, ensembles,
calendars, outlook and holdout accuracy) are plain DataFrame operations over
windows bounded by one series. The three model fits run in Python: the
series are shuffled by key, each becomes one row, and NumPy on the executors
fits many rows together, so thousands of series fit in parallel and a failed
fit only marks its own rows `failed`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.constants import DEFAULT_HORIZON, ENSEMBLE_WEIGHTS, MIN_HISTORY
from monthwise.models.arima import Arima111Fits
from monthwise.models.forest import Forest, Forests, recursive_forecasts, training_rows
from monthwise.models.trend_seasonal import TrendSeasonalFits

SERIES = ["site_code", "service"]
MODELS = ["trend_seasonal", "arima", "forest"]
FEATURES = ["month_sin", "month_cos", "trend", "lag1", "lag2", "ma3"]
FORECAST_SCHEMA = (
    "site_code string, service string, model string, step int, date date, yhat double, lower double, "
    "upper double, status string"
)
IMPORTANCE_SCHEMA = "site_code string, service string, feature string, importance double"
FORECAST_SCHEMA_COLUMNS = [c.split()[0] for c in FORECAST_SCHEMA.split(", ")]
FAMILY_SCHEMA = (
    "site_code string, family string, kind string, date date, yhat double, lower double, upper double, status string"
)


def series_values(facts: DataFrame, key: list[str] | None = None) -> DataFrame:
    """(key..., date, value) of every series, from a monthly table."""
    key = key or SERIES
    return facts.select(*key, "date", "value")


def forecast_eligibility(facts: DataFrame, h: int = DEFAULT_HORIZON, min_history: int = MIN_HISTORY) -> DataFrame:
    """Which models may run for each series, from its number of months and the horizon."""
    s = facts.groupBy(*SERIES).agg(
        F.count("*").alias("months"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    elig = F.col("months") >= min_history
    return s.select(
        *SERIES, "months", "first_date", "last_date", elig.alias("eligible"), elig.alias("trend_seasonal_ok"),
        (elig & (F.col("months") >= 2 * h)).alias("arima_ok"),
        (elig & (F.col("months") - 2 >= 4)).alias("forest_ok"),
    )


def regularize_monthly(facts: DataFrame) -> DataFrame:
    """One row per month between each series' first and last month; gaps get the series mean."""
    span = facts.groupBy(*SERIES).agg(
        F.min("date").alias("_a"), F.max("date").alias("_b"), F.avg("value").alias("_mean")
    )
    grid = span.select(*SERIES, "_mean", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    joined = grid.join(facts.select(*SERIES, "date", "value"), [*SERIES, "date"], "left")
    return joined.select(
        *SERIES, "date", F.coalesce("value", "_mean").alias("value"), F.col("value").isNull().alias("imputed")
    )


def forecast_features(facts: DataFrame, causal: bool = False) -> DataFrame:
    """The six forest predictors of every observed month after the first two of its series.

    `ma3` is the mean of a month and the two before it, which suits steps of a forecast that feed on each other. With `causal` it is the
    mean of the three months before, so that nothing about a month itself predicts it; the first three months then go.
    """
    w = Window.partitionBy(*SERIES).orderBy("date")
    ang = 2 * F.pi() * F.month("date") / 12
    mean_of, first = (w.rowsBetween(-3, -1), 3) if causal else (w.rowsBetween(-2, 0), 2)
    d = facts.select(*SERIES, "date", "value").select(
        *SERIES, "date",
        (F.row_number().over(w) - 1).cast("int").alias("trend"),
        F.sin(ang).alias("month_sin"), F.cos(ang).alias("month_cos"),
        F.lag("value", 1).over(w).alias("lag1"), F.lag("value", 2).over(w).alias("lag2"),
        F.avg("value").over(mean_of).alias("ma3"),
        "value",
    )
    return d.where(F.col("trend") >= first).select(*SERIES, "date", "trend", "month_sin", "month_cos", "lag1", "lag2",
                                                   "ma3", "value")


# --- model fits -----------------------------------------------------------------------------

FIT_TOGETHER = 64  # series whose grids fit in a core's cache
FORESTS_TOGETHER = 32
SERIES_AT_ONCE = 2000  # whose forecasts are held in memory before they go back to Spark


def _days(months: np.ndarray) -> np.ndarray:
    return months.astype("datetime64[M]").astype("datetime64[D]").astype(float)


def _regularized(months: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values on a complete monthly grid, gaps filled with the mean of the observed values."""
    full = np.full(months[-1] - months[0] + 1, float(np.mean(values)))
    full[months - months[0]] = values
    return full


def _trend_seasonal(months: list, values: list, h: int) -> np.ndarray:
    ahead = _days(np.stack([m[-1] + np.arange(1, h + 1) for m in months]))
    return np.stack(TrendSeasonalFits(_days(np.stack(months)), np.stack(values)).predict(ahead), axis=2)


def _arima(months: list, values: list, h: int) -> np.ndarray:
    return np.stack(Arima111Fits([_regularized(m, y) for m, y in zip(months, values)]).forecast(h), axis=2)


def _forest(months: list, values: list, h: int) -> np.ndarray:
    out = np.full((len(months), h, 3), np.nan)
    forests = Forests([training_rows(m % 12 + 1, y) for m, y in zip(months, values)])
    ahead = np.stack([m[-1] + np.arange(1, h + 1) for m in months]) % 12 + 1
    out[:, :, 0] = recursive_forecasts(forests, np.stack([y[-3:] for y in values]), np.array([len(y) for y in values]), ahead)
    return out


def _fitted(fit, months: list, values: list, h: int, together: int, alike_months: int = 12) -> np.ndarray:
    """(series, step, [yhat, lower, upper]) of one model; a series that cannot be fitted gets NaN and leaves the others alone.

    Up to `together` series share a fit, if their histories are equally long when counted in units of `alike_months`.
    """
    out = np.full((len(months), h, 3), np.nan)
    # The length of a history decides which series share a fit, so that a result does not depend on the neighbours.
    length = np.array([-(-len(m) // alike_months) for m in months], dtype=int)
    for n in np.unique(length):
        alike = np.flatnonzero(length == n)
        for at in np.array_split(alike, -(-len(alike) // together)):
            try:
                out[at] = fit([months[i] for i in at], [values[i] for i in at], h)
            except Exception:
                for i in at if len(at) > 1 else ():
                    try:
                        out[i] = fit([months[i]], [values[i]], h)[0]
                    except Exception:
                        continue
    return out


def fit_batch(months: list, values: list, models: list[str], h: int, weights: dict[str, float] | None = None) -> pd.DataFrame:
    """(at, model, step, date, yhat, lower, upper, status) of many series; `at` is a series' place in the batch.

    Each series is given by its months, counted from January 1970, and their values. Each model's gate applies; with
    `weights` the rows of the models' ensemble follow.
    """
    months, values = [np.asarray(m, dtype=np.int64) for m in months], [np.asarray(y, dtype=float) for y in values]
    n, last = np.array([len(m) for m in months], dtype=int), np.array([m[-1] for m in months], dtype=np.int64)
    steps = np.arange(1, h + 1)
    parts, total, weighted = [], np.zeros((len(months), h)), np.zeros((len(months), h))
    tried = np.zeros(len(months), dtype=bool)

    def emit(model: str, at: np.ndarray, found: np.ndarray) -> None:
        yhat, lower, upper = (np.where(np.isfinite(v), v, np.nan).ravel() for v in np.moveaxis(found, 2, 0))
        parts.append(pd.DataFrame({
            "at": np.repeat(at, h), "model": model, "step": np.tile(steps, len(at)).astype(np.int32),
            "date": (last[at][:, None] + steps).ravel().astype("datetime64[M]").astype("datetime64[s]"),
            "yhat": yhat, "lower": lower, "upper": upper, "status": np.where(np.isfinite(yhat), "ok", "failed"),
        }))

    for model, fit, gate, together, alike_months in (
        ("trend_seasonal", _trend_seasonal, n >= 2, FIT_TOGETHER, 1), ("arima", _arima, n >= 2 * h, FIT_TOGETHER, 12),
        ("forest", _forest, n - 2 >= 4, FORESTS_TOGETHER, 12),
    ):
        at = np.flatnonzero(gate)
        if model in models and len(at):
            found = _fitted(fit, [months[i] for i in at], [values[i] for i in at], h, together, alike_months)
            emit(model, at, found)
            tried[at] = True
            if weights:
                ok = np.isfinite(found[:, :, 0])
                total[at] += np.where(ok, weights[model], 0.0)
                weighted[at] += np.where(ok, weights[model] * found[:, :, 0], 0.0)
    if weights:
        at = np.flatnonzero(tried)
        yhat = np.divide(weighted, total, out=np.full(total.shape, np.nan), where=total > 0)[at]
        emit("ensemble", at, np.stack([yhat, np.full_like(yhat, np.nan), np.full_like(yhat, np.nan)], axis=2))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["at", *FORECAST_SCHEMA_COLUMNS[2:]])


def with_keys(found: pd.DataFrame, series: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """The rows of `fit_batch` with the key columns of their series; numbers that are missing become nulls."""
    keys = [c for c in columns if c not in found.columns]
    of = series[keys].iloc[found["at"].to_numpy(dtype=int)].reset_index(drop=True)
    out = pd.concat([of, found.reset_index(drop=True)], axis=1)[columns]
    out["date"] = pd.to_datetime(out["date"]).dt.date
    return out


def fit_all_series(values: DataFrame, models=tuple(MODELS), h: int = DEFAULT_HORIZON,
                   partitions: int | None = None, weights: dict[str, float] | None = None) -> DataFrame:
    """Fit the given models to every series of (site_code, service, date, value), in parallel.

    Only series with at least the minimum history reach Python. With `weights` the result
    also has the ensemble's rows, from the same single fit.
    """
    return fit_series_by(values, SERIES, models, h, partitions, weights)


def fit_series_by(values: DataFrame, key: list[str], models=tuple(MODELS), h: int = DEFAULT_HORIZON,
                  partitions: int | None = None, weights: dict[str, float] | None = None) -> DataFrame:
    """`fit_all_series` for series told apart by `key`, which starts with site_code and service."""
    models = list(models)
    series = whole_series(values, key, partitions)
    extra = series.select(*key[len(SERIES):]).schema
    schema = ", ".join([FORECAST_SCHEMA, *(f"{f.name} {f.dataType.simpleString()}" for f in extra)])
    columns = [*FORECAST_SCHEMA_COLUMNS, *extra.names]

    def fit(batches):
        for pdf in batches:
            for at in range(0, len(pdf), SERIES_AT_ONCE):
                some = pdf.iloc[at: at + SERIES_AT_ONCE]
                yield with_keys(fit_batch(some["months"], some["values"], models, h, weights), some, columns)

    # Series of all facilities of a partition are fitted together, however few each facility has.
    return series.mapInPandas(fit, schema)


def _fit_partitions(values: DataFrame, partitions: int | None) -> int:
    spark = values.sparkSession
    return partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def whole_series(values: DataFrame, key: list[str], partitions: int | None = None, min_history: int = MIN_HISTORY) -> DataFrame:
    """(key..., months, values) of the series with at least `min_history` distinct months, one row each.

    `months` counts from January 1970. Whole series in rows reach Python many at a time, so that they can be fitted together.
    The input of a fit is tiny next to its CPU cost, so adaptive execution would merge the shuffle into a handful of
    partitions; an explicit partition count keeps the fits spread out. By default it is the session's number of shuffle
    partitions, which is set to suit the data, and at least a few per core.
    """
    month = (12 * (F.year("date") - 1970) + F.month("date") - 1).alias("month")
    spread = values.select(*key, month, "value").repartition(_fit_partitions(values, partitions), key[0])
    rows = spread.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("month", "value"))).alias("rows"))
    enough = rows.where(F.size(F.array_distinct("rows.month")) >= min_history)
    return enough.select(*key, F.col("rows.month").alias("months"), F.col("rows.value").alias("values"))


def forest_importances(batches):
    for pdf in batches:
        rows = []
        for site, service, months, values in pdf[[*SERIES, "months", "values"]].itertuples(index=False, name=None):
            try:
                found = Forest(*training_rows(months % 12 + 1, values)).importances
            except Exception:
                continue
            rows += [(site, service, f, float(v)) for f, v in zip(FEATURES, found)]
        yield pd.DataFrame(rows, columns=[*SERIES, "feature", "importance"])


def feature_importance(values: DataFrame) -> DataFrame:
    """Normalised impurity-decrease importance of the six predictors in each series' forest."""
    return whole_series(values, SERIES).mapInPandas(forest_importances, IMPORTANCE_SCHEMA)


# --- combining and reporting ------------------------------------------------------------------


def ensemble(forecasts: DataFrame, weights: dict[str, float] = ENSEMBLE_WEIGHTS) -> DataFrame:
    """Weighted mean per series and step over the models with status 'ok', weights renormalised.

    A step where no model succeeded gets status 'failed' and a null forecast.
    """
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    ok = (F.col("status") == "ok") & F.col("yhat").isNotNull()
    wt = F.when(ok, F.element_at(w, F.col("model")))
    g = forecasts.groupBy(*SERIES, "step", "date").agg(
        F.sum(wt * F.col("yhat")).alias("_num"), F.sum(wt).alias("_den")
    )
    yhat = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))
    return g.select(
        *SERIES, F.lit("ensemble").alias("model"), "step", "date", yhat.alias("yhat"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.when(yhat.isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
    )


def with_report_date(forecasts: DataFrame) -> DataFrame:
    """Add report_date, the last day of each step's month."""
    return forecasts.withColumn("report_date", F.last_day("date"))


def stand_in_forecasts(facts: DataFrame, h: int, min_history: int = MIN_HISTORY) -> DataFrame:
    """Simple per-series forecasts with known values, one row per model and step.

    trend_seasonal: mean of the last 12 values; arima: the last value, only when
    the series has at least 2h months; forest: mean of the last 3 values.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.col("date").desc())
    r = facts.select(*SERIES, "date", "value").withColumn("_k", F.row_number().over(w))
    g = r.groupBy(*SERIES).agg(
        F.count("*").alias("_n"), F.max("date").alias("_last"),
        F.avg(F.when(F.col("_k") <= 12, F.col("value"))).alias("trend_seasonal"),
        F.max(F.when(F.col("_k") == 1, F.col("value"))).alias("arima"),
        F.avg(F.when(F.col("_k") <= 3, F.col("value"))).alias("forest"),
    ).where(F.col("_n") >= min_history)
    models = F.array(
        F.struct(F.lit("trend_seasonal").alias("model"), F.col("trend_seasonal").alias("yhat")),
        F.struct(F.lit("arima").alias("model"), F.when(F.col("_n") >= 2 * h, F.col("arima")).alias("yhat")),
        F.struct(F.lit("forest").alias("model"), F.col("forest").alias("yhat")),
    )
    d = g.select(*SERIES, "_last", F.inline(models)).where(F.col("yhat").isNotNull())
    d = d.select(*SERIES, "_last", "model", "yhat", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    return d.select(
        *SERIES, "model", "step", F.add_months("_last", F.col("step")).alias("date"), "yhat",
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.lit("ok").alias("status"),
    )


def forecast_ensemble_table(stand_ins: DataFrame, weights: dict[str, float] = ENSEMBLE_WEIGHTS) -> DataFrame:
    """(site_code, service, step, date, yhat, models): the weighted combination and how many models it used."""
    e = ensemble(stand_ins, weights)
    used = stand_ins.where(F.col("status") == "ok").groupBy(*SERIES, "step").agg(F.count("*").cast("int").alias("models"))
    return e.join(used, [*SERIES, "step"]).select(*SERIES, F.col("step").cast("int").alias("step"), "date", "yhat", "models")


def forecast_calendar(ens: DataFrame) -> DataFrame:
    """Report rows: each step dated the last day of its month, as text, with year and month."""
    d = F.last_day("date")
    return ens.select(
        *SERIES, "step", F.date_format(d, "yyyy-MM-dd").alias("report_date"), F.year(d).alias("year"),
        F.month(d).alias("month"), F.col("yhat").alias("value"),
    )


def outlook_vs_mean(ens: DataFrame, facts: DataFrame) -> DataFrame:
    """Change of the first ensemble step against the series' historical mean."""
    first = ens.where(F.col("step") == 1).select(*SERIES, F.col("yhat").alias("next_forecast"))
    hist = facts.groupBy(*SERIES).agg(F.avg("value").alias("history_mean"))
    d = first.join(hist, SERIES)
    change = F.when(F.col("history_mean") != 0,
                    (F.col("next_forecast") - F.col("history_mean")) / F.col("history_mean"))
    return d.select(*SERIES, "next_forecast", "history_mean", change.alias("change"))


def outlook_vs_last(ens: DataFrame, facts: DataFrame, step: int | None = None) -> DataFrame:
    """Change from the last observation to the forecast at `step` (default: the last step)."""
    if step is None:
        pick = ens.groupBy(*SERIES).agg(F.max_by(F.struct("step", "yhat"), "step").alias("_s"))
    else:
        pick = ens.where(F.col("step") == step).groupBy(*SERIES).agg(F.first(F.struct("step", "yhat")).alias("_s"))
    last = facts.groupBy(*SERIES).agg(F.max_by("value", "date").alias("last_value"))
    d = pick.join(last, SERIES).select(
        *SERIES, F.col("_s.step").cast("int").alias("step"), F.col("_s.yhat").alias("forecast"), "last_value"
    )
    change = F.when(F.col("last_value") != 0, (F.col("forecast") - F.col("last_value")) / F.col("last_value"))
    return d.withColumn("change", change)


# --- holdout accuracy ---------------------------------------------------------------------------


def holdout_split(facts: DataFrame, holdout: int = DEFAULT_HORIZON, min_months: int = 18) -> tuple[DataFrame, DataFrame]:
    """(training, held_out) rows of the series with at least `min_months` observed months."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("date").desc())
    d = facts.select(*SERIES, "date", "value").withColumn("_k", F.row_number().over(w)).withColumn(
        "_n", F.count("*").over(Window.partitionBy(*SERIES))
    ).where(F.col("_n") >= min_months)
    return d.where(F.col("_k") > holdout).drop("_k", "_n"), d.where(F.col("_k") <= holdout).drop("_k", "_n")


def forecast_accuracy(forecasts: DataFrame, held_out: DataFrame) -> DataFrame:
    """MAPE per series and model over held-out months matched by date, leaving out zero actuals."""
    f = forecasts.where(F.col("status") == "ok").select(*SERIES, "model", "date", "yhat")
    a = held_out.where(F.col("value") != 0).select(*SERIES, "date", F.col("value").alias("actual"))
    ape = F.abs(F.col("actual") - F.col("yhat")) / F.abs(F.col("actual"))
    return f.join(a, [*SERIES, "date"], "left").groupBy(*SERIES, "model").agg(
        (100 * F.avg(ape)).alias("mape"), F.count("actual").alias("n")
    )


def holdout_accuracy(facts: DataFrame) -> DataFrame:
    """MAPE of every model and the ensemble on the last months of each long series, fitted without them."""
    train, held = holdout_split(facts)
    return forecast_accuracy(fit_all_series(train, weights=ENSEMBLE_WEIGHTS), held)


def all_series_forecasts(facts: DataFrame) -> DataFrame:
    """Model and ensemble forecasts of every eligible series, with report dates."""
    fitted = fit_all_series(series_values(facts), weights=ENSEMBLE_WEIGHTS)
    return with_report_date(fitted).select(
        *SERIES, "model", "step", "date", "report_date", "yhat", "lower", "upper", "status"
    )


def _family_fits(pdf: pd.DataFrame, h: int) -> pd.DataFrame:
    """Fitted history and forecast of every family series of a batch."""
    whole = [np.r_[m, m[-1] + np.arange(1, h + 1)] for m in pdf["months"]]
    longest = max(map(len, whole))

    def fit(months: list, values: list, _: int) -> np.ndarray:
        days = _days(np.stack([np.r_[m, m[-1] + np.arange(1, longest - len(m) + 1)] for m in months]))
        return np.stack(TrendSeasonalFits(_days(np.stack(months)), np.stack(values)).predict(days), axis=2)

    found = _fitted(fit, list(pdf["months"]), list(pdf["values"]), longest, FIT_TOGETHER, 1)
    parts = []
    for site, family, months, rows in zip(pdf["site_code"], pdf["family"], whole, found):
        rows = rows[: len(months)]
        ok = bool(np.all(np.isfinite(rows)))
        yhat, lower, upper = rows.T if ok else np.full((3, len(months)), np.nan)
        parts.append(pd.DataFrame({
            "site_code": site, "family": family, "kind": np.repeat(["history", "forecast"], [len(months) - h, h]),
            "date": months.astype("datetime64[M]").astype("datetime64[s]"), "yhat": yhat, "lower": lower, "upper": upper,
            "status": "ok" if ok else "failed",
        }))
    out = pd.concat(parts, ignore_index=True)
    out["date"] = out["date"].dt.date
    return out


def forecast_family_series(series: DataFrame, h: int = DEFAULT_HORIZON, min_history: int = MIN_HISTORY) -> DataFrame:
    """Fitted history and an h-month forecast of each (site_code, family) series with enough months."""
    if not 1 <= h <= 12:
        raise ValueError("horizon must be between 1 and 12 months")
    key = ["site_code", "family"]
    rows = whole_series(series, key, min_history=min_history)
    return rows.mapInPandas(lambda batches: (_family_fits(pdf, h) for pdf in batches if len(pdf)), FAMILY_SCHEMA)


def family_horizons(series: DataFrame, horizons=range(1, 13)) -> DataFrame:
    """Forecasts of each service family for several horizons, with the width of their interval; each series is fitted once."""
    horizons = sorted(set(horizons))
    steps = Window.partitionBy("site_code", "family").orderBy("date")
    ahead = forecast_family_series(series, horizons[-1]).where("kind = 'forecast'").withColumn("step", F.row_number().over(steps))
    reached = F.filter(F.lit(horizons), lambda h: h >= F.col("step"))
    date = F.when(F.col("status") == "ok", F.col("date"))
    return ahead.select(
        "site_code", "family", F.explode(reached).alias("horizon"), "step", date.alias("date"), "yhat", "lower", "upper",
        (F.col("upper") - F.col("lower")).alias("width"), "status",
    )
