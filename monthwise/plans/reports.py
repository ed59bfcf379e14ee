"""End-to-end runs: the batch analysis with its five exported tables, the insight report and the dashboard report.

These are compositions of the operators. The monthly table is built once and
stored, and every branch (exploration, forecasting, staffing) reads the
stored copy, so the lineage of each branch starts at that table rather than
at the raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.constants import FAMILY_PATTERNS, KEY_SERVICES
from monthwise.operators import efficiency as ef
from monthwise.operators import explore as ex
from monthwise.operators import facts as fx
from monthwise.operators import forecast as fc
from monthwise.operators.deliveries import current_matrix_rows

EXPORT_DATASETS = ["raw", "monthly", "forecasts", "efficiency", "kpis"]
INSIGHT_COLUMNS = ["site_code", "year", "service", "metric", "value"]
DASHBOARD_COLUMNS = ["site_code", "year", "section", "item", "value"]


def stored_facts(spark: SparkSession, matrix: DataFrame, path: str) -> DataFrame:
    """Build the monthly table once, store it partitioned by year and return the stored copy."""
    fx.write_monthly_facts(fx.build_monthly_facts(matrix), path)
    return fx.read_monthly_facts(spark, path)


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_results(
    spark: SparkSession, matrix: DataFrame, root: str, fmt: str = "parquet", facts: DataFrame | None = None,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Write the five result datasets of a batch run under `root`; return (dataset, rows) read back.

    raw: current, de-duplicated report lines; monthly: the fact table;
    forecasts: ensemble forecasts; efficiency: monthly efficiency, null ratios
    included; kpis: key-service KPIs with their peak and trough months. A caller
    that has the facts and forecasts already passes them on.
    """
    if facts is None:
        facts = stored_facts(spark, matrix, f"{root}/monthly")
    else:
        fx.write_monthly_facts(facts, f"{root}/monthly")
    if forecasts is None:
        forecasts = fc.all_series_forecasts(facts)
    labelled = fx.labelled_matrix_rows(matrix)
    tables = {
        "raw": current_matrix_rows(matrix),
        "forecasts": forecasts.where(F.col("model") == "ensemble"),
        "efficiency": ef.monthly_efficiency(facts),
        "kpis": ex.service_kpis(labelled).join(ex.peak_trough(labelled), ["site_code", "year", "service"]),
    }
    writer_opts = {"header": "true"} if fmt == "csv" else {}
    for name, df in tables.items():
        df.write.mode("overwrite").format(fmt).options(**writer_opts).save(f"{root}/{name}")
    counts = []
    for name in EXPORT_DATASETS:
        if name == "monthly":
            back = fx.read_monthly_facts(spark, f"{root}/{name}")
        else:
            back = spark.read.format(fmt).options(**writer_opts).schema(tables[name].schema).load(f"{root}/{name}")
        counts.append(back.select(F.lit(name).alias("dataset"), F.count("*").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def insights_report(facts: DataFrame, labelled: DataFrame, forecasts: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Long table of findings (site_code, year, service, metric, value).

    Per series: expected change of next month against the historical mean
    and the holdout MAPE of each model; per facility: number of series
    forecast; per facility-year: mean efficiency, improvement potential and
    modelled annual savings, and the key services' variation.
    """
    ens = forecasts.where(F.col("model") == "ensemble")
    outlook = fc.outlook_vs_mean(ens, facts).select(
        "site_code", F.lit(None).cast("int").alias("year"), "service", F.lit("expected_change").alias("metric"),
        F.col("change").alias("value"),
    )
    n_series = ens.groupBy("site_code").agg(F.count_distinct("service").cast("double").alias("value")).select(
        "site_code", F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("service"),
        F.lit("series_forecast").alias("metric"), "value",
    )
    acc = accuracy.select(
        "site_code", F.lit(None).cast("int").alias("year"), "service",
        F.concat(F.lit("mape_"), F.col("model")).alias("metric"), F.col("mape").alias("value"),
    )
    eff = ef.monthly_efficiency(facts)
    pot = ef.improvement_potential(eff)
    sav = ef.savings_modelled(eff)
    per_year = pot.join(sav, ["site_code", "year"]).select(
        "site_code", "year", F.lit(None).cast("string").alias("service"),
        F.inline(F.array(
            F.struct(F.lit("mean_efficiency").alias("metric"), F.col("mean_efficiency").alias("value")),
            F.struct(F.lit("improvement_potential").alias("metric"), F.col("potential").alias("value")),
            F.struct(F.lit("annual_savings").alias("metric"), F.col("annual_savings").alias("value")),
        )),
    )
    kpi = ex.service_kpis(labelled).select(
        "site_code", "year", "service", F.lit("cv").alias("metric"), F.col("cv").alias("value")
    )
    return outlook.unionByName(n_series).unionByName(acc).unionByName(per_year).unionByName(kpi).select(
        *INSIGHT_COLUMNS
    )


def analyse_activity_batch(spark: SparkSession, matrix: DataFrame, root: str) -> DataFrame:
    """The batch analysis for every facility and year; one summary row per facility-year.

    Writes the five export datasets and the insight report under `root`.
    """
    facts = stored_facts(spark, matrix, f"{root}/monthly_base")
    labelled = fx.labelled_matrix_rows(matrix)
    forecasts = stored_table(fc.all_series_forecasts(facts), f"{root}/forecasts_all")
    accuracy = stored_table(fc.holdout_accuracy(facts), f"{root}/accuracy")
    export_results(spark, matrix, f"{root}/export", facts=facts, forecasts=forecasts)
    insights_report(facts, labelled, forecasts, accuracy).write.mode("overwrite").parquet(
        f"{root}/insights"
    )
    eff = ef.monthly_efficiency(facts)
    overview = facts.groupBy("site_code", "year").agg(
        F.count_distinct("service").alias("services"), F.count("*").alias("monthly_records"),
        F.count_distinct("month").alias("months"),
    )
    stats = ef.efficiency_stats(eff).select("site_code", "year", "mean_efficiency", "cv")
    sav = ef.savings_modelled(eff).select("site_code", "year", "annual_savings")
    pot = ef.improvement_potential(eff).select("site_code", "year", "potential")
    outliers = ef.efficiency_outliers(eff).groupBy("site_code", "year").agg(
        F.count_if(F.col("band") == "high").alias("high_months"),
        F.count_if(F.col("band") == "low").alias("low_months"),
    )
    fyear = forecasts.where((F.col("model") == "ensemble") & (F.col("status") == "ok")).groupBy("site_code").agg(
        F.count_distinct("service").alias("series_forecast")
    )
    out = overview.join(stats, ["site_code", "year"], "left").join(pot, ["site_code", "year"], "left")
    out = out.join(sav, ["site_code", "year"], "left").join(outliers, ["site_code", "year"], "left")
    return out.join(fyear, "site_code", "left").select(
        "site_code", "year", "services", "monthly_records", "months", "mean_efficiency", "cv", "potential",
        "annual_savings", F.coalesce("high_months", F.lit(0)).alias("high_months"),
        F.coalesce("low_months", F.lit(0)).alias("low_months"),
        F.coalesce("series_forecast", F.lit(0)).alias("series_forecast"),
    )


def activity_dashboard_report(spark: SparkSession, matrix: DataFrame, root: str, h: int = 6) -> DataFrame:
    """The dashboard's figures for every facility as one long table (site_code, year, section, item, value).

    Sections: family KPIs, category shares, demand by month and year, efficiency
    (dashboard pairing), savings (actual and 75th percentile), each family's
    trend-seasonal forecast by month and its outlook against the last month.
    Items of a monthly section end in the month, such as `Vaccination / 2023-04`.
    """
    facts = stored_facts(spark, matrix, f"{root}/monthly")
    labelled = fx.labelled_matrix_rows(matrix)
    fam = ex.family_monthly_series(facts, FAMILY_PATTERNS)
    kpis = ex.family_kpis(fam, KEY_SERVICES).select(
        "site_code", "year", F.lit("family_kpis").alias("section"), "family",
        F.inline(F.array(
            F.struct(F.lit("total").alias("k"), F.col("total").alias("value")),
            F.struct(F.lit("mean").alias("k"), F.col("mean").alias("value")),
            F.struct(F.lit("cv").alias("k"), F.col("cv").alias("value")),
        )),
    ).select("site_code", "year", "section", F.concat_ws(" / ", "family", "k").alias("item"), "value")
    shares = ex.category_shares(ex.category_counts(labelled)).select(
        "site_code", "year", F.lit("category_share").alias("section"), F.col("category").alias("item"),
        F.col("share").alias("value"),
    )
    by_month = lambda name: F.concat_ws(" / ", name, F.date_format("date", "yyyy-MM")).alias("item")
    trend = ex.demand_trend(facts).select(
        "site_code", F.year("date").alias("year"), F.lit("demand_trend").alias("section"), by_month("service"), "value"
    )
    totals = ex.demand_trend(facts).groupBy("site_code", F.year("date").alias("year"), "service").agg(
        F.sum("value").alias("value")
    ).select("site_code", "year", F.lit("demand_total").alias("section"), F.col("service").alias("item"), "value")
    eff = ef.monthly_efficiency_contains(facts)
    eff_stats = eff.groupBy("site_code", "year").agg(F.avg("efficiency").alias("value")).select(
        "site_code", "year", F.lit("efficiency").alias("section"), F.lit("mean_efficiency").alias("item"), "value"
    )
    sav = ef.savings_actual(eff).select(
        "site_code", "year", F.lit("savings").alias("section"), F.lit("annual_savings").alias("item"),
        F.col("annual_savings").alias("value"),
    )
    pct = ef.savings_percentile(eff).select(
        "site_code", "year", F.lit("savings").alias("section"), F.lit("percentile_annual_savings").alias("item"),
        F.col("annual_savings").alias("value"),
    )
    fam_fc = fc.forecast_family_series(fam, h)
    fam_fc = stored_table(fam_fc, f"{root}/family_forecasts").where((F.col("kind") == "forecast") & (F.col("status") == "ok"))
    coming = fam_fc.select(
        "site_code", F.year("date").alias("year"), F.lit("family_forecast").alias("section"), by_month("family"),
        F.col("yhat").alias("value"),
    )
    last_fc = fam_fc.groupBy("site_code", "family").agg(
        F.max_by("yhat", "date").alias("forecast"), F.max("date").alias("_d")
    )
    last_obs = fam.groupBy("site_code", "family").agg(F.max_by("value", "date").alias("last_value"))
    outlook = last_fc.join(last_obs, ["site_code", "family"]).select(
        "site_code", F.year("_d").alias("year"), F.lit("outlook").alias("section"), F.col("family").alias("item"),
        F.when(F.col("last_value") != 0, (F.col("forecast") - F.col("last_value")) / F.col("last_value")).alias(
            "value"
        ),
    )
    parts = [kpis, shares, trend, totals, eff_stats, sav, pct, coming, outlook]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*DASHBOARD_COLUMNS)
