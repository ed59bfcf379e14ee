"""Exploration of reports: categories, key-service KPIs, families, seasonality and profiles.

Row-level operators work on the current, de-duplicated matrix lines; the rest
work on the monthly fact table. Groups are a facility-year, an indicator-year
(at most twelve months) or a source, and everything is an aggregate with
partial aggregation before the shuffle. Position-dependent choices ("the
first line with this label") use `min_by` over `(source, row_idx)` rather
than a window, so a very large file never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.constants import (
    CATEGORY_RULES,
    FAMILY_PATTERNS,
    KEY_SERVICES,
    MATRIX_FULL_COLUMNS,
    MATRIX_SHORT_COLUMNS,
    MONTH_FULL_NAMES,
    RESIDUAL_CATEGORY,
    SEASON_HIGH,
    SEASON_LOW,
    UNMATCHED_CATEGORY,
)
from monthwise.functions.expressions import nfc, plain_number

# --- categories ---------------------------------------------------------------------------


def category_counts(rows: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """Count labelled lines per facility-year in each overlapping category, plus residual and unmatched.

    `rows` are labelled matrix lines (`service` cleaned, non-null). The
    residual is the line count minus the sum of the rule counts, so it can be
    negative when rules overlap; 'Non classé' counts lines matching no rule.
    """
    text = F.lower(F.col("service"))
    hits = {name: F.lit(False) for name, _ in rules}
    for name, subs in rules:
        cond = F.lit(False)
        for s in subs:
            cond = cond | text.contains(s)
        hits[name] = cond
    any_hit = F.lit(False)
    for c in hits.values():
        any_hit = any_hit | c
    agg = rows.groupBy("site_code", "year").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(c).alias(f"_c{i}") for i, c in enumerate(hits.values())],
        F.count_if(~any_hit).alias("_none"),
    )
    names = [name for name, _ in rules]
    rule_sum = sum((F.col(f"_c{i}") for i in range(len(names))), F.lit(0))
    entries = [F.struct(F.lit(n).alias("category"), F.col(f"_c{i}").alias("n")) for i, n in enumerate(names)]
    entries.append(F.struct(F.lit(RESIDUAL_CATEGORY).alias("category"), (F.col("_rows") - rule_sum).alias("n")))
    entries.append(F.struct(F.lit(UNMATCHED_CATEGORY).alias("category"), F.col("_none").alias("n")))
    return agg.select("site_code", "year", F.inline(F.array(*entries))).select(
        "site_code", "year", "category", F.col("n").cast("long").alias("n")
    )


def category_shares(counts: DataFrame) -> DataFrame:
    """Share of each non-empty category (residual included, unmatched left out) within its group."""
    kept = counts.where((F.col("n") > 0) & (F.col("category") != UNMATCHED_CATEGORY))
    w = Window.partitionBy("site_code", "year")
    return kept.withColumn("share", F.col("n") / F.sum("n").over(w))


# --- key-service KPIs ---------------------------------------------------------------------


def _month_value_array(prefix: str = "") -> F.Column:
    """Array of 12 structs (month, value) from the month text columns, value null when not counted."""
    items = []
    for m, short in enumerate(MATRIX_SHORT_COLUMNS, start=1):
        full = MATRIX_FULL_COLUMNS.get(m)
        text = F.coalesce(F.col(prefix + short), F.col(prefix + full)) if full else F.col(prefix + short)
        items.append(F.struct(F.lit(m).alias("month"), plain_number(text).alias("value")))
    return F.array(*items)


def first_key_rows(rows: DataFrame, keys=KEY_SERVICES) -> DataFrame:
    """For each facility-year and key label, the first line (smallest source, row_idx) and its counted months."""
    cols = MATRIX_SHORT_COLUMNS + list(MATRIX_FULL_COLUMNS.values()) + ["totaux"]
    first = (
        rows.where(F.col("service").isin(*keys))
        .groupBy("site_code", "year", "service")
        .agg(F.min_by(F.struct(*cols), F.struct("source", "row_idx")).alias("r"))
    )
    vals = F.filter(_month_value_array("r."), lambda x: x["value"].isNotNull())
    return first.select(
        "site_code", "year", "service", vals.alias("vals"), plain_number(F.col("r.totaux")).alias("total")
    )


def service_kpis(rows: DataFrame, keys=KEY_SERVICES) -> DataFrame:
    """Declared total, monthly mean, population deviation and variation of each key service's first line."""
    d = first_key_rows(rows, keys).where(F.size("vals") > 0)
    n = F.size("vals")
    mean = F.aggregate("vals", F.lit(0.0), lambda a, x: a + x["value"]) / n
    d = d.withColumn("mean", mean)
    var = F.aggregate("vals", F.lit(0.0), lambda a, x: a + (x["value"] - F.col("mean")) * (x["value"] - F.col("mean"))) / n
    d = d.withColumn("std_pop", F.sqrt(var))
    cv = F.when(F.col("mean") > 0, F.col("std_pop") / F.col("mean")).otherwise(F.lit(0.0))
    return d.select("site_code", "year", "service", "total", "mean", "std_pop", cv.alias("cv"), n.alias("months"))


def peak_trough(rows: DataFrame, keys=KEY_SERVICES) -> DataFrame:
    """Month and value of the largest and smallest counted month (earliest month on ties)."""
    d = first_key_rows(rows, keys).where(F.size("vals") > 0)
    peak = F.array_max(F.transform("vals", lambda x: F.struct(x["value"].alias("v"), (-x["month"]).alias("m"))))
    trough = F.array_min(F.transform("vals", lambda x: F.struct(x["value"].alias("v"), x["month"].alias("m"))))
    return d.select(
        "site_code", "year", "service",
        (-peak["m"]).alias("peak_month"), peak["v"].alias("peak_value"),
        trough["m"].alias("trough_month"), trough["v"].alias("trough_value"),
    )


# --- families and trends -------------------------------------------------------------------


def family_monthly_series(facts: DataFrame, patterns=FAMILY_PATTERNS) -> DataFrame:
    """Monthly sum of every indicator whose label contains each family pattern (ignoring case)."""
    pats = F.array(*[F.lit(p) for p in patterns])
    low = F.lower(F.col("service"))
    fam = facts.select(
        "site_code", "year", "month", "date", "value",
        F.explode(F.filter(pats, lambda p: low.contains(F.lower(p)))).alias("family"),
    )
    return fam.groupBy("site_code", "family", "year", "month", "date").agg(F.sum("value").alias("value"))


def family_kpis(series: DataFrame, families=KEY_SERVICES) -> DataFrame:
    """Computed total, monthly mean and sample variation of each family per facility-year."""
    s = series.where(F.col("family").isin(*families)).groupBy("site_code", "year", "family").agg(
        F.sum("value").alias("total"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("*").cast("int").alias("months"),
    )
    cv = F.when(F.col("mean") <= 0, F.lit(0.0)).otherwise(F.col("std") / F.col("mean"))
    return s.select("site_code", "year", "family", "total", "mean", cv.alias("cv"), "months")


def demand_trend(facts: DataFrame, patterns=("consultant", "consultation")) -> DataFrame:
    """Monthly series of every consultant or consultation indicator with the English month name."""
    low = F.lower(F.col("service"))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | low.contains(p)
    return facts.where(cond).select(
        "site_code", "service", "date", F.date_format("date", "MMMM").alias("month_label"), "value"
    )


# --- periods and seasonality ---------------------------------------------------------------


def period_totals(facts: DataFrame) -> DataFrame:
    """Quarter, half-year and annual sums of every indicator-year, computed from its months."""
    periods = F.array(F.col("quarter"), F.col("semester"), F.lit("TOTAUX"))
    return (
        facts.select("site_code", "service", "year", "value", F.explode(periods).alias("period"))
        .groupBy("site_code", "service", "year", "period")
        .agg(F.sum("value").alias("value"), F.count("*").cast("int").alias("months"))
    )


def seasonal_index(facts: DataFrame) -> DataFrame:
    """Value over the indicator-year's monthly mean, for indicator-years with all twelve months."""
    w = Window.partitionBy("site_code", "service", "year")
    d = facts.withColumn("_n", F.count("*").over(w)).withColumn("_mean", F.avg("value").over(w))
    d = d.where(F.col("_n") == 12)
    idx = F.when(F.col("_mean") > 0, F.col("value") / F.col("_mean")).otherwise(F.lit(0.0))
    return d.select("site_code", "service", "year", "month", "value", idx.alias("seasonal_index"))


def season_profile(indexed: DataFrame, high: float = SEASON_HIGH, low: float = SEASON_LOW) -> DataFrame:
    """High and low season months (full French names, calendar order) and amplitude per indicator-year."""
    names = F.array(*[F.lit(n) for n in MONTH_FULL_NAMES])
    i = F.col("seasonal_index")
    g = indexed.groupBy("site_code", "service", "year").agg(
        F.sort_array(F.collect_list(F.when(i > high, F.col("month")))).alias("_hi"),
        F.sort_array(F.collect_list(F.when(i < low, F.col("month")))).alias("_lo"),
        (F.max(i) - F.min(i)).alias("amplitude"),
    )
    return g.select(
        "site_code", "service", "year",
        F.transform("_hi", lambda m: F.element_at(names, m)).alias("high_months"),
        F.transform("_lo", lambda m: F.element_at(names, m)).alias("low_months"),
        "amplitude",
    )


def multi_year_seasonal_profile(indexed: DataFrame) -> DataFrame:
    """Mean seasonal index of each calendar month over the complete years of a series."""
    return indexed.groupBy("site_code", "service", "month").agg(
        F.avg("seasonal_index").alias("mean_index"), F.count("*").alias("years")
    )


# --- profiles -----------------------------------------------------------------------------


def dataset_overview(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Files, lines, labelled lines, distinct labels and monthly records per facility-year.

    `rows` are the current, de-duplicated lines with `service_clean` holding the
    cleaned label (null when empty).
    """
    g = rows.groupBy("site_code", "year").agg(
        F.count_distinct("source").alias("sources"),
        F.count("*").alias("rows"),
        F.count("service_clean").alias("labelled_rows"),
        F.count_distinct("service_clean").alias("distinct_services"),
    )
    recs = facts.groupBy("site_code", "year").agg(F.count("*").alias("monthly_records"))
    out = g.join(recs, ["site_code", "year"], "left")
    return out.select(
        "site_code", "year", "sources", "rows", "labelled_rows", "distinct_services",
        F.coalesce("monthly_records", F.lit(0)).cast("long").alias("monthly_records"),
    )


def describe_month_columns(facts: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each facility-year-month."""
    g = facts.groupBy("site_code", "year", "month").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("value").alias("max"),
    )
    return g.select(
        "site_code", "year", "month", "n", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """First `n` lines of every current file by row_idx, numbered from 1.

    The rank filter lets Spark keep only `n` lines per file in each task before
    the shuffle, so a very large file costs no more than a small one.
    """
    w = Window.partitionBy("source").orderBy("row_idx")
    return (
        rows.select("source", "row_idx", "service")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("source", F.col("position").cast("int").alias("position"), "row_idx", "service")
    )


def label_variants(rows: DataFrame) -> DataFrame:
    """Labels written differently that agree after NFC, lower-casing and white-space folding.

    `rows` are labelled lines with `service_raw` as stored.
    """
    norm = F.regexp_replace(F.regexp_replace(F.lower(nfc("service_raw")), r"(?U)\s+", " "), r"^ | $", "")
    v = rows.select(norm.alias("normalized_label"), F.col("service_raw").alias("variant"), "site_code")
    g = v.groupBy("normalized_label", "variant").agg(
        F.count("*").alias("rows"), F.count_distinct("site_code").alias("sites")
    )
    w = Window.partitionBy("normalized_label")
    return g.withColumn("_k", F.count("*").over(w)).where(F.col("_k") >= 2).drop("_k")
