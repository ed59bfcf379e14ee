"""Staffing efficiency: consultations per consultant, its spread, reallocation and savings.

C is the monthly number of consultants and V the number of consultations of a
facility; efficiency e = V / C. A facility-year `(site_code, year)` is a group;
its valid months are those with a non-null efficiency. Every operator here is
an aggregate or a window over one group (at most twelve months), so each
group's work stays small however many facilities are analysed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.constants import ANNUAL_FACTOR, CONSULTANTS, CONSULTATIONS, UNIT_COST
from monthwise.functions.expressions import month_short_name

GROUP = ["site_code", "year"]


def monthly_efficiency(facts: DataFrame, consultants: str = CONSULTANTS, consultations: str = CONSULTATIONS) -> DataFrame:
    """Pair the two key services of each facility-month by exact label; e is null when C = 0.

    One conditional aggregate replaces the self-join of the two services.
    """
    pairs = (
        facts.where(F.col("service").isin(consultants, consultations))
        .groupBy("site_code", "year", "month", "date")
        .agg(
            F.max(F.when(F.col("service") == consultants, F.col("value"))).alias("consultants"),
            F.max(F.when(F.col("service") == consultations, F.col("value"))).alias("consultations"),
        )
        .where(F.col("consultants").isNotNull() & F.col("consultations").isNotNull())
    )
    e = F.when(F.col("consultants") != 0, F.col("consultations") / F.col("consultants"))
    return pairs.select(
        "site_code", "year", "month", "date", "consultants", "consultations", e.alias("efficiency"), e.alias("workload")
    )


def monthly_efficiency_contains(
    facts: DataFrame, consultants: str = "consultant", consultations: str = "consultation"
) -> DataFrame:
    """Dashboard pairing: sum every label containing each pattern (ignoring case); keep months with C > 0."""
    low = F.lower(F.col("service"))
    is_c = low.contains(consultants.lower())
    is_v = low.contains(consultations.lower())
    pairs = (
        facts.where(is_c | is_v)
        .groupBy("site_code", "year", "month", "date")
        .agg(
            F.sum(F.when(is_c, F.col("value"))).alias("consultants"),
            F.sum(F.when(is_v, F.col("value"))).alias("consultations"),
            F.max(is_c.cast("int")).alias("has_c"),
            F.max(is_v.cast("int")).alias("has_v"),
        )
        .where((F.col("has_c") == 1) & (F.col("has_v") == 1) & (F.col("consultants") > 0))
    )
    return pairs.select(
        "site_code", "year", "month", "date", "consultants", "consultations",
        (F.col("consultations") / F.col("consultants")).alias("efficiency"),
    )


def valid_months(eff: DataFrame) -> DataFrame:
    return eff.where(F.col("efficiency").isNotNull())


def _group_stats(eff: DataFrame) -> DataFrame:
    """One aggregate per group holding everything the group-level operators need."""
    return valid_months(eff).groupBy(*GROUP).agg(
        F.count("*").alias("months"),
        F.avg("efficiency").alias("mean_efficiency"),
        F.stddev_samp("efficiency").alias("std_efficiency"),
        F.max("efficiency").alias("best_efficiency"),
        F.sum("efficiency").alias("sum_efficiency"),
        F.sum("consultants").alias("sum_consultants"),
        F.sum("consultations").alias("sum_consultations"),
    )


def efficiency_stats(eff: DataFrame) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of e per facility-year."""
    s = _group_stats(eff)
    cv = F.when((F.col("mean_efficiency") > 0) & F.col("std_efficiency").isNotNull(),
                F.col("std_efficiency") / F.col("mean_efficiency"))
    return s.select(*GROUP, "months", "mean_efficiency", "std_efficiency", cv.alias("cv"))


def _with_group_window(eff: DataFrame) -> DataFrame:
    w = Window.partitionBy(*GROUP)
    return valid_months(eff).withColumn("mean", F.avg("efficiency").over(w)).withColumn(
        "std", F.stddev_samp("efficiency").over(w)
    )


def _sigma_band() -> Column:
    """'high' or 'low' outside mean +/- one sample deviation; differences within rounding do not count."""
    e, m, s = F.col("efficiency"), F.col("mean"), F.col("std")
    slack = F.abs(m) * 1e-12
    return F.when(s.isNull(), "normal").when(e > m + s + slack, "high").when(e < m - s - slack, "low").otherwise("normal")


def efficiency_outliers(eff: DataFrame, rule: str = "sigma", high: float = 1.1, low: float = 0.9) -> DataFrame:
    """Band each valid month 'high', 'low' or 'normal' against its group.

    rule='sigma': outside mean +/- one sample deviation (strict); a single-month
    group has no deviation and stays normal. rule='ratio': above high x mean or
    below low x mean.
    """
    d = _with_group_window(eff)
    e, m = F.col("efficiency"), F.col("mean")
    if rule == "sigma":
        return d.select(*GROUP, "month", "efficiency", "mean", "std", _sigma_band().alias("band"))
    if rule == "ratio":
        band = F.when(e > m * high, "high").when(e < m * low, "low").otherwise("normal")
        return d.select(*GROUP, "month", "efficiency", "mean", band.alias("band"))
    raise ValueError(f"unknown rule {rule!r}")


def reallocation_monthly(eff: DataFrame) -> DataFrame:
    """Consultants needed each month at the group's mean efficiency, and the adjustment."""
    d = _with_group_window(eff).withColumnRenamed("mean", "target")
    optimal = F.when(F.col("target") > 0, F.col("consultations") / F.col("target")).otherwise(F.lit(0.0))
    return d.select(
        *GROUP, "month", "consultants", "consultations", "target", optimal.alias("optimal_consultants"),
        (optimal - F.col("consultants")).alias("adjustment"),
    )


def reallocation_total(eff: DataFrame) -> DataFrame:
    """Total consultants of a group against those needed at its mean efficiency."""
    s = _group_stats(eff)
    optimal = F.when(F.col("mean_efficiency") > 0, F.col("sum_consultations") / F.col("mean_efficiency")).otherwise(
        F.lit(0.0)
    )
    return s.select(
        *GROUP, F.col("sum_consultants").alias("current"), F.col("mean_efficiency").alias("target"),
        optimal.alias("optimal"), (optimal - F.col("sum_consultants")).alias("change"),
    )


def significant_adjustments(realloc: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Months whose absolute adjustment is strictly above `threshold`."""
    return realloc.where(F.abs("adjustment") > threshold).select(
        *GROUP, "month", month_short_name(F.col("month")).alias("month_name"), "adjustment"
    )


def improvement_potential(eff: DataFrame) -> DataFrame:
    """Relative gap between the best month's efficiency and the mean."""
    s = _group_stats(eff)
    pot = F.when(F.col("mean_efficiency") > 0,
                 (F.col("best_efficiency") - F.col("mean_efficiency")) / F.col("mean_efficiency")).otherwise(F.lit(0.0))
    return s.select(*GROUP, "mean_efficiency", "best_efficiency", pot.alias("potential"))


def savings_modelled(eff: DataFrame, unit_cost: float = UNIT_COST, annual_factor: int = ANNUAL_FACTOR) -> DataFrame:
    """Batch savings: consultants saved if the year ran at its best month's efficiency, floored at 0.

    The reduction already covers the whole year; the annual figure multiplies
    it by `annual_factor` again, which is how the batch report has always
    costed it.
    """
    s = _group_stats(eff)
    v = F.col("sum_consultations")
    a = F.when(F.col("mean_efficiency") > 0, v / F.col("mean_efficiency")).otherwise(F.lit(0.0))
    b = F.when(F.col("best_efficiency") > 0, v / F.col("best_efficiency")).otherwise(F.lit(0.0))
    return s.select(
        *GROUP,
        F.greatest(F.lit(0.0), a - b).alias("reduction"),
        F.greatest(F.lit(0.0), (a - b) * unit_cost).alias("monthly_savings"),
        F.greatest(F.lit(0.0), (a - b) * unit_cost * annual_factor).alias("annual_savings"),
    )


def savings_actual(eff: DataFrame, unit_cost: float = UNIT_COST, annual_factor: int = ANNUAL_FACTOR) -> DataFrame:
    """Dashboard savings: actual consultants minus those needed at the best efficiency; not floored."""
    s = _group_stats(eff).where((F.col("mean_efficiency") > 0) & (F.col("best_efficiency") > 0))
    red = F.col("sum_consultants") - F.col("sum_consultations") / F.col("best_efficiency")
    return s.select(*GROUP, red.alias("reduction"), (red * unit_cost * annual_factor).alias("annual_savings"))


def savings_percentile(
    eff: DataFrame, q: float = 0.75, unit_cost: float = UNIT_COST, annual_factor: int = ANNUAL_FACTOR
) -> DataFrame:
    """Savings if every month reached the q-th percentile efficiency (exact, interpolated)."""
    s = valid_months(eff).groupBy(*GROUP).agg(
        F.sum("efficiency").alias("sum_efficiency"),
        F.sum("consultants").alias("c"),
        F.sum("consultations").alias("v"),
        F.percentile("efficiency", q).alias("target"),
    )
    s = s.withColumn("pooled", F.try_divide(F.col("v"), F.col("c")))
    s = s.where((F.col("sum_efficiency") > 0) & (F.col("pooled") > 0) & (F.col("target") > 0))
    annual = (F.col("c") - F.col("v") / F.col("target")) * unit_cost * annual_factor
    return s.select(
        *GROUP, "pooled", "target", ((F.col("target") - F.col("pooled")) / F.col("pooled")).alias("potential"),
        F.when(annual > 0, annual).alias("annual_savings"),
    )


def efficiency_review(eff: DataFrame) -> DataFrame:
    """Each valid month with its band (one-deviation rule) and staffing adjustment."""
    d = _with_group_window(eff)
    m = F.col("mean")
    optimal = F.when(m > 0, F.col("consultations") / m).otherwise(F.lit(0.0))
    return d.select(
        "site_code", "date", "consultants", "consultations", "efficiency", _sigma_band().alias("band"),
        (optimal - F.col("consultants")).alias("adjustment"),
    )
