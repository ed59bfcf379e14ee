"""Roll facility results up to regions.

A facility's region comes from the facility register after normalising its
spelling. The register is one row per facility, so the site-to-region map is
small next to the facts; the join is left to adaptive execution, which
broadcasts it only when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.expressions import normalize_region


def site_regions(facilities: DataFrame) -> DataFrame:
    """(site_code, region) with one normalised region per facility code."""
    named = facilities.select("site_code", normalize_region("region").alias("_region"))
    return named.groupBy("site_code").agg(F.min("_region").alias("region"))


def with_region(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Attach the region of each row's site; sites missing from the register get a null region."""
    return df.join(site_regions(facilities), "site_code", "left")


def regional_monthly_indicators(eff: DataFrame, facilities: DataFrame) -> DataFrame:
    """Consultants, consultations and pooled efficiency per region and month."""
    g = with_region(eff, facilities).groupBy("region", "date").agg(
        F.count_distinct("site_code").alias("sites"),
        F.sum("consultants").alias("consultants"),
        F.sum("consultations").alias("consultations"),
    )
    pooled = F.when(F.col("consultants") != 0, F.col("consultations") / F.col("consultants"))
    return g.withColumn("pooled_efficiency", pooled)


def site_efficiency_ranking(eff: DataFrame, facilities: DataFrame, k: int = 10) -> DataFrame:
    """The k facilities with the highest pooled efficiency in each region and year."""
    s = (
        with_region(eff.where(F.col("efficiency").isNotNull()), facilities)
        .groupBy("region", "year", "site_code")
        .agg(F.sum("consultants").alias("_c"), F.sum("consultations").alias("_v"), F.count("*").alias("months"))
        .where(F.col("_c") != 0)
        .withColumn("pooled_efficiency", F.col("_v") / F.col("_c"))
    )
    w = Window.partitionBy("region", "year").orderBy(F.col("pooled_efficiency").desc(), F.col("site_code").asc())
    return (
        s.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "year", F.col("rank").cast("int").alias("rank"), "site_code", "pooled_efficiency", "months")
    )


def approx_distinct_services_by_region(facts: DataFrame, facilities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct indicators per region and year (HyperLogLog++, relative error `rsd`)."""
    return with_region(facts, facilities).groupBy("region", "year").agg(
        F.approx_count_distinct("service", rsd).cast("double").alias("approx_services")
    )


def approx_efficiency_quantiles(eff: DataFrame, facilities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of monthly efficiency per region and year."""
    g = with_region(eff.where(F.col("efficiency").isNotNull()), facilities).groupBy("region", "year").agg(
        F.count("*").alias("n"),
        F.percentile_approx("efficiency", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("region", "year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


def facility_activity_summary(facilities: DataFrame, facts: DataFrame, uploads: DataFrame,
                              key_service: str = "Nombre de consultations") -> DataFrame:
    """One line per registered facility: years reported, total consultations and deliveries.

    `facts` is the union of the monthly tables of both report routes.
    """
    f = facts.groupBy("site_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("years"),
        F.sum(F.when(F.col("service") == key_service, F.col("value"))).alias("consultations_total"),
    )
    d = uploads.groupBy("site_code").agg(F.count_distinct("delivery_id").alias("deliveries"))
    out = facilities.select("site_id", "site_code", normalize_region("region").alias("region"))
    out = out.join(f, "site_code", "left").join(d, "site_code", "left")
    return out.select(
        "site_id", "site_code", "region", "first_year", "last_year",
        F.coalesce("years", F.lit(0)).cast("long").alias("years"), "consultations_total",
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
    )
