"""Approximate aggregates stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from monthwise.operators.efficiency import monthly_efficiency
from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.regional import with_region
from monthwise.plans import jobs
from monthwise.sources.tables import read_table


def test_distinct_services_within_five_percent(spark, sf_dir):
    approx = {(r.region, r.year): r.approx_services for r in jobs.approx_distinct_services_by_region(spark, sf_dir).collect()}
    facts = build_monthly_facts(read_table(spark, sf_dir, "report_matrix"))
    exact = with_region(facts, read_table(spark, sf_dir, "facilities")).groupBy("region", "year").agg(
        F.count_distinct("service").alias("n"))
    exact = {(r.region, r.year): r.n for r in exact.collect()}
    assert approx.keys() == exact.keys() and len(exact) > 0
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quartiles_within_rank_error(spark, sf_dir):
    got = {(r.region, r.year): r for r in jobs.approx_efficiency_quantiles(spark, sf_dir).collect()}
    eff = monthly_efficiency(build_monthly_facts(read_table(spark, sf_dir, "report_matrix")))
    vals = with_region(eff.where("efficiency IS NOT NULL"), read_table(spark, sf_dir, "facilities")).groupBy(
        "region", "year").agg(F.sort_array(F.collect_list("efficiency")).alias("v"))
    checked = 0
    for r in vals.collect():
        g, v = got[(r.region, r.year)], r.v
        n = len(v)
        assert g.n == n
        for q, x in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1) + 1e-9
            checked += 1
    assert checked > 0
