"""Monthly figures as they were known over time.

A file's delivery holds from its arrival until a newer delivery of the file replaces it. A monthly figure is the sum of
what the deliveries say that hold at the same time, so it can only change when one arrives. Every figure gets one row for
each period in which it stayed the same; past publications are read with a condition on that period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.expressions import clean_label, has_label, report_year
from monthwise.operators.facts import FACT_COLUMNS, monthly_values
from monthwise.functions.expressions import with_calendar

KEY = ["site_code", "service", "year", "month"]
SAME = 1e-9  # relative difference up to which two values are the same


def delivery_periods(matrix: DataFrame) -> DataFrame:
    """(source, delivery_id, since, until) of every delivery that was ever current; `until` is null for those that still are."""
    deliveries = matrix.select("source", "delivery_id", "received_at").distinct()
    order = Window.partitionBy("source").orderBy("received_at", "delivery_id")
    periods = deliveries.select(
        "source", "delivery_id", F.col("received_at").alias("since"), F.lead("received_at").over(order).alias("until")
    )
    # Of deliveries that arrived together, only the last one ever counted.
    return periods.where("until is null or until > since")


def _sum_at(instant: Column) -> Column:
    """What the deliveries in `parts` say together at an instant; null when none holds."""
    holds = lambda p: (p["since"] <= instant) & (p["until"].isNull() | (p["until"] > instant))
    add = lambda total, p: F.when(holds(p), F.coalesce(total, F.lit(0.0)) + p["value"]).otherwise(total)
    return F.aggregate("parts", F.lit(None).cast("double"), add)


def monthly_fact_history(matrix: DataFrame) -> DataFrame:
    """(site_code, service, year, month, known_from, known_until, value): each figure for as long as it was known.

    `known_until` is null for what holds today. A figure that a correction changes closes one row and opens the next; one that is
    no longer reported closes its row. The parts of one figure are the deliveries of a facility's files for one year: a
    few, or a few for each ward of a hospital. They are summed anew at each change, so that no rounding adds up over the years.
    """
    rows = matrix.withColumn("year", report_year(matrix)).where(F.col("year").isNotNull() & has_label("service"))
    rows = rows.withColumn("service", clean_label("service"))
    lines = ["source", "delivery_id", "row_idx"]
    values = monthly_values(rows, ["site_code", "service", "year", *lines])
    once = values.groupBy(*KEY, *lines).agg(F.max("value").alias("value"))  # a line loaded twice counts once
    said = once.groupBy(*KEY, "source", "delivery_id").agg(F.sum("value").alias("value"))
    said = said.join(delivery_periods(matrix), ["source", "delivery_id"])
    parts = said.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("since", "until", "source", "value"))).alias("parts"))
    instants = F.array_distinct(F.array_compact(F.concat(F.col("parts.since"), F.col("parts.until"))))
    known = parts.select(*KEY, F.explode(F.transform(instants, lambda t: F.struct(t.alias("t"), _sum_at(t).alias("value")))).alias("k"))
    known = known.select(*KEY, F.col("k.t").alias("known_from"), "k.value")

    order = Window.partitionBy(*KEY).orderBy("known_from")
    before = F.lag("value").over(order)
    same = F.abs(F.col("value") - before) <= SAME * F.greatest(F.abs("value"), F.abs(before))
    changed = known.withColumn("same", F.coalesce(same, F.col("value").isNull() & before.isNull())).where("not same")
    periods = changed.withColumn("known_until", F.lead("known_from").over(order))
    return periods.where("value is not null").select(*KEY, "known_from", "known_until", "value")


def facts_known_at(history: DataFrame, instant: str) -> DataFrame:
    """The monthly fact table as it was at an instant, such as '2021-03-31 12:00:00'."""
    t = F.lit(instant).cast("timestamp_ntz")
    known = history.where((F.col("known_from") <= t) & (F.col("known_until").isNull() | (F.col("known_until") > t)))
    return with_calendar(known.select(*KEY, "value")).select(*FACT_COLUMNS)
