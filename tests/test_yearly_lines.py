"""Report lines travel whole: they become monthly rows only after they have been added up."""

from datetime import datetime

from monthwise.functions.constants import MATRIX_FULL_COLUMNS, MATRIX_SHORT_COLUMNS
from monthwise.operators.facts import build_monthly_facts

TEXTS = ["service", *MATRIX_SHORT_COLUMNS, *MATRIX_FULL_COLUMNS.values()]


def _matrix(spark, lines):
    """Lines made up for the test: (source, delivery_id, row_idx, texts)."""
    schema = "source string, delivery_id long, received_at timestamp, site_code string, row_idx long, " + ", ".join(f"{c} string" for c in TEXTS)
    rows = [(s, d, datetime(2021, 1, d), "A", i, *(texts.get(c) for c in TEXTS)) for s, d, i, texts in lines]
    return spark.createDataFrame(rows, schema)


def test_lines_are_added_up_before_they_become_months(spark):
    first = {"service": "Toux", "janvier": "3", "mars": "x", "septembre": "7"}
    matrix = _matrix(spark, [
        ("w1-2020.csv", 1, 0, first), ("w1-2020.csv", 1, 0, first), ("w2-2020.csv", 2, 0, {"service": " Toux", "janvier": "4.5", "avril": "0"}),
        ("w2-2020.csv", 2, 1, {"service": "Section"}),
    ])
    facts = build_monthly_facts(matrix)
    assert {(r.service, r.year, r.month): r.value for r in facts.collect()} == {
        ("Toux", 2020, 1): 7.5, ("Toux", 2020, 4): 0.0, ("Toux", 2020, 9): 7.0,
    }
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning(site_code")
