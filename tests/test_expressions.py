"""Trimming and number reading on texts made up for the test."""

from pyspark.sql import functions as F

from monthwise.functions.expressions import lenient_number, plain_number, strip_ws


def test_every_unicode_white_space_is_trimmed_without_a_regular_expression(spark):
    odd = [chr(i) for i in range(0x3100) if chr(i).isspace() or 0x1C <= i < 0x20 or i in (0x180E, 0x200B, 0x2060)]
    texts = [t for c in odd for t in (f"{c}a{c}b{c}", f" {c}\n", f"a{c}\r\n")] + ["", "a", "é b", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", strip_ws("t").alias("new"), F.regexp_replace("t", r"(?U)^\s+|\s+$", "").alias("old"))
    assert got.where("not (new <=> old)").count() == 0
    assert "regexp_replace" not in rows.select(strip_ws("t"))._jdf.queryExecution().executedPlan().toString()


def test_lenient_numbers_lose_commas_and_spaces(spark):
    texts = {"1 234": 1234.0, "1,234": 1234.0, " 12,5\t": 125.0, "1 2": None, " , ": None, "45d": None, ".5e1": 5.0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_number("t", fill=None).alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts


def test_numbers_of_digits_are_read_without_trimming_and_others_as_before(spark):
    texts = ["12", "007", "12\n", "12\u2028", "\u00a012", " 12 ", "+12", "1.5", "12d", "\u0661", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    plain, lenient = plain_number("t"), lenient_number("t", fill=None)
    want = [12.0, 7.0, 12.0, 12.0, 12.0, 12.0, 12.0, 1.5, None, None, None, None]
    assert [tuple(r) for r in rows.select(plain, lenient).collect()] == [(v, v) for v in want]
    for number in (plain, lenient):
        assert "CASE WHEN RLIKE(t#" in rows.select(number)._jdf.queryExecution().optimizedPlan().toString()
