"""Rows of workbook sheets, gathered from cells made up for the test."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from monthwise.operators.workbooks import detect_label_column, promote_header, sheet_rows, told_cells

CELLS = "cell_id long, delivery_id long, source string, site_code string, row_idx long, col_idx int, text string, kind string"


def test_rows_hold_the_first_loaded_cells_of_the_current_delivery(spark):
    cells = spark.createDataFrame([
        (9, 2, "a.xlsx", "S1", 4, 0, "loaded again", "text"), (3, 2, "a.xlsx", "S1", 4, 0, "label", "text"),
        (4, 2, "a.xlsx", "S1", 4, 2, "7", "number"), (5, 2, "a.xlsx", "S1", 5, 1, None, "empty"),
        (1, 1, "a.xlsx", "S1", 4, 0, "replaced", "text"),
    ], CELLS).repartition(3)
    notices = spark.sql("select 'a.xlsx' source, 1L delivery_id, timestamp'2020-01-01' received_at, 'xlsx' file_format "
                        "union all select 'a.xlsx', 2L, timestamp'2020-02-01', 'xlsx'")
    rows = {r["row_idx"]: r["cells"] for r in sheet_rows(cells, notices).collect()}
    assert {c: (v["text"], v["kind"]) for c, v in rows[4].items()} == {0: ("label", "text"), 2: ("7", "number")}
    assert {c: (v["text"], v["kind"]) for c, v in rows[5].items()} == {1: (None, "empty")}


def test_label_signs_of_whole_rows_find_the_same_column_with_one_shuffle(spark):
    text = lambda c: "text" if c.isalpha() else "number"
    sheet = [["PAGE", "", "MARS"], ["1", "toux", "7"], ["2", "", "9"], ["3", "palu", ""]]
    cells = [(10 * r + c, 1, "a.xlsx", "S1", r, c, t, text(t)) for r, row in enumerate(sheet) for c, t in enumerate(row)]
    cells = spark.createDataFrame(cells, CELLS)
    notices = spark.sql("select 'a.xlsx' source, 1L delivery_id, timestamp'2020-01-01' received_at, 'xlsx' file_format")
    headers = spark.sql("select 'a.xlsx' source, 0L header_idx")
    names = promote_header(cells, headers)
    told = told_cells(sheet_rows(cells, notices))
    found = [detect_label_column(c, headers, names).collect() for c in (cells, told)]
    assert found[0] == found[1] == [("a.xlsx", 1, "Unnamed: 1", 1)]
    ranked = told.withColumn("k", F.row_number().over(Window.partitionBy("source", "col_idx").orderBy("row_idx")))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate inline")]
