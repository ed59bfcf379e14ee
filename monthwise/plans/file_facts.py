"""From a folder of report files, as delivered, to monthly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.workbooks import WorkbookLayout, accepted_rows, workbook_monthly_facts
from monthwise.session import ship_package
from monthwise.sources.files import ReportFiles, workbook_notices
from monthwise.sources.tables import keep_result, new_output_dir


def facts_from_files(files: ReportFiles, default_year: int | None = None) -> DataFrame:
    """(file_format, site_code, service, year, month, value) of every readable CSV file and workbook.

    The folder that holds a file names its facility. The report year is the first run of four digits in the file name, else
    `default_year`. Files that cannot be read are listed by `files.rejected()` and do not stop the others.
    """
    ship_package(files.spark)
    columns = ["file_format", "site_code", "service", "year", "month", "value"]
    lines = build_monthly_facts(files.matrix(default_year)).withColumn("file_format", F.lit("csv"))
    work = new_output_dir(files.spark, "file-layout")
    cells = files.cells()
    layout = WorkbookLayout(cells, workbook_notices(cells), work)
    sheets = workbook_monthly_facts(accepted_rows(layout, default_year)).withColumn("file_format", F.lit("xlsx"))
    return keep_result(lines.select(*columns).union(sheets.select(*columns)), "file-facts", work)
