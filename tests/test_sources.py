"""Reading delivered files and writing the converted matrix: round trips on files the tests write."""

import io
import zipfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from monthwise.functions.expressions import clean_label
from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.workbooks import ingest_workbook_reports, workbook_monthly_facts
from monthwise.plans import jobs
from monthwise.sources.files import decode_workbook, rejected_files, scan_matrix_csv, scan_workbooks, workbook_notices

# Two made-up report files with different layouts and column orders.
HAND_MADE = (
    "service,JANVIER,FEVRIER,MARS,AVRIL,MAI,JUIN,JUILLET,AOÛT,SEPTEM,OCTOB,NOVEM,DÉCEM,TOTAUX\n"
    "Nombre de consultants,100,105,110,108,112,115,120,125,118,110,105,100,1348\n"
    '"Consultation, femme",1,2,3,4,5,6,7,8,9,10,11,12,78\n'
)
CONVERTED = (
    "TOTAUX,service,JANVIER,FEVRIER,MARS,T1,AVRIL,MAI,JUIN,T2,S1,JUILLET,AOÛT,SEPTEMBRE,T3,T3 TO,OCTOBRE,"
    "NOVEMBRE,DÉCEMBRE,T4\n"
    "60.0,Nombre de consultants,1.0,2.0,3.0,6.0,4.0,5.0,6.0,15.0,21.0,7.0,8.0,9.0,24.0,24.0,1.0,2.0,3.0,6.0\n"
)


def test_csv_layouts_bind_by_header(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "rapport_2023.csv").write_text(HAND_MADE, encoding="utf-8")
    (tmp_path / "a" / "export 2022.csv").write_text(CONVERTED, encoding="utf-8")
    rows = {(r.source.rsplit("/", 1)[1], r.row_idx): r for r in scan_matrix_csv(spark, str(tmp_path / "a")).collect()}
    hand = rows[("rapport_2023.csv", 0)]
    assert hand.year == 2023 and hand.service == "Nombre de consultants"
    assert hand.aout == "125" and hand.septem == "118" and hand.septembre is None and hand.totaux == "1348"
    assert rows[("rapport_2023.csv", 1)].service == "Consultation, femme"
    conv = rows[("export 2022.csv", 0)]
    assert conv.year == 2022 and conv.totaux == "60.0" and conv.septembre == "9.0" and conv.t3 == "24.0"
    assert conv.septem is None


def _xlsx(cells_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   + cells_xml + "</sheetData></worksheet>")
    return buf.getvalue()


# A made-up sheet: a title, a header row and one indicator row with a number, text and an error.
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>JANVIER</t></is></c></row>'
    '<row r="3"><c r="B3" t="s"><v>2</v></c><c r="C3"><v>1234</v></c><c r="D3"><v>12.5</v></c>'
    '<c r="E3" t="e"><v>#REF!</v></c><c r="AA3" t="str"><v>1 234</v></c></row>'
)


def test_decode_workbook_cells():
    cells = list(decode_workbook(_xlsx(SHEET, ["RAPPORT", "PAGE", "Nombre de consultants"])))
    assert (0, 0, "RAPPORT", "text") in cells and (1, 2, "JANVIER", "text") in cells
    assert (2, 1, "Nombre de consultants", "text") in cells and (2, 2, "1234", "number") in cells
    assert (2, 3, "12.5", "number") in cells and (2, 4, "#REF!", "other") in cells and (2, 26, "1 234", "text") in cells


def test_unreadable_files_are_reported(spark, tmp_path):
    folder = tmp_path / "SITE-1"
    folder.mkdir()
    (folder / "rapport 2021.xlsx").write_bytes(_xlsx(SHEET, ["RAPPORT", "PAGE", "Nombre de consultants"]))
    (folder / "broken 2021.xlsx").write_bytes(b"not a zip file")  # deliberately corrupted for the test
    (folder / "rapport_2023.csv").write_text(HAND_MADE, encoding="utf-8")
    (folder / "other_2023.csv").write_text("a,b\n1,2\n", encoding="utf-8")
    assert scan_workbooks(spark, str(tmp_path)).count() == 8
    assert scan_matrix_csv(spark, str(tmp_path)).count() == 2
    got = {r.source.rsplit("/", 1)[1]: r for r in rejected_files(spark, str(tmp_path)).collect()}
    assert set(got) == {"broken 2021.xlsx", "other_2023.csv"}
    assert got["other_2023.csv"].site_code == "SITE-1" and "service" in got["other_2023.csv"].reason


def test_file_that_fails_part_of_the_way_has_no_rows(spark, tmp_path):
    # Made-up reports: one has a stray quote in its third line, one a very long label.
    (tmp_path / "broken.csv").write_text('service,jan\nA,1\n"B"x,2\nC,3\n')
    (tmp_path / "long.csv").write_text(f"service,jan\n{'L' * 200_000},1\nD,2\n")
    rows = scan_matrix_csv(spark, str(tmp_path)).collect()
    assert sorted(len(r.service) for r in rows) == [1, 200_000]
    assert [r.source.rsplit("/", 1)[1] for r in rejected_files(spark, str(tmp_path)).collect()] == ["broken.csv"]


def test_csv_of_any_width_with_quotes_and_line_breaks(spark, tmp_path):
    header = [f"extra{i}" for i in range(64)] + ["service", "JANVIER"]
    line = ["x"] * 64 + ['"Salle ""A"",\nsoins"', "7"]
    (tmp_path / "r_2020.csv").write_text("\n".join([",".join(header), ",".join(line), ""]), encoding="utf-8")
    rows = scan_matrix_csv(spark, str(tmp_path)).collect()
    assert [(r.service, r.janvier, r.year) for r in rows] == [('Salle "A",\nsoins', "7", 2020)]


def test_sheet_rows_are_read_one_by_one():
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 50_001))
    assert sum(int(text) for _, _, text, _ in decode_workbook(_xlsx(rows, []))) == 50_000 * 50_001 // 2


def test_folder_of_csv_files_to_facts(spark, tmp_path):
    (tmp_path / "SITE-9").mkdir()
    (tmp_path / "SITE-9" / "test_data.csv").write_text(HAND_MADE, encoding="utf-8")
    assert build_monthly_facts(scan_matrix_csv(spark, str(tmp_path))).count() == 0
    facts = build_monthly_facts(scan_matrix_csv(spark, str(tmp_path), default_year=2024)).collect()
    assert len(facts) == 24 and {(r.site_code, r.year) for r in facts} == {("SITE-9", 2024)}


def test_folder_of_workbooks_to_facts(spark, tmp_path):
    months = ["JANVIER", "FEVRIER", "MARS", "AVRIL", "MAI", "JUIN", "JUILLET", "AOÛT", "SEPTEMBRE", "OCTOBRE", "NOVEMBRE", "DÉCEMBRE"]
    head = ["PAGE", "INDICATEURS", *months, "TOTAUX"]
    text = lambda ref, t: f'<c r="{ref}" t="inlineStr"><is><t>{t}</t></is></c>'
    letters = "ABCDEFGHIJKLMNO"
    sheet = '<row r="1">' + text("A1", "RAPPORT") + '</row><row r="2">' + "".join(text(f"{c}2", h) for c, h in zip(letters, head)) + "</row>"
    sheet += '<row r="3">' + text("B3", "Nombre de consultants") + "".join(f'<c r="{c}3"><v>{i}</v></c>' for i, c in enumerate(letters[2:14], 1)) + "</row>"
    (tmp_path / "SITE-7").mkdir()
    (tmp_path / "SITE-7" / "rapport 2021.xlsx").write_bytes(_xlsx(sheet, []))
    cells = scan_workbooks(spark, str(tmp_path))
    facts = workbook_monthly_facts(ingest_workbook_reports(cells, workbook_notices(cells))).collect()
    assert {(r.site_code, r.service, r.year, r.month, r.value) for r in facts} == {
        ("SITE-7", "Nombre de consultants", 2021, m, float(m)) for m in range(1, 13)
    }


def test_clean_csv_round_trip_keeps_every_facility(spark, sf_dir):
    back = jobs.export_clean_workbooks(spark, sf_dir)
    got = build_monthly_facts(back).groupBy("site_code", "service", "year", "month").agg(F.sum("value").alias("value"))
    # Workbook facts keep labels as typed; facts built from files join those that differ in accent encoding only.
    want = jobs.workbook_monthly_facts(spark, sf_dir).withColumn("service", clean_label("service"))
    want = want.groupBy("site_code", "service", "year", "month").agg(F.sum("value").alias("value"))
    assert_same_rows(got.toPandas(), want.toPandas())
    accepted = jobs.ingest_workbook_reports(spark, sf_dir)
    assert back.count() == accepted.count() > 0
    assert accepted.groupBy("source", "row_idx").count().where("count > 1").count() == 0
