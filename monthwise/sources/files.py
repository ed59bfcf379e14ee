"""Reading report files as delivered, and writing the converted matrix back out.

- `scan_matrix_csv`: CSV report matrices whose headers differ from file to
  file. Each file is parsed on an executor and its fields are bound to columns
  by its own header, whatever its width; quoted commas, quotes and line breaks
  belong to the field.
- `scan_workbooks`: the non-blank cells of the first sheet of `.xlsx` files,
  decoded on executors, sheet rows one by one.
- `rejected_files`: the files of a folder that could not be read, and why.
- `ReportFiles`: all three for one folder, each file decoded once.
- `write_clean_csv`: the converted matrix as CSV with a header, one folder per
  report year.

Both readers name the delivery of each file: `source` (its path), `delivery_id`
(from path and modification time), `received_at` (modification time) and
`site_code` (from its path), so their rows go straight into the fact builds.

Rows are stored in the session's shared folder while files are decoded. A file that fails part of the way has left rows there by
then; they are recognised by its error and never returned.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from functools import cached_property, lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.constants import MATRIX_FULL_COLUMNS, MATRIX_SHORT_COLUMNS
from monthwise.functions.expressions import year_from_source
from monthwise.sources.tables import new_output_dir

# Accented letters of French headers and their plain forms, for column names.
ACCENTED = "àâäáãéèêëíìîïóòôöõúùûüçñÀÂÄÁÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"

MATRIX_TEXT_COLUMNS = (
    ["service"] + MATRIX_SHORT_COLUMNS + list(MATRIX_FULL_COLUMNS.values()) + ["t1", "t2", "s1", "t3", "t4", "totaux"]
)
DELIVERY_SCHEMA = "source string, delivery_id bigint, received_at timestamp_ntz, site_code string"
CELL_SCHEMA = DELIVERY_SCHEMA + ", cell_id bigint, row_idx bigint, col_idx int, text string, kind string"
# Columns that a converted file may carry to say where its lines come from.
ORIGIN_COLUMNS = ["source", "site_code", "row_idx"]
# The folder that holds a file names its facility.
SITE_PATTERN = r"([^/]+)/[^/]*$"
BATCH_ROWS = 20_000
FIELD_CHARS = 2**31 - 1  # no field of a file that Spark hands over whole is longer


def header_key(name: str) -> str:
    """A header as a column name: trimmed, lower-cased, accents removed."""
    return name.strip().lower().translate(str.maketrans(ACCENTED, PLAIN))


def file_path(uri) -> F.Column:
    """A file URI as Spark reports it, with percent-escapes (such as %20 for a space) decoded."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _files(spark: SparkSession, path: str, glob: str, site_pattern: str) -> DataFrame:
    """The files below `path` that match `glob`, with the columns that name their delivery, and their content."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    source = file_path(F.col("path"))
    return raw.select(
        source.alias("source"),
        F.shiftrightunsigned(F.xxhash64("path", "modificationTime"), 1).alias("delivery_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.regexp_extract(source, site_pattern, 1).alias("site_code"),
        "content",
    )


def _decoder(rows_of, columns: list[str], error_row):
    """A mapInPandas function: the rows of each file, in batches; an error row follows where a file cannot be read on."""

    def decode(batches):
        for pdf in batches:
            for f in pdf.itertuples(index=False):
                delivery, rows = tuple(f[:4]), []
                try:
                    for row in rows_of(bytes(f.content)):
                        rows.append(delivery + row)
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                except Exception as exc:
                    rows = [delivery + error_row(f"{type(exc).__name__}: {exc}")]
                yield pd.DataFrame(rows, columns=columns)

    return decode


def _decoded(files: DataFrame, decode, schema: str, name: str) -> DataFrame:
    """Decode every file once and keep the rows, as good files are told from bad ones only afterwards."""
    spark = files.sparkSession
    path = new_output_dir(spark, name)
    files.mapInPandas(decode, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _sound(rows: DataFrame, failed: str) -> DataFrame:
    """The rows of files without an error."""
    return rows.join(rows.where(failed).select("source").distinct(), "source", "left_anti")


def _csv_rows(sep: str):
    names = MATRIX_TEXT_COLUMNS + [f"file_{c}" for c in ORIGIN_COLUMNS]

    def rows_of(content: bytes):
        csv.field_size_limit(FIELD_CHARS)
        lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=sep, strict=True)
        header = [header_key(h) for h in next(lines, [])]
        if "service" not in header:
            raise ValueError("no service column")
        header = [f"file_{h}" if h in ORIGIN_COLUMNS else h for h in header]
        at = [header.index(n) if n in header else None for n in names]
        for k, line in enumerate(line for line in lines if line):
            yield (k, None, *(line[i] if i is not None and i < len(line) and line[i] != "" else None for i in at))

    return rows_of


def _read_csv(spark: SparkSession, path: str, sep: str, glob: str, site_pattern: str) -> DataFrame:
    names = MATRIX_TEXT_COLUMNS + [f"file_{c}" for c in ORIGIN_COLUMNS]
    schema = DELIVERY_SCHEMA + ", row_idx bigint, error string, " + ", ".join(f"{n} string" for n in names)
    columns = [c.split()[0] for c in schema.split(", ")]
    decode = _decoder(_csv_rows(sep), columns, lambda why: (-1, why, *(None for _ in names)))
    return _decoded(_files(spark, path, glob, site_pattern), decode, schema, "matrix-files")


def scan_matrix_csv(
    spark: SparkSession, path: str, sep: str = ",", default_year: int | None = None, glob: str = "*.csv",
    site_pattern: str = SITE_PATTERN,
) -> DataFrame:
    """Report matrices from CSV files with a header line, bound to columns by each file's header.

    Returns the delivery columns, year, row_idx, service and the month, subtotal and total
    columns as text; a column a file lacks is null. `year` comes from a `year=` folder when the files
    are partitioned that way, else from the file name, else it is `default_year`. `site_pattern`
    finds the facility in the path. A converted file's own source, site_code and row_idx columns
    take precedence. Files that cannot be read are left to `rejected_files`.
    """
    return _matrix_rows(_read_csv(spark, path, sep, glob, site_pattern), default_year)


def _matrix_rows(decoded: DataFrame, default_year: int | None) -> DataFrame:
    rows = _sound(decoded, "error is not null")
    part_year = F.regexp_extract("source", r"/year=([0-9]{4})/", 1)
    year = F.coalesce(F.when(part_year != "", part_year.cast("int")), year_from_source("source"), F.lit(default_year))
    # Lines of one converted report may lie in several files; they are one delivery.
    delivery = F.when(F.col("file_source").isNull(), F.col("delivery_id")).otherwise(
        F.shiftrightunsigned(F.xxhash64("file_source"), 1)
    )
    return rows.select(
        F.coalesce("file_source", "source").alias("source"), delivery.alias("delivery_id"), "received_at",
        F.coalesce("file_site_code", "site_code").alias("site_code"), year.cast("int").alias("year"),
        F.coalesce(F.col("file_row_idx").try_cast("bigint"), "row_idx").alias("row_idx"), *MATRIX_TEXT_COLUMNS,
    )


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write the converted matrix as CSV with a header, by report year; quotes are doubled, as spreadsheets read them."""
    clean.write.mode("overwrite").option("header", True).option("escape", '"').partitionBy("year").csv(path)


# --- workbooks ----------------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Whole names find a child several times faster than a prefix with a table of namespaces.
_C, _V, _IS, _T = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))


@lru_cache(maxsize=1 << 15)
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(_T))


def _elements(z: zipfile.ZipFile, name: str, tag: str):
    """Each `tag` element of an XML file, one at a time; what has been read is dropped."""
    whole = f"{{{_NS['m']}}}{tag}"
    with z.open(name) as f:
        events = ET.iterparse(f, events=("start", "end"))
        _, root = next(events)
        stack = [root]
        for event, el in events:
            if event == "start":
                stack.append(el)
                continue
            if stack[-1] is el:
                stack.pop()
            if el.tag == whole:
                yield el
                stack[-1].remove(el)


def decode_workbook(content: bytes):
    """Non-blank cells (row_idx, col_idx, text, kind) of the first sheet of an .xlsx file, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text_of(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        for row in _elements(z, sheet_path, "row"):
            for c in row.findall(_C):
                cell = _cell(c, shared)
                if cell:
                    yield cell


def _cell(c, shared: list[str]) -> tuple[int, int, str, str] | None:
    m = _REF.match(c.get("r", ""))
    if not m:
        return None
    t, v = c.get("t", "n"), c.find(_V)
    if t == "inlineStr":
        is_el = c.find(_IS)
        text, kind = (_text_of(is_el) if is_el is not None else None), "text"
    elif v is None or v.text is None:
        return None
    elif t == "s":
        text, kind = shared[int(v.text)], "text"
    elif t == "str":
        text, kind = v.text, "text"
    elif t == "e":
        text, kind = v.text, "other"
    elif t == "b":
        text, kind = ("TRUE" if v.text == "1" else "FALSE"), "other"
    else:
        num = float(v.text)
        text, kind = (str(int(num)) if num.is_integer() else repr(num)), "number"
    return (int(m.group(2)) - 1, _col_index(m.group(1)), text, kind) if text else None


def _workbook_rows(content: bytes):
    for r, c, text, kind in decode_workbook(content):
        yield r << 20 | c, r, c, text, kind


def _read_workbooks(spark: SparkSession, path: str, glob: str, site_pattern: str) -> DataFrame:
    columns = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
    decode = _decoder(_workbook_rows, columns, lambda why: (-1, -1, -1, why, "error"))
    return _decoded(_files(spark, path, glob, site_pattern), decode, CELL_SCHEMA, "workbook-files")


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx", site_pattern: str = SITE_PATTERN) -> DataFrame:
    """Cells of every workbook under `path`, with their delivery; unreadable files are left to `rejected_files`."""
    return _sound(_read_workbooks(spark, path, glob, site_pattern), "kind = 'error'")


def workbook_notices(cells: DataFrame) -> DataFrame:
    """The upload notices that go with scanned workbook cells."""
    return cells.select("source", "delivery_id", "received_at", "site_code", F.lit("xlsx").alias("file_format")).distinct()


def _rejected(lines: DataFrame, cells: DataFrame) -> DataFrame:
    keep = ["source", "site_code", "delivery_id"]
    lines, cells = lines.where("error is not null"), cells.where("kind = 'error'")
    return lines.select(*keep, F.col("error").alias("reason")).union(cells.select(*keep, F.col("text").alias("reason")))


def rejected_files(spark: SparkSession, path: str, sep: str = ",", site_pattern: str = SITE_PATTERN) -> DataFrame:
    """(source, site_code, delivery_id, reason) of the CSV files and workbooks under `path` that cannot be read."""
    return ReportFiles(spark, path, sep, site_pattern).rejected()


class ReportFiles:
    """The CSV files and workbooks below a folder, each decoded once, when something first asks for its kind."""

    def __init__(self, spark: SparkSession, path: str, sep: str = ",", site_pattern: str = SITE_PATTERN):
        self.spark, self.path, self.sep, self.site_pattern = spark, path, sep, site_pattern

    @cached_property
    def _lines(self) -> DataFrame:
        return _read_csv(self.spark, self.path, self.sep, "*.csv", self.site_pattern)

    @cached_property
    def _cells(self) -> DataFrame:
        return _read_workbooks(self.spark, self.path, "*.xlsx", self.site_pattern)

    def matrix(self, default_year: int | None = None) -> DataFrame:
        """What `scan_matrix_csv` returns."""
        return _matrix_rows(self._lines, default_year)

    def cells(self) -> DataFrame:
        """What `scan_workbooks` returns."""
        return _sound(self._cells, "kind = 'error'")

    def rejected(self) -> DataFrame:
        """What `rejected_files` returns."""
        return _rejected(self._lines, self._cells)
