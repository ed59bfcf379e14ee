"""Converting workbook reports, held as cells, into clean indicator rows.

A workbook delivery arrives as its non-blank cells `(row_idx, col_idx, text,
kind)`. Its layout varies: one to three title rows, then a header row, then
one row per indicator; the label column and the month headers move between
files. The conversion, for every current delivery at once:

1. scores the first ten rows against header keywords (`detect_header_row`);
2. names every column from the header row, as a spreadsheet reader would
   (`promote_header`);
3. finds the label column by three fallback rules (`detect_label_column`);
4. keeps indicator rows, maps headers to the standard columns and parses
   numbers leniently (`ingest_workbook_reports`), and accepts a file when one
   of the key services appears in its labels (`key_service_coverage`).

Each step is an aggregate per (source, row) or (source, column) and a join to
small per-file tables, so a file's cells never have to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.constants import (
    COVERAGE_KEY_SERVICES,
    HEADER_ALIASES,
    HEADER_KEYWORDS,
    SUBTOTAL_MONTHS,
    WORKBOOK_COLUMNS,
)
from monthwise.functions.expressions import col_, lenient_number, strip_ws, with_calendar, year_from_source
from monthwise.operators.facts import FACT_COLUMNS, MONTHS, YEAR_KEY, monthly_rows

# Standard columns holding the twelve months, January to December.
WORKBOOK_MONTHS = [
    "JANVIER", "FEVRIER", "MARS", "AVRIL", "MAI", "JUIN",
    "JUILLET", "AOÛT", "SEPTEMBRE", "OCTOBRE", "NOVEMBRE", "DÉCEMBRE",
]

SCAN_ROWS = 10  # rows in which the header row is looked for


def current_delivery_cells(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cells of each workbook file's current delivery (latest notice in the upload log), as loaded."""
    notices = uploads.where(F.col("file_format") == "xlsx").select("source", "delivery_id", "received_at")
    cur = notices.groupBy("source").agg(
        F.max_by("delivery_id", F.struct("received_at", "delivery_id")).alias("delivery_id")
    )
    return cells.join(cur, ["source", "delivery_id"], "left_semi")


def current_workbook_cells(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cells of each workbook file's current delivery, a cell loaded twice counted once."""
    kept = current_delivery_cells(cells, uploads)
    # A position loaded more than once keeps its first-loaded cell (smallest cell_id). Positions
    # are never hot keys, and the rank filter lets each task keep one cell per position before
    # the shuffle.
    w = Window.partitionBy("delivery_id", "row_idx", "col_idx").orderBy("cell_id")
    first = kept.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    return first.select("cell_id", "delivery_id", "source", "site_code", "received_at", "row_idx", "col_idx",
                        "text", "kind")


def sheet_rows(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    """(source, delivery_id, site_code, row_idx, cells): each row of the current sheets, its cells as a map from column to text and kind.

    A row's cells arrive together, so they meet before the shuffle and most of what they share travels once for the row.
    A position loaded more than once keeps its first-loaded cell, as in `current_workbook_cells`.
    """
    cell = F.struct("col_idx", "cell_id", "text", "kind")
    rows = current_delivery_cells(cells, uploads).groupBy("delivery_id", "source", "row_idx").agg(
        F.min("site_code").alias("site_code"), F.sort_array(F.collect_list(cell)).alias("all")
    )
    again = lambda c, i: (i > 0) & (F.get("all", i - 1)["col_idx"] == c["col_idx"])
    first = F.filter("all", lambda c, i: ~again(c, i))
    entries = F.transform(first, lambda c: F.struct(c["col_idx"], F.struct(c["text"].alias("text"), c["kind"].alias("kind"))))
    return rows.select("source", "delivery_id", "site_code", "row_idx", F.map_from_entries(entries).alias("cells"))


def _token(c: str = "text"):
    return F.upper(strip_ws(c))


def detect_header_row(
    cells: DataFrame, keywords=HEADER_KEYWORDS, scan_rows: int = SCAN_ROWS, sources: DataFrame | None = None
) -> DataFrame:
    """(source, header_idx, score): the earliest best-scoring row among the first ten, else row 1.

    `sources` names the files, if that is cheaper to tell than from `cells`.
    """
    tok = _token()
    head = cells.where((F.col("row_idx") < scan_rows) & F.col("text").isNotNull()).select(
        "source", "row_idx", tok.alias("tok")
    )
    per_row = head.groupBy("source", "row_idx").agg(
        F.count_distinct(F.when(F.col("tok").isin(*keywords), F.col("tok"))).alias("_n"),
        F.max(F.col("tok").isin("TOTAUX", "TOTAL").cast("int")).alias("_tot"),
        F.max(F.col("tok").isin("JANVIER", "T1").cast("int")).alias("_jan"),
    )
    per_row = per_row.withColumn(
        "score", (F.col("_n") + F.when((F.col("_tot") == 1) & (F.col("_jan") == 1), 10).otherwise(0)).cast("int")
    )
    best = per_row.groupBy("source").agg(
        F.max("score").alias("score"),
        F.min_by("row_idx", F.struct(-F.col("score"), F.col("row_idx"))).alias("_best"),
    )
    # Sources whose first ten rows are empty still get the default header row.
    sources = cells.select("source").distinct() if sources is None else sources
    out = sources.join(best, "source", "left").select(
        "source",
        F.when(F.col("score") > 2, F.col("_best")).otherwise(F.lit(1)).cast("long").alias("header_idx"),
        F.coalesce("score", F.lit(0)).cast("int").alias("score"),
    )
    return out


def last_columns(cells: DataFrame) -> DataFrame:
    """(source, last_col): the last column of each sheet that has a cell."""
    return cells.groupBy("source").agg(F.max("col_idx").alias("last_col"))


def promote_header(cells: DataFrame, headers: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """(source, col_idx, column_name): header text, 'Unnamed: <i>' when blank, '.1', '.2' on repeats.

    With `widths`, as `last_columns` returns them, `cells` need only hold the header rows.
    """
    widths = last_columns(cells) if widths is None else widths
    cols = widths.select("source", F.explode(F.sequence(F.lit(0), F.col("last_col"))).alias("col_idx"))
    hdr = cells.join(headers.select("source", F.col("header_idx").alias("row_idx")), ["source", "row_idx"]).select(
        "source", "col_idx", F.col("text").alias("_h")
    )
    named = cols.join(hdr, ["source", "col_idx"], "left").withColumn(
        "_name",
        F.when(F.col("_h").isNull() | (F.col("_h") == ""), F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string")))
        .otherwise(F.col("_h")),
    )
    w = Window.partitionBy("source", "_name").orderBy("col_idx")
    k = F.row_number().over(w) - 1
    return named.select(
        "source",
        F.col("col_idx").cast("int").alias("col_idx"),
        F.when(k == 0, F.col("_name")).otherwise(F.concat(F.col("_name"), F.lit("."), k.cast("string"))).alias(
            "column_name"
        ),
    ).where(F.col("column_name").isNotNull())


def _body_cells(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Cells below each file's header row."""
    return cells.join(headers.select("source", "header_idx"), "source").where(F.col("row_idx") > F.col("header_idx"))


def _filled(text: Column | str) -> Column:
    return col_(text).isNotNull() & (col_(text) != "")


def _label_signs(text: Column | str, kind: Column | str) -> list[Column]:
    """What the search for labels asks of a cell: is it text with an ASCII letter, and is it anything but a number?"""
    text, kind = col_(text), col_(kind)
    return [((kind == "text") & text.rlike("[a-zA-Z]")).alias("letter"), (kind != "number").alias("other")]


def told_cells(rows: DataFrame) -> DataFrame:
    """(source, row_idx, col_idx, letter, other) of the filled cells of `sheet_rows`.

    Only these signs are shuffled, a sheet row at a time; each file's end up together, so ranking its columns needs no other shuffle.
    """
    filled = F.filter(F.map_entries("cells"), lambda c: _filled(c["value"]["text"]))
    signs = F.transform(filled, lambda c: F.struct(c["key"].alias("col_idx"), *_label_signs(c["value"]["text"], c["value"]["kind"])))
    return rows.select("source", "row_idx", signs.alias("signs")).repartition("source").select("source", "row_idx", F.inline("signs"))


def detect_label_column(cells: DataFrame, headers: DataFrame, names: DataFrame) -> DataFrame:
    """(source, col_idx, column_name, rule) of the column holding indicator labels.

    Rule 1: 'Unnamed: 1' when one of its first 10 body cells is text with an
    ASCII letter. Rule 2: the non-PAGE column with most such cells among its
    first 20, at least one, leftmost on ties. Rule 3: the leftmost non-PAGE
    column whose first 5 body cells are not all numbers. Files matching no
    rule get no row. `cells` are given with their text and kind, or as `told_cells` returns them.
    """
    told = cells if "letter" in cells.columns else cells.select("source", "row_idx", "col_idx", "text", "kind").where(_filled("text")).select(
        "source", "row_idx", "col_idx", *_label_signs("text", "kind")
    )
    w = Window.partitionBy("source", "col_idx").orderBy("row_idx")
    ranked = _body_cells(told, headers).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 20)
    letter = F.col("letter")
    per_col = ranked.groupBy("source", "col_idx").agg(
        F.count_if(letter & (F.col("_rn") <= 10)).alias("_l10"),
        F.count_if(letter).alias("_l20"),
        F.count_if(F.col("other") & (F.col("_rn") <= 5)).alias("_nn5"),
    )
    cols = names.join(per_col, ["source", "col_idx"], "left").na.fill(0, ["_l10", "_l20", "_nn5"])
    eligible = F.upper(strip_ws("column_name")) != "PAGE"
    per_source = cols.groupBy("source").agg(
        F.min(F.when((F.col("column_name") == "Unnamed: 1") & (F.col("_l10") > 0), F.col("col_idx"))).alias("_r1"),
        F.max(F.when(eligible, F.col("_l20"))).alias("_m2"),
        F.min_by(F.col("col_idx"), F.when(eligible, F.struct(-F.col("_l20"), F.col("col_idx")))).alias("_r2"),
        F.min(F.when(eligible & (F.col("_nn5") > 0), F.col("col_idx"))).alias("_r3"),
    )
    choice = (
        F.when(F.col("_r1").isNotNull(), F.struct(F.col("_r1").alias("c"), F.lit(1).alias("rule")))
        .when(F.col("_m2") >= 1, F.struct(F.col("_r2").alias("c"), F.lit(2).alias("rule")))
        .when(F.col("_r3").isNotNull(), F.struct(F.col("_r3").alias("c"), F.lit(3).alias("rule")))
    )
    picked = per_source.select("source", choice.alias("_p")).where(F.col("_p").isNotNull()).select(
        "source", F.col("_p.c").cast("int").alias("col_idx"), F.col("_p.rule").cast("int").alias("rule")
    )
    return picked.join(names, ["source", "col_idx"]).select("source", "col_idx", "column_name", "rule")


def conform_columns(names: DataFrame, aliases=HEADER_ALIASES) -> DataFrame:
    """(source, col_idx, target): which column fills each standard column.

    Headers match an alias after trimming and upper-casing, the leftmost
    column first; when several aliases of one target are present, the last
    present alias in alias order wins.
    """
    alias_df = names.sparkSession.createDataFrame(
        [(k, t, i) for i, (k, t) in enumerate(aliases)], "alias string, target string, alias_order int"
    )
    keyed = names.select("source", "col_idx", F.upper(strip_ws("column_name")).alias("alias"))
    hits = keyed.join(F.broadcast(alias_df), "alias").groupBy("source", "target", "alias_order").agg(
        F.min("col_idx").alias("col_idx")
    )
    return hits.groupBy("source", "target").agg(F.max_by("col_idx", "alias_order").alias("col_idx"))


class WorkbookLayout:
    """The resolved layout of every current workbook: rows of cells, header row, column names, label column, targets.

    Later steps read the current rows and the small per-file layout tables
    several times, so when `work_dir` is given each is written once as
    parquet below it (a shared folder) and read back: this cuts the lineage,
    so a lost executor does not replay the de-duplication, and stops every
    branch of a plan from recomputing it. Parts are built on first use: header rows and column names
    take only the top rows of the sheets, and the label column reads the cells once, stored or not.
    """

    def __init__(self, cells: DataFrame, uploads: DataFrame, work_dir: str | None = None):
        self._raw_cells, self._uploads, self._dir = cells, uploads, work_dir
        self._parts: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._parts:
            df = build()
            if self._dir:
                path = f"{self._dir}/{name}"
                df.write.mode("overwrite").parquet(path)
                df = df.sparkSession.read.parquet(path)
            self._parts[name] = df
        return self._parts[name]

    @property
    def rows(self) -> DataFrame:
        return self._keep("rows", lambda: sheet_rows(self._raw_cells, self._uploads))

    @property
    def top(self) -> DataFrame:
        """Cells of the rows that can be header rows."""
        if "rows" in self._parts:
            return self._stored_cells().where(F.col("row_idx") < SCAN_ROWS)
        rows = self._raw_cells.where(F.col("row_idx") < SCAN_ROWS)
        return self._keep("top", lambda: current_workbook_cells(rows, self._uploads))

    def _stored_cells(self) -> DataFrame:
        rows = self.rows.select("source", "row_idx", F.explode("cells").alias("col_idx", "cell"))
        return rows.select("source", "row_idx", "col_idx", "cell.text", "cell.kind")

    @property
    def widths(self) -> DataFrame:
        return self._keep("widths", lambda: last_columns(current_delivery_cells(self._raw_cells, self._uploads)))

    @property
    def headers(self) -> DataFrame:
        return self._keep("headers", lambda: detect_header_row(self.top, sources=self.widths.select("source")))

    @property
    def names(self) -> DataFrame:
        return self._keep("names", lambda: promote_header(self.top, self.headers, self.widths))

    @property
    def labels(self) -> DataFrame:
        cells = told_cells(self.rows) if "rows" in self._parts else current_workbook_cells(self._raw_cells, self._uploads)
        return self._keep("labels", lambda: detect_label_column(cells, self.headers, self.names))

    @property
    def targets(self) -> DataFrame:
        return self._keep("targets", lambda: conform_columns(self.names))

    def converted(self, absent: float | None) -> DataFrame:
        """The converted rows: few bytes next to the cells, and read both to validate a file and for its result."""
        return self._keep("converted" if absent is None else f"converted-{absent}", lambda: _convert(self, absent))


def converted_rows(layout: WorkbookLayout, absent: float | None = 0.0) -> DataFrame:
    """Indicator rows of every readable workbook whose label column was found, before validation.

    Columns: source, delivery_id, site_code, year, row_idx, service, the 19
    standard columns (absent or unparsable cells read `absent`) and `present`, the
    standard columns the sheet has.
    """
    return layout.converted(absent)


def _convert(layout: WorkbookLayout, absent: float | None) -> DataFrame:
    rows, headers, targets = layout.rows, layout.headers, layout.targets
    # One small row per file tells where its labels and values are, so every sheet row is converted on its own.
    places = targets.groupBy("source").agg(
        F.collect_set("target").alias("present"),
        *[F.max(F.when(F.col("target") == t, F.col("col_idx"))).alias(f"_c{i}") for i, t in enumerate(WORKBOOK_COLUMNS)],
    )
    files = headers.select("source", "header_idx").join(
        layout.labels.select("source", F.col("col_idx").alias("_label_col")), "source"
    ).join(places, "source", "left")
    body = rows.join(files, "source").where(F.col("row_idx") > F.col("header_idx"))
    label = F.try_element_at("cells", F.col("_label_col"))
    body = body.withColumns({"_label": strip_ws(label["text"]), "_kind": label["kind"]}).where(
        (F.col("_label") != "") & (F.upper("_label") != "PAGE") & (F.col("_kind") != "number")
    )
    value = lambda i: lenient_number(F.try_element_at("cells", F.col(f"_c{i}"))["text"], fill=None)
    return body.select(
        "source", "delivery_id", "site_code", year_from_source("source").alias("year"), "row_idx", F.col("_label").alias("service"),
        *[F.coalesce(value(i), F.lit(absent).cast("double")).alias(t) for i, t in enumerate(WORKBOOK_COLUMNS)],
        F.coalesce("present", F.array().cast("array<string>")).alias("present"),
    )


def key_service_coverage(rows: DataFrame, labelled_sources: DataFrame, keys=COVERAGE_KEY_SERVICES) -> DataFrame:
    """(source, key_service, found, valid) for every file with a label column.

    `found` when a kept row's label contains the key, ignoring case; a file is
    valid when any key is found.
    """
    low = F.lower(F.col("service"))
    g = rows.groupBy("source").agg(*[F.max(low.contains(k.lower()).cast("int")).alias(f"_k{i}") for i, k in enumerate(keys)])
    g = labelled_sources.select("source").distinct().join(g, "source", "left")
    found = [F.coalesce(F.col(f"_k{i}"), F.lit(0)) == 1 for i in range(len(keys))]
    valid = found[0]
    for f in found[1:]:
        valid = valid | f
    entries = F.array(*[F.struct(F.lit(k).alias("key_service"), f.alias("found")) for k, f in zip(keys, found)])
    return g.select("source", valid.alias("valid"), F.inline(entries)).select("source", "key_service", "found", "valid")


def ingest_workbook_reports(cells: DataFrame, uploads: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Accepted indicator rows of every current workbook report.

    A file is accepted when its layout resolves, a key service is mentioned
    and its file name carries a report year. `work_dir`, a shared folder,
    holds the intermediate layout tables.
    """
    return accepted_rows(WorkbookLayout(cells, uploads, work_dir))


def accepted_rows(layout: WorkbookLayout, default_year: int | None = None, absent: float | None = 0.0) -> DataFrame:
    """The converted rows of the files that are accepted; files whose name has no year count for `default_year`, if given."""
    rows = converted_rows(layout, absent).withColumn("year", F.coalesce("year", F.lit(default_year).cast("int")))
    ok = key_service_coverage(rows, layout.labels).where("valid").select("source").distinct()
    return rows.join(ok, "source", "left_semi").where(F.col("year").isNotNull())


def ingest_summary(accepted: DataFrame) -> DataFrame:
    """Row count, declared totals and consultations per consultant of each accepted file."""
    low = F.lower(F.col("service"))
    tot = F.col("TOTAUX")

    def first_total(pattern: str):
        return F.coalesce(
            F.min_by(tot, F.when(low.contains(pattern.lower()), F.col("row_idx"))), F.lit(0.0)
        )

    g = accepted.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.sum(tot).alias("total_declared"),
        first_total("Nombre de consultants").alias("consultants_total"),
        first_total("Nombre de consultations").alias("consultations_total"),
    )
    ratio = F.when(F.col("consultants_total") > 0, F.col("consultations_total") / F.col("consultants_total"))
    return g.withColumn("ratio", ratio)


def subtotal_consistency(accepted: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Declared quarter, half-year and annual subtotals that differ from the sum of their months."""
    entries = []
    for name, months in SUBTOTAL_MONTHS:
        computed = sum((F.col(f"`{WORKBOOK_MONTHS[m - 1]}`") for m in months), F.lit(0.0))
        entries.append(
            F.struct(
                F.lit(name).alias("subtotal"),
                F.col(f"`{name}`").alias("declared"),
                computed.alias("computed"),
                F.array_contains("present", name).alias("_has"),
            )
        )
    d = accepted.select("source", "row_idx", "service", F.inline(F.array(*entries)))
    diff = F.col("declared") - F.col("computed")
    return d.where(F.col("_has") & (F.abs(diff) > tolerance)).select(
        "source", "row_idx", "service", "subtotal", "declared", "computed", diff.alias("difference")
    )


def workbook_yearly_facts(accepted: DataFrame) -> DataFrame:
    """(site_code, service, year, m1..m12) of the workbook route, summed across files (wards)."""
    return accepted.groupBy(*YEAR_KEY).agg(*[F.sum(F.col(f"`{c}`")).alias(m) for c, m in zip(WORKBOOK_MONTHS, MONTHS)])


def workbook_monthly_facts(accepted: DataFrame) -> DataFrame:
    """Monthly facts of the workbook route: 12 months per accepted indicator and year."""
    return with_calendar(monthly_rows(workbook_yearly_facts(accepted))).select(*FACT_COLUMNS)


def clean_workbook_table(accepted: DataFrame) -> DataFrame:
    """The converted matrix in its file layout: where each line comes from, service and the 19 standard columns."""
    return accepted.select("year", "source", "site_code", "row_idx", "service", *[f"`{c}`" for c in WORKBOOK_COLUMNS])


def rejected_workbooks(layout: WorkbookLayout, uploads: DataFrame, keys=COVERAGE_KEY_SERVICES) -> DataFrame:
    """(source, site_code, delivery_id, reason) of every workbook file whose current delivery is refused.

    Reasons, in order: `unreadable` (no cells), `no_label_column`, `no_key_service` (no label below the header
    mentions a key service).
    """
    latest = uploads.groupBy("source").agg(
        F.max_by(F.struct("delivery_id", "site_code", "file_format"), F.struct("received_at", "delivery_id")).alias("c")
    )
    latest = latest.select("source", "c.*").where("file_format = 'xlsx'").drop("file_format")
    readable = layout.rows.select("delivery_id").distinct().withColumn("readable", F.lit(True))
    labelled = layout.labels.select("source").distinct().withColumn("labelled", F.lit(True))
    valid = key_service_coverage(converted_rows(layout), layout.labels, keys).where("valid").select("source").distinct()
    out = latest.join(readable, "delivery_id", "left").join(labelled, "source", "left")
    out = out.join(valid.withColumn("valid", F.lit(True)), "source", "left")
    reason = (
        F.when(F.col("readable").isNull(), "unreadable")
        .when(F.col("labelled").isNull(), "no_label_column")
        .when(F.col("valid").isNull(), "no_key_service")
    )
    return out.select("source", "site_code", "delivery_id", reason.alias("reason")).where(F.col("reason").isNotNull())
