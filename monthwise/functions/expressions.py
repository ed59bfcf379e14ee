"""Column expressions shared by the operators.

All of them are Spark built-ins except `nfc`, which needs Python's Unicode
database and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthwise.functions.constants import MONTH_SHORT_NAMES

# A plain number: optional sign, digits, optional decimals (no thousands separator, no exponent).
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A number as Python's float() reads it once commas and spaces are removed.
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits and nothing else, not even a line end.
DIGITS = r"^[0-9]+\z"

# All characters that Unicode counts as white space. Trimming named characters is cheaper than a regular expression.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (by default Spark's trim only removes ASCII spaces)."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def _nfc_values(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Marked non-deterministic only so that the optimizer never copies the call into
# filters pushed below it, which would send every label through Python twice.
_nfc_batch = F.pandas_udf(_nfc_values, StringType()).asNondeterministic()


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalisation. It leaves strings below U+0300 as they are, so these travel to Python as nulls."""
    c = col_(c)
    return F.coalesce(_nfc_batch(F.when(c.rlike(r"[^\x{0}-\x{2FF}]"), c)), c)


def has_label(c: Column | str) -> Column:
    """True when the label has something besides white space (decided without Python)."""
    c = col_(c)
    return c.isNotNull() & (strip_ws(c) != "")


def clean_label(c: Column | str) -> Column:
    """Label as a key: NFC, then white space trimmed at both ends; empty becomes null.

    Filter with `has_label` on the raw column rather than on this result, so
    the optimizer does not evaluate the normaliser twice.
    """
    return F.when(has_label(c), strip_ws(nfc(c)))


def _read_digits(c: Column | str, others: Column) -> Column:
    """The number in a cell of digits only, as most are: they need no trimming. All other cells read `others`."""
    c = col_(c)
    return F.when(c.rlike(DIGITS), c.try_cast("double")).otherwise(others)


def plain_number(c: Column | str) -> Column:
    """The cell's value when its trimmed text is a plain number, else null."""
    t = strip_ws(c)
    return _read_digits(c, F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")))


def lenient_number(c: Column | str, fill: float | None = 0.0) -> Column:
    """Converter parsing: drop commas and ASCII spaces, read a float; failures give `fill`.

    A decimal comma is therefore lost ('12,5' reads 125), as the converter does.
    """
    t = strip_ws(F.replace(F.replace(col_(c), F.lit(","), F.lit("")), F.lit(" "), F.lit("")))
    v = _read_digits(c, F.when(t.rlike(LENIENT_NUMBER), t.try_cast("double")))
    return v if fill is None else F.coalesce(v, F.lit(float(fill)))


def file_name(source: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(col_(source), r"([^/]*)$", 1)


def year_from_source(source: Column | str) -> Column:
    """First run of four digits in the file name (never in folder names), as an int."""
    y = F.regexp_extract(file_name(source), r"([0-9]{4})", 1)
    return F.when(y != "", y.try_cast("int"))


def report_year(df, source: str = "source") -> Column:
    """The year in the file name, else the `year` that the rows already carry, if they have such a column."""
    named = year_from_source(source)
    return F.coalesce(named, F.col("year").cast("int")) if "year" in df.columns else named


def month_short_name(month: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_SHORT_NAMES])
    return F.element_at(names, col_(month))


def with_calendar(df, year: str = "year", month: str = "month"):
    """Add date (first day), month_name (short header), quarter T1-T4 and semester S1/S2."""
    m = F.col(month)
    return (
        df.withColumn("date", F.make_date(F.col(year), m, F.lit(1)))
        .withColumn("month_name", month_short_name(m))
        .withColumn("quarter", F.concat(F.lit("T"), (F.floor((m - 1) / 3) + 1).cast("string")))
        .withColumn("semester", F.when(m <= 6, F.lit("S1")).otherwise(F.lit("S2")))
    )


def normalize_region(c: Column | str) -> Column:
    """Region key: NFC, trimmed, a leading 'Région de ' dropped in any case, upper-cased."""
    t = strip_ws(nfc(c))
    t = F.regexp_replace(t, r"(?iu)^région de ", "")
    return F.upper(strip_ws(t))
