"""Text functions for logger cells, file names and driver names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A CSV cell: text without commas and double-quoted runs, which may hold commas, in any order; a
# quote that is never closed runs to the end.  Each part is taken once, so the split is linear in
# the line length.
_CELL = r'((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A cell with the comma before it; the line gets one in front of its first cell.
CSV_CELL = "," + _CELL
CSV_FIRST_CELL = "^" + _CELL
# The characters that Unicode calls white space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (CRLF exports keep it in the text)."""
    return F.regexp_replace(line, "\r$", "")


def unquote(s: Column) -> Column:
    """Removes every double quote."""
    return F.translate(s, '"', "")


def split_cells(line: Column) -> Column:
    """Cells of a logger line: split on commas outside quotes, quotes removed, trailing CR ignored."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), strip_cr(line)), F.lit(CSV_CELL), 1), unquote)


def first_cell(line: Column) -> Column:
    """The first cell of a logger line, unquoted, without splitting the rest of the line."""
    return unquote(F.regexp_extract(strip_cr(line), CSV_FIRST_CELL, 1))


def config_name(path: Column) -> Column:
    """The file name after the last slash, up to its first dot: the car setup's name."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def to_double(cell: Column) -> Column:
    """A cell as a number, null when empty or not numeric; type suffixes, NaN and infinity are not numeric."""
    return F.when(cell.rlike(NUMBER), cell.try_cast("double"))


def to_lap(cell: Column) -> Column:
    """A lap cell read as a number and truncated to an integer; null when missing."""
    return to_double(cell).try_cast("int")


def parse_log_date(cell: Column) -> Column:
    """day.month.year with or without leading zeros; null if not a real date."""
    return F.try_to_date(cell, "d.M.yyyy")


def race_uuid(*parts: Column) -> Column:
    """A UUID-formatted id hashed from the given columns (stable across reruns)."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


@F.pandas_udf(T.StringType())
def driver_key(names: pd.Series) -> pd.Series:
    """Driver name with surrounding white space removed, Unicode NFC-normalised and case-folded.

    Spark has no Unicode normalisation, so this is a vectorised Python helper; it runs on
    the metadata table (one row per upload), never on samples.
    """
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold())


def _tidy(name: str) -> str:
    tidy = _SPACES.sub(" ", unicodedata.normalize("NFC", name)).strip(" ")
    surname, comma, first = tidy.partition(",")
    surname, first = surname.strip(" "), first.strip(" ")
    return f"{first} {surname}" if comma and surname and first and "," not in first else tidy


@F.pandas_udf(T.StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    """A person's name in Unicode NFC with single spaces, "Surname, First" turned into "First Surname"."""
    return names.map(lambda s: None if s is None else _tidy(s))


@F.pandas_udf(T.StringType())
def folded_text(texts: pd.Series) -> pd.Series:
    """Text in full Unicode case folding, which Spark's lower() does not do (ß equals ss)."""
    return texts.map(lambda s: None if s is None else s.casefold())
