"""Strict date parsing for the raw text dates.

Campaign dates are written day-first with a two-digit year (``dd/mm/yy``).
Two-digit years 00-68 mean 20yy and 69-99 mean 19yy, the POSIX ``%y`` rule;
Spark's own ``yy`` pattern would read 95 as 2095.  Purchase dates are ISO
``yyyy-mm-dd``.  Both parsers accept only the exact form (no spaces, no
single-digit parts) and only real calendar days, returning null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years below this value are read as 20yy, the rest as 19yy.
CENTURY_PIVOT = 69


def parse_iso_strict(text: Column | str) -> Column:
    """``yyyy-mm-dd`` text to a date; anything else (or an impossible day) to null."""
    text = F.col(text) if isinstance(text, str) else text
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(exact, F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_first(text: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """``dd/mm/yy`` text to a date with the 19yy/20yy century rule; else null."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})$"
    day = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    yy = F.regexp_extract(text, pattern, 3)
    century = F.when(yy.cast("int") < pivot, F.lit("20")).otherwise(F.lit("19"))
    iso = F.concat(century, yy, F.lit("-"), month, F.lit("-"), day)
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
