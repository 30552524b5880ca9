"""Column expressions shared by the operators."""

from offerlens.functions.dates import parse_day_first, parse_iso_strict
from offerlens.functions.exprs import n_distinct_with_null, ratio

__all__ = ["parse_day_first", "parse_iso_strict", "n_distinct_with_null", "ratio"]
