"""Strict number syntax checks used by the text loaders.

Spark's string casts accept forms a data file should not contain (``1d``, ``inf``,
surrounding blanks), so loaders first check the text against these patterns and
cast only what passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No NaN, infinity, hex or type suffixes. Every
# string has one way to match, so a failing line cannot backtrack exponentially.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A decimal integer with an optional sign.
SIGNED_INT = r"[+-]?[0-9]+"


def whole(pattern: str) -> str:
    """Anchor a pattern to the whole text (``\\z``: no trailing newline allowance)."""
    return rf"^(?:{pattern})\z"


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_double(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    value = F.when(text.rlike(whole(DECIMAL)), text.try_cast("double"))
    return F.when(is_finite(value), value)
