"""Text cutting rules, expressed as Spark Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: str | Column) -> Column:
    """Words of one line, cut at every single space U+0020.

    An empty line gives one empty token, a line of only spaces gives none, and
    otherwise trailing spaces are dropped before cutting, so leading or doubled
    spaces yield empty tokens. Tabs, punctuation, case and Unicode forms stay inside
    tokens. (``rtrim`` strips only U+0020.)
    """
    c = _col(line)
    stripped = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def newline_lines(text: str | Column) -> Column:
    """Cut a text at every ``\\n``; a trailing newline leaves a final empty line."""
    return F.split(_col(text), "\n", -1)


def utf8_text(binary: str | Column) -> Column:
    """Bytes read as UTF-8 text; null stays null."""
    return _col(binary).cast("string")


def strip_blanks(c: str | Column, chars: str = r"\s") -> Column:
    """Remove leading and trailing characters of the regex class ``chars``."""
    return F.regexp_replace(_col(c), rf"^{chars}+|{chars}+$", "")
