"""Web-link lines (``source target``) to a distinct edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import strip_blanks


def load_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``src, dst`` edges.

    A line, stripped of surrounding spaces and tabs, is cut at runs of spaces or
    tabs; the first field is the source, the second the target, lines with fewer
    than two fields are ignored. Self-loops are kept; repeated edges count once.
    """
    fields = F.split(strip_blanks(F.col(line_col), r"[ \t]"), r"[ \t]+", -1)
    return (
        lines.select(F.get(fields, 0).alias("src"), F.get(fields, 1).alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("src") != ""))
        .distinct()
    )
