"""Which spans of time hold a moment, for keys that recur on very many rows.

Joining moments with spans by key makes a row for each pair, which for a key that is
frequent on both sides grows with the square. Here time is a tree of halves instead: a
span is cut into the few largest nodes that fill it, and only totals are kept for each key
and node. A moment lies in one node of each level and adds up their totals, so every join
has one row for a key on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Halvings from the whole of time to a microsecond; covers 71 years from the first moment on.
LEVELS = 51


def span_nodes(start: Column, end: Column) -> Column:
    """The fewest nodes ``(level, node)`` that fill the microseconds from ``start`` to before ``end``."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.call_function("div", start + size - 1, size), F.call_function("div", end, size)
        node = F.struct(level.alias("level"), low.alias("node")), F.struct(level.alias("level"), (high - 1).alias("node"))
        odd = F.array(F.when((low < high) & (low % 2 == 1), node[0]), F.when((low < high) & (high % 2 == 1), node[1]))
        return F.array_compact(odd)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at))


def holders_at(moments: DataFrame, spans: DataFrame) -> DataFrame:
    """``moments`` (``id, key, at``) with ``holders``, the number of spans of the same key that
    hold the moment, and of the one that began last (of several, with the smallest name) its
    ``holder`` and ``held_since``.

    ``spans`` has ``key, name, start, end``: times from ``start`` to before ``end``, or for good
    if that is null. Spans that end before they start hold nothing. Moments without a span have
    0 holders and nulls, and so do those with a null key. Ids are unique.
    """
    first = spans.agg(F.min("start").alias("_first"))

    def micros(time: str) -> Column:
        return F.unix_micros(time) - F.unix_micros("_first")

    last = F.lit((1 << LEVELS) - 1)
    nodes = spans.join(F.broadcast(first)).select(
        "key", "name", "start", F.explode(span_nodes(micros("start"), F.coalesce(micros("end"), last))).alias("n"))
    # The greatest start and, among equals, the smallest name.
    youngest = F.struct(F.max("start").alias("start"), F.min_by("name", F.struct(-F.unix_micros("start"), "name")).alias("name"))
    totals = nodes.groupBy("key", "n.level", "n.node").agg(F.count("*").alias("n"), youngest.alias("best"))
    looked = moments.join(F.broadcast(first)).where(F.col("at") >= F.col("_first")).select(
        "id", "key", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.call_function("shiftright", micros("at"), level))).alias("level", "node"))
    found = looked.join(totals, ["key", "level", "node"]).groupBy("id").agg(
        F.sum("n").alias("holders"), F.min_by("best", F.struct(-F.unix_micros("best.start"), "best.name")).alias("best"))
    return moments.join(found, "id", "left").select(
        *moments.columns, F.coalesce("holders", F.lit(0).cast("long")).alias("holders"), F.col("best.name").alias("holder"), F.col("best.start").alias("held_since"))
