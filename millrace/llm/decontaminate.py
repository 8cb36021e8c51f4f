"""Benchmark passages in training documents, found by winnowing.

A benchmark item forbids its windows of ``window`` consecutive words. Of the
k-word runs in each window, the one with the lowest hash is the window's
fingerprint. Equal windows have equal fingerprints at equal offsets, so a join of
document and benchmark fingerprints meets every shared window. Each match is
extended to the few windows that can have the fingerprint there, and these are
joined with the benchmark's windows by their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.fingerprints import (
    gram_hashes, gram_of, position_of, row_key, sliding_least, small_side, words_of,
)

#: Words in a fingerprinted run; shorter windows are a run themselves.
RUN = 7


def item_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``size, gram, offset, text, items``: the distinct windows of all items, the fingerprint
    of each and where in the window it lies. An item of fewer words than ``window`` is one
    window of its own size."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    items = items.select("item", "words", F.least(F.size("words"), F.lit(window)).alias("size")).where("size > 0")
    starts = items.select("item", "size", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    cut = starts.select("item", "size", F.expr("slice(words, at + 1, size)").alias("words"))
    least = F.array_min(F.when(F.col("size") <= RUN, whole_hash(window)).otherwise(gram_hashes(F.col("words"), RUN)))
    windows = cut.select("item", "size", least.alias("packed"), F.array_join("words", " ").alias("text"))
    return (
        windows.groupBy("size", gram_of(F.col("packed")).alias("gram"), position_of(F.col("packed")).alias("offset"), "text")
        .agg(F.collect_set("item").alias("items"))
    )


def whole_hash(window: int) -> Column:
    """The one run of a window of up to ``RUN`` words, by its size."""
    sizes = range(1, min(RUN, window) + 1)
    return F.coalesce(*[F.when(F.col("size") == n, gram_hashes(F.col("words"), n)) for n in sizes])


def covered(spans: Column) -> Column:
    """The positions inside any of the ``(start, end)`` spans, counted once."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.sort_array(spans), zero,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("n"),
            F.greatest(acc["reach"], s["end"]).alias("reach"),
        ),
        lambda acc: acc["n"],
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For every document: ``n_words``; ``n_hit``, its words inside any window of an
    item; ``items``, the sorted ids of those items as strings; and ``contaminated``,
    whether at least ``share`` of its words, and one at least, are hit.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case. A null or empty text has no words and is clean, as is everything if
    the benchmark is empty. Items without id are matched but not listed. Repeated
    rows are judged each by its own text. Other columns are not read.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    own = given.select("id", row_key(F.col("text")).alias("key"), F.size(F.array_remove(F.split(
        F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")).cast("long").alias("n_words"))

    items = item_windows(benchmark, window, item_col, item_text_col).cache()
    # At most `window` sizes; a window counts once for each of its items, as its row is that long.
    sizes = {r["size"]: r["n"] for r in items.groupBy("size").agg(F.sum(F.size("items") + 1).alias("n")).collect()}
    lengths = sorted(sizes) or [window]
    words = given.select("id", row_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    # Runs are a column of their own: an expression inside a lambda would be computed for every element.
    runs = words.select("*", *[gram_hashes(F.col("words"), k).alias(f"runs_{k}") for k in sorted({min(n, RUN) for n in lengths})])
    chosen = F.array(*[
        F.struct(F.lit(n).alias("size"), F.array_distinct(
            sliding_least(F.col(f"runs_{min(n, RUN)}"), n - min(n, RUN) + 1)).alias("marks"))
        for n in lengths
    ])
    # Outer generators: the optimizer would compute an inner one's array once more, as a filter.
    marks = runs.select("id", "key", "words", F.explode_outer(chosen).alias("c")).select(
        "id", "key", "words", F.col("c.size").alias("size"), F.explode_outer("c.marks").alias("packed"))
    marks = marks.select("id", "key", "size", gram_of(F.col("packed")).alias("gram"), position_of(F.col("packed")).alias("at"), "words")
    around = F.expr("slice(words, greatest(at - size, 0) + 1, 2 * size + least(at - size, 0))")
    # A fingerprint lies at one of a few offsets, however many windows share it.
    prints = items.groupBy("size", "gram").agg(F.collect_set("offset").alias("offsets"))
    rows = sum(sizes.values())
    if small_side(prints, rows) is prints:
        # The marks are shuffled: each takes along only the words around it.
        marks = marks.withColumn("words", around).withColumn("skipped", F.greatest(F.col("at") - F.col("size"), F.lit(0)))
    else:
        marks = marks.withColumn("skipped", F.lit(0))
    met = marks.join(small_side(prints, rows), ["size", "gram"]).select("id", "key", "words", "size", "at", "skipped", F.explode("offsets").alias("offset"))
    first = F.col("at") - F.col("skipped") - F.col("offset")
    there = met.where(first >= 0).select("id", "key", "size", (F.col("at") - F.col("offset")).alias("start"), F.array_join(F.expr(
        "slice(words, at - skipped - offset + 1, size)"), " ").alias("text"))
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    found = there.join(small_side(items.select("size", "text", "items"), rows), ["size", "text"]).select("id", "key", span.alias("span"), "items")
    by_doc = found.groupBy("id", "key").agg(
        covered(F.collect_set("span")).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select(F.col("id").alias("_id"), F.col("key").alias("_key"), "n_hit", "items")
    joined = own.join(by_doc, own["id"].eqNullSafe(by_doc["_id"]) & (own["key"] == by_doc["_key"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * share)).alias("contaminated"),
    )
