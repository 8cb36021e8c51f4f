"""Word counts, line counts and other per-line text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.splits import poisson_copies, unit_hash
from millrace.functions.text import space_tokens


def tokenize(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per token: ``id, pos`` (0-based position in its line), ``word``."""
    return lines.select(id_col, F.posexplode(space_tokens(text_col)).alias("pos", "word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, n`` over all lines.

    The exploded tokens are counted with a partial (map-side) aggregation, so a
    word that dominates the text is pre-summed in every task before the shuffle.
    """
    words = lines.select(F.explode(space_tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def format_pairs(counts: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """``(key,value)`` text lines, the tuple rendering of a pair."""
    return counts.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value"))


def lines_containing(lines: DataFrame, needles: Sequence[str], text_col: str = "value") -> DataFrame:
    """``needle, n``: lines containing each literal, case-sensitive needle.

    All needles are counted in one scan (one conditional count per needle), then
    unpivoted to one row per needle.
    """
    if not needles:
        raise ValueError("needles must not be empty")
    text = F.col(text_col)
    aggs = [F.count_if(text.contains(F.lit(nd))).alias(f"n{i}") for i, nd in enumerate(needles)]
    wide = lines.agg(*aggs)
    stack = F.expr(
        "stack({}, {})".format(
            len(needles), ", ".join(f"{_sql_str(nd)}, n{i}" for i, nd in enumerate(needles))
        )
    ).alias("needle", "n")
    return wide.select(stack)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def line_count(lines: DataFrame, file_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """``file_name, lines, words`` per file plus a null-named total row (a rollup)."""
    per_line = lines.select(file_col, F.size(space_tokens(text_col)).alias("_words"))
    rolled = per_line.rollup(file_col).agg(
        F.count("*").alias("lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.grouping(file_col).alias("_total"),
    )
    # A file whose name is null would collide with the total row; keep only the
    # rollup's own total for the null key.
    return rolled.where(F.col(file_col).isNotNull() | (F.col("_total") == 1)).drop("_total")


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a per-batch pandas function to every partition (Arrow-batched).

    ``fn`` sees each Arrow batch as a pandas DataFrame and must not depend on how
    rows are grouped into batches.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema=schema)


def append_suffix(lines: DataFrame, suffix: str, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Each line's value with ``suffix`` appended, through a per-partition function."""

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({id_col: batch[id_col], text_col: batch[text_col].astype(object) + suffix})

    return map_partitions(lines.select(id_col, text_col), add, f"{id_col} bigint, {text_col} string")


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = True, seed: int = 11,
                key: str | None = None) -> DataFrame:
    """A random sample of about ``fraction`` of the rows.

    With a ``key`` column, each row's draw comes from a hash of the seed and its
    key: with replacement it appears Poisson(``fraction``) times, without it is
    kept with probability ``fraction``. The sample then depends only on the seed
    and the rows, whatever the partitioning. Without a key, Spark's per-partition
    sampler is used.
    """
    if key is None:
        return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)
    if with_replacement:
        copies = poisson_copies(key, fraction, seed)
        return df.select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")
    return df.where(unit_hash(key, seed, bits=52) < F.lit(fraction))


def file_keywords(lines: DataFrame, folder: str, top: int = 10) -> DataFrame:
    """``file_name, place, word, n, files, score``: the ``top`` words of each file by how
    often the file has them and how few ``files`` do.

    The score is n * ln((F + 1) / (files + 1)) for F files with words, to 9 decimals;
    equal scores go by word. Counts are written below ``folder`` once, as three steps
    read them.
    """
    words = lines.select("file_name", F.explode(space_tokens("value")).alias("word")).where("word != ''")
    words.groupBy("file_name", "word").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    counts = lines.sparkSession.read.parquet(f"{folder}/counts")
    total = counts.select("file_name").distinct().count()
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("n") * F.log((F.lit(float(total)) + 1) / (F.col("files") + 1)), 9)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    ranked = counts.join(files, "word").withColumn("score", score).withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= top).select("file_name", "place", "word", "n", "files", "score")
