"""Log probabilities of texts under an interpolated word-pair model.

A word's probability is a mixture of three estimates: how often it followed the
word before it, how often it occurred at all, and an equal share for every word.
The weights of the mixture depend on how frequent the word before is. They are
learned by expectation-maximisation on deleted counts: each training word is
predicted from the counts without itself.

Counts are exact for all words and pairs, and no table of them is held in one
place. Texts are dealt into chunks. Each chunk sends its distinct words and pairs,
sorted by hash and cut into slots; a slot adds up what all chunks counted and
answers each with the totals. Chunks and slots have a fixed size, so their number
follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.texts import filled, word_hashes
from millrace.session import run_folder

#: Text bytes in a chunk, and the bytes whose words and pairs meet in a slot.
CHUNK_BYTES = 8 << 20
#: Rows whose counts are turned into scores at once.
ROWS = 200
#: The token that ends a text and comes before its first word. No word has this hash but by chance.
END = np.uint64(0x9E3779B97F4A7C14)
#: Probabilities are counted in steps of a quarter of an octave when the weights are learned.
STEP, LOWEST = 4, -200
WIDTH = 1 - LOWEST
BUCKETS = 48


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The even hashes of all tokens, the odd ones of each with the token before it,
    and where each text's tokens end. A text's words are followed by one end."""
    words, ends = word_hashes(pc.ascii_lower(filled(texts)), r"[\x20\x09-\x0D]+")
    keys = np.insert(words, ends, END) & ~np.uint64(1)
    pairs = np.concatenate([[END], keys[:-1]]) * np.uint64(0xD6E8FEB86659FD93) + keys
    return keys, (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F) | np.uint64(1), ends + np.arange(1, len(ends) + 1)


def column_of(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks)


def count_chunks(texts: DataFrame, slots: int) -> DataFrame:
    """``slot, chunk, grams, counts``: the distinct words (even) and pairs (odd) of each
    chunk in each slot, and how often training texts have them (no counts: other texts).
    A chunk has only training texts or none."""

    def run(table: pa.Table) -> pa.Table:
        keys, pairs, _ = tokens(column_of(table, "text"))
        grams, counts = np.unique(np.concatenate([keys, pairs]), return_counts=True)
        slot = ((grams >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(grams)]))
        learnt = table.column("training")[0].as_py()
        return pa.table({
            "slot": slot[starts], "chunk": np.full(len(starts), table.column("chunk")[0].as_py()),
            "grams": pa.array([grams[a:b].tobytes() for a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.int64).tobytes() if learnt else None for a, b in parts], pa.binary()),
        })

    return texts.groupBy("chunk").applyInArrow(run, "slot bigint, chunk bigint, grams binary, counts binary")


def total_counts(counted: DataFrame) -> DataFrame:
    """``chunk, slot, totals``: the answer to each row of ``counted``, in the order of its
    grams. One row of each slot has the number of its training ``words`` and of the
    ``different`` ones; the others have 0."""

    def run(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(g.as_py(), np.uint64) for g in table.column("grams")]
        told = [np.zeros(len(g), np.int64) if n.as_py() is None else np.frombuffer(n.as_py(), np.int64)
                for g, n in zip(asked, table.column("counts"))]
        grams, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(at, np.concatenate(told)).astype(np.int64)
        words = totals[(grams & np.uint64(1)) == 0]
        first = np.arange(len(asked)) == 0
        answers = np.split(totals[at], np.cumsum([len(g) for g in asked])[:-1])
        return pa.table({
            "chunk": table.column("chunk"), "slot": table.column("slot"), "totals": pa.array([a.tobytes() for a in answers], pa.binary()),
            "words": first * words.sum(), "different": first * np.count_nonzero(words),
        })

    return counted.groupBy("slot").applyInArrow(run, "chunk bigint, slot bigint, totals binary, words bigint, different bigint")


def counts_of_tokens(texts: DataFrame, totals: DataFrame, total: int, distinct: int) -> DataFrame:
    """``id, training, n_tokens, n_known, base_score`` of each text and, for each of its
    tokens, how often training texts have it (``single``) and it after the token before
    (``both``), exact up to 2^24 and to seven digits beyond."""
    id_type = texts.schema["id"].dataType.simpleString()

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, pairs, ends = tokens(column_of(table, "text"))
        grams = np.unique(np.concatenate([keys, pairs]))
        counts = np.frombuffer(b"".join(answers.sort_by("slot").column("totals").to_pylist()), np.int64)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        single, both = (counts[np.searchsorted(grams, g)] for g in (keys, pairs))
        known, base = (np.add.reduceat(x, offsets[:-1]) for x in ((single > 0).astype(np.int64), np.log10((single + 1) / (total + distinct + 1))))
        lists = {name: pa.ListArray.from_arrays(offsets, n.astype(np.float32)) for name, n in (("single", single), ("both", both))}
        return pa.table({"id": table.column("id"), "training": table.column("training"),
                         "n_tokens": np.diff(offsets).astype(np.int64), "n_known": known, "base_score": base, **lists})

    return texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        run, f"id {id_type}, training boolean, n_tokens bigint, n_known bigint, base_score double, single array<float>, both array<float>")


def looked_up(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: for each token its count, its pair's, the previous token's and the bucket of that; and the texts' starts."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        single, both = (part.column(c).flatten().to_numpy().astype(float) for c in ("single", "both"))
        ends = np.cumsum(pc.list_value_length(part.column("single")).to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        before = np.concatenate([[0], single[:-1]])
        before[starts] = single[ends - 1]  # the end of a text also comes before its first word
        # Nothing is known of what follows a word never seen, as with one seen once.
        yield part, single, both, before, np.ceil(np.log2(np.maximum(before, 1) + 1)).astype(np.int64), starts


def octaves(p: np.ndarray) -> np.ndarray:
    """Probabilities as whole steps of their logarithm; ``LOWEST`` stands for 0."""
    with np.errstate(divide="ignore"):
        return np.maximum(np.rint(STEP * np.log2(p)), LOWEST).astype(np.int64)


def learn_weights(counted: DataFrame, total: int, distinct: int) -> np.ndarray:
    """The weights of the pair, word and equal estimates for each bucket, from all
    training texts. Tokens are added up by bucket and estimates before they are collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, single, both, before, bucket, _ in looked_up(batch):
                pair = octaves((both - 1) / np.maximum(before - 1, 1))
                word = octaves((single - 1) / max(1, total - 1))
                found, n = np.unique((bucket * WIDTH - pair) * WIDTH - word, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["code", "n"])

    learnt = counted.where("training").select("single", "both")
    seen = learnt.mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).toPandas().to_numpy(np.int64)
    code, n = seen.reshape(-1, 2).T
    bucket, pair, word = code // WIDTH**2, -(code // WIDTH % WIDTH), -(code % WIDTH)
    estimates = np.column_stack([np.where(p > LOWEST, 2.0 ** (p / STEP), 0) for p in (pair, word)] + [np.full(len(code), 1 / (distinct + 1))])
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    for b in np.unique(bucket):
        own = bucket == b
        for _ in range(100):
            parts = weights[b] * estimates[own]
            weights[b] = np.maximum((n[own, None] * parts / parts.sum(1, keepdims=True)).sum(0) / n[own].sum(), 1e-6)
            weights[b] /= weights[b].sum()
    return weights


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its ``training`` flag with ``n_tokens``, ``n_known`` (those that
    occur in training texts), ``train_tokens`` (of all these texts), ``base_score`` (log10
    of the text's probability by add-one word counts) and ``score`` (by the model).

    The model learns from the rows whose boolean column ``training`` is true. Words are
    runs of characters other than ASCII white space, with A-Z in lower case; each text
    ends with one more token, so null and empty texts have that alone. Without training
    rows all words are equally likely. Repeated rows count and are scored each.
    Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).cast("string").alias("text"))
    size = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // CHUNK_BYTES
    texts = given.withColumn("chunk", 2 * F.pmod(F.xxhash64("id", "text"), F.lit(parts)) + F.col("training").cast("int"))
    total_counts(count_chunks(texts, parts)).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    total, distinct = totals.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    counts_of_tokens(texts, totals.select("chunk", "slot", "totals"), total, distinct).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    weights = learn_weights(counted, total, distinct)

    kept = ["id", "training", "n_tokens", "n_known", "base_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, single, both, before, bucket, starts in looked_up(batch):
                w = weights[bucket]
                p = w[:, 0] * both / np.maximum(before, 1) + w[:, 1] * single / max(1, total) + w[:, 2] / (distinct + 1)
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(np.add.reduceat(np.log10(p), starts))], [*kept, "score"])

    id_type = given.schema["id"].dataType.simpleString()
    scored = counted.mapInArrow(run, f"id {id_type}, training boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), F.col("training").alias(training), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
