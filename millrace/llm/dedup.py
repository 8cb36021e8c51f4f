"""Near-duplicate documents, by consistent weighted sampling.

A document is a set of weighted five-word shingles: how often each occurs, times
its inverse document frequency. Two documents are near duplicates if the weighted
Jaccard similarity of their sets is at least 0.8. Improved consistent weighted
sampling (Ioffe, 2010) draws samples that are equal in two documents with that
probability; bands of samples find the candidates, and the similarity of their
whole texts decides.

In each bucket of a band, all texts are first compared with a central one, which
joins most near copies without making all their pairs. Links between the groups
that remain are found by their rare shingles: two texts of similarity t share one
of those that make up the rarest 1 - t of either's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.texts import chunks, filled, word_hashes
from millrace.operators.components import connected_components
from millrace.session import run_folder

SHINGLE = 5
#: Two documents of similarity 0.8 share a band with probability 1 - (1 - 0.8^5)^16 = 0.998.
BANDS, ROWS = 16, 5
#: Counters of the document frequencies. Their number is fixed: the rare shingles that
#: meet in one are a fixed share of all documents, however many these are.
SLOT_BITS = 18
#: The share of a shingle's weight that depends on its rarity. A large group of near
#: copies makes its own shingles frequent and its changes stand out, so it is small.
RARITY_SHARE = 0.1
#: Text bytes whose shingles are held at once; they and the arrays in between take about twenty times as much.
SHINGLE_BYTES = 1 << 20
#: Random draws are looked up by this many bits of a shingle's hash, for weights in steps of an eighth of an octave.
CELL_BITS, STEPS, LEVELS = 14, 8, np.arange(-2, 126)
ODD = np.random.default_rng(5).integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, str | None]]:
    """For each text: its distinct shingles, sorted, how often each occurs, and a
    digest of its words in order (None without words). Words are runs of letters and
    digits, in lower case; fewer than five are one shingle."""
    words, ends = word_hashes(pc.utf8_lower(filled(texts)), r"[^\p{L}\p{N}]+")
    start = 0
    for end in ends.tolist():
        own = words[start:end]
        start = end
        if not len(own):
            yield own, own, None
            continue
        padded = np.concatenate([own, np.zeros(max(0, SHINGLE - len(own)), np.uint64)])
        runs = padded[: len(padded) - SHINGLE + 1].copy()
        for i in range(1, SHINGLE):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + padded[i : len(padded) - SHINGLE + 1 + i]
        yield *np.unique(mix(runs), return_counts=True), xxhash.xxh3_128_hexdigest(own.tobytes())


def document_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many documents have a shingle of each slot, over all documents, and last
    how many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << SLOT_BITS) + 1, np.int64)
        for batch in chunks(batches, limit=SHINGLE_BYTES):
            found = [s >> np.uint64(64 - SLOT_BITS) for s, _, _ in shingles(batch.column("text"))]
            counts += np.bincount(np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64), minlength=len(counts))
            counts[-1] += len(found)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    given = docs.select(docs[text_col].cast("string").alias("text"))
    totals = given.mapInArrow(run, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << SLOT_BITS) + 1, np.int64)
    counts[totals["slot"]] = totals["n"]
    return counts


def rarities(frequencies: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each slot, from ``1 - RARITY_SHARE`` for a
    shingle of all documents to 1 for one of a single document."""
    total = max(2, int(frequencies[-1]))
    idf = np.log(total / np.clip(frequencies[:-1], 1, total)) / np.log(total)
    return (1 - RARITY_SHARE + RARITY_SHARE * idf).astype(np.float32)


def weights(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two sets of sorted shingles and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def near_pairs(batches: Iterator[pa.RecordBatch], idf: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """The rows whose texts, ``text_a`` and ``text_b``, have a similarity of ``threshold``
    or more, without these texts. Few pairs are compared at once, however many a batch has."""
    for batch in chunks(chunks(batches, "text_a", SHINGLE_BYTES), "text_b", SHINGLE_BYTES):
        texts = pa.concat_arrays([filled(batch.column("text_a")), filled(batch.column("text_b"))]).dictionary_encode()
        sets = [(found, weights(found, counts, idf)) for found, counts, _ in shingles(texts.dictionary)]
        left, right = np.split(texts.indices.to_numpy(), 2)
        near = [similarity(sets[a], sets[b]) >= threshold for a, b in zip(left.tolist(), right.tolist())]
        yield batch.filter(pa.array(near, pa.bool_())).select([c for c in batch.schema.names if c not in ("text_a", "text_b")])


@lru_cache(1)
def draws() -> np.ndarray:
    """For each weight level and cell, the sampling value ``a`` of Ioffe's scheme in
    the upper half of a 64-bit number, so that numbers compare as the values do."""
    rng = np.random.default_rng(10)
    r, c = rng.gamma(2, 1, (2, 1 << CELL_BITS))
    beta = rng.random(1 << CELL_BITS)
    log_weight = (LEVELS * np.log(2) / STEPS)[:, None]
    log_y = r * (np.floor(log_weight / r + beta) - beta)
    bits = (np.log(c) - log_y - r).astype(np.float32).view(np.uint32)
    ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
    return (ordered.astype(np.uint64) << np.uint64(32)).ravel()


def band_keys(found: np.ndarray, levels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The key of each band (columns) of each document (rows); a document's shingles
    begin at its start. A sample is the least of the shingles' values, with the
    shingle's hash below it."""
    table, rows = draws(), levels.astype(np.int64) << CELL_BITS
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for odd in ODD[band * ROWS : (band + 1) * ROWS]:
            turned = found * odd
            cells = (turned >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            values = table[rows + cells] | (turned & np.uint64(0xFFFFFFFF))
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(values, starts))
        keys[:, band] = key
    return keys.view(np.int64)


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``id, row_key, digest, bands`` of every row of ``id, row_key, text``. Without
    words, a text other than white space is its own digest, and a blank one has none."""
    id_type = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=SHINGLE_BYTES):
            sets = list(shingles(batch.column("text")))
            sizes = np.array([len(s) for s, _, _ in sets])
            bands: list[np.ndarray | None] = [None] * len(sets)
            if sizes.any():
                found = np.concatenate([s for s, _, _ in sets])
                heavy = np.concatenate([weights(s, n, shared.value) for s, n, _ in sets if len(s)])
                levels = np.clip(np.rint(STEPS * np.log2(heavy)), LEVELS[0], LEVELS[-1]) - LEVELS[0]
                starts = np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]])
                for at, keys in zip(np.flatnonzero(sizes), band_keys(found, levels, starts)):
                    bands[at] = keys
            texts = filled(batch.column("text"))
            digests = [d or ("=" + xxhash.xxh3_128_hexdigest(t.as_py()) if t.as_py().strip() else None) for (_, _, d), t in zip(sets, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(digests, pa.string()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "row_key", "digest", "bands"])

    return docs.mapInArrow(run, f"id {id_type}, row_key bigint, digest string, bands array<bigint>")


def candidate_links(texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of digests to compare: in each bucket of a band, all texts with the
    bucket's most central one, which shares the most buckets with others. In a large
    group of near copies that is the text that the others were made from."""
    members = texts.select("digest", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "key")
    central = shared.groupBy("digest").agg(F.sum("size").alias("met"))
    rated = shared.join(central, "digest").select("key", "digest", "met")
    leaders = rated.groupBy("key").agg(F.max(F.struct("met", "digest")).alias("leader"))
    return rated.join(leaders, "key").select(F.col("digest").alias("a"), F.col("leader.digest").alias("b")).where("a != b").distinct()


def rare_shingles(texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``digest, shingle, rest, weight``: the rarest shingles of each text, as many as it
    takes for the others to weigh less than ``threshold`` of its ``weight``. ``rest`` is
    the weight of a shingle and all less rare ones. Rarity is that among ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast((idf, document_frequencies(texts, "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, frequencies = shared.value
        for batch in chunks(batches, limit=SHINGLE_BYTES):
            rare, rests, whole = [], [np.zeros(0)], []
            for found, counts, _ in shingles(batch.column("text")):
                order = np.lexsort((found, frequencies[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]))
                rest = np.cumsum(weights(found, counts, idf)[order][::-1], dtype=float)[::-1]
                first = rest >= (threshold - 1e-6) * rest[:1]
                rare.append(found[order[first]].view(np.int64))
                rests.append(rest[first])
                whole.append(rest[0] if len(rest) else 0.0)
            of = np.repeat(np.arange(len(rare)), [len(x) for x in rare])
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").take(pa.array(of)), *map(pa.array, (np.concatenate(rare), np.concatenate(rests), np.array(whole)[of]))],
                ["digest", "shingle", "rest", "weight"])

    return texts.select("digest", "text").mapInArrow(run, "digest string, shingle bigint, rest double, weight double")


def links_between(groups: DataFrame, rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of digests in different groups that share a rare shingle, if all they
    may share from the first such one on is enough for a similarity of ``threshold``."""
    marks = rare.join(groups, "digest")
    several = marks.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("shingle")
    met = marks.join(several, "shingle")
    a, b = (met.select("shingle", *[F.col(x).alias(f"{x}_{c}") for x in ("group", "rest", "weight")], F.col("digest").alias(c)) for c in ("a", "b"))
    needed = (F.col("weight_a") + F.col("weight_b")) * (threshold / (1 + threshold) - 1e-6)
    return a.join(b, "shingle").where((F.col("group_a") < F.col("group_b")) & (F.least("rest_a", "rest_b") >= needed)).select("a", "b", "group_a", "group_b").distinct()


def find_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``row_key`` (a hash of its id and text), the ``class_id`` of its
    group of near duplicates, the smallest id in it, ``class_size``, its rows, and
    ``kept``, whether the row is the one of its group to keep.

    Texts with the same words in the same order are copies whatever their case and
    punctuation; among them only one is compared with others. Null and blank texts
    are no copies of one another: each id is a group. Repeated rows are all marked
    as kept or none. Other columns are not read.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).cast("string").alias("text"))
    idf = rarities(document_frequencies(given, "text"))
    folder = run_folder(spark, "near_duplicates")
    signatures(given, idf).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures").withColumn(
        "digest", F.coalesce("digest", F.concat(F.lit("blank "), F.coalesce(F.col("id").cast("string"), F.lit("")))))

    first = F.min(F.struct("id", "row_key")).alias("first")
    texts = signed.groupBy("digest").agg(first, F.first("bands").alias("bands"))
    candidate_links(texts).write.parquet(f"{folder}/candidates")
    links = spark.read.parquet(f"{folder}/candidates")

    rows = links.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(texts.select("digest", "first.*"), "digest")
    shared = spark.sparkContext.broadcast(idf)

    whole = given.join(rows.withColumnRenamed("id", "_id").withColumnRenamed("row_key", "_key"),
                       (F.col("row_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")))
    whole.select("digest", "text").dropDuplicates(["digest"]).write.parquet(f"{folder}/texts")
    compared = spark.read.parquet(f"{folder}/texts")
    left, right = (compared.select(F.col("digest").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))

    def near(pairs: DataFrame) -> DataFrame:
        met = pairs.join(left, "a").join(right, "b").select(*pairs.columns, "text_a", "text_b")
        return met.mapInArrow(lambda batches: near_pairs(batches, shared.value, threshold), pairs.schema)

    near(links).select("a", "b").write.parquet(f"{folder}/links")
    first_groups = connected_components(spark.read.parquet(f"{folder}/links"))
    compared.select("digest").join(first_groups, F.col("digest") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "digest").alias("group")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    near(links_between(groups, rare_shingles(compared, idf, threshold), threshold)).select("group_a", "group_b").write.parquet(f"{folder}/between")
    between = spark.read.parquet(f"{folder}/between")
    merged = connected_components(between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    groups = groups.join(merged, F.col("group") == F.col("node"), "left").select("digest", F.coalesce("component", "group").alias("group"))

    own = signed.select("id", "row_key", "digest").join(groups, "digest", "left").select(
        "id", "row_key", F.coalesce("group", "digest").alias("group"))
    whole_groups = own.groupBy("group").agg(first, F.count("*").alias("class_size"))
    return own.join(whole_groups, "group").select(
        F.col("id").alias(id_col), "row_key", F.col("first.id").alias("class_id"), "class_size",
        F.struct("id", "row_key").eqNullSafe(F.col("first")).alias("kept"))
