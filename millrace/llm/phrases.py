"""Phrases whose words belong together, by dynamic itemset counting.

Documents are dealt into shards, which are scanned in turn, over and over. A phrase
is counted from the scan after its first and its last words (all but one) have been
found often enough, whatever their length, until each shard was scanned once (Brin
et al., 1997). So counts of two and three words begin while single words are still
being counted, and are exact for every phrase that is frequent.

Phrases are counted by 64-bit keys and named only if frequent. Among ``n`` different
phrases, one shares its key with another with a probability of ``n`` in 10^19.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.dedup import mix
from millrace.llm.texts import chunks, text_bytes
from millrace.session import run_folder

LONGEST = 3
#: Bits of a key that say where a table holds the first scan of longer phrases. Tables have a
#: fixed size; keys that meet in one place only have some more phrases counted than needed.
PLACE_BITS = 24
#: Bits of a key that say where a frequent phrase is marked when phrases are named.
NAME_BITS = 27
NEVER = 255
#: Phrases of a task that are counted together, phrases of a size that a task knows it has named,
#: text bytes cut at once (one text at least), and rows sent at once. They bound the memory of a task.
HELD, KNOWN, CHUNK_BYTES, ROWS = 4_000_000, 2_000_000, 1 << 18, 1 << 15
WORD, SPACE, CUT = 0, 1, 2
BYTE_KIND = np.zeros(256, np.uint8)
BYTE_KIND[list(b" \t")] = SPACE
BYTE_KIND[list(b".,;:!?\n\v\f\r")] = CUT
#: A random number for each byte, none for those between words and the same for both cases of a letter.
BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUE[BYTE_KIND != WORD] = 0
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
NEXT = np.uint64(0x9E3779B97F4A7C15)


def cut_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words in order: first byte, key (of the word and its text's language),
    piece and text."""
    raw, bounds = text_bytes(texts)
    kinds = BYTE_KIND[raw]
    inside = kinds == WORD
    starts_text = np.zeros(len(raw), bool)
    starts_text[bounds[:-1][bounds[:-1] < len(raw)]] = True
    first = inside & (starts_text | ~np.concatenate([[False], inside[:-1]]))[: len(raw)]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts.astype(np.uint64), starts, starts
    piece = np.cumsum((kinds == CUT) | starts_text, dtype=np.int32)[starts]
    at = np.arange(starts[0], len(raw), dtype=np.int32)
    at -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(raw))))
    at[~inside[starts[0]:]] = 0
    factors = mix(np.arange(1, at.max() + 2, dtype=np.uint64) * NEXT) | np.uint64(1)
    values = BYTE_VALUE[raw[starts[0]:]]
    values *= factors[at]
    words = np.add.reduceat(values, starts - starts[0])
    text = np.searchsorted(bounds, starts, side="right") - 1
    named = langs.dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in named.dictionary.to_pylist()], np.uint64)
    return starts, mix(words ^ seeds[named.indices.to_numpy()][text]), piece, text


def phrase_keys(words: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
    """The keys of the phrases of one, two and more words that begin at each word; 0 where the piece ends before."""
    keys = [words]
    for size in range(2, LONGEST + 1):
        longer = mix(keys[-1][:-1] * NEXT + words[size - 1:]) | np.uint64(1) if len(words) >= size else np.zeros(0, np.uint64)
        keys.append(np.where(piece[: len(longer)] == piece[size - 1:], longer, np.uint64(0)))
    return keys


def place(keys: np.ndarray, bits: int = PLACE_BITS) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def first_scans(keys: list[np.ndarray], ripe: np.ndarray) -> list[np.ndarray]:
    """For each size and phrase of ``keys``, the scan from which on it is counted."""
    scans = [np.zeros(len(keys[0]), np.uint8)]
    for size in range(1, len(keys)):
        known = ripe[size - 1][place(keys[size - 1])]
        scans.append(np.where(keys[size] != 0, np.maximum(known[:-1], known[1:])[: len(keys[size])], NEVER).astype(np.uint8))
    return scans


def pack_tables(tables: np.ndarray) -> tuple[bytes, tuple[int, ...]]:
    """The tables as they are sent to tasks, and their shape; most of their places are empty."""
    return zlib.compress(tables, 1), tables.shape


#: The tables that a worker process keeps for its next tasks.
UNPACKED: dict[bytes, np.ndarray] = {}


def unpack_tables(packed: bytes, shape: tuple[int, ...]) -> np.ndarray:
    """The tables of ``pack_tables``. Those of an earlier step are let go first."""
    if packed not in UNPACKED:
        UNPACKED.clear()
        UNPACKED[packed] = np.frombuffer(zlib.decompress(packed, bufsize=shape[0] * shape[1]), np.uint8).reshape(shape)
    return UNPACKED[packed]


def count_keys(parts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different keys of ``parts``, which is emptied, and how often each occurs, ``ROWS`` at once."""
    keys = np.concatenate(parts)
    parts.clear()
    keys.sort()
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for at in range(0, len(bounds) - 1, ROWS):
        some = bounds[at : at + ROWS + 1]
        yield keys[some[:-1]], np.diff(some)


def count_shard(shard: DataFrame, scan: int, shards: int, ripe: np.ndarray) -> DataFrame:
    """``since, size, key, n`` of the phrases that are counted in this scan, where ``since``
    is the first scan of a phrase; a phrase may have several rows."""
    shared = shard.sparkSession.sparkContext.broadcast(pack_tables(ripe))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ripe = unpack_tables(*shared.value)
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        total = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (since, size), parts in held.items():
                for keys, n in count_keys(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), since, np.int16)), pa.array(np.full(len(keys), size, np.int8)), pa.array(keys.view(np.int64)), pa.array(n)], COUNTED)
            held.clear()

        for batch in chunks(batches, limit=CHUNK_BYTES):
            _, words, piece, _ = cut_words(batch.column("text"), batch.column("lang"))
            keys = phrase_keys(words, piece)
            for size, (own, since) in enumerate(zip(keys, first_scans(keys, ripe)), 1):
                for active in range(max(0, scan - shards + 1), scan + 1):
                    found = own[since == active]
                    if len(found):
                        held.setdefault((active, size), []).append(found)
                        total += len(found)
            if total > HELD:
                yield from counted()
                total = 0
        yield from counted()

    return shard.mapInArrow(run, "since smallint, size tinyint, key bigint, n bigint")


def marked_places(often: DataFrame, bits: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Which places the keys of ``often`` have: size, first place, and a run of bits, eight to a
    byte. Only these reach the driver, as many as there are places."""
    spot = F.shiftrightunsigned("key", 64 - bits) + 1
    found = often.groupBy("size", F.bitmap_bucket_number(spot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).collect()
    for size, bucket, marks in found:
        yield size, (bucket - 1) * len(marks) * 8, np.frombuffer(marks, np.uint8)


def mark_ripe(often: DataFrame, ripe: np.ndarray, scan: int) -> bool:
    """Enter ``scan`` at the empty places of ``often``; whether any phrase may begin or end a longer one."""
    grown = False
    for size, start, marks in marked_places(often, PLACE_BITS):
        table = ripe[size - 1, start : start + 8 * len(marks)]
        new = np.unpackbits(marks, bitorder="little").astype(bool) & (table == NEVER)
        table[new] = scan
        grown |= bool(new.any())
    return grown


def unknown(keys: np.ndarray, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the ordered ``keys`` that are not in ``known``, with their ``at``, and the ordered
    keys known from now on. Beyond ``KNOWN`` keys, only the new ones are."""
    spot = np.searchsorted(known, keys)
    new = np.append(known, np.uint64(0))[spot] != keys
    keys, at = keys[new], at[new]
    return keys, at, np.insert(known, spot[new], keys) if len(known) < KNOWN else keys


def name_phrases(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lang, size, key, phrase`` of all phrases of ``frequent`` and a few others, once or more in each task,
    and ``n``: in rows of size 0, the words of a part of the language's texts."""
    places = np.zeros((LONGEST, 1 << NAME_BITS - 3), np.uint8)
    for size, start, marks in marked_places(frequent, NAME_BITS):
        places[size - 1, start // 8 : start // 8 + len(marks)] = marks
    shared = docs.sparkSession.sparkContext.broadcast(pack_tables(places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = unpack_tables(*shared.value)
        named = [np.zeros(0, np.uint64)] * LONGEST
        for batch in chunks(batches, limit=CHUNK_BYTES):
            texts, langs = batch.column("text"), batch.column("lang")
            starts, words, piece, text = cut_words(texts, langs)
            if not len(words):
                continue
            raw, bounds = text_bytes(pc.ascii_lower(texts))
            ended = BYTE_KIND[raw] != WORD
            ended[bounds[1:-1][bounds[1:-1] < len(raw)]] = True
            ends = np.flatnonzero(ended)
            after = np.append(ends, len(raw))[np.searchsorted(ends, starts, side="right")]
            whole = raw.tobytes()
            own_lang = langs.dictionary_encode()
            count = np.bincount(own_lang.indices.to_numpy()[text], minlength=len(own_lang.dictionary))
            yield pa.RecordBatch.from_arrays(
                [own_lang.dictionary, pa.array(np.zeros(len(count), np.int8)), pa.array(np.zeros(len(count), np.int64)), pa.array([""] * len(count)), pa.array(count)], NAMED)
            for size, own in enumerate(phrase_keys(words, piece), 1):
                spot = place(own, NAME_BITS)
                likely = np.flatnonzero((own != 0) & (places[size - 1][spot >> 3] >> (spot & 7) & 1 == 1))
                keys, at = np.unique(own[likely], return_index=True)
                keys, at, named[size - 1] = unknown(keys, likely[at], named[size - 1])
                for i in range(0, len(keys), ROWS):
                    some = at[i : i + ROWS]
                    names = [b" ".join([whole[a:b] for a, b in zip(s, e)]) for s, e in zip(
                        np.stack([starts[some + j] for j in range(size)], 1).tolist(), np.stack([after[some + j] for j in range(size)], 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(text[some])), pa.array(np.full(len(some), size, np.int8)), pa.array(keys[i : i + ROWS].view(np.int64)),
                         pa.array(names, pa.binary()).cast(pa.string()), pa.array(np.zeros(len(some), np.int64))], NAMED)

    return docs.mapInArrow(run, "lang string, size tinyint, key bigint, phrase string, n bigint")


COUNTED = ["since", "size", "key", "n"]
NAMED = ["lang", "size", "key", "phrase", "n"]


def frequent_phrases(docs: DataFrame, least: int, shards: int) -> DataFrame:
    """``lang, size, phrase, f`` of all phrases of up to ``LONGEST`` words that occur ``least``
    times or more, and in rows of size 0, the number of all words as ``f``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    docs.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("text string, lang string, shard bigint").parquet(f"{folder}/texts")
    # The longest phrases begin and end no longer ones, so they need no table.
    ripe = np.full((LONGEST - 1, 1 << PLACE_BITS), NEVER, np.uint8)
    schema = "since smallint, size tinyint, key bigint, n bigint"
    scan, last = 0, 0
    while scan < last + shards:
        counted = count_shard(texts.where(F.col("shard") == scan % shards), scan, shards, ripe)
        # A phrase's counts are complete once it was counted in as many scans as there are shards.
        ends = F.col("since") + shards - 1
        added = (counted.union(totals.where(ends >= scan)) if scan else counted).repartition("key").groupBy("since", "size", "key").agg(F.sum("n").alias("n"))
        added.where((ends > scan) | (F.col("n") >= least)).write.parquet(f"{folder}/totals/scan={scan}")
        totals = spark.read.schema(schema).parquet(f"{folder}/totals/scan={scan}")
        scan += 1
        if mark_ripe(totals.where((F.col("size") < LONGEST) & (F.col("n") >= least)), ripe, scan):
            last = scan
    stored = spark.read.schema(f"{schema}, scan int").parquet(f"{folder}/totals")
    complete = stored.where(F.col("scan") == ends).select("size", "key", F.col("n").alias("f"))
    # Most frequent phrases are in every shard, so those after the first have few left to name.
    kinds = "lang string, size tinyint, key bigint, phrase string, n bigint"
    unnamed = complete
    for shard in range(shards):
        found = name_phrases(texts.where(F.col("shard") == shard).select("text", "lang"), unnamed)
        found.groupBy("lang", "size", "key", "phrase").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/named/shard={shard}")
        named = spark.read.schema(kinds).parquet(f"{folder}/named")
        unnamed = complete.join(named.select("size", "key"), ["size", "key"], "left_anti")
    words = named.where("size = 0").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("f"))
    phrases = named.where("size > 0").select("lang", "size", "key", "phrase").distinct()
    return phrases.join(complete, ["size", "key"]).select("lang", "size", "phrase", "f").union(words)


def score(a: Column, first: Column, rest: Column) -> Column:
    """``floor(10^6 a^2 / (first rest))``, exact for counts up to 10^16."""
    a, first, rest = (c.cast("decimal(16,0)") for c in (a, first, rest))
    return F.call_function("div", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"), (first * rest).cast("decimal(38,0)"))


def mine_phrases(docs: DataFrame, least: int = 10, covered: float = 0.5, best: int = 2000, shards: int = 2,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of two and three words in each language whose parts occur
    together most: ``lang, rank, phrase, a`` (occurrences), ``l`` and ``r`` (those of the two
    parts that go together least), ``n`` (all words of the language) and ``score``.

    Words are lower-cased (A to Z), separated by spaces and tabs; phrases do not cross
    punctuation or line ends. Phrases that occur fewer than ``least`` times are ignored, and
    one is left out if a longer one contains ``covered`` or more of its occurrences. A null
    text has no words, a null language is ``und``, and repeated rows count each. Other
    columns are not read. Ties go by occurrences, then by the phrase's bytes.
    """
    given = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    path = run_folder(docs.sparkSession, "frequent_phrases")
    frequent_phrases(given, least, shards).write.parquet(path)
    frequent = docs.sparkSession.read.parquet(path)
    words = F.split("phrase", " ")

    def part(begin: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice(words, begin, length), " ")

    candidates = frequent.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", part(1, F.col("k").cast("int")).alias("first"), part((F.col("k") + 1).cast("int"), (F.col("size") - F.col("k")).cast("int")).alias("rest"))
    parts = frequent.where("size > 0")
    counted = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    scored = counted.withColumn("score", score(F.col("a"), F.col("l"), F.col("r"))).groupBy("lang", "size", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = candidates.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), F.col("a").alias("longer"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("a") * covered, F.lit(True))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each part of a language first, so that no task ranks all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = frequent.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
