"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term, weighted by how often it occurs. Each
term's hash votes on 128 bits, for a set bit with its weight and against a clear
one, and the signs of the sums are the fingerprint: the more two texts share, the
fewer bits differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.fingerprints import row_key

BITS = 128
PAIR_MASK = (1 << 32) | 1
LOW_HALF = (1 << 32) - 1


def fingerprint(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` of every row with its ``fingerprint`` in hexadecimal digits.

    Words are runs of characters other than white space, in lower case; a lone word
    is a term of its own. Null texts and texts without words have no votes, so all
    their bits are clear. Equal texts have equal fingerprints, and each of several
    repeated rows gets one. Other columns are not read.
    """
    # Two 32-bit counters share a long, so 64 sums count the votes of 128 bits.
    words = docs.select(
        *keys, row_key(F.col(text_col)).alias("_text"),
        F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+", " "))), " ").alias("_words"),
    )
    terms = words.select(*keys, "_text", "_words", F.posexplode("_words").alias("_at", "_word"))
    is_term = (F.col("_word") != "") & ((F.col("_at") > 0) | (F.size("_words") == 1))
    before = F.coalesce(F.get("_words", F.col("_at") - 1), F.lit(""))
    hashed = terms.select(
        *keys, "_text", (F.col("_at") == 0).cast("long").alias("_first"), is_term.cast("long").alias("_one"),
        *[F.when(is_term, F.xxhash64(before, F.col("_word"), F.lit(half))).otherwise(F.lit(0)).alias(f"_h{half}") for half in (0, 1)],
    )
    votes = hashed.groupBy(*keys, "_text").agg(
        F.sum("_first").alias("_rows"), F.sum("_one").alias("_terms"),
        *[F.sum(F.shiftright(f"_h{half}", bit).bitwiseAND(F.lit(PAIR_MASK))).alias(f"_v{half}_{bit}") for half in (0, 1) for bit in range(32)],
    )

    def word(half: int, high: bool) -> Column:
        """32 bits of the fingerprint, as a number."""
        def bit(i: int) -> Column:
            both = F.col(f"_v{half}_{i}")
            ones = F.shiftrightunsigned(both, 32) if high else both.bitwiseAND(F.lit(LOW_HALF))
            return F.when(2 * ones > F.col("_terms"), F.lit(1 << i)).otherwise(F.lit(0))
        return reduce(Column.bitwiseOR, map(bit, range(32)))

    digits = [F.lpad(F.hex(word(half, high)), 8, "0") for half in (0, 1) for high in (True, False)]
    one_each = votes.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"), F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_row"))
    return one_each.drop("_row")


def block(print_: Column, number: int, blocks: int) -> Column:
    """One of ``blocks`` equal parts of a fingerprint."""
    digits = BITS // 4 // blocks
    return F.substring(print_, number * digits + 1, digits)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    halves = [F.bit_count(*[reduce(Column.bitwiseXOR, [F.conv(F.substring(x, at, 8), 16, 10).cast("long") for x in (a, b)])])
              for at in (1, 9, 17, 25)]
    return reduce(Column.__add__, halves)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - differing_bits(a, b) / BITS


def find_near(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``query``, ``found`` of different fingerprints, one from each table,
    that differ in at most ``radius`` bits (up to 7), and the number ``bits``.

    Of one more block than ``radius``, rounded up to 4 or 8, one at least is equal in
    such a pair. The tables are permuted so that each block comes first in turn, and
    joined on it. Copies are searched once: join the pairs back to the rows by
    fingerprint. Null fingerprints match nothing.
    """
    blocks = 4 if radius < 4 else 8
    if radius >= blocks:
        raise ValueError("the radius must be less than 8")

    def permuted(table: DataFrame, name: str) -> DataFrame:
        own = table.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        parts = F.array(*[block(F.col(name), i, blocks) for i in range(blocks)])
        return own.select(name, F.posexplode(parts).alias("number", "part"))

    bits = differing_bits(F.col("query"), F.col("found"))
    # A pair with several equal blocks is reported by the first of them.
    first = F.coalesce(*[F.when(block(F.col("query"), i, blocks) == block(F.col("found"), i, blocks), F.lit(i)) for i in range(blocks)])
    met = permuted(queries, "query").join(permuted(prints, "found"), ["number", "part"])
    return met.where((F.col("query") != F.col("found")) & (F.col("number") == first)).select("query", "found", bits.alias("bits")).where(F.col("bits") <= radius)
