"""Column expressions over words, and joins with small tables of fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words made of ASCII letters and digits and of all non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which a table of fingerprints is broadcast; some hundred bytes each.
BROADCAST_ROWS = 200_000
LOW_HALF = 0xFFFFFFFF


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def row_key(text: Column) -> Column:
    """Tells rows of one id but different texts apart."""
    return F.xxhash64(text.cast("string"))


def gram_hashes(words: Column, k: int) -> Column:
    """For every run of ``k`` words, 32 bits of its hash above 32 bits that fall with
    its position, so that the least of several is the rightmost of the lowest hash."""
    last = F.size(words) - k
    hashed = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.shiftleft(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), 32).bitwiseOR(F.lit(LOW_HALF) - i),
    )
    return F.when(last >= 0, hashed).otherwise(F.array().cast("array<bigint>"))


def gram_of(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def position_of(packed: Column) -> Column:
    return (F.lit(LOW_HALF) - packed.bitwiseAND(F.lit(LOW_HALF))).cast("int")


def sliding_least(values: Column, width: int) -> Column:
    """The least of every ``width`` neighbouring values."""
    if width == 1:
        return values
    last = F.size(values) - width
    least = F.transform(F.sequence(F.lit(0), last), lambda i: F.least(*[F.get(values, i + j) for j in range(width)]))
    return F.when(last >= 0, least).otherwise(F.array().cast("array<bigint>"))


def small_side(table: DataFrame, rows: int) -> DataFrame:
    """``table``, broadcast if its counted ``rows`` are few enough; joins shuffle it otherwise."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table
