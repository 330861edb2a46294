"""A blocked Bloom filter in DataFrame operations.

Its size is fixed, so it can be broadcast however many keys it holds; when they
are too many for it, it lets more rows pass and nothing else changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of four 64-bit words each: 1 MB in all.
BLOCKS = 1 << 15
_WORDS = ("w0", "w1", "w2", "w3")


def _bits(key: str) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    second = F.xxhash64(F.col(key), F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """``(block, w0, w1, w2, w3)``, at most ``BLOCKS`` rows; built with partial aggregation."""
    words = keys.select(_block(key).alias("block"), *[b.alias(w) for b, w in zip(_bits(key), _WORDS)])
    return words.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in _WORDS])


def marked(rows: DataFrame, key: str, blooms: DataFrame) -> DataFrame:
    """Add ``listed``: true for every key in the filtered set and few others; null keys are not in it."""
    hit = F.lit(True)
    for bit, word in zip(_bits(key), _WORDS):
        hit = hit & (F.col(word).bitwiseAND(bit) != 0)
    joined = rows.withColumn("block", _block(key)).join(F.broadcast(blooms), "block", "left")
    return joined.withColumn("listed", F.coalesce(hit, F.lit(False)) & F.col(key).isNotNull()).drop("block", *_WORDS)


def possible(rows: DataFrame, key: str, blooms: DataFrame) -> DataFrame:
    """The rows whose key is marked as listed."""
    return marked(rows, key, blooms).where("listed").drop("listed")
