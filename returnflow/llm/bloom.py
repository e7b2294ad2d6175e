"""Blocked Bloom filters in DataFrame functions.

A key sets and tests four bits inside one 512-bit block, so a test reads one
short stretch of the filter.  The filter is one row, an array of 64-bit words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
PROBES = 4
KEYS_PER_BLOCK = 32
MOST_BLOCKS = 1 << 18


def blocks_for(keys: int) -> int:
    """Blocks for so many keys at 16 bits each; 16 MB at most, beyond which more false positives pass."""
    return min(max(-(-keys // KEYS_PER_BLOCK), 1), MOST_BLOCKS)


def _bits(key: Column) -> list[tuple[Column, Column]]:
    """The (word, mask) of each probe inside the key's block."""
    spread = F.xxhash64(key, F.lit(1))
    at = [F.shiftright(spread, 9 * k).bitwiseAND(F.lit(511)).cast("int") for k in range(PROBES)]
    return [((a / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), a % 64)) for a in at]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row, ``filter``, of the only column of ``keys``: 8 words for each of ``blocks`` blocks, end to end."""
    key, none = F.col(keys.columns[0]), F.lit(0).cast("long")
    bits = _bits(key)
    words = [F.bit_or(reduce(Column.bitwiseOR, [F.when(w == i, m).otherwise(none) for w, m in bits])) for i in range(WORDS)]
    used = keys.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")).agg(F.array(*words).alias("words"))
    every = keys.sparkSession.range(blocks).withColumnRenamed("id", "block").join(used, "block", "left")
    filled = F.coalesce("words", F.array_repeat(none, WORDS)).alias("words")
    return every.agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", filled))), lambda b: b["words"])).alias("filter"))


def may_hold(key: Column, words: Column, blocks: int) -> Column:
    """Whether the filter may hold ``key``: true for all its keys and for few others."""
    start = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int") * WORDS + 1
    hits = [F.element_at(words, start + word).bitwiseAND(mask) != 0 for word, mask in _bits(key)]
    return reduce(Column.__and__, hits)


def without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is none of the stored ``keys``; only rows that the filter suspects are shuffled."""
    blocks = blocks_for(keys.count())
    suspect = may_hold(F.col(column), bloom_filter(keys, blocks).scalar(), blocks)
    return rows.where(~suspect).unionByName(rows.where(suspect).join(keys, column, "left_anti").select(rows.columns))


def reduced(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of the stored ``keys``.

    The filter of the keys drops most other rows where they are read, so the join
    that removes the rest shuffles little more than what it returns.
    """
    blocks = blocks_for(keys.count())
    words = bloom_filter(keys, blocks).scalar()
    return rows.where(may_hold(F.col(column), words, blocks)).join(keys, column, "left_semi")
