"""Deal rows into shards of equal size, in a shuffled order that can be computed again.

Every row has a global number, its place in the order of its key. A Feistel network permutes
the numbers 0 to n - 1: a number is written as two digits of base ceil(sqrt(n)), and each round
adds a hash of one digit to the other. The base's square exceeds n by a little, so a number that
lands outside goes through the network again until it falls inside (cycle walking). The
permuted number names the shard (its remainder) and the slot in it (its quotient). Where row i
lies thus follows from i, n and the seed alone, without a stored table.

The work is plain column expressions; only numbering the rows shuffles them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.operators.keys import rank_rows

ROUNDS = 6


def _network(number: Column, base: int, seed: int) -> Column:
    """One pass of the Feistel network over the numbers 0 to ``base * base - 1``."""

    def mix(digits: Column, key: Column) -> Column:
        moved = F.pmod(digits["high"] + F.pmod(F.xxhash64(digits["low"], key), F.lit(base)), F.lit(base))
        return F.struct(digits["low"].alias("high"), moved.alias("low"))

    low = F.pmod(number, F.lit(base))
    digits = F.struct(((number - low) / F.lit(base)).cast("long").alias("high"), low.alias("low"))
    keys = F.array(*[F.lit(seed + i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(keys, digits, mix, lambda d: d["high"] * F.lit(base) + d["low"])


def permute(rows: DataFrame, number: str, total: int, seed: int = 0) -> DataFrame:
    """Replace ``number``, a long from 0 to ``total - 1``, by its place in a fixed shuffled order.

    The result is a permutation: no two numbers share a place. A walk visits each number outside
    at most once, so a loop of that many steps always ends inside. Fewer than
    ``2 * sqrt(total)`` rows take it.
    """
    base = math.isqrt(max(total, 1) - 1) + 1
    outside = base * base - total
    once = rows.withColumn(number, _network(F.col(number).cast("long"), base, seed))
    steps = F.sequence(F.lit(1), F.when(F.col(number) < total, 1).otherwise(max(outside, 1)))
    walk = F.aggregate(
        steps,
        F.col(number),
        lambda place, _: F.when(place < total, place).otherwise(_network(place, base, seed)),
    )
    return once.withColumn(number, walk)


def shard_rows(docs: DataFrame, shards: int, by: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``docs`` with the columns ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, no gaps).

    Shards differ by one row at most. The same rows, seed and number of shards give the same
    result however the table is stored, if ``by`` tells all rows apart; rows that it doesn't tell
    apart, and those with nulls there (which come first), still get places of their own. An
    empty table gives an empty result. Columns of ``docs`` that are already called ``shard`` or
    ``slot`` are replaced.
    """
    whole = docs.select(F.struct("*").alias("row"))
    ranked = rank_rows(whole, [F.col("row")[c] for c in by], rank_col="place")
    placed = permute(ranked.withColumn("place", F.col("place") - 1), "place", ranked.count(), seed)
    shard = F.pmod("place", F.lit(shards))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(
        *kept,
        shard.cast("int").alias("shard"),
        ((F.col("place") - shard) / F.lit(shards)).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Store the rows of ``shard_rows`` in one folder per shard, their files in slot order.

    ``files`` tasks write. Each holds one range of slots, so a large shard is cut into several files.
    """
    ordered = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
