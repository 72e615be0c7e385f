"""Find exact copies of documents, moving only the rows that may have one.

Two passes over the hashes come first. The first counts exactly, by a shuffle of the 64-bit text
hashes alone, which of them a second row has. The second packs the repeated hashes into a bit filter of fixed size,
which is small enough to send everywhere. A row that misses the filter has no copy and goes
straight to the result. Only the other rows are shuffled, by the SHA-256 of their text, so
a false hit of the filter costs a little traffic and never changes a result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import cut_lineage, id_and_text

#: Bits that Spark's bitmap functions keep in one row.
BITS_PER_ROW = 32768
PROBES = 2


def _position(probe: int, filter_bits: int) -> Column:
    """Where a hash sets its bit for one probe, counted from 1 as the bitmap functions do."""
    return F.pmod(F.xxhash64("hash", F.lit(probe)), F.lit(filter_bits)) + 1


def _repeat_filter(hashes: DataFrame, filter_bits: int) -> DataFrame:
    """Rows (part, bits) of a filter that holds every hash occurring more than once."""
    repeated = hashes.groupBy("hash").count().where("count > 1")
    position = F.explode(F.array(*[_position(p, filter_bits) for p in range(PROBES)]))
    return (
        repeated.select(position.alias("position"))
        .groupBy(F.bitmap_bucket_number("position").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
    )


def _is_set(bits: Column, position: Column) -> Column:
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 1 << 26
) -> DataFrame:
    """One row per document: the copy that stays, its group's size and the text's SHA-256.

    Texts are equal when every character is; of equal texts the row with the largest id
    stays; rows that repeat both id and text stay together. A null text counts as empty, an empty table gives an empty result, and other
    columns of ``docs`` are ignored. ``filter_bits`` fixes the size of the broadcast filter
    (8 MB by default) at every input size.
    """
    rows = cut_lineage(
        id_and_text(docs, id_col, text_col).select(
            "doc_id",
            F.xxhash64("text").alias("hash"),
            F.unhex(F.sha2("text", 256)).alias("sha"),
        )
    )
    repeats = _repeat_filter(rows, filter_bits)
    for probe in range(PROBES):
        part = repeats.select(F.col("part").alias(f"part{probe}"), F.col("bits").alias(f"bits{probe}"))
        rows = rows.join(
            F.broadcast(part),
            F.bitmap_bucket_number(_position(probe, filter_bits)) == F.col(f"part{probe}"),
            "left",
        )
    hit = reduce(
        Column.__and__,
        [_is_set(F.col(f"bits{p}"), _position(p, filter_bits)) for p in range(PROBES)],
    )
    rows = rows.select("doc_id", "sha", hit.alias("maybe_repeated"))

    single = rows.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha"
    )
    candidates = rows.where("maybe_repeated").select("doc_id", "sha")
    groups = candidates.groupBy("sha").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = candidates.join(groups, "sha").select("doc_id", "keep_id", "group_size", "sha")
    return single.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
