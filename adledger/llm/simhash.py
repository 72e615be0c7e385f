"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

Candidate pairs come from covering locality-sensitive hashing. Every bit position gets a
non-zero vector of ``radius + 1`` bits; every non-zero mask vector keeps the positions whose
vector has an odd product with it. Any ``radius`` positions span too little to meet all
masks, so for every pair within the radius some mask keeps none of the bits that differ, and
the two fingerprints collide in that mask's table. No pair is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, cut_lineage, id_and_text
from adledger.llm.components import components

BITS = 64
SEED = 42
#: Rows of the collision tables that one task holds at a time.
ROWS_PER_PART = 500_000
#: Runs of colliding fingerprints up to this length are compared by shifting the column.
SHORT_RUN = 8


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, repeats included; one hash for a shorter text."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    size = min(words, len(tokens))
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    return np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), ">u8").astype(np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``hashes``, the bits set in over half of each group.

    Eight bit positions are counted at once in the bytes of one integer, in blocks of at
    most 255 hashes so that no byte overflows. An empty group gives zero.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    sizes = counts[filled]
    starts = np.cumsum(sizes) - sizes
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    at = np.repeat(starts - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        spread = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        per_block = np.add.reduceat(spread, at).view(np.uint8).reshape(-1, 8)
        per_group = np.add.reduceat(per_block.astype(np.int64), first, axis=0)
        for byte in range(8):
            majority = (2 * per_group[:, byte] > sizes).astype(np.uint64)
            out[filled] |= majority << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            hashes = [shingle_hashes(text, words) for text in texts]
            counts = np.array([len(h) for h in hashes])
            values = majority_bits(np.concatenate(hashes), counts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(values)], names=["doc_id", "fingerprint"]
            )

    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The masks of the covering family, as signed 64-bit integers."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for mask_vector in range(1, vectors + 1):
        kept = sum(
            1 << bit for bit in range(BITS) if ((bit % vectors + 1) & mask_vector).bit_count() % 2
        )
        masks.append(kept - (1 << BITS) if kept >> (BITS - 1) else kept)
    return masks


def _links_within(prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that connect all fingerprints of one run that are within the radius.

    Each found fingerprint is compared with those that are still apart, so a dense group
    is joined in nearly linear time and gives one link per member.
    """
    left, right = [], []
    apart = np.arange(len(prints))
    while len(apart):
        queue, apart = [apart[0]], apart[1:]
        while queue and len(apart):
            here = queue.pop()
            near = np.bitwise_count(prints[apart] ^ prints[here]) <= radius
            found = apart[near]
            left.append(np.full(len(found), nodes[here]))
            right.append(nodes[found])
            queue.extend(found.tolist())
            apart = apart[~near]
    return left, right


def link_collisions(radius: int):
    """A function that links the colliding fingerprints of one part of the tables."""

    def run(table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        nodes, keys = table["node"].to_numpy(), table["key"].to_numpy()
        mask = table["mask"].to_numpy()
        order = np.lexsort((prints, keys, mask))
        prints, nodes, keys, mask = prints[order], nodes[order], keys[order], mask[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (mask[1:] != mask[:-1])))
        run_of = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(prints)))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for shift in range(1, SHORT_RUN):
            a, b = slice(None, -shift), slice(shift, None)
            near = (run_of[a] == run_of[b]) & (sizes[run_of[a]] <= SHORT_RUN)
            near &= np.bitwise_count(prints[a] ^ prints[b]) <= radius
            left.append(nodes[a][near])
            right.append(nodes[b][near])
        for at in np.flatnonzero(sizes > SHORT_RUN):
            run_rows = slice(starts[at], starts[at] + sizes[at])
            more = _links_within(prints[run_rows], nodes[run_rows], radius)
            left += more[0]
            right += more[1]
        links = pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})
        return links.group_by(["a", "b"]).aggregate([])

    return run


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to, directly or not.

    ASCII capitals are lower-cased and words are split at ASCII white space. A text with
    fewer than ``words`` words counts as one shingle; one without words, or null, has
    fingerprint zero and links like any other. Equal fingerprints are first reduced to one
    node, so large groups of copies cost one row.
    """
    prints = cut_lineage(fingerprints(id_and_text(docs, id_col, text_col), words))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    masks = covering_masks(radius)
    parts = 1 + nodes.count() * len(masks) // ROWS_PER_PART
    tables = nodes.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"),
    )
    links = (
        tables.withColumn("part", F.pmod(F.xxhash64("mask", "key"), F.lit(parts)))
        .groupBy("part")
        .applyInArrow(link_collisions(radius), "a long, b long")
    )
    reached = nodes.join(components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(reached, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
