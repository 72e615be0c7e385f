"""Remove every passage of a given length that an earlier document already has.

The texts form one big suffix array, kept sparse. Only suffixes at content-chosen anchors
are sorted: an anchor has the least hash among its neighbours, and every passage of
``length`` bytes holds at least one, at the same place wherever the passage occurs.

1. Anchors are range-partitioned by their leading bytes with sampled splitters, which shows
   those that occur in two or more documents.
2. Only these are partitioned again, now with the bytes around them. Each bucket sorts the
   suffixes by multikey quicksort and compares neighbours. Equal leading bytes always fall
   into one bucket, so no match lies across a boundary.
3. The matched spans go back to their documents and are cut out.

An occurrence whose surroundings equal those of an earlier document in the same batch is
settled there, so a passage in a third of all documents loads no single bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, id_and_text, text_bytes
from adledger.llm.shingles import mixed

#: Leading bytes by which anchors are chosen and partitioned.
LEAD = 16
BYTES_PER_PART = 12 << 20
#: Documents whose anchors place the splitters. They balance the buckets; results don't depend on them.
SPLITTER_DOCS = 2000
_SPANS = "part int, settled boolean, doc binary, at binary, size binary, context binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def _leading(data: np.ndarray, at: np.ndarray, size: int = LEAD) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, size)[at]


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Positions of one text's anchors: the least of each ``length - LEAD + 1`` neighbours, with all ties."""
    if len(data) < length:
        return np.empty(0, np.int64)
    values, factor, reach = data.astype(np.uint32) + np.uint32(1), 2654435761, 1
    while reach < LEAD:
        values = values[:-reach] * np.uint32(factor) + values[reach:]
        factor, reach = factor * factor % (1 << 32), 2 * reach
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    width = length - LEAD + 1
    least = _sliding(values, width, np.minimum)
    pad = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate((pad, least, pad)), width, np.maximum) == values)


def _encoded(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _bucket(lead: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    return np.searchsorted(splitters, np.ascontiguousarray(lead).view(f"S{LEAD}").ravel(), "right")


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array behind their plain length; they make up most of the shuffle."""
    plain = values.tobytes()
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _by_part(parts: np.ndarray, settled: bool, doc, at, size=None, context=None) -> list[dict]:
    """One row per part with its share of the arrays, as bytes."""
    order = np.argsort(parts, kind="stable")
    edges = np.flatnonzero(np.diff(parts[order], prepend=-1)).tolist()
    rows: list[dict] = []
    if not edges:
        return rows
    for a, b in zip(edges, [*edges[1:], len(order)], strict=True):
        mine = order[a:b]
        share = [None if x is None else _packed(x[mine]) for x in (doc, at.astype(np.int32), size, context)]
        rows.append(dict(zip(("doc", "at", "size", "context"), share, strict=True), part=int(parts[mine[0]]), settled=settled))
    return rows


_SCHEMA = pa.schema(
    [("part", pa.int32()), ("settled", pa.bool_())] + [(n, pa.binary()) for n in ("doc", "at", "size", "context")]
)

_RESULT = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    + [("kept_sha256", pa.string()), ("kept", pa.binary())]
)


def _joined(table: pa.Table, name: str, dtype) -> np.ndarray:
    packed = [x for x in table[name].to_pylist() if x]
    plain = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in packed]
    return np.frombuffer(b"".join(plain), dtype)


def _earliest(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document of its group."""
    if not len(groups):
        return docs
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=groups[order[0]] ^ 1))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(order))))
    return out


def multikey_classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order byte strings by multikey quicksort; also the common prefix of each with the one before.

    Eight bytes are compared at a time, and only strings that are equal so far go on.
    """
    width = rows.shape[1]
    padded = np.zeros((len(rows), -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    words = padded.view(">u8").astype(np.uint64)
    order, tied = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    open_ = np.arange(len(rows))
    for column in words.T:
        inside = np.lexsort((column[order[open_]], tied[open_]))
        order[open_] = order[open_][inside]
        split = np.ones(len(order), bool)
        split[1:] = (tied[1:] != tied[:-1]) | (column[order[1:]] != column[order[:-1]])
        tied = np.cumsum(split)
        alone = split & np.append(split[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
    differs = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.concatenate(([0], common))


def _find_repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of the anchors in one bucket, those whose leading bytes occur in several documents."""
    known = table.filter(table["settled"])
    doc, at = _joined(known, "doc", np.int64), _joined(known, "at", np.int32)
    fresh = table.filter(pc.invert(table["settled"]))
    if fresh.num_rows:
        docs, keys = _joined(fresh, "doc", np.int64), _joined(fresh, "context", np.int64)
        places = _joined(fresh, "at", np.int32)
        shared = (_earliest(keys, docs) < docs) | (_earliest(keys, -docs) < -docs)
        doc, at = np.concatenate((doc, docs[shared])), np.concatenate((at, places[shared]))
    return doc, at


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """One row per document: its UTF-8 length, how much goes, in how many runs, and what stays.

    A byte goes when some ``length``-byte string over it also starts in a document with a
    smaller id. Strings are judged on the input, overlaps count, and none crosses documents.
    Null texts are empty; shorter texts than ``length`` stay whole. ``kept`` holds the
    remaining bytes.
    """
    rows = id_and_text(docs, id_col, text_col)
    parts = 1 + text_bytes(rows) // BYTES_PER_PART | 1
    left, window = length - LEAD, length - LEAD + length

    def doc_part(ids: np.ndarray) -> np.ndarray:
        return (ids ^ (ids >> 17)) % parts

    def sample(batches):
        for _, texts in chunks(batches):
            for data in map(_encoded, texts):
                lead = _leading(data, anchors(data, length)[::20]) if len(data) >= length else []
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in lead], pa.binary())], names=["lead"])

    n_docs = rows.count()
    few = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + n_docs // SPLITTER_DOCS)) == 0)
    drawn = np.sort(np.array([r.lead for r in few.mapInArrow(sample, "lead binary").collect()] or [b""], f"S{LEAD}"))
    splitters = np.unique(drawn[np.arange(1, parts) * len(drawn) // parts])

    def find_anchors(batches):
        for ids, texts in chunks(batches):
            doc, at, lead = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((0, LEAD), np.uint8)]
            for doc_id, data in zip(ids, map(_encoded, texts), strict=True):
                if len(data) >= length:
                    at.append(anchors(data, length))
                    lead.append(_leading(data, at[-1]))
                    doc.append(np.full(len(at[-1]), doc_id))
            doc, at, lead = np.concatenate(doc), np.concatenate(at), np.concatenate(lead)
            if not len(doc):
                continue
            halves = np.ascontiguousarray(lead).view(np.uint64)
            keys = mixed(mixed(halves[:, 0]) + halves[:, 1]).view(np.int64)
            shared = (_earliest(keys, doc) < doc) | (_earliest(keys, -doc) < -doc)
            # Anchors that documents of this batch share are settled; one of each asks for the rest.
            sent = ~shared
            sent[np.unique(keys, return_index=True)[1]] = True
            out = _by_part(_bucket(lead[sent], splitters), False, doc[sent], at[sent], None, keys[sent])
            out += _by_part(doc_part(doc[shared]), True, doc[shared], at[shared])
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    def keep_repeated(table):
        doc, at = _find_repeated(table)
        return pa.Table.from_pylist(_by_part(doc_part(doc), True, doc, at), schema=_SCHEMA)

    def add_context(texts, found):
        doc, at = _joined(found, "doc", np.int64), _joined(found, "at", np.int32)
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
        doc, at = doc[new], at[new]
        size, context = np.zeros((len(doc), 2), np.int16), np.zeros((len(doc), window), np.uint8)
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True):
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1])
            if a < b:
                data = _encoded(text.as_py())
                padded = np.concatenate((np.zeros(left, np.uint8), data, np.zeros(length, np.uint8)))
                context[a:b] = _leading(padded, at[a:b], window)
                size[a:b, 0] = np.minimum(at[a:b], left)
                size[a:b, 1] = np.minimum(len(data) - at[a:b], length)
        if not len(doc):
            return _SCHEMA.empty_table()
        # Equal surroundings, whole on both sides: all but the earliest document are settled here.
        _, same = np.unique(np.concatenate((context, size.view(np.uint8)), 1).view(f"V{window + 4}").ravel(), return_inverse=True)
        settled = (_earliest(same, doc) < doc) & (size == (left, length)).all(1)
        rest = ~settled
        spread = np.stack((at - left, at + length), 1)
        out = _by_part(_bucket(context[rest, left : left + LEAD], splitters), False, doc[rest], at[rest], size[rest], context[rest])
        out += _by_part(doc_part(doc[settled]), True, doc[settled], spread[settled])
        return pa.Table.from_pylist(out, schema=_SCHEMA)

    def match(table):
        known = table.filter(table["settled"])
        doc, spans = [_joined(known, "doc", np.int64)], [_joined(known, "at", np.int32).reshape(-1, 2)]
        fresh = table.filter(pc.invert(table["settled"]))
        if fresh.num_rows:
            docs, at = _joined(fresh, "doc", np.int64), _joined(fresh, "at", np.int32)
            size = _joined(fresh, "size", np.int16).reshape(-1, 2)
            context = _joined(fresh, "context", np.uint8).reshape(-1, window)
            after, after_common = multikey_classes(context[:, left:])
            before, before_common = multikey_classes(context[:, :left][:, ::-1])
            low, high = np.full(len(docs), np.iinfo(np.int64).max), np.full(len(docs), -1)
            for back in range(left + 1):
                group = np.empty((2, len(docs)), np.int64)
                group[0, after] = np.cumsum(after_common < length - back)
                group[1, before] = np.cumsum(before_common < back)
                rows_ = np.flatnonzero((size[:, 0] >= back) & (size[:, 1] >= length - back))
                if len(rows_):
                    both = group[0, rows_] * (len(docs) + 1) + group[1, rows_]
                    hit = rows_[_earliest(both, docs[rows_]) < docs[rows_]]
                    low[hit] = np.minimum(low[hit], at[hit] - back)
                    high[hit] = np.maximum(high[hit], at[hit] - back + length)
            found = high >= 0
            doc.append(docs[found])
            spans.append(np.stack((low[found], high[found]), 1))
        doc, spans = np.concatenate(doc), np.concatenate(spans)
        return pa.Table.from_pylist(_by_part(doc_part(doc), True, doc, spans), schema=_SCHEMA)

    def cut(texts, found):
        doc, spans = _joined(found, "doc", np.int64), _joined(found, "at", np.int32).reshape(-1, 2)
        order = np.argsort(doc, kind="stable")
        doc, spans = doc[order], spans[order]
        out = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True):
            data = _encoded(text.as_py())
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1])
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, spans[a:b, 0], 1)
            np.add.at(edges, spans[a:b, 1], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=np.int8(0)) == 1))
            row = (doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept)
            out.append(dict(zip(_RESULT.names, row, strict=True)))
        return pa.Table.from_pylist(out, schema=_RESULT)

    keyed = rows.withColumn(
        "part", F.pmod(F.col("doc_id").bitwiseXOR(F.shiftright("doc_id", 17)), F.lit(parts)).cast("int")
    ).groupBy("part")
    repeated = rows.mapInArrow(find_anchors, _SPANS).groupBy("part").applyInArrow(keep_repeated, _SPANS)
    suffixes = keyed.cogroup(repeated.groupBy("part")).applyInArrow(add_context, _SPANS)
    matched = suffixes.groupBy("part").applyInArrow(match, _SPANS)
    return keyed.cogroup(matched.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
