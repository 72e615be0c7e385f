"""Align the tokens of two tokenizers and count which of their ids stand for the same text.

Both tokenizers cut a text before a blank that follows a visible character. Each stretch between
such places is therefore encoded and aligned once, and remembered. Places where tokens of both end
part a stretch into groups, and every token of the one is linked to every token of the other in
its group.

Documents are taken in blocks and numbered within them. For each linked pair of ids a block stores a
compressed bitmap of its documents: a list of two-byte numbers, or plain bits where that is
shorter. How often a document holds the link is kept in further bitmaps, one per binary digit. Blocks
share no documents, so the union of a pair's bitmaps has as many bits as they have together, and
that is the pair's document count. The counts then go back to the blocks, whose bitmaps spread them
over the documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, id_and_text
from adledger.session import stage

SPACE = "▁"
#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank with all that follows up to the next blank that stands behind a visible character.
STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
#: Blanks amid other white space, where cutting at every blank would part what belongs together.
AMID = re.compile(r"\s \s")
#: Characters of text after which a block ends, and the documents that two bytes can number.
BLOCK_TEXT, BLOCK_DOCS = 8 << 20, 1 << 16
#: Stretches that one worker remembers from block to block.
REMEMBERED = 250_000

_ROWS = {
    "block": pa.int64(),
    "number": pa.int32(),
    "doc_id": pa.int64(),
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "n_links": pa.int64(),
    "groups_sha256": pa.string(),
    "a": pa.int32(),
    "b": pa.int32(),
    "digit": pa.int32(),
    "n_docs": pa.int32(),
    "plain": pa.bool_(),
    "docs": pa.binary(),
}
ROWS = (
    "block long, number int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, digit int, n_docs int, plain boolean, docs binary"
)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(content: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary of a tokenizers-library file, without its special tokens."""
    letters, file = _byte_letters(), json.loads(content)
    special = {token["content"] for token in file["added_tokens"]}
    ranks = {
        bytes(map(letters.__getitem__, name)): i
        for name, i in file["model"]["vocab"].items()
        if name not in special
    }
    return tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


class Aligner:
    """Alignments of text stretches by a byte-level vocabulary (a) and a SentencePiece model (b).

    A stretch is named by its text without the blank that it begins with.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = byte_level_encoder(byte_level)
        self.a_lengths = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_lengths[self.a.encode_single_token(token)] = len(token)

        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            raise ValueError("some pieces reach over the end of a word")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        self.most = max(self.a.n_vocab, len(names))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most)], pa.large_string())
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: The groups of each stretch, written out with a final semicolon.
        self.texts: list[bytes] = []
        #: Tokens of a and b, groups and links of each stretch; -1 if its tokens don't restore it.
        self.sizes: list[np.ndarray] = [np.empty((0, 4), np.int64)]
        #: Linked pairs of all stretches, ``a * most + b``.
        self.pairs: list[np.ndarray] = [np.empty(0, np.int64)]

    def _pieces(self, stretches: list[str]) -> list[list[int]]:
        """Piece ids; the model itself puts the first blank in front, but of an empty text it makes nothing."""
        blank = [self.b.piece_to_id(SPACE)]
        return [ids or blank for ids in self.b.encode(stretches, num_threads=1)]

    def _restored(self, stretches: list[str], b_ids: list[list[int]]) -> list[bool]:
        pairs = zip(stretches, b_ids, strict=True)
        return [b"".join(map(self.b_bytes.__getitem__, ids)) == f" {s}".encode() for s, ids in pairs]

    def learn(self, stretches: list[str]) -> None:
        """Encode, align and remember new stretches."""
        # Stretches that begin and end visibly can be encoded in one go: no word reaches over the blank between.
        plain = [s for s in stretches if s and not (s[0].isspace() or s[-1].isspace())]
        others = [s for s in stretches if not s or s[0].isspace() or s[-1].isspace()]
        stretches = plain + others
        b_ids = self._pieces(stretches)
        text = "".join(f" {s}" for s in stretches).encode()
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b_ids))) != text:
            fine = self._restored(stretches, b_ids)
            lost = [s for s, whole in zip(stretches, fine, strict=True) if not whole]
            self.known.update(zip(lost, range(len(self.texts), len(self.texts) + len(lost)), strict=True))
            self.texts += [b""] * len(lost)
            self.sizes.append(np.full((len(lost), 4), [-1, 0, 0, 0]))
            stretches = [s for s, whole in zip(stretches, fine, strict=True) if whole]
            if stretches:
                self.learn(stretches)
            return

        joined = "".join(f" {s}" for s in plain)
        a = np.concatenate([self.a.encode_to_numpy(t) for t in [joined, *(f" {s}" for s in others)]]).astype(np.int64)
        b = _flat(b_ids)
        ends = np.cumsum([len(s.encode()) + 1 for s in stretches])
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        b_starts = np.append(0, b_stops[:-1])

        repeats = (b_stops - b_starts)[a_group]
        links = np.cumsum(repeats)
        partner = np.arange(links[-1]) + np.repeat(b_starts[a_group] - links + repeats, repeats)
        self.pairs.append(np.repeat(a, repeats) * self.most + b[partner])

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_starts[a_group]] = a + self.most * a_last
        order[np.arange(len(b)) + a_stops[b_group]] = b + self.most * 2 * b_last
        written = self.written.take(pa.array(order))
        a_cuts, b_cuts = (np.searchsorted(e, ends, "right") for e in (a_ends, b_ends))
        places = np.frombuffer(written.buffers()[1], np.int64)[np.append(0, a_cuts + b_cuts)].tolist()
        data = written.buffers()[2].to_pybytes()

        totals = np.stack([a_cuts, b_cuts, np.cumsum(a_last)[a_cuts - 1], links[a_cuts - 1]], axis=1)
        self.sizes.append(np.diff(totals, axis=0, prepend=np.zeros((1, 4), np.int64)))
        self.known.update(zip(stretches, range(len(self.texts), len(self.texts) + len(stretches)), strict=True))
        self.texts += [data[i:j] for i, j in zip(places, places[1:], strict=False)]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def cut_stretches(text: str) -> list[str]:
    """The stretches of a blank and ``text``, each without its first blank; none of an empty text."""
    if not text:
        return []
    if "  " in text or text[0] == " " or AMID.search(text) or (text[0].isspace() and len(text) > 1):
        return [s[1:] for s in STRETCH.findall(f" {text}")]
    return text.split(" ")


def _table(n: int, **columns) -> pa.RecordBatch:
    """A batch of stored rows; columns that are not given are null."""
    arrays = [
        pa.nulls(n, kind) if name not in columns else pa.array(columns[name], kind)
        for name, kind in _ROWS.items()
    ]
    return pa.RecordBatch.from_arrays(arrays, names=list(_ROWS))


def _slices(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that lie back to back in ``data``, each from its start to the next."""
    offsets = np.append(starts, len(data)).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bitmaps(block: int, total: int, pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stored bitmaps of one block from its links, sorted by pair and document.

    Digit 0 has all documents of a pair; digit k those where bit k - 1 of the number of further links is set.
    """
    for digit in range(int(times.max() - 1).bit_length() + 1):
        chosen = (times - 1) >> (digit - 1) & 1 == 1 if digit else np.ones(len(pairs), bool)
        ids, numbers = pairs[chosen], docs[chosen]
        starts = np.flatnonzero(np.diff(ids, prepend=-1))
        sizes = np.diff(np.append(starts, len(ids)))
        plain = sizes > total // 16
        for many in (False, True):
            if not (rows := plain == many).any():
                continue
            held = np.repeat(rows, sizes)
            if many:
                bits = np.zeros((rows.sum(), total), bool)
                bits[np.repeat(np.arange(len(bits)), sizes[rows]), numbers[held]] = True
                data = np.packbits(bits, axis=1)
                stored = _slices(data.ravel(), np.arange(len(bits)) * data.shape[1])
            else:
                ends = np.cumsum(sizes[rows]) * 2
                stored = _slices(numbers[held].astype("<u2").view(np.uint8), ends - 2 * sizes[rows])
            first = ids[starts[rows]]
            n = len(first)
            yield _table(
                n,
                block=np.full(n, block),
                a=(first >> 32).astype(np.int32),
                b=(first & 0xFFFFFFFF).astype(np.int32),
                digit=np.full(n, digit, np.int32),
                n_docs=sizes[rows].astype(np.int32),
                plain=np.full(n, many),
                docs=stored,
            )


class _Block:
    """Documents gathered for one block."""

    def __init__(self, aligner: Aligner, name: int):
        self.aligner, self.name = aligner, name
        self.ids: list[int] = []
        self.digests: list[str] = []
        self.stretches: list[np.ndarray] = []
        self.text = 0

    def add(self, ids: list[int], texts: list[str]) -> None:
        aligner, cut = self.aligner, [cut_stretches(text) for text in texts]
        if new := set().union(*cut).difference(aligner.known):
            aligner.learn(list(new))
        for found in cut:
            numbers = list(map(aligner.known.__getitem__, found))
            written = b"".join(map(aligner.texts.__getitem__, numbers))
            self.digests.append(hashlib.sha256(written[:-1]).hexdigest() if found else "")
            self.stretches.append(np.array(numbers, np.int64))
        self.ids += ids
        self.text += sum(map(len, texts))

    def rows(self) -> Iterator[pa.RecordBatch]:
        aligner, total = self.aligner, len(self.ids)
        lengths = np.array([len(s) for s in self.stretches])
        stretches = np.concatenate(self.stretches)
        docs = np.repeat(np.arange(total), lengths)
        sizes = np.concatenate(aligner.sizes)
        lost = np.zeros(total, bool)
        lost[docs[sizes[stretches, 0] < 0]] = True
        sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(sizes[stretches], axis=0)))
        ends = np.cumsum(lengths)
        sums = np.where(lost[:, None], 0, sums[ends] - sums[ends - lengths])
        yield _table(
            total,
            block=np.full(total, self.name),
            number=np.arange(total, dtype=np.int32),
            doc_id=self.ids,
            n_a=sums[:, 0],
            n_b=sums[:, 1],
            n_groups=sums[:, 2],
            n_links=sums[:, 3],
            groups_sha256=["" if gone else digest for gone, digest in zip(lost, self.digests, strict=True)],
        )

        held = ~lost[docs]
        docs, stretches = docs[held], stretches[held]
        counts = sizes[stretches, 3]
        if not len(counts):
            return
        starts = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[stretches]
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        links = np.concatenate(aligner.pairs)[at] * BLOCK_DOCS + np.repeat(docs, counts)
        links.sort()
        first = np.flatnonzero(np.diff(links, prepend=-1))
        pairs, docs = np.divmod(links[first], BLOCK_DOCS)
        a, b = np.divmod(pairs, aligner.most)
        yield from _bitmaps(self.name, total, a << 32 | b, docs, np.diff(np.append(first, len(links))))


def index_links(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align every text and store the result: a row per document and the bitmaps of each block.

    A text is encoded with one blank in front. Null and empty texts, and those whose tokens don't
    give the text back (it holds the piece model's own space mark), have no tokens. Both files are read
    once by the caller's process and sent along with the job.
    """
    byte_level, pieces = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        name = TaskContext.get().partitionId() << 32
        block = _Block(aligner, name)
        for ids, texts in chunks(batches):
            for at in range(0, len(ids), BLOCK_DOCS):
                if block.ids and (block.text >= BLOCK_TEXT or len(block.ids) + len(ids) > BLOCK_DOCS):
                    yield from block.rows()
                    name += 1
                    if len(aligner.known) > REMEMBERED:
                        aligner.forget()
                    block = _Block(aligner, name)
                block.add(ids[at : at + BLOCK_DOCS], texts[at : at + BLOCK_DOCS])
        if block.ids:
            yield from block.rows()
        if len(aligner.known) > REMEMBERED:
            aligner.forget()

    return stage(id_and_text(docs, id_col, text_col).mapInArrow(run, ROWS), "links")


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, n_docs, n_links): the documents that link two ids, and the links they hold."""
    links = F.expr("n_docs * shiftleft(1L, greatest(digit - 1, 0))")
    return (
        index.where("a is not null")
        .groupBy("a", "b")
        .agg(
            F.sum(F.when(F.col("digit") == 0, F.col("n_docs")).otherwise(0)).alias("n_docs"),
            F.sum(links).alias("n_links"),
        )
    )


def _sums(docs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Exact sums of whole numbers by document, in two halves that floats hold exactly."""
    high, low = (np.bincount(docs, part).astype(np.int64) for part in (values >> 24, values & 0xFFFFFF))
    return (high << 24) + low


def _spread(block: pa.Table) -> pa.Table:
    """Add up, for each document of one block, the counts of the pairs that it links."""
    parts = []
    for many in (False, True):
        rows = block.filter(pc.equal(block["plain"], many))
        data = b"".join(rows["docs"].to_pylist())
        if many and len(rows):
            row, docs = np.nonzero(np.unpackbits(np.frombuffer(data, np.uint8).reshape(len(rows), -1), axis=1))
        else:
            row = np.repeat(np.arange(len(rows)), rows["n_docs"].to_numpy())
            docs = np.frombuffer(data, "<u2").astype(np.int64)
        links = np.int64(1) << np.maximum(rows["digit"].to_numpy().astype(np.int64) - 1, 0)
        parts.append((docs, (links * rows["count"].to_numpy())[row], (links * rows["best"].to_numpy())[row]))
    docs, counts, best = (np.concatenate(p) for p in zip(*parts, strict=True))
    numbers = np.unique(docs)
    return pa.table(
        {
            "block": pa.array(np.full(len(numbers), block["block"][0].as_py())),
            "number": pa.array(numbers.astype(np.int32)),
            "n_best": pa.array(_sums(docs, best)[numbers]),
            "count_sum": pa.array(_sums(docs, counts)[numbers]),
        }
    )


def score_documents(index: DataFrame) -> DataFrame:
    """One row per document: its tokens, groups and links, and how usual the links are.

    ``n_best`` are the links to the id that most documents link to the same first id (ties count),
    ``count_sum`` adds up the document counts of all links. ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``, empty without tokens.
    """
    counts = pair_counts(index).select("a", "b", F.col("n_docs").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    scores = (
        index.where("a is not null")
        .select("block", "a", "b", "digit", "n_docs", "plain", "docs")
        .join(rated, ["a", "b"])
        .drop("a", "b")
        .groupBy("block")
        .applyInArrow(_spread, "block long, number int, n_best long, count_sum long")
    )
    return (
        index.where("number is not null")
        .join(scores, ["block", "number"], "left")
        .select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links",
            F.coalesce("n_best", F.lit(0)).alias("n_best"),
            F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
            "groups_sha256",
        )
    )
