"""SentencePiece ids of whole texts and back, by a streaming Viterbi pass.

The trellis has one state per position: the last piece of the best segmentation up to there.
For a byte-pair model a piece may follow another only if merging the two of them would leave
both as they are; with that rule exactly one path survives per position, and it is the
library's own segmentation. No later piece can start more than the longest piece back, so
only that window is kept. Once the backpointers of all positions in it meet in one boundary,
the ids before that boundary are final and are given out.

No piece goes on after a word's end, so all paths meet there. Words therefore stand alone,
and the ids of frequent ones are remembered in a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from adledger.llm.common import chunks, id_and_text

SPACE = "▁"
#: A run of blanks with the word after it, or a line break.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words, and pairs of pieces, that one worker remembers.
REMEMBERED = 400_000
NEVER = float("-inf")


class PieceCodec:
    """Encoder and decoder for one byte-pair model with byte fallback, given as file content."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.texts = [library.id_to_piece(i).encode() for i in every]
        self.bytes = {}
        self.ids = {}
        for i in every:
            if library.is_byte(i):
                self.texts[i] = bytes([int(library.id_to_piece(i)[3:5], 16)])
                self.bytes[self.texts[i][0]] = i
            elif library.is_control(i):
                self.texts[i] = b""
            elif not (library.is_unknown(i) or library.is_unused(i)):
                self.ids[library.id_to_piece(i)] = i
        #: What each id stands for, with blanks in place of the space mark.
        self.written = pa.array([t.replace(SPACE.encode(), b" ") for t in self.texts], pa.large_binary())
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.unknown = library.unk_id()
        self.window = max(map(len, self.ids))
        #: Lengths of the pieces that can end on three given characters, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) > 2:
                known = self.lengths.get(piece[-3:]) or ((2, 1) if piece[-2:] in self.ids else (1,))
                self.lengths[piece[-3:]] = known if len(piece) in known else (len(piece), *known)
        self.units_stand_alone = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in self.ids)
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:], strict=False)}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` by score ends with exactly these two pieces."""
        parts, border, score = list(left + right), len(left), self.scores.get
        merged = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while merged and (best := max(merged)) > NEVER:
            at = merged.index(best)
            if at == border - 1:  # this merge joins the two
                break
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del merged[at]
            if at:
                merged[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(merged):
                merged[at] = score(parts[at] + parts[at + 1], NEVER)
        apart = parts == [left, right] and not merged[0] > NEVER
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of text whose blanks are already written as the space mark."""
        ids, pairs, lengths = self.ids, self.pairs, self.lengths
        base = 0  # position in the text where the kept window starts; it is a final boundary
        last = [""]  # for each kept position, the piece that ends there
        for end in range(1, len(text) + 1):
            for length in lengths.get(text[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                start = end - length
                piece = text[start:end]
                if start < base or (length > 1 and piece not in ids):
                    continue
                before = last[start - base]
                apart = not before or pairs.get((before, piece))
                if apart or (apart is None and self._stays_apart(before, piece)):
                    last.append(piece)
                    break
            if len(last) > 4 * self.window or end == len(text):
                live = {end} if end == len(text) else set(range(end - self.window + 1, end + 1))
                while len(live) > 1:
                    newest = max(live)
                    live.discard(newest)
                    live.add(newest - len(last[newest - base]))
                boundary = here = live.pop()
                final = []
                while here > base:
                    final.append(last[here - base])
                    here -= len(final[-1])
                yield from reversed(final)
                if final:
                    last = [final[-1] and last[boundary - base], *last[boundary - base + 1 :]]
                    base = boundary

    def _unit(self, unit: str) -> bytes:
        """Ids of one word, parted where no piece holds both neighbouring characters."""
        cuts = [i for i in range(1, len(unit)) if (unit[i - 1], unit[i]) not in self.joined]
        if not cuts:
            return self._segment(unit)
        parts = [unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)], strict=True)]
        for part in parts:
            if part not in self.words:
                self.words[part] = self._segment(part)
        return b"".join(map(self.words.__getitem__, parts))

    def _segment(self, unit: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(unit):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in piece.encode("utf-8", "replace")]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, "<i4")
        marked = SPACE + text.replace(" ", SPACE)
        units = UNIT.findall(marked) if self.units_stand_alone else [marked]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        for unit in set(units).difference(self.words):
            self.words[unit] = self._unit(unit)
        return np.frombuffer(b"".join(map(self.words.__getitem__, units)), "<i4")

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of ids that lie back to back, each without the blank that encoding puts in front."""
        pieces = self.written.take(pa.array(ids))
        places = np.frombuffer(pieces.buffers()[1], np.int64)[np.append(0, np.cumsum(sizes))].tolist()
        data = pieces.buffers()[2].to_pybytes()
        texts = [data[i:j].decode("utf-8", "replace") for i, j in zip(places, places[1:], strict=False)]
        return [text.removeprefix(" ") for text in texts]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its ids, their number, and whether decoding gives the text back.

    Null texts count as empty and have no ids. A text that itself holds the space mark
    U+2581 reads back with a blank in its place, so ``restored`` is false for it.
    ``model_file`` is read once by the caller's process and sent along with the job.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for ids, texts in chunks(batches):
            encoded = [codec.encode(text) for text in texts]
            sizes = np.array([len(e) for e in encoded])
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            every = np.concatenate(encoded)
            decoded = codec.decode(every, sizes)
            restored = [back == text for back, text in zip(decoded, texts, strict=True)]
            columns = [
                pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(every)),
                pa.array(sizes, pa.int64()),
                pa.array(restored),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_ids", "restored"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, ids); null ids give an empty text."""
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            ids = batch.column("ids")
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            texts = codec.decode(ids.flatten().to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"]
            )

    return encoded.selectExpr("cast(doc_id as long) as doc_id", "ids").mapInArrow(run, "doc_id long, text string")
