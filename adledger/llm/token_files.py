"""Token ids of a corpus as one long array in id order, with compact document boundaries.

The array is cut into shards, one row each of a Parquet folder. A shard holds the ids of
consecutive documents back to back at two or four bytes each, the documents' ids, and where each one
ends. Ends and document ids ascend, so both are stored in Elias-Fano form. A reader finds a
document's offset by selecting its end and the one before.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from adledger.llm.common import chunks, id_and_text, text_bytes
from adledger.llm.elias_fano import EliasFano

#: Text bytes that one write task sorts and encodes.
BYTES_PER_PART = 32 << 20
#: Words that one worker gathers before it forgets those not used since the last such turn.
REMEMBERED = 500_000
#: ASCII marks that never share a piece with the letters before them; an apostrophe may.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_CODED = "struct<count:int,low_bits:int,low:binary,high:binary>"
SHARD = (
    f"part int, start long, n_tokens long, width int, first_doc long, docs {_CODED}, ends {_CODED}, ids binary"
)


class WordTokenizer(dict):
    """Ids of blank-separated words by a tokenizers-library vocabulary that drops white space.

    Blanks never reach such a vocabulary's pieces, so each word is encoded once and its ids
    are used again. Letters keep their ids when marks follow them, and a word of letters alone
    is one pre-token, which goes to the vocabulary's merge model directly.
    """

    def __init__(self, content: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(content)
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.to_symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        coded = self.older.get(word) or self._encode_word(word)
        self[word] = coded
        return coded

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        plain = letters.lower() if letters.isascii() else self.library.normalizer.normalize_str(letters)
        if not (letters.isalpha() and plain.isalpha()):  # Lower case can part a letter from its mark.
            coded = self._pack(self.library.encode(word, add_special_tokens=False).ids)
        elif letters != word:
            coded = self[letters] + self[word[len(letters) :]]
        elif plain != word and plain.isascii():
            coded = self[plain]
        else:
            symbols = plain if plain.isascii() else self.to_symbols(plain)[0][0]
            coded = self._pack([token.id for token in self.library.model.tokenize(symbols)])
        return coded

    def _pack(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, ``width`` bytes each."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def _coded(values: np.ndarray) -> dict:
    return vars(EliasFano.encode(values))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` to each and store all ids in ascending id order.

    Null texts count as empty and give the end id alone. ``path`` must not exist yet.
    ``tokenizer_file`` is read once by the caller's process and sent along with the job.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = id_and_text(docs, id_col, text_col)
    parts = 1 + text_bytes(rows) // BYTES_PER_PART

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content)
        end = np.array([end_id], f"<u{tokenizer.width}").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for ids, texts in chunks(batches):
            coded = tokenizer.encode(texts)
            ends = np.cumsum([len(c) // tokenizer.width + 1 for c in coded])
            shard = {
                "part": part,
                "start": start,
                "n_tokens": int(ends[-1]),
                "width": tokenizer.width,
                "first_doc": ids[0],
                "docs": _coded(np.array(ids) - ids[0]),
                "ends": _coded(ends),
                "ids": end.join([*coded, b""]),
            }
            start += int(ends[-1])
            yield pa.RecordBatch.from_pylist([shard], schema=schema)

    coded = pa.struct(
        [("count", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())]
    )
    schema = pa.schema(
        [("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]
        + [("first_doc", pa.int64()), ("docs", coded), ("ends", coded), ("ids", pa.binary())]
    )
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place in the whole id array, length and checksum.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the CRC-32 of the
    document's ids, end id included, as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per write task, so both the running sum and the broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ranks = np.arange(shard["ends"]["count"])
                ends = EliasFano(**shard["ends"]).select(ranks)
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(shard["ids"], f"<u{shard['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [
                    EliasFano(**shard["docs"]).select(ranks) + shard["first_doc"],
                    starts + shard["start"] + shard["offset"],
                    ends - starts,
                    np.array(sums, np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return shards.join(F.broadcast(offsets), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
