"""Find benchmark items that occur inside documents, however long the document is.

The search is by MinHash containment with a partition by size. Item and document are sets
of word shingles. A short item has a tiny Jaccard similarity to a long document, so documents are
read in windows as long as the items of one size class, where the similarity is high. A
window and an item that share any of many minima are candidates. Each candidate is then
verified exactly on the whole document's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, id_and_text
from adledger.llm.shingles import shingle_hashes, word_hashes

#: Minima per set. An item contained to 0.8 is half as long as its window's blocks at least,
#: so the chance of sharing none of them is below (1 - 0.19) ** 64, about one in a million.
MINIMA = 64
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64((1 << 20) - 1)
#: Items that are sent to the executors at a time.
ITEMS_PER_BLOCK = 20_000


def _ranked(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    return ((shingles * factor) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """The shingles of some items, and their minima by size class and hash function."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = [item_id for item_id, _ in items]
        self.shingles = [shingles for _, shingles in items]
        self.classes: dict[int, list[int]] = {}
        for at, shingles in enumerate(self.shingles):
            self.classes.setdefault(1 << max(2, (len(shingles) - 1).bit_length()), []).append(at)
        self.minima = {
            block: [np.array([_ranked(self.shingles[a], f).min() for a in members]) for f in _FACTORS]
            for block, members in self.classes.items()
        }
        lowest = [s[_ranked(s, f).argmin()] for s in self.shingles for f in _FACTORS]
        self.lowest = np.unique(np.array(lowest, np.uint64))
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[self.lowest & _LOW] = True

    def may_match(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that give some item its minimum.

        A window shares a minimum with an item only if it holds one of these, so the minima
        of texts without any need not be computed.
        """
        near = np.flatnonzero(self.coarse[shingles & _LOW])
        return near[np.isin(shingles[near], self.lowest)]

    def candidates(self, shingles: np.ndarray, sizes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) where a window of the text shares a minimum with the item."""
        pairs: set[tuple[int, int]] = set()
        first = np.cumsum(sizes) - sizes
        layout = {}
        for block in self.classes:
            blocks = -(-sizes // block)
            text = np.repeat(np.arange(len(sizes)), blocks)
            start = first[text] + block * (np.arange(len(text)) - (np.cumsum(blocks) - blocks)[text])
            layout[block] = start, text, np.flatnonzero(text[1:] != text[:-1])
        for at, factor in enumerate(_FACTORS):
            ranked = _ranked(shingles, factor)
            for block, (start, text, last) in layout.items():
                minima = np.minimum.reduceat(ranked, start)
                window = minima.copy()
                np.minimum(minima[:-1], minima[1:], out=window[:-1])
                window[last] = minima[last]
                wanted = self.minima[block][at]
                for hit in np.flatnonzero(np.isin(window, wanted)):
                    for member in np.flatnonzero(wanted == window[hit]):
                        pairs.add((int(text[hit]), self.classes[block][member]))
        return pairs


def _scan(index: ItemIndex, words: int, min_containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            shingles, sizes = shingle_hashes(*word_hashes(texts), words)
            if not len(shingles):
                continue
            ends = np.cumsum(sizes)
            texts = np.unique(np.searchsorted(ends, index.may_match(shingles), "right"))
            if not len(texts):
                continue
            near = np.concatenate([shingles[ends[t] - sizes[t] : ends[t]] for t in texts])
            found = []
            for at, item in sorted(index.candidates(near, sizes[texts])):
                text = texts[at]
                inside = np.isin(index.shingles[item], shingles[ends[text] - sizes[text] : ends[text]]).mean()
                if inside >= min_containment:
                    found.append((ids[text], index.items[item], float(inside)))
            if found:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "containment"])

    return run


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Pairs (doc_id, item_id, containment): the share of the item's shingles in the document.

    Words are lower-cased runs of letters and digits. An item with fewer than ``words``
    words is matched as one shorter shingle. Null and wordless items match nothing, null
    documents are empty, and repeated items each give a row. The benchmark is a query set:
    it is read in blocks of ``ITEMS_PER_BLOCK`` items, each matched against all documents.
    """
    rows = id_and_text(docs, id_col, text_col)
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")
    ).where("text is not null")
    found = []
    by_words: dict[int, list[tuple[int, np.ndarray]]] = {}

    def search(size: int) -> None:
        index = ItemIndex(by_words.pop(size))
        found.append(
            rows.mapInArrow(_scan(index, size, min_containment), "doc_id long, item_id long, containment double")
        )

    for item in items.toLocalIterator():
        hashes, counts = word_hashes([item.text])
        size = min(words, len(hashes))
        if size:
            shingles, _ = shingle_hashes(hashes, counts, size)
            by_words.setdefault(size, []).append((item.item_id, np.unique(shingles)))
            if len(by_words[size]) == ITEMS_PER_BLOCK:
                search(size)
    for size in sorted(by_words):
        search(size)
    if not found:
        return rows.where("false").selectExpr("doc_id", "doc_id as item_id", "cast(0 as double) as containment")
    return reduce(DataFrame.unionByName, found)
