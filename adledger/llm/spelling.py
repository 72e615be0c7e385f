"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart agree outside a short window of letters around the edit. Each word is
therefore listed once per window, under the letters around that window, and the lists are spread
over the cluster. Every near pair meets in exactly one list. A list holds only words that differ in
one window of three letters, so the alphabet bounds its length (under 740,000 for Latin-1
letters) however large or skewed the vocabulary is.

Each list is sorted and scanned once per word by dynamic programming. Only three cells of a row
of the edit matrix, those around the diagonal, can stay within one edit. The rows of letters that
neighbours in the list share are kept from one neighbour to the next. Once all cells of a row
exceed one edit, a binary search skips every word that shares the letters so far.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import id_and_text
from adledger.session import stage

WINDOW = 3
#: Sorts after every letter and equals none.
LAST = "\U0010ffff"
FAR = 9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _shared(a: str, b: str) -> int:
    """Length of the prefix that two strings share."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions (i, j), i < j, of the words of a sorted list that are exactly one edit apart."""
    shared = [0, *(_shared(a, b) for a, b in pairwise(words))]
    for i, word in enumerate(words):
        padded = word + 4 * LAST
        # Row d holds the edits between d letters of the other word and d - 1, d and d + 1 of this one.
        rows = [(FAR, 0, 1)]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1 :]
            for depth in range(len(rows) - 1, len(other)):
                fewer, equal, more = rows[depth]
                letter = other[depth]
                fewer = min(fewer + (padded[depth - 1] != letter), equal + 1)
                equal = min(equal + (padded[depth] != letter), more + 1, fewer + 1)
                more = min(more + (padded[depth + 1] != letter), equal + 1)
                rows.append((fewer, equal, more))
                if min(fewer, equal, more) > 1:
                    j = bisect_left(words, other[: depth + 1] + LAST, j + 1)
                    break
            else:
                gap = len(word) - len(other)
                if abs(gap) <= 1 and rows[-1][gap + 1] == 1:
                    yield i, j
                j += 1


def _near_words(key: str, windows: list[str], counts: list[int]) -> Iterator[tuple[str, int, int, str]]:
    """For one list: each word with near ones, their number, and the most frequent one's count and text."""
    length, before, after = key.split(" ")
    full = int(length) - len(before) - len(after)
    near: dict[int, list[int]] = {}
    for i, j in one_edit_pairs(windows):
        short, long = sorted((windows[i], windows[j]), key=len)
        if len(long) < full:
            continue  # Words of this length have lists of their own.
        if len(short) < full and after and short + after[0] == long:
            continue  # They first differ behind this window and meet in the list for that place.
        near.setdefault(i, []).append(j)
        near.setdefault(j, []).append(i)
    for i, others in near.items():
        best = min(others, key=lambda j: (-counts[j], windows[j] + after))
        yield before + windows[i] + after, len(others), counts[best], before + windows[best] + after


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every list in a partition sorted by ``key`` and ``window``."""

    def scanned(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ends = np.append(starts[1:], len(table))
        rows: list[tuple] = []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            if end - start > 1:
                part = table.slice(start, end - start)
                rows += _near_words(
                    part["key"][0].as_py(), part["window"].to_pylist(), part["n"].to_pylist()
                )
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND
        )

    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        if len(table):
            keys = table["key"]
            changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], changed)))
            yield scanned(table.slice(0, starts[-1]), starts[:-1])
            kept = table.slice(starts[-1])
    if kept is not None:
        yield scanned(kept, np.array([0]))


def latin_words(
    docs: DataFrame, letters: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, word): every run of at least ``letters`` Latin letters, with A to Z in lower case.

    Letters are A to Z and U+00C0 to U+00FF; accented capitals stay as they are. Null texts have no words.
    """
    text = F.translate("text", UPPER, LOWER)
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    return id_and_text(docs, id_col, text_col).select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(
    words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """For each distinct word, the frequent word that it most likely misspells.

    ``words`` has one row per occurrence in a column ``word``; other columns are ignored, and so are
    nulls and words of fewer than ``min_letters`` letters or ``min_count`` occurrences. Near words
    differ by one inserted, deleted or replaced letter. A word's ``form`` is its most frequent near
    word (of equals the first in code-point order) if that occurs at least ``ratio`` times as often,
    else null. ``root`` follows the forms to the last one, and is the word itself without a form.
    ``n`` and ``form_n`` count occurrences, ``n_near`` the near words. ``ratio`` must be above 1,
    so forms never lead round in a circle.
    """
    if ratio < 2 or min_letters < WINDOW:
        raise ValueError(f"ratio must be at least 2 and min_letters at least {WINDOW}")
    counted = stage(
        words.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count),
        "words",
    )

    own = F.length("word")
    length, place = F.col("length"), F.col("place")
    after = F.greatest(length - place - WINDOW, F.lit(0))
    listed = (
        counted.withColumn("length", F.explode(F.array(own, own + 1)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), length - 1, F.lit(WINDOW))))
        .select(
            F.concat_ws(" ", length, F.left("word", place), F.right("word", after)).alias("key"),
            F.substring("word", place + 1, own - place - after).alias("window"),
            "n",
        )
    )
    near = (
        listed.repartition("key")
        .sortWithinPartitions("key", "window")
        .mapInArrow(_scan_lists, "word string, n_near long, near_n long, near string")
    )

    # The vocabulary and what was found about it meet in one aggregation instead of a join.
    best = F.min(F.when(F.col("near_n").isNotNull(), F.struct(-F.col("near_n"), "near")))
    found = (
        counted.unionByName(near, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", (-F.col("best.col1")).alias("form_n"), F.col("best.near").alias("form"))
    )
    misspelt = F.col("form_n") >= ratio * F.col("n")
    found = stage(
        found.withColumn("form", F.when(misspelt, F.col("form"))).withColumn(
            "form_n", F.when(misspelt, F.col("form_n"))
        ),
        "forms",
    )

    # A form is at least ``ratio`` times as frequent, which bounds the length of a chain of forms;
    # each join below doubles the distance that ``root`` has come.
    most = found.agg(F.max("form_n")).first()[0] or 1
    chain = int(math.log(most, ratio)) + 1
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(chain))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
