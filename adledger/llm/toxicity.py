"""Toxicity by a gapped subsequence string kernel and a support vector machine.

Two words are alike when they share letter triples in order, gaps allowed; each triple counts
less the wider it spreads. An insult with inserted, dropped or spaced-out letters therefore stays
close to the plain one. Words that mark toxic training texts, and words of clean ones, train
the machine on Nyström landmarks. Being linear in the triples, it folds into one weight per
triple, so whole texts are scored word by word in numpy and rated by their worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, cut_lineage, id_and_text

#: Offsets of a triple's second and third letter, and how much each further letter of spread discounts.
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.6
TRIPLES = 1 << 15
#: Score from which a text counts as toxic.
THRESHOLD = 0.7
STEEPNESS = 6.0


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A symbol of five bits per letter, 0 for other characters, 255 for white space."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 5
        elif chr(code).isspace():
            table[code] = 255
    return table


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts as symbols, where each word starts, and each word's text.

    White space ends a word; marks and digits inside one are skipped. Letters that stand
    alone in a row form one word.
    """
    joined = "\n".join(text.lower().replace("\0", " ") for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[np.minimum(codes, (1 << 16) - 1)]
    ends = np.cumsum([len(text.lower()) + 1 for text in texts])
    place = np.flatnonzero((symbols > 0) & (symbols < 255))
    if not len(place):
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    token = np.cumsum(symbols == 255, dtype=np.int32)[place]
    starts = np.flatnonzero(np.diff(token, prepend=-1))
    text = np.searchsorted(ends, place[starts], "right")
    single = np.diff(np.append(starts, len(place))) == 1
    apart = np.ones(len(starts), bool)
    apart[1:] = ~(single[1:] & single[:-1] & (text[1:] == text[:-1]))
    return symbols[place].astype(np.int32), starts[apart], text[apart]


def triples(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first letters whose triple lies in one word, its code and weight."""
    word = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, len(letters))))
    for second, third in GAPS:
        if len(letters) > third:
            inside = np.flatnonzero(word[:-third] == word[third:])
            code = letters[inside] << 10 | letters[inside + second] << 5 | letters[inside + third]
            yield word[inside], code, DECAY ** (third - 2)


def kernel_rows(words: list[str]) -> np.ndarray:
    """The normalised triple weights of single words, one row each."""
    out = np.zeros((len(words), TRIPLES), np.float32)
    letters, starts, text = words_of(words)
    norm = np.zeros(len(words))
    for word, code, weight in triples(letters, starts):
        np.add.at(out, (text[word], code), weight)
        np.add.at(norm, text[word], weight**2)
    return out / np.sqrt(np.maximum(norm, 1e-9))[:, None].astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple, and the margin at which a text counts as toxic."""

    weights: np.ndarray
    bias: float
    cut: float = 0.0

    def margins(self, texts: list[str]) -> np.ndarray:
        """The highest margin of any word in each text; -1 when there is none."""
        out = np.full(len(texts), -1.0)
        letters, starts, text = words_of(texts)
        value, norm = np.zeros(len(starts)), np.zeros(len(starts))
        for word, code, weight in triples(letters, starts):
            value += weight * np.bincount(word, self.weights[code], len(starts))
            norm += weight**2 * np.bincount(word, minlength=len(starts))
        known = norm > 0
        np.maximum.at(out, text[known], value[known] / np.sqrt(norm[known]) + self.bias)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """Scores between 0 and 1; the cut margin gives exactly the threshold."""
        odds = STEEPNESS * (self.margins(texts) - self.cut) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_svm(bad: dict[str, int], fine: list[str], landmarks: int = 250, penalty: float = 0.001) -> ToxicityModel:
    """Train on words by Newton steps for the squared hinge loss.

    Both classes count alike; within ``bad``, a word counts by the number of its texts.
    """
    words = [*bad, *fine]
    chosen = np.unique(np.r_[: min(len(bad), landmarks // 2), : len(words) : max(1, 2 * len(words) // landmarks)])
    marks = kernel_rows([words[i] for i in chosen])
    kernel = np.concatenate([kernel_rows(words[i : i + 200]) @ marks.T for i in range(0, len(words), 200)])
    values, vectors = np.linalg.eigh(kernel[chosen].astype(float))
    kept = values > 1e-5 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    rows = np.column_stack((kernel @ whiten, np.ones(len(words))))
    sign = np.repeat([1.0, -1.0], [len(bad), len(fine)])
    share = np.array([n / sum(bad.values()) for n in bad.values()] + [1 / len(fine)] * len(fine))
    plane = np.zeros(rows.shape[1])
    for _ in range(30):
        active = sign * (rows @ plane) < 1
        weighted = rows[active] * share[active, None]
        plane = np.linalg.solve(rows[active].T @ weighted + penalty * np.eye(len(plane)), weighted.T @ sign[active])
    return ToxicityModel((marks.T @ (whiten @ plane[:-1])).astype(np.float32), float(plane[-1]))


def telling_words(held: pd.DataFrame, least: float = 3.0, most: int = 400) -> dict[str, int]:
    """Words that together explain the toxic texts of (doc_id, word), the most frequent first,
    with their numbers of texts.

    A text that a chosen word explains counts less than a third from then on, so the chance words of
    a much copied text are not taken for insults.
    """
    docs, doc = np.unique(held.doc_id, return_inverse=True)
    words, word = np.unique(held.word.to_numpy(str), return_inverse=True)
    open_ = np.ones(len(docs))
    chosen: dict[str, int] = {}
    while len(chosen) < most and len(words):
        gain = np.bincount(word, open_[doc], len(words))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen[str(words[best])] = int((word == best).sum())
        open_[doc[word == best]] *= 0.3
        keep = word != best
        doc, word = doc[keep], word[keep]
    return chosen


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            columns = [pa.array(ids, pa.int64()), pa.array(model.margins(texts)), pa.array(model.scores(texts))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "margin", "score"])

    return docs.mapInArrow(run, "doc_id long, margin double, score double")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Learn from about ``max_docs`` labelled texts, chosen by a hash of their id.

    ``docs`` has (doc_id, text) and ``labels`` (doc_id, toxic). Without examples of both
    kinds the model rates every text as harmless.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = max_docs / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = cut_lineage(id_and_text(docs, "doc_id", "text").join(drawn, "doc_id"))
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    words = sample.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word"))
    words = words.where(F.length("word").between(3, 40))
    counts = cut_lineage(words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    suspects = counts.where("bad >= 3 and bad > 0.7 * n").orderBy(F.desc("bad"), "word").limit(3000)
    held = words.where("toxic = 1").join(F.broadcast(suspects), "word").select("doc_id", "word").toPandas()
    bad = telling_words(held)
    fine = [r.word for r in counts.where("bad <= 0.3 * n").orderBy(F.xxhash64("word")).limit(3000).collect()]
    if not bad or not fine:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), -1.0)
    model = fit_svm(bad, fine)
    seen = _scored(sample, model).join(drawn, "doc_id").select("margin", "toxic").toPandas().sort_values("margin")
    # The cut with the fewest errors, in the middle of the gap around it.
    wrong = np.cumsum(seen.toxic == 1).to_numpy() + (seen.toxic == 0).sum() - np.cumsum(seen.toxic == 0).to_numpy()
    at = int(wrong[:-1].argmin()) if len(wrong) > 1 else 0
    cut = float(seen.margin.iloc[at : at + 2].mean())
    return ToxicityModel(model.weights, model.bias, cut)


def rate_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) of every row; null and wordless texts get a low score."""
    return _scored(id_and_text(docs, id_col, text_col), model).select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
