"""Language identification by a blended-spectrum string kernel.

The kernel of two texts is the number of byte n-grams, of one to three bytes, that occur in both,
divided by the geometric mean of their numbers. Some training texts serve as Nyström landmarks, and one
ridge regression per language is fitted against the rest. Because the kernel is an inner
product of presence vectors, landmarks and regression fold into one matrix, and texts are
scored in batches by a single matrix product. Long texts are scored in windows and averaged,
so that a quoted passage in another language does not decide for the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import chunks, id_and_text

UNKNOWN = "und"
FEATURES = 1 << 15
_SHIFT = np.uint32(32 - 15)
#: Characters of a window.
WINDOW = 2000


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; fractions, superscripts and other numbers are none."""
    return any(map(str.isalpha, text))


def presence(texts: list[str]) -> np.ndarray:
    """A row per text that marks the hashed n-grams of its lower-cased UTF-8 bytes."""
    seen = np.zeros((len(texts), FEATURES), bool)
    for row, text in zip(seen, texts, strict=True):
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        gram = np.zeros(len(data), np.uint32)
        for size in (1, 2, 3):
            gram = gram[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :] + np.uint32(1)
            row[(gram * np.uint32(0x9E3779B1)) >> _SHIFT] = True
    return seen


def windows(text: str) -> list[str]:
    """The whole text in windows; an empty text gives one empty window."""
    return [text[at : at + WINDOW] for at in range(0, len(text), WINDOW)] or [text]


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and one weight column for each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score between 0 and 1."""
        lettered = np.array([has_letter(text) for text in texts])
        names = np.full(len(texts), UNKNOWN, object)
        scores = np.zeros(len(texts))
        if self.languages and lettered.any():
            parts = [windows(text) for text, has in zip(texts, lettered, strict=True) if has]
            seen = presence([w for part in parts for w in part]).astype(np.float32)
            sizes = np.array([len(w) for part in parts for w in part])[:, None]
            values = sizes * (seen @ self.weights) / np.sqrt(seen.sum(1, keepdims=True))
            starts = np.cumsum([0, *map(len, parts[:-1])])
            values = np.add.reduceat(values, starts) / np.add.reduceat(sizes, starts)
            names[lettered] = np.array(self.languages, object)[values.argmax(1)]
            scores[lettered] = np.clip((values.max(1) + 1) / 2, 0, 1)
        return names.tolist(), scores


def fit_kernel_ridge(
    seen: np.ndarray, labels: np.ndarray, landmarks: int = 300, ridge: float = 0.1
) -> LanguageModel:
    """Fit on presence vectors; the first ``landmarks`` rows serve as landmarks."""
    languages = sorted(set(labels.tolist()))
    seen = seen.astype(np.float32)
    seen = seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    marks = seen[:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = seen @ marks.T @ whiten
    targets = np.where(labels[:, None] == np.array(languages, object), 1.0, -1.0)
    # Languages count alike, however many examples each has.
    share = np.array([1 / (labels == label).sum() for label in languages])
    weight = share[[languages.index(label) for label in labels]][:, None] * len(labels) / len(languages)
    square = mapped.T @ (weight * mapped) + ridge * np.eye(mapped.shape[1])
    return LanguageModel(
        languages, (marks.T @ whiten @ np.linalg.solve(square, mapped.T @ (weight * targets))).astype(np.float32)
    )


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language, chosen by a hash of their id,
    with one window of each.

    Rows without a text or a language are left out; without any row the model knows no
    language. Presence vectors are made on the executors, so no text reaches the driver.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            parts = [windows(text) for text in texts]
            drawn = [part[doc_id % len(part)] for doc_id, part in zip(ids, parts, strict=True)]
            packed = np.packbits(presence(drawn), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([p.tobytes() for p in packed])],
                names=["doc_id", "lang", "seen"],
            )

    sample = (
        rows.where(draw < F.element_at(share, F.col("lang")))
        .mapInArrow(run, "doc_id long, lang string, seen binary")
        .toPandas()
    )
    # The order decides on the landmarks; a hash of the id mixes the languages.
    sample = sample.iloc[np.argsort((sample.doc_id.to_numpy() * 2654435761) % (1 << 32), kind="stable")]
    packed = np.frombuffer(b"".join(sample.seen), np.uint8).reshape(len(sample), -1)
    return fit_kernel_ridge(np.unpackbits(packed, axis=1), sample.lang.to_numpy(object))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; ``und`` with score 0 for a text without letters or null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            names, scores = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def letterless(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id) of every row whose text is null or holds no letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            bare = [doc_id for doc_id, text in zip(ids, texts, strict=True) if not has_letter(text)]
            yield pa.RecordBatch.from_arrays([pa.array(bare, pa.int64())], names=["doc_id"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text falls into one of several folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold
