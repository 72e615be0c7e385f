"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, renamed, with a null text read as empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


#: Ids, of 8 bytes each, up to which a list of rows to drop is sent to all tasks.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``.

    A short list of ids is broadcast, so the texts stay where they are; a longer one is joined
    by a shuffle.
    """
    ids = cut_lineage(ids.select("doc_id").distinct())
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti").select(docs.columns)


def text_bytes(docs: DataFrame) -> int:
    """Total UTF-8 length of ``docs.text``, from which operators size their partitions."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def chunks(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 20
) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts in groups of about ``limit`` characters, so that memory stays bounded.

    A longer text forms a group of its own; no text is cut.
    """
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        columns = batch.column("doc_id").to_pylist(), batch.column("text")
        for doc_id, scalar in zip(*columns, strict=True):
            text = scalar.as_py()
            if texts and size + len(text) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts
