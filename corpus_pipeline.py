"""Turn raw documents into token ids for training, in five stored stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adledger.llm.common import without
from adledger.llm.decontamination import find_contaminated
from adledger.llm.exact_dedup import exact_duplicates
from adledger.llm.language_id import UNKNOWN, identify_languages, letterless, train_language_model
from adledger.llm.sentencepiece_codec import encode_pieces
from adledger.llm.simhash import simhash_components
from adledger.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those that hold no letter."""
    model = train_language_model(docs)
    if not model.languages:  # No row is labelled, so every text would count as unknown.
        return without(docs, letterless(docs))
    named = identify_languages(docs, model)
    return without(docs, named.where(named.lang_pred == UNKNOWN))


def no_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, the one with the largest id."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies, the one with the smallest id."""
    return without(docs, simhash_components(docs, words=4, radius=4).where("doc_id != component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``<data_dir>/benchmark.parquet``."""
    return without(docs, find_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each remaining text, by the model in ``TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language_id", known_language),
    ("exact_dedup", no_exact_copies),
    ("simhash_near_dedup", no_near_copies),
    ("benchmark_decontamination", no_benchmark_items),
    ("sentencepiece", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``, storing each one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
