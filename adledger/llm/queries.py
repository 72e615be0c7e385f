"""Jobs that apply the text operators to whole stored tables.

Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    pii,
    sentencepiece_codec,
    sharding,
    simhash,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
)
from adledger.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays and how many copies there are."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's text without the lines that its site repeats."""
    return line_dedup.drop_boilerplate_lines(_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return simhash.simhash_components(_table(spark, data_dir, "documents"), words=4, radius=4)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return decontamination.find_contaminated(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, checked by decoding them again."""
    return sentencepiece_codec.encode_pieces(
        _table(spark, data_dir, "documents"), _tokenizer_file("piece_bpe_32k.model")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the rows never enters the training."""
    docs = _table(spark, data_dir, "documents")
    held_out = language_id.in_fold("doc_id", folds=4, fold=2)
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages that earlier documents have, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), length=50).drop("kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a third of the labels never enters the training."""
    docs = _table(spark, data_dir, "documents")
    held_out = language_id.in_fold("doc_id", folds=3, fold=1)
    model = toxicity.train_toxicity_model(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.rate_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, over eight shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = sharding.shard_rows(sized, shards=8, by=("doc_id", "text_crc32", "size"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    index = token_alignment.index_links(
        _table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    )
    return token_alignment.score_documents(index)
