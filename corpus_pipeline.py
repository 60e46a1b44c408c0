"""From raw documents to training tokens in five stages.

Each stage works on what the one before it kept. All but the last return the columns of
``documents``; the last adds the token ids. Every stage's rows are written as Parquet in the
shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import encode_texts, read_ranks, tokenizer_file
from contrail.llm.decontamination import find_benchmark_passages
from contrail.llm.order_minhash import near_duplicate_classes
from contrail.llm.quality import score_quality, train_quality_model
from contrail.llm.secret_scan import redact_secrets
from contrail.session import checkpoint_dir


def row_key() -> Column:
    """A key for each id and text that sorts by id, rows without an id last.

    So rows that repeat an id with another text stay different documents.
    """
    by_id = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.unhex(F.concat(F.coalesce(by_id, F.lit("F" * 18)), text_key()))


def text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model takes for junk; rows without an id are scored like others."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, out="__score").where(F.col("__score") >= 0.5).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once.

    Texts that share an id, or have none, are documents of their own.
    """
    rows = docs.withColumn("__row", row_key())
    kept = near_duplicate_classes(rows, "__row").where(F.col("__row") == F.col("class_id")).select("__row")
    return rows.join(kept, "__row").dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a passage that repeats a benchmark item."""
    rows = docs.withColumn("__text", text_key())
    leaks = find_benchmark_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="__text")
    return rows.join(leaks.select("__text").distinct(), "__text", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mark, and brings n_chars up to date."""
    return redact_secrets(docs, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token_ids, the text in byte-level BPE."""
    return encode_texts(docs, read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
