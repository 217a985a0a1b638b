"""From raw documents to packed training sequences, one filter after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm.near_duplicates import near_duplicates
from crmstar.llm.packing import pack_documents
from crmstar.llm.passages import remove_repeated_passages
from crmstar.llm.quality import judge_quality
from crmstar.llm.secrets import find_secrets, labelled_strings, redacted, train
from crmstar.llm.tokens import tokenizer_path
from crmstar.operators.materialize import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each component of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def with_text(docs: DataFrame, text) -> DataFrame:
    """docs with another text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; those with nothing else go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return with_text(cut, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a mark in place of each secret."""
    found = find_secrets(docs, train(labelled_strings(docs)))
    return with_text(found, redacted(F.col("text"), F.col("secrets"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, packed into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result for the next to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
