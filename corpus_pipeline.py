"""Prepares the ``documents`` table for training a language model.

Each stage takes the session, the documents left by the stage before and the folder
of tables, and returns documents of the same columns; the last returns packed
sequences. Stages are stored before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import line_rules, near_copies, packing, repeated_passages, surrogates
from reelhouse.llm.tokens import LIBRARY_FILE, tokenizer_file
from reelhouse.session import new_run_dir


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many others of their source share."""
    judged = line_rules.judge(docs).where("kept")
    return _with_text(judged, F.col("clean_text"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies the document with the smallest id; those without an id all stay."""
    classes = near_copies.near_copy_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(
        docs.columns).unionByName(docs.where("doc_id IS NULL"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without passages that occur more than once; characters cut in two go as a whole."""
    rest = repeated_passages.without_repeats(docs)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("rest").cast("string")), "�", "")
    return _with_text(rest, F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")), docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return _with_text(surrogates.replace_entities(docs, b"documents"), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in their places in training sequences."""
    return packing.pack(docs, tokenizer_file(LIBRARY_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
    return docs
