"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import contamination, language, neardup, packing, quality
from clickpulse.llm.tables import member_test, read, settled
from clickpulse.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from the labelled ones."""
    return docs.where(language.predicted(language.train(docs), docs["text"])["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and perplexity rules."""
    clean = read(spark, data_dir, "labels").where("quality = 1")
    return docs.where(quality.judged(docs, quality.train(docs, clean=clean))["kept"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    surplus = settled(neardup.near_duplicates(docs).where("not kept").selectExpr("id as surplus_id"))
    suspect = member_test(surplus, "surplus_id")(docs["doc_id"])
    left = docs.where(suspect).join(surplus, docs["doc_id"] == surplus["surplus_id"], "left_anti")
    return docs.where(~suspect).unionByName(left)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no passage of ``benchmark``."""
    return contamination.without_passages(docs, read(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
