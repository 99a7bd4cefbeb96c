"""The operators applied to whole tables: each function takes a session and a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm import (
    archive,
    article,
    contamination,
    fluency,
    language,
    linededup,
    neardup,
    packing,
    pivots,
    tokencount,
    urlrules,
)
from clickpulse.llm.tables import read
from clickpulse.session import new_work_dir


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model fitted on two thirds of the labelled rows."""
    docs = read(spark, data_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = language.train(docs.where(part != 1))
    return (docs.select("doc_id", (part == 1).alias("held_out"),
                        language.predicted(model, "text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = neardup.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its place and how much of it agrees."""
    found = contamination.passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    docs = read(spark, data_dir, "documents")
    return packing.packed(docs, _tokenizer("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = read(spark, data_dir, "documents")
    return tokencount.token_counts(docs, _tokenizer("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and kind of their records."""
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    archive.write_archives(read(spark, data_dir, "pages"), folder)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    return archive.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return article.extracted(read(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


#: Site rules (verdict, host, path): the longest that fits a url decides.
SITE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the site rules or by rules mined from labels.

    A page is labelled through the document that its path numbers; documents of low quality
    and toxic ones make a url bad.
    """
    pages, labels = read(spark, data_dir, "pages"), read(spark, data_dir, "labels")
    number = F.regexp_extract(urlrules.path("url"), r"/(\d{1,18})(?:\D|$)", 1)
    labelled = (pages.select("url", F.when(number != "", number).cast("bigint").alias("doc_id"))
                .join(labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")), "doc_id"))
    found = urlrules.judged(pages, urlrules.mine(labelled), SITE_RULES)
    return found.withColumnRenamed("id", "page_id")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return fluency.scores(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of the text that stays."""
    found = linededup.without_repeated_lines(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped",
                        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and a digest of the cluster's centroid."""
    found = pivots.clustered(read(spark, data_dir, "embeddings"))
    digests = [(number, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
               for number, centroid in enumerate(found.centroids)]
    totals = (found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
              .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    centroids = totals.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.vectors.join(F.broadcast(centroids), "cluster").select(  # one row for each cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
