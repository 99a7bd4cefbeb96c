"""Scores of documents under a stupid-backoff language model of the rest of the corpus.

The documents are dealt into parts of about a million words. A part lists each of its distinct
words and word pairs once, as sorted hashes with their counts. Sums over these lists are the
n-gram count tables, partitioned by ranges of the hashes. Every part gets back the totals of what it
listed, in the order of its list, and scores its documents with them: a pair that others use
scores its frequency after its first word; a pair that only this document uses falls back to the
frequency of its second word, times a constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.neardup import word_hashes
from clickpulse.llm.tables import pick

BACKOFF = 0.4
#: Words of the documents that one task scores at a time, about.
PART_WORDS = 1 << 20

_START, _FACTOR = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9E3779B97F4A7C15)


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``texts``: the number of its text; then the hashes of all words, and after
    them those of the pairs that each word ends. The first word of a text follows its start."""
    words = [word_hashes(text.as_py()) for text in texts]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    words = np.concatenate([*words, np.zeros(0, np.uint64)])
    before = np.where(np.diff(owner, prepend=-1) > 0, _START, np.roll(words, 1))
    return owner, np.concatenate([words, before * _FACTOR + words])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _counts(texts: DataFrame, parts: int) -> DataFrame:
    """Columns (part, span, ngrams, n): the distinct n-grams of each part, cut into spans of hashes."""
    edges = np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)

    def count(part: pa.Table) -> pa.Table:
        ngrams, n = np.unique(_ngrams(part["text"])[1], return_counts=True)
        cuts = np.r_[np.searchsorted(ngrams, edges), len(ngrams)]
        spans = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "part": pa.array(np.full(len(spans), part["part"][0].as_py())), "span": pa.array(spans),
            "ngrams": pa.array([ngrams[cuts[i]:cuts[i + 1]].tobytes() for i in spans], pa.binary()),
            "n": pa.array([n[cuts[i]:cuts[i + 1]].astype(np.int32).tobytes() for i in spans], pa.binary())})

    return texts.groupBy("part").applyInArrow(count, "part bigint, span bigint, ngrams binary, n binary")


def _totals(counts: DataFrame) -> DataFrame:
    """Columns (part, span, totals): how often all parts together have the n-grams of each list."""
    def add_up(lists: pa.Table) -> pa.Table:
        ngrams, at = np.unique(_joined(lists["ngrams"], np.uint64), return_inverse=True)
        totals = np.zeros(len(ngrams), np.int64)
        np.add.at(totals, at, _joined(lists["n"], np.int32))
        ends = np.cumsum([len(x.as_py()) // 8 for x in lists["ngrams"]])
        return pa.table({"part": lists["part"], "span": lists["span"], "totals": pa.array(
            [x.tobytes() for x in np.split(totals[at], ends[:-1])], pa.binary())})

    return counts.groupBy("span").applyInArrow(add_up, "part bigint, span bigint, totals binary")


def scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           backoff: float = BACKOFF) -> DataFrame:
    """Columns (id, n_words, log_score): the words of each document and their mean log score.

    Words are runs without ASCII white space, A-Z in lower case. Documents without words, null
    ones included, have a null score; rows that share an id are scored as one document.
    """
    texts = pick(docs, id=id_col, text=text_col)
    everything, starts = texts.agg(
        F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))), F.lit(0)), F.count("*")).first()
    parts = (everything + starts) // PART_WORDS + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        owner, ngrams = _ngrams(part["text"])
        distinct, at = np.unique(ngrams, return_inverse=True)
        words, pairs = np.split(_joined(answers.sort_by("span")["totals"], np.int64)[at], 2)
        _, own, n = np.unique(owner * len(distinct) + at[len(owner):], return_inverse=True, return_counts=True)
        others = pairs - n[own]
        base = np.where(np.diff(owner, prepend=-1) > 0, starts, np.roll(words, 1))
        value = np.log(np.where(others > 0, others / base, backoff * words / max(1, everything)))
        return pa.table({"id": part["id"], "n_words": np.bincount(owner, minlength=len(part)),
                         "total": np.bincount(owner, value, len(part))})

    schema = T.StructType([texts.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("total", T.DoubleType())])
    scored = texts.groupBy("part").cogroup(_totals(_counts(texts, parts)).groupBy("part")).applyInArrow(score, schema)
    return scored.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")).select(
        "id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("log_score"))
