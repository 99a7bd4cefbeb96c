"""Writing and reading web archives (WARC 1.0) with Spark's own text files.

A record is written as one "line" that ends in the blank lines a record ends in, so archives
go to any storage that Spark writes to. Reading cuts the files at the version line. That also
cuts inside a payload that quotes a record, so every piece is only a candidate: from its
length field it states where its successor must begin. Pointer jumping from the start of
each file follows these links, twice as far in every step; pieces that are not reached are
parts of the payload before them. Tasks may start anywhere in a file.

Pages with equal payloads share one response record; the others are revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import pick
from clickpulse.session import new_work_dir

MAGIC = b"WARC/1.0\r\n"
BREAK = b"\r\n\r\n"
#: Bounds an archive, and with it what one task links up.
RECORDS_PER_FILE = 50_000

PIECES = ("file string, block bigint, number bigint, size bigint, span bigint, record_id string, "
          "record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string")
LINKED = PIECES + ", offset bigint, owner bigint, parts bigint"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(T.StringType())
def _digests(payloads: pa.Array) -> pa.Array:
    return pa.array([payload_digest(p.as_py() or b"") for p in payloads], pa.string())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into the new folder ``folder``.

    The payload is the html in UTF-8, a null one is empty. Of pages with equal payloads the
    one with the smallest id is the response; the others are revisit records without a
    payload that carry its length and digest. Ids should be unique and not null: rows that
    repeat the smallest id all are responses, and a null id is written as an empty one.
    Control characters in a url are dropped.
    """
    pages = pick(pages, id=id_col, url=url_col, html=html_col).withColumn(
        "html", F.coalesce("html", F.lit("")))
    digested = pages.withColumn("digest", _digests(F.col("html").cast("binary")))
    narrow = digested.select("id", "digest")
    first = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # As a table its size is known, so a few revisits are sent to the pages, not the reverse.
    table = f"{new_work_dir(pages.sparkSession, 'revisits')}/table"
    narrow.join(first, "digest").where("id != first").select("id", "first").distinct().write.parquet(table)
    revisits = pages.sparkSession.read.parquet(table)
    size = F.octet_length("html")
    again = F.col("first").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", urn(F.col("id"))), ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1f]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, urn(F.col("first")))),
        ("WARC-Payload-Length", F.when(again, size.cast("string"))),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.when(again, F.lit("0")).otherwise(size.cast("string")))]
    header = F.concat_ws("\r\n", F.lit("WARC/1.0"),
                         *(F.when(v.isNotNull(), F.concat(F.lit(f"{name}: "), v)) for name, v in fields))
    body = F.when(again, F.lit("")).otherwise(F.col("html"))
    (digested.join(revisits, "id", "left")
     .select(F.concat(header, F.lit(BREAK.decode()), body).alias("value"))
     .write.option("lineSep", BREAK.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _described(piece: bytes) -> tuple:
    """(span, record id, type, uri, refers to, payload bytes, digest) of a candidate record.

    ``span`` is the distance to the end of the record; null if the piece has no valid header.
    Bytes and digest are null if the piece is not exactly one whole record.
    """
    header, found, body = piece.partition(BREAK)
    fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n") if b": " in line)
    length = fields.get(b"Content-Length", b"")
    if not found or not length.isdigit() or b"WARC-Type" not in fields:
        return (None,) * 7
    size = int(length)
    text = [fields[k].decode("utf-8", "replace") if k in fields else None
            for k in (b"WARC-Record-ID", b"WARC-Type", b"WARC-Target-URI", b"WARC-Refers-To")]
    whole = len(body) == size + len(BREAK)
    known = fields.get(b"WARC-Payload-Length", b"")
    if known.isdigit():
        digest = fields.get(b"WARC-Payload-Digest", b"").decode("utf-8", "replace").removeprefix("sha1:")
        return len(header) + size + 2 * len(BREAK), *text, int(known), digest
    return (len(header) + size + 2 * len(BREAK), *text, size if whole else None,
            payload_digest(body[:size]) if whole else None)


def _pieces(spark: SparkSession, folder: str, with_bytes: bool) -> DataFrame:
    """Every stretch between two version lines, numbered within the part of a file it is read in."""
    kinds = [*(pa.int64(),) * 4, *(pa.string(),) * 4, pa.int64(), pa.string()]
    names = [c.split()[0] for c in PIECES.split(",")]

    def number(batches):
        last, n = None, 0
        for batch in batches:
            rows = []
            for file, block, value in zip(*(batch[c].to_pylist() for c in ("file", "block", "value")),
                                          strict=True):
                n = n + 1 if (file, block) == last else 0
                last = (file, block)
                rows.append((file, block, n, value) if with_bytes
                            else (file, block, n, len(value), *_described(value)))
            columns = list(zip(*rows, strict=True))
            if with_bytes and rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), *(pa.array(c, pa.int64()) for c in columns[1:3]),
                     pa.array(columns[3], pa.binary())], ["file", "block", "number", "bytes"])
            elif rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=False))],
                    names)

    text = (spark.read.option("lineSep", MAGIC.decode()).text(folder)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary")))
    return text.mapInArrow(number, "file string, block bigint, number bigint, bytes binary"
                           if with_bytes else PIECES)


def reached(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which pieces a chain from the first record reaches, by pointer jumping.

    ``successors`` holds the offset at which each piece's record ends, -1 if it is none.
    """
    n = len(starts)
    jump = np.searchsorted(starts, successors)
    jump = np.where((jump < n) & (starts[np.minimum(jump, n - 1)] == successors), jump, n)
    jump = np.r_[jump, n]
    seen = np.zeros(n + 1, bool)
    seen[0] = True
    for _ in range(max(1, n.bit_length())):
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n]


def _linked(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["block", "number"], ignore_index=True)
    ends = (pieces["size"] + len(MAGIC)).cumsum().to_numpy()
    starts = np.r_[0, ends[:-1]]
    pieces["offset"] = starts - len(MAGIC)
    # The first piece is what stands before the first version line.
    span = pieces["span"].fillna(-1).to_numpy(np.int64)
    targets = np.where(span >= 0, starts + span + len(MAGIC), -1)
    keep = np.r_[False, reached(starts[1:], targets[1:])] if len(pieces) > 1 else np.zeros(len(pieces), bool)
    keep &= span >= 0
    group = np.cumsum(keep)
    pieces = pieces[group > 0]
    pieces["owner"] = starts[keep][group[group > 0] - 1] - len(MAGIC)
    pieces["parts"] = np.bincount(group)[group[group > 0]]
    return pieces


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Columns (file, offset, record_id, record_type, uri, refers_to, payload_bytes,
    payload_digest) of every record of the uncompressed archives in ``folder``.

    Lengths and digests are computed from the bytes read; those of revisits are as recorded.
    With ``with_payload`` the payload comes as a further column, empty for revisits.
    """
    linked = _pieces(spark, folder, False).groupBy("file").applyInPandas(_linked, LINKED)
    table = f"{new_work_dir(spark, 'records')}/table"
    linked.write.parquet(table)
    linked = spark.read.parquet(table)
    columns = ["file", "offset", "record_id", "record_type", "uri", "refers_to"]
    heads = linked.where("offset = owner")
    wanted = linked if with_payload else linked.where("parts > 1")
    if not with_payload and wanted.isEmpty():
        return heads.select(*columns, "payload_bytes", "payload_digest")

    @F.arrow_udf("binary")
    def joined(parts: pa.Array) -> pa.Array:
        out = []
        for part in parts.to_pylist():
            record = MAGIC.join(p["bytes"] for p in part)
            out.append(record.partition(BREAK)[2][:-len(BREAK)])
        return pa.array(out, pa.binary())

    # A payload that quotes records is put together from its pieces.
    payloads = (_pieces(spark, folder, True)
                .join(wanted.select("file", "block", "number", "offset", "owner"), ["file", "block", "number"])
                .groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("offset", "bytes"))).alias("p"))
                .select("file", F.col("owner").alias("offset"), joined("p").alias("payload")))
    found = heads.join(payloads, ["file", "offset"], "left")
    return found.select(
        *columns, F.coalesce("payload_bytes", F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.coalesce("payload_digest", F.when(F.col("payload").isNotNull(), _digests("payload"))).alias("payload_digest"),
        *(["payload"] if with_payload else []))
