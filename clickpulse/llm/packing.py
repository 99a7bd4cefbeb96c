"""Packing tokenized documents into training sequences by best fit over lengths.

Tokenized documents are cut into pieces of at most the sequence length. The pieces are
counted by length, and best fit decreasing runs over these counts: all pieces of one length
are placed in a few steps, so the plan's size depends on the number of lengths and not on
the number of documents. Each piece then takes the slot that the plan holds for its rank
among the pieces of its length. Ranks are counted in blocks, so a length that very many
pieces share is spread over many tasks.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick, settled

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Pieces that one task ranks at a time, about.
BLOCK_PIECES = 100_000
_WORD_CACHE = 200_000
_LATIN = re.compile(r"[\x21-\u012f\u0131-\u017f]+")


def _signs(kind: str) -> str:
    """The Latin characters of a Unicode category, escaped for a regular expression."""
    return re.escape("".join(c for c in map(chr, range(0x21, 0x180)) if unicodedata.category(c).startswith(kind)))


#: How the tokenizer splits Latin text: contractions, letters, single digits, other signs.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_signs('L')}]+|[{_signs('N')}]|[^\s{_signs('L')}{_signs('N')}]+")

PIECES = "array<struct<length:bigint,ids_crc32:bigint>>"


def _make_room(cache: dict) -> None:
    """Drop the newer half of a full cache. Common words come early in a text collection, so they stay."""
    if len(cache) >= _WORD_CACHE:
        while len(cache) > _WORD_CACHE // 2:
            cache.popitem()


class WordEncoder(dict):
    """Token ids of words as little-endian bytes, for a lower-casing word tokenizer.

    The tokenizer drops white space and splits words into runs of letters, single digits and
    runs of other signs, so the ids of a text are those of its words one after the other.
    Words are remembered, and so are their parts, which many words share. Words with letters
    beyond the Latin alphabets or with special tokens go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x180)}
        self.ids = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            _make_room(self.parts)
            ids = self.ids
            found = self.parts[part] = b"".join([ids[t.id] for t in self.tokenizer.model.tokenize(part.translate(self.letters))])
        return found

    def __missing__(self, word: bytes) -> bytes:
        _make_room(self)
        text = word.decode("utf-8", "replace")
        if not _LATIN.fullmatch(text) or self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        else:
            text = text.lower()
            found = self._part(text) if text.isalpha() else b"".join(map(self._part, _PARTS.findall(text)))
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Columns (id, piece, start, length, ids_crc32) of every piece of every document."""
    width = 4 * length

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encoder, out = _encoder(tokenizer_path), []
        for text in texts.cast(pa.binary()):
            ids = encoder.encode(text.as_py() or b"") + END_ID.to_bytes(4, "little")
            out.append([{"length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for part in (ids[i:i + width] for i in range(0, len(ids), width))])
        return pa.array(out, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return (pick(docs, id=id_col, text=text_col)
            .select("id", F.posexplode(cut("text")).alias("piece", "p"))
            .select("id", "piece", (F.col("piece").cast("bigint") * length).alias("start"),
                    "p.length", "p.ids_crc32"))


def plan(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[int, ...]]:
    """Best fit decreasing over a histogram of piece lengths.

    Rows (length, first_rank, last_rank, each, first_sequence, offset): pieces of ``length``
    with ranks in the range go to consecutive sequences, ``each`` side by side per sequence,
    from ``offset`` on.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first, number)
    rows, opened = [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            free = next((r for r in range(size, length) if rooms.get(r)), None)
            if free is None:
                free, each = length, length // size
                rooms[length].append((opened, -(-left // each)))
                opened += -(-left // each)
            each = free // size
            first, number = rooms[free].pop()
            used = min(number, left // each)
            if not used:  # fewer pieces are left than one sequence could take
                used, each = 1, left
            rows.append((size, rank, rank + used * each - 1, each, first, length - free))
            if number > used:
                rooms[free].append((first + used, number - used))
            rooms[free - each * size].append((first, used))
            rank, left = rank + used * each, left - used * each
            if free == length and number > used:  # the last new sequence is only partly filled
                first, number = rooms[length].pop()
                if left:
                    rows.append((size, rank, rank + left - 1, left, first, 0))
                    rooms[length - left * size].append((first, 1))
                    left = 0
    return rows


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Columns (id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    Every document is followed by the end id 0; a null or empty text is that id alone. Only
    documents longer than ``length`` are cut. Sequences are filled from offset 0 without gaps.
    An empty table gives no rows.
    """
    cut = settled(pieces(docs, tokenizer_path, id_col, text_col, length))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan(counts, length), "length bigint, first_rank bigint, last_rank bigint, each bigint, "
        "first_sequence bigint, first_offset bigint")
    blocks = sum(counts.values()) // BLOCK_PIECES + 64
    cut = cut.withColumn("block", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(blocks)))
    before = (cut.groupBy("length", "block").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("id", "piece", "ids_crc32"))
    ranked = (cut.withColumn("within", within - 1)
              .join(before.select("length", "block", "before"), ["length", "block"])
              .withColumn("rank", F.col("before") + F.col("within")))
    # The plan has a few rows per length at most, whatever the number of documents.
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("each") * F.col("length")).alias("offset")))
