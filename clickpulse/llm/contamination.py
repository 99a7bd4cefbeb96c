"""Finding benchmark passages in documents with spaced-seed hashing.

A seed looks at a few words under a fixed mask and ignores the positions between them, so a
replaced word breaks only some of the seeds over it. The benchmark's seeds are hashed into a
sorted array. Documents are hashed with the same masks in the tasks that read them, and
where hashes meet, document and benchmark item are laid side by side and compared word by
word. Only words of the benchmark can be part of a hit, so the benchmark's vocabulary stands
in for a dictionary and no document is shuffled.

The benchmark is taken in blocks of bounded size, each sent to all tasks in turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import pick

#: Positions of the words that each mask looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7))
#: Items shorter than a window need shorter masks: one of these three words always stays equal.
SHORT_MASKS = ((0, 1, 2), (0, 1, 3))
#: An overlap counts from this many words on, or from the whole of a shorter item.
WINDOW = 13
#: Items with fewer words are too short to tell a leak from chance and match nothing. In scripts without
#: spaces each character is a word.
SHORTEST = 5
PERCENT = 80
#: Benchmark words in one block; bounds what is sent to the tasks.
BLOCK_WORDS = 2_000_000

#: A character from U+3000 to U+9FFF, or a run of other letters and digits, in UTF-8.
_WORD = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|[0-9a-z\x80-\xe2\xea-\xff]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; punctuation separates, and so does each Chinese or Japanese character."""
    return _WORD.findall((text or "").lower().encode("utf-8", "surrogatepass"))


def _seeds(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the seeds whose words are all known (not 0)."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = reduce(np.logical_and, (ids[i:i + n] > 0 for i in mask))
    at = np.flatnonzero(known)
    total = np.full(len(at), mask[-1], np.uint64)
    for i in mask:
        total = (total ^ (total >> np.uint64(29))) * _FACTOR + ids[at + i].astype(np.uint64)
    return at, total


@dataclass
class PassageIndex:
    """Seeds of one block of benchmark items; ``items`` holds (item id, word numbers)."""

    vocabulary: dict[bytes, int]
    items: list[tuple[object, np.ndarray]]
    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    percent: int = PERCENT
    masks: tuple[tuple[int, ...], ...] = MASKS

    @classmethod
    def build(cls, rows, percent: int = PERCENT) -> PassageIndex:
        vocabulary: dict[bytes, int] = {}
        items, hashes, owners, starts = [], [], [], []
        for item_id, text in rows:
            words = words_of(text)
            if len(words) < SHORTEST:
                continue
            ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.int64)
            for mask in MASKS if len(words) >= WINDOW else SHORT_MASKS:
                at, found = _seeds(ids, mask)
                hashes.append(found)
                starts.append(at)
                owners.append(np.full(len(at), len(items)))
            items.append((item_id, ids))
        if not items:
            return cls({}, [], np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), percent)
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        lengths = [len(ids) for _, ids in items]
        masks = (MASKS if max(lengths) >= WINDOW else ()) + (SHORT_MASKS if min(lengths) < WINDOW else ())
        return cls(vocabulary, items, joined[order], np.concatenate(owners)[order],
                   np.concatenate(starts)[order], percent, masks)

    def find(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """(item id, first word in the text, words compared, words equal), best per item."""
        if not self.items or not text:
            return []
        words = words_of(text)
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        lanes = set()
        for mask in self.masks:
            at, found = _seeds(ids, mask)
            low = np.searchsorted(self.hashes, found, "left")
            high = np.searchsorted(self.hashes, found, "right")
            for i in np.flatnonzero(high > low):
                for j in range(low[i], high[i]):
                    lanes.add((int(self.owners[j]), int(at[i] - self.starts[j])))
        best: dict[int, tuple[int, int, int]] = {}
        for owner, shift in sorted(lanes):
            item = self.items[owner][1]
            first, last = max(0, -shift), min(len(item), len(ids) - shift)
            size = min(WINDOW, len(item))
            if last - first < size:
                continue
            equal = item[first:last] == ids[first + shift:last + shift]
            sums = np.r_[0, np.cumsum(equal)]
            if 100 * (sums[size:] - sums[:-size]).max() >= self.percent * size:
                same = int(sums[-1])
                if owner not in best or same > best[owner][2]:
                    best[owner] = (first + shift, last - first, same)
        return [(self.items[owner][0], *found) for owner, found in sorted(best.items())]


def _indexes(benchmark: DataFrame, id_col: str, text_col: str, percent: int):
    """One broadcast index after another, each over about ``BLOCK_WORDS`` words."""
    rows = pick(benchmark, id=id_col, text=text_col).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // (5 * BLOCK_WORDS)) + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = PassageIndex.build(part.toLocalIterator(), percent)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_id_col: str = "item_id", item_text_col: str = "text",
             percent: int = PERCENT) -> DataFrame:
    """Columns (id, item_id, start_word, n_words, n_equal): every item found in a document.

    A document contains an item if ``percent`` per cent of 13 aligned words agree, or of the
    whole item if it is shorter. The columns tell where the item lies and how many of its
    words are there. Null texts contain nothing; repeated documents and items are reported
    for each row. An empty benchmark gives no rows.
    """
    docs = pick(docs, id=id_col, text=text_col)
    item_type = benchmark.schema[item_id_col].dataType
    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("item_id", item_type),
        *(T.StructField(n, T.LongType()) for n in ("start_word", "n_words", "n_equal"))])

    def search(shared):
        def run(batches):
            for batch in batches:
                rows = [(i, *found) for i, text in enumerate(batch["text"])
                        for found in shared.value.find(text.as_py())]
                if rows:
                    at, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(at)), *map(pa.array, columns)],
                        schema.fieldNames())
        return docs.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName,
                  map(search, _indexes(benchmark, item_id_col, item_text_col, percent)))


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text",
                     percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item."""
    for shared in _indexes(benchmark, item_id_col, item_text_col, percent):
        docs = docs.where(~_contains(shared)(docs[text_col]))
    return docs


def _contains(shared):
    @F.arrow_udf("boolean")
    def contains(texts: pa.Array) -> pa.Array:
        return pa.array([bool(shared.value.find(t.as_py())) for t in texts], pa.bool_())

    return contains
