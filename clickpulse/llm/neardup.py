"""Near-duplicate detection with one-permutation MinHash.

Each text's set of word shingles is hashed once; the hash range is cut into equal bins and
the smallest hash of a bin is the bin's value. Empty bins borrow from a bin picked by a
universal hash of (bin, attempt), the same way in every document, which keeps collisions
as likely as the sets' similarity. Runs of bins form bands, and documents that agree on a
band share a bucket.

Within a bucket candidates form a star, so a bucket of n documents yields n - 1 candidate
pairs. Its centre is the document that shares the most buckets with others: of many edited
copies that is the one closest to all. Candidates are confirmed on the full shingle sets.
Buckets whose members are not yet connected get another centre, which meets all members of
other components, confirmed or not. Once that no longer pays, the texts of a bucket that still
lie in different components are compared in blocks, so no link between candidates is missed
and no list of pairs is made.
Texts with equal sets are one class from the start and take part once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import components
from clickpulse.llm.tables import member_test, pick, settled

BANDS = 32
ROWS = 5
SIGNATURE = "struct<n_shingles:bigint,class_hi:bigint,class_lo:bigint,bands:array<bigint>>"

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_WORD_CACHE = 150_000
#: Members that one task compares with as many others at a time, and their shingles, on average.
_BLOCK = 256
_BLOCK_SHINGLES = 1 << 18
#: Distinct shingles that are counted at a time.
_COLUMNS = 4096
#: After the first centres, open pairs are compared in blocks if there are at most this many for each member.
_FEW_PAIRS = _BLOCK


def ascii_lower(text: str) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and other letters left as they are."""
    return text.encode("utf-8", "surrogatepass").lower()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX[1]
    x = (x ^ (x >> np.uint64(29))) * _MIX[0]
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """64-bit word hashes that are the same in every process; emptied when it gets large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORD_CACHE:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_hashes = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each run without ASCII white space, A-Z taken as lower case."""
    words = ascii_lower(text or "").split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle has one shingle of all its words; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(shingle_words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = _mixed(total + hashes[i:i + count] * _MIX[2])
    return np.unique(total)


_borrow_order: dict[int, np.ndarray] = {}


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled by optimal densification."""
    scale = np.uint64((1 << 64) // bins + 1)
    at = (shingles // scale).astype(np.int64)  # sorted hashes: the first of a bin is its least
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    values = np.zeros(bins, np.uint64)
    full = np.zeros(bins, bool)
    values[at[first]], full[at[first]] = shingles[first], True
    source = np.arange(bins)
    empty = np.flatnonzero(~full)
    attempt = 0
    while len(empty):
        if attempt not in _borrow_order:
            _borrow_order[attempt] = _mixed(
                (np.arange(1 << 12, dtype=np.uint64) + np.uint64((attempt + 1) << 12)) * _MIX[0])
        guess = (_borrow_order[attempt][empty] % np.uint64(bins)).astype(np.int64)
        found = full[guess]
        source[empty[found]] = guess[found]
        empty = empty[~found]
        attempt += 1
    return values[source]


def _signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    places = np.arange(bands, dtype=np.uint64)[:, None]

    def describe(text: str | None):
        shingles = shingle_set(text, shingle_words)
        if not len(shingles):
            return 0, None, None, None
        total = places[:, 0]
        for column in signature(shingles, bands * rows).reshape(bands, rows).T:
            total = _mixed(total * _MIX[2] + column)
        mixed = _mixed(shingles + _MIX[2])
        return (len(shingles), int(np.bitwise_xor.reduce(mixed).view(np.int64)),
                int(mixed.sum(dtype=np.uint64).view(np.int64)), total.view(np.int64))

    @F.arrow_udf(SIGNATURE)
    def described(texts: pa.Array) -> pa.Array:
        found = [describe(t.as_py()) for t in texts]
        columns = list(zip(*found, strict=True)) if found else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["n_shingles", "class_hi", "class_lo", "bands"])

    return docs.select("id", described("text").alias("s")).select("id", "s.*")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets: dict[str, np.ndarray] = {}
        out = []
        for x, y in zip(left, right, strict=True):
            x = x.as_py()
            if x not in sets:  # the centre of a star comes many times in a row
                sets = {x: shingle_set(x, shingle_words)}
            a, b = sets[x], shingle_set(y.as_py(), shingle_words)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right_text"))
    return (pairs.join(right, "b").join(left, "a")
            .where(similar("left_text", "right_text")).select("a", "b"))


def _with_parts(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """``members`` with the component ``part`` that the ``links`` so far put each one in."""
    if links is None:
        return members.withColumn("part", F.col("id"))
    return (members.join(components(links), "id", "left")
            .withColumn("part", F.coalesce("component_id", "id")).drop("component_id"))


def _unfinished(members: DataFrame, *group: str) -> DataFrame:
    """The ``members`` of groups with several components.

    Adds whether each one lies outside its group's largest component (``minor``), and the
    numbers and total set sizes of the group's members and of its minor ones.
    """
    sizes = (members.groupBy(*group, "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
             .groupBy(*group).agg(
                 F.max_by(F.struct("part", "n", "s"), F.struct("n", "part")).alias("main"),
                 F.sum("n").alias("n_members"), F.sum("s").alias("s_members"), F.count("*").alias("parts"))
             .where("parts > 1"))
    # Where nothing is connected no component is the largest.
    alone = "main.n = 1"
    return settled(members.join(sizes, [*group]).select(
        *members.columns, "n_members", "s_members", F.expr(f"{alone} or part != main.part").alias("minor"),
        F.expr(f"if({alone}, n_members, n_members - main.n)").alias("n_minor"),
        F.expr(f"if({alone}, s_members, s_members - main.s)").alias("s_minor")))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each set of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[code] > 1
    owner, code = owner[common], np.unique(code[common], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS):
        low, high = np.searchsorted(code, (start, start + _COLUMNS))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[low:high], code[low:high] - start] = 1
        counts += (has[:len(left)] @ has[len(left):].T).astype(np.int64)
    return counts


def _links_within(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect all ``members`` of a bucket that are similar enough.

    Buckets with the same centre hold much the same documents and are compared as one group.
    Its minor members meet all members in blocks of bounded size; a block's texts come to one
    task, which returns no pairs but a star for each set of texts that it finds connected.
    """
    bucket = ["band", "key"]
    centre = members.groupBy(*bucket).agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("centre"))
    group = _unfinished(members.join(centre, bucket).select("centre", "id", "part", "n_shingles").distinct(), "centre")

    def blocks(of: str):
        return F.ceil(F.greatest(F.col(f"n_{of}") / _BLOCK, F.col(f"s_{of}") / _BLOCK_SHINGLES))

    def own(of: str):
        return F.pmod(F.xxhash64("id"), blocks(of))

    def each(of: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), blocks(of) - 1))

    dealt = group.join(texts, "id")
    places = ["centre", "row", "column"]
    minor = dealt.where("minor").select(
        "centre", own("minor").alias("row"), each("members").alias("column"), "id", "part", "text", F.lit(True).alias("minor"))
    others = dealt.select(
        "centre", each("minor").alias("row"), own("members").alias("column"), "id", "part", "text", F.lit(False).alias("minor"))

    def connect(block: pa.Table) -> pa.Table:
        ids, parts = block["id"].to_numpy(), block["part"].to_numpy()
        minor = block["minor"].to_numpy()
        a, b = np.flatnonzero(minor), np.flatnonzero(~minor)
        sets = {i: shingle_set(text.as_py(), shingle_words) for i, text in enumerate(block["text"])}
        size = np.array([len(sets[i]) for i in range(len(ids))], np.int64)
        both = shared_counts([sets[i] for i in a], [sets[i] for i in b])
        similar = ((100 * both >= percent * (size[a][:, None] + size[b] - both))
                   & (parts[a][:, None] != parts[b]))
        lowest, before = ids.copy(), None
        while similar.any() and (before is None or (lowest != before).any()):
            before = lowest.copy()
            for x, y, linked in ((a, b, similar), (b, a, similar.T)):
                reached = np.where(linked, lowest[y], np.iinfo(np.int64).max).min(axis=1)
                lowest[x] = np.minimum(lowest[x], reached)
        moved = lowest != ids
        return pa.table({"a": pa.array(lowest[moved], pa.int64()), "b": pa.array(ids[moved], pa.int64())})

    return settled(minor.unionByName(others).groupBy(*places).applyInArrow(connect, "a bigint, b bigint"))


def _links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all ``members`` (band, key, id, met, n_shingles) that can be."""
    bucket = ["band", "key"]
    links = tested = before = None
    while True:
        members = _unfinished(_with_parts(members, links), *bucket)
        rows, pairs = members.agg(F.count("*"), F.sum(F.expr("if(minor, n_members, 0)"))).first()
        if not rows:
            return texts.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0) if links is None else links
        if before is not None and (pairs <= _FEW_PAIRS * rows or 2 * pairs > before):
            found = _links_within(members, texts, shingle_words, percent)
            return found if links is None else links.unionByName(found)
        before = pairs
        centre = members.where("minor").groupBy(*bucket).agg(F.max_by(
            F.struct(F.col("id").alias("a"), F.col("part").alias("a_part"), F.col("n_shingles").alias("a_size")),
            F.struct("met", -F.col("id"))).alias("c")).select(*bucket, "c.*")
        met = members.join(centre, bucket)
        # Sets of too different sizes cannot be similar enough.
        found = (met.where("part != a_part").where(
            100 * F.least("n_shingles", "a_size") >= percent * F.greatest("n_shingles", "a_size"))
            .select("a", F.col("id").alias("b"), F.least("a", "id").alias("low"), F.greatest("a", "id").alias("high"))
            .dropDuplicates(["low", "high"]))
        if tested is not None:
            found = found.join(tested, ["low", "high"], "left_anti")
        found = settled(found)
        confirmed = settled(_confirmed(found.select("a", "b"), texts, shingle_words, percent))
        links = confirmed if links is None else links.unionByName(confirmed)
        found = found.select("low", "high")
        tested = found if tested is None else tested.unionByName(found)
        # The centre has met everybody in its bucket; all others stay.
        members = met.where("id != a").select(*bucket, "id", "met", "n_shingles")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Columns (id, n_shingles, component_id, kept), one row per row of ``docs``.

    Two texts are linked if their shingle sets share at least ``percent`` per cent of their
    union. ``component_id`` is the smallest id that can be reached over links, ``kept``
    tells whether it is the row's own. Null texts and texts without words have no shingles
    and are linked with nothing, and neither are rows with a null id, which are kept. Ids
    should be unique; rows that repeat an id are taken as one document with several texts.
    """
    docs = pick(docs, id=id_col, text=text_col)
    described = settled(_signatures(docs, shingle_words, bands, rows))
    same = ["class_hi", "class_lo", "n_shingles"]
    classes = (described.where("n_shingles > 0 and id is not null").groupBy(*same)
               .agg(F.min("id").alias("first"), F.count("*").alias("size"),
                    F.min_by("bands", "id").alias("bands")))
    members = classes.select(F.col("first").alias("id"), "n_shingles",
                             F.posexplode("bands").alias("band", "key"))
    bucket = ["band", "key"]
    shared = members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, bucket)
    # How many others a document meets over all its buckets decides who becomes a centre.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = settled(members.select(*bucket, "id", "n_shingles").join(met, "id"))
    candidates = members.select("id").distinct()
    texts = settled(docs.where(member_test(candidates)(F.col("id"))).join(candidates, "id", "left_semi"))
    links = _links(members, texts, shingle_words, percent)
    found = described.select("id", "n_shingles", *same).join(
        classes.where("size > 1").select(*same, "first"), same, "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))
    found = found.join(components(links).withColumnRenamed("id", "first"), "first", "left")
    owner = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first"))
    return found.select("id", "n_shingles", owner.alias("component_id"),
                        F.col("id").eqNullSafe(owner).alias("kept"))
