"""Line removal, clustering and the prefix tree against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import language, linededup, pivots, prefixtree, tables

#: Columns that operators use inside must not clash with those of the caller.
EXTRA = ["id", "at", "key", "gone", "version", "n", "node", "path", "depth", "point", "stored", "cluster"]


def with_extra(df):
    return df.select("*", *(F.lit(None).cast("string").alias(c) for c in EXTRA))


LINES = ["The same notice", " \tthe SAME notice\r", "short", "a line of its own", "", "É stays as it is", "é stays as it is",
         "漢字漢字漢字漢字漢字", "tail\x0b", "another shared line", "\xa0another shared line"]


def shortened(docs, least, min_documents):
    strip, lower = " \t\n\v\f\r", {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(strip).translate(lower)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    first = lambda ids: None if None in ids else min(ids)
    result = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least or len(holders[key(line)]) < min_documents
                or first(holders[key(line)]) == i]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(result)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_repeated_lines_go_from_all_but_one_document(spark, min_documents):
    rng = random.Random(3)
    docs = [(i, "\n".join(rng.choices(LINES, k=rng.randint(0, 6)))) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "\n"), (5, docs[5][1]), (5, "another shared line\nshort"), (73, "long line\n" * 3000)]
    docs += [(None, "a line of its own\nThe same notice")] if min_documents == 3 else []
    table = with_extra(spark.createDataFrame(docs, "doc_id bigint, text string")).repartition(3)
    found = linededup.without_repeated_lines(table, min_documents=min_documents)
    assert Counter(map(tuple, found.collect())) == shortened(docs, 10, min_documents)
    assert linededup.without_repeated_lines(table.limit(0)).count() == 0


def lloyd(points, centroids, rounds):
    for _ in range(rounds + 1):
        squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, last = squares.argmin(axis=1), centroids
        centroids = np.array([points[best == c].sum(axis=0) // n if (n := (best == c).sum()) else centroids[c]
                              for c in range(len(centroids))])
    return best, squares.min(axis=1), last


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 4)) + 3 * rng.integers(0, 4, (300, 1))).round(2)
    vectors[200:260] = vectors[7]  # many copies of one vector
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 1.0, 1.0, 1.0], [1e300] * 4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + list(enumerate(odd, 1000))
    table = with_extra(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).repartition(3)
    found = pivots.clustered(table, size=4, clusters=7, n_pivots=3)
    points = np.floor(vectors * 64).astype(np.int64)
    order = sorted(range(300), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    best, squares, centroids = lloyd(points, points[order[:7]], 3)
    assert {tuple(r) for r in found.vectors.collect()} == set(zip(range(300), best.tolist(), squares.tolist()))
    assert found.centroids.tolist() == centroids.tolist()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [9.0, -9.0])], "vec_id int, embedding array<float>")
    found = pivots.clustered(table, size=2)
    assert {(r.id, r.distance) for r in found.vectors.collect()} == {(1, 0), (2, 0), (None, 0)}
    assert pivots.clustered(table.limit(0)).vectors.count() == 0


def test_bounds_save_distances_and_lose_no_tie():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (16, 8))
    points = (centres[rng.integers(0, 16, 3000)] + rng.integers(-9, 9, (3000, 8))).astype(np.int64)
    centroids = np.concatenate([centres, centres[:3]])  # ties
    distances = lambda some: np.sqrt(((some[:, None] - centres[None, :6]) ** 2).sum(axis=2))
    best, exact, computed = pivots.nearest(points, distances(points), centroids, distances(centroids))
    squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert best.tolist() == squares.argmin(axis=1).tolist() and exact.tolist() == squares.min(axis=1).tolist()
    assert computed < 0.3 * squares.size


def tree_of(conversations):
    """Every opening with its members, and sums over all openings that start with it."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for path, of in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda of_path: sum(len(p) == len(of_path) + 1 and p[:-1] == of_path for p in members)
        rows.append((min(of), len(path), min(members[path[:-1]]) if path else None, len(of), children(path),
                     sum(not children(p) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(path))))
    return Counter(rows)


@pytest.mark.parametrize("block_turns", [1, 2, 4])
def test_prefix_tree(spark, block_turns):
    # Made-up chat turns: few different ones, so that openings branch at every depth.
    rng = random.Random(block_turns)
    conversations = {i * 3000: [(rng.choice("ua"), rng.choice(["hé", "hello", ""])) for _ in range(rng.randint(1, 7))]
                     for i in range(40)}
    conversations |= {i: [("u", "a common start"), ("a", "yes")] * 6 for i in range(1, 30)}
    rows = [(c, None if at == 0 else at, r or None, t or None) for c, turns in conversations.items()
            for at, (r, t) in enumerate(turns)]
    turns = with_extra(spark.createDataFrame([*rows, (None, 1, "u", "no conversation")],
                                             "conv_id bigint, turn bigint, role string, text string")).repartition(3)
    silent = spark.createDataFrame([(c,) for c in [*conversations, -7, 99999, None]], "conv_id bigint")
    tree = prefixtree.prefix_tree(turns, silent, block_turns)
    digests = {r.node: r.ids_sha256 for r in prefixtree.id_digests(tree.ends).collect()}
    nothing = hashlib.sha256().hexdigest()
    found = Counter((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                     digests.get(r.node, nothing)) for r in tree.nodes.collect())
    expected = tree_of(conversations | {-7: [], 99999: []})
    assert found == Counter({(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest()): n for row, n in expected.items()})


def test_prefix_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefixtree.prefix_tree(none).nodes.count() == 0
    only = prefixtree.prefix_tree(none, spark.createDataFrame([(4,)], "conv_id bigint")).nodes.collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in only] == [(4, 0, 1, 0, 1, 0)]


def test_membership_is_exact_when_the_bitmap_is_crowded(spark, monkeypatch):
    monkeypatch.setattr(tables, "BITMAP_BITS", 1 << 15)
    rows = spark.range(30000)
    passes = tables.exact_member_test(rows.where("id % 3 = 0"), rows.where("id % 3 != 0"))
    assert rows.where(passes(F.col("id")) != (F.col("id") % 3 == 0)).isEmpty()


def test_language_model_learns_from_every_labelled_row(spark):
    rows = spark.range(6000).selectExpr("id", "concat('ab', id) as text", "if(id % 1000 = 0, 'rare', 'common') as lang")
    groups = language.dealt(rows, {"rare": 6, "common": 5994}, 1000)
    assert groups.select("id").distinct().count() == 6000
    found = {(r.lang, r.group): r.n for r in groups.groupBy("lang", "group").agg(F.count("*").alias("n")).collect()}
    assert len(found) == 12 and all(n == 6 for (lang, _), n in found.items() if lang == "rare")
    assert max(found.values()) < 1200
