"""The tree of conversation openings: which conversations share their first turns, and how many.

A node of the tree is a distinct sequence of first turns. Each turn is known by a chained digest, which
covers all turns before it as well, so equal digests mean equal openings. Conversations are cut into
blocks of a fixed number of turns and grouped by whole blocks first: copies and long common openings
collapse there. Only blocks that start with the same turn and then differ are opened, and
regrouped turn by turn; every other block is a plain chain of nodes.

Sums over a node's subtree need no walk down the tree. Every node belongs to its member with the
smallest id, and the nodes that a conversation owns are always the last ones of its path. So each
owner adds what it owns below a turn to that turn's node, and one aggregation yields all subtrees.

A conversation's digests are handled as one row, like a document's text; its texts are not moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import pick, settled

#: Ids written as one piece of text by :func:`id_digests`.
IDS_PER_PIECE = 4096


@dataclass
class PrefixTree:
    """``nodes`` has a row for each node, ``ends`` the node at which each conversation ends.

    Nodes: node (digest; empty for the root), parent, depth, conv_id (smallest member),
    parent_conv_id, n_convs (members), n_children, n_leaves and saved_bytes (text that need not be
    read again when members share a prefix; both over the node's subtree).
    """

    nodes: DataFrame
    ends: DataFrame


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _chained(turns: pa.Array) -> pa.Array:
    """Digests of the first 1, 2, 3 ... turns from the digests of the single turns."""
    paths = []
    for digests in turns.to_pylist():
        path, before = [], b""
        for digest in digests:
            before = hashlib.md5(before + digest, usedforsecurity=False).digest()
            path.append(before)
        paths.append(path)
    return pa.array(paths, pa.list_(pa.binary()))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _owned_below(owned: pa.Array, length: pa.Array) -> pa.Array:
    """For each turn of a path, the sum of the owned (last) values at or below it."""
    sums = [np.cumsum(np.pad(values, (n - len(values), 0))[::-1])[::-1]
            for values, n in zip(owned.to_pylist(), length.to_pylist(), strict=True)]
    return pa.array(sums, pa.list_(pa.int64()))


def _paths(turns: DataFrame) -> DataFrame:
    """Columns conv_id, path: for each turn its node, the parent node and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.unhex(F.md5(role.cast("binary"))), text.cast("binary"))))
    said = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    chain = whole.select("conv_id", "turns", _chained(F.col("turns.digest")).alias("chain"))
    return chain.select("conv_id", F.transform("chain", lambda node, i: F.struct(
        node.alias("node"), F.when(i > 0, F.get("chain", i - 1)).otherwise(F.lit(b"")).alias("parent"),
        F.get("turns.size", i).cast("bigint").alias("size"))).alias("path"))


def _nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """Every node below the root: node, parent, size, depth, n_convs, conv_id and n_ends."""
    starts = F.sequence(F.lit(0), F.size("path") - 1, F.lit(block_turns))
    pieces = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("path", at + 1, block_turns).alias("turns")))
    pieces = paths.select("conv_id", F.size("path").alias("n"), F.explode(pieces).alias("b")).select("conv_id", "n", "b.*")
    ends = (F.col("at") + F.size("turns") == F.col("n")).cast("bigint")
    blocks = settled(pieces.groupBy("at", "turns").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(ends).alias("n_ends")))
    forks = (blocks.groupBy(F.col("turns")[0]["node"].alias("first")).agg(F.count("*").alias("n_blocks"))
             .where("n_blocks > 1"))
    split = blocks.join(forks, F.col("turns")[0]["node"] == F.col("first"), "left")
    turns = split.select("at", "n_blocks", "n_convs", "conv_id", "n_ends", F.size("turns").alias("n"),
                         F.posexplode("turns").alias("i", "t"))
    single = turns.select(
        "n_blocks", "t.*", (F.col("at") + F.col("i") + 1).cast("bigint").alias("depth"), "n_convs", "conv_id",
        F.when(F.col("i") == F.col("n") - 1, F.col("n_ends")).otherwise(0).alias("n_ends"))
    opened = single.where("n_blocks is not null").groupBy("node", "parent", "size", "depth").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_ends"))
    return single.where("n_blocks is null").drop("n_blocks").unionByName(opened)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> PrefixTree:
    """The prefix tree of ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by turn, nulls first; equal numbers follow a digest of role and
    text. A null role or text counts as an empty one. ``conversations`` (conv_id) may list
    conversations without turns, which are members of the root alone. Rows without a conv_id are
    left out; without any conversation there is no node.
    """
    turns = pick(turns, conv_id="conv_id", turn="turn", role="role", text="text").where("conv_id is not null")
    paths = settled(_paths(turns))
    nodes = settled(_nodes(paths, block_turns))
    ends = paths.select("conv_id", F.element_at("path", -1)["node"].alias("node"))
    if conversations is not None:
        known = pick(conversations, conv_id="conv_id").where("conv_id is not null").distinct()
        ends = ends.unionByName(known.join(paths, "conv_id", "left_anti").select("conv_id", F.lit(b"").alias("node")))

    saved = (F.col("n_convs") - 1) * F.col("size")
    owners = nodes.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", saved.alias("saved")))).alias("owned"),
        F.max(F.col("n_convs") == F.col("n_ends")).cast("bigint").alias("leaf"))
    length, first = F.size("path"), F.size("path") - F.size("owned")
    below = _owned_below(F.col("owned.saved"), length)
    given = owners.join(paths, "conv_id").select("leaf", length.alias("n"), first.alias("first"), F.posexplode(
        F.arrays_zip(F.col("path.node").alias("node"), below.alias("saved"))).alias("i", "t"))
    has_child = (F.col("i") + 1 >= F.col("first")) & (F.col("i") + 1 < F.col("n"))
    subtrees = given.groupBy(F.col("t.node").alias("of")).agg(
        F.sum(has_child.cast("bigint")).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("t.saved").alias("saved_bytes"))

    members = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    whole = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"),
                      F.greatest(F.count_if(F.col("n_convs") == F.col("n_ends")), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum(saved), F.lit(0)).alias("saved_bytes"))
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    root = members.join(whole, F.lit(True)).select(  # one row each
        F.lit(b"").alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
        "conv_id", F.lit(None).cast(ends.schema["conv_id"].dataType).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_bytes")
    smallest = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        members.select(F.lit(b"").alias("above"), F.col("conv_id").alias("parent_conv_id")))
    rest = (nodes.join(subtrees, F.col("node") == F.col("of"))
            .join(smallest, F.col("parent") == F.col("above"), "left").select(*columns))
    return PrefixTree(root.select(*columns).unionByName(rest), ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """Columns node, ids_sha256: SHA-256 of each node's conversation ids, ascending and joined by commas.

    Ids are first written in pieces, side by side. The task of a node only runs the digest over
    its pieces in order, so its memory is that of one piece.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for next_node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if next_node == node:
                    digest.update(b"," + ids.encode())
                else:
                    done.append((node, digest))
                    node, digest = next_node, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(node, digest)])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(run, "node binary, ids_sha256 string")


def _digest_rows(done: list) -> pa.RecordBatch:
    done = [(node, digest.hexdigest()) for node, digest in done if digest]
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                       pa.array([d for _, d in done], pa.string())], ["node", "ids_sha256"])
