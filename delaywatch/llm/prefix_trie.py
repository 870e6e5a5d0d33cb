"""The prefix trie of conversations: which of them start with the same turns.

Conversations are first grouped by the digests of whole blocks of turns, so
copies and shared openings collapse before single turns are looked at. Only
where several different blocks follow one prefix are their turns compared one
by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.scratch import Scratch
from delaywatch.operators.scan import in_ranges, running

BLOCK_TURNS = 8


@dataclass
class Trie:
    """``nodes`` has a row for each distinct sequence of first turns; ``endings`` names the node at which each conversation ends."""

    nodes: DataFrame  # x, y, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    endings: DataFrame  # x, y, conv_id


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    A conversation's turns are ordered by ``turn``, null first; turns of the
    same number follow in the order of a digest of role and text, alike in
    every conversation, and repeated rows are repeated turns. Null roles and
    texts are empty. Turns without a ``conv_id`` belong to no conversation.
    ``conversations`` (``conv_id``) may name further ones that have no turn
    and thus end at the root. Without any conversation there is no node.

    Nodes are identified by ``x`` and ``y``, 128 bits hashed from all turns
    up to them. ``conv_id`` is the smallest member, ``saved_tokens`` the code
    points that need not be processed again when every prefix in the subtree
    is processed once.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    rows = scratch.write(_chained(turns), "turns")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("last")).select("conv_id", "last.x", "last.y")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        ends = named.join(ends, "conv_id", "full").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("x", "y")))
    ends = scratch.write(ends, "ends")

    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(*(zero.alias(c) for c in ("depth", "x", "y", "px", "py", "chars")), "n_convs", "conv_id")
    nodes = scratch.write(root.unionByName(_nodes(rows, scratch, block_turns)), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["x", "y"], "left").fillna(0, ["n_children"])
    values = nodes.select("x", "y", "conv_id", "depth", "n_children", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = _subtree_sums(values, rows.select("conv_id", "depth", "x", "y"), scratch)
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    above = scratch.write(nodes.where("depth > 0").select("x", "y", "px", "py").join(parents, ["px", "py"]).drop("px", "py"), "parents")
    found = nodes.select("x", "y", "depth", "conv_id", "n_convs").join(sums, ["x", "y"]).join(above, ["x", "y"], "left")
    return Trie(found.select("x", "y", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends)


def _hashes(*of: Column | str) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), *of), F.xxhash64(F.lit(2), *of)


def _chained(turns: DataFrame) -> DataFrame:
    """Every turn with its depth from 1, the key of the prefix that it ends (``x``, ``y``) and that of the prefix before it.

    A key combines the hashes of (depth, turn) of all turns so far by
    exclusive or, so long conversations can be hashed in parts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    small = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    rows = running(in_ranges(small, *order), {"depth": ("sum", F.lit(1).cast("long"))}, order, within="conv_id")
    hx, hy = _hashes("depth", "digest")
    rows = running(rows, {"x": ("bit_xor", hx), "y": ("bit_xor", hy)}, [*order, "depth"], within="conv_id")
    return rows.select("conv_id", "depth", "x", "y", F.col("x").bitwiseXOR(hx).alias("px"), F.col("y").bitwiseXOR(hy).alias("py"), "chars")


def _nodes(rows: DataFrame, scratch: Scratch, block_turns: int) -> DataFrame:
    """The nodes below the root, with the number of their members and the smallest."""
    turn = ("depth", "x", "y", "px", "py", "chars")
    block = F.floor((F.col("depth") - 1) / block_turns)
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct(*turn))).alias("turns"))
    # The key of a block's last turn stands for all turns up to it: copies collapse here.
    end = F.element_at("turns", -1)
    blocks = blocks.groupBy(end.x.alias("x"), end.y.alias("y"), "block").agg(
        F.first("turns").alias("turns"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    blocks = scratch.write(blocks.withColumns({"sx": F.col("turns")[0].px, "sy": F.col("turns")[0].py}), "blocks")

    after = blocks.groupBy("sx", "sy").agg(F.count("*").alias("n"), F.first(F.struct("turns", "n_convs", "conv_id")).alias("only"))
    alone = after.where("n = 1").select("only.*")
    forks = blocks.join(after.where("n > 1").select("sx", "sy"), ["sx", "sy"])

    def single(df: DataFrame) -> DataFrame:
        return df.select(F.explode("turns").alias("t"), "n_convs", "conv_id").select("t.*", "n_convs", "conv_id")

    refined = single(forks).groupBy("x", "y").agg(*(F.first(c).alias(c) for c in turn if c not in "xy"),
                                                  F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return single(alone).unionByName(refined)


def _subtree_sums(values: DataFrame, path: DataFrame, scratch: Scratch) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node summed over its subtree.

    In each step nodes pass what they have summed up to the ancestor twice as
    far away as in the step before, so the steps grow with the logarithm of
    the depth. The ancestor is looked up in the node's smallest member
    (``path``), where each depth occurs once.
    """
    now, reach = scratch.write(values, "sums-0"), 1
    deepest = now.agg(F.max("depth")).first()[0] or 0
    while reach <= deepest:
        far = now.where(F.col("depth") >= reach).select("conv_id", (F.col("depth") - reach).alias("depth"), "n_leaves", "saved_tokens")
        up = far.join(path, ["conv_id", "depth"], "left").groupBy(*(F.coalesce(c, F.lit(0)).alias(c) for c in ("x", "y"))).agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        summed = now.join(up, ["x", "y"], "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))}).drop("_leaves", "_saved")
        after = scratch.write(summed, f"sums-{2 * reach}")
        scratch.drop(f"sums-{reach if reach > 1 else 0}")
        now, reach = after, 2 * reach
    return now.select("x", "y", "n_children", "n_leaves", "saved_tokens")


def ending_digests(endings: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 (lower-case hex) of their ids, ascending and joined by commas.

    Ids stream through in order, so a node of any number of copies needs no
    more memory than one; such a digest cannot be computed in parts.
    """
    ordered = endings.select("x", "y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    return ordered.mapInArrow(_digests, "x long, y long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, names = None, None, ["x", "y", "ends_sha256"]
    for batch in batches:
        done = []
        for x, y, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (x, y) == node:
                digest.update(f",{conv_id}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(str(conv_id).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names)
