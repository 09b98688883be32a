"""The prefix trie of conversations: what a cache of shared openings would save.

Conversations that open with the same turns share those nodes of a trie.
Identical conversations are collapsed into one weighted sequence first; only
distinct sequences are cut into prefixes, whose weights add up to the nodes.
Sequences that go on nowhere, found by an anti join with all proper prefixes,
are the leaves, and sums over subtrees run along the paths to them.

A prefix is named by 128 bits, combined from digests of its turns and their
places, so no text is shuffled once the turns are in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import pinned

FAMILY = 5  # conversations in a row that open alike
MAX_SHARED = 8  # turns
LIST_IDS = 100_000  # of a list of ends that travel as one row

NODE = ["kx", "ky"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, two digests of role and text, and the text's bytes.

    Turns are in the order of their number, null first; turns of equal number
    by role, then text. Null roles and texts are empty strings. Rows without a
    conversation id belong to none and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.where(F.col("conv_id").isNotNull()) \
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("place"),
                       F.xxhash64(F.lit(0), "role", "text").alias("x"), F.xxhash64(F.lit(1), "role", "text").alias("y"),
                       F.octet_length("text").cast("bigint").alias("bytes"))


def rebuild_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give the conversations of a family a common opening.

    The first ``h`` turns are those of the conversation whose id is the
    multiple of five at or below, then come the conversation's own turns after
    its first ``h``; ``h`` is the id's checksum modulo nine. Returns all ids,
    and the rebuilt turns.
    """
    own = turns.groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("turns")) \
        .withColumn("first", F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))) \
        .withColumn("shared", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MAX_SHARED + 1)).cast("int"))
    heads = own.select(F.col("conv_id").alias("first"), F.col("turns").alias("head_turns"))
    plan = pinned(own.join(heads, "first", "left").fillna(0, ["head_turns"]))
    # Each opening goes to five conversations at most.
    opening = turns.where(F.col("place") <= MAX_SHARED).withColumnRenamed("conv_id", "first") \
        .join(plan.select("first", "conv_id", "shared"), "first").where("place <= shared")
    rest = turns.join(plan, "conv_id").where("place > shared") \
        .withColumn("place", F.expr("place - shared + least(shared, head_turns)"))
    columns = ["conv_id", "place", "x", "y", "bytes"]
    return plan.select("conv_id"), opening.select(*columns).unionByName(rest.select(*columns))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node as text, from rows sorted by node and id."""
    node, ids = None, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"kx": node[0], "ky": node[1], "low": ids[0], "ids": ",".join(map(str, ids))}])

    for batch in batches:
        for kx, ky, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (node != (kx, ky) or len(ids) == LIST_IDS):
                yield row()
                ids = []
            node = kx, ky
            ids.append(conv_id)
    if ids:
        yield row()


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's whole list, from its runs in order, one run in memory at a time."""
    node = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"kx": node[0], "ky": node[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for kx, ky, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (kx, ky):
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (kx, ky), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield row()


def end_lists(ended: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the checksum of the ids that end there, in numeric order, joined by commas.

    Ids are joined to long runs where they lie after a range sort, so even a
    conversation repeated without end reaches the task that hashes it as few rows.
    """
    runs = ended.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id") \
        .mapInArrow(_joined_ids, "kx bigint, ky bigint, low bigint, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "low") \
        .mapInArrow(_hashed_lists, "kx bigint, ky bigint, ends_sha256 string")


def prefix_trie(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per node: every distinct sequence of first turns of any conversation.

    ``conv_ids`` has each conversation once, ``turns`` their turns as
    :func:`ordered_turns` gives them. Conversations without turns end at the
    root, which has depth 0 and no text. Columns:

    * ``conv_id``: the smallest id of the conversations that open so (its members); ``depth``
    * ``parent_conv_id``: that of the node one turn shorter, null at the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, next turns, and leaves in the subtree
    * ``saved_tokens``: bytes of text that members share with an earlier one, over the subtree
    * ``ends_sha256``: checksum of the ids of the members that end here

    No conversations give no nodes, not even a root.
    """
    # The places in the digests make their exclusive or depend on the order.
    placed = pinned(turns.select("conv_id", "place", "bytes", F.xxhash64("place", "x", "y").alias("x"),
                                 F.xxhash64("place", "y", "x").alias("y")))
    whole = placed.groupBy("conv_id").agg(F.bit_xor("x").alias("kx"), F.bit_xor("y").alias("ky"),
                                          F.count(F.lit(1)).cast("int").alias("length"))
    ended = pinned(conv_ids.join(whole, "conv_id", "left").fillna(0))
    sequences = pinned(ended.groupBy(*NODE, "length").agg(F.min("conv_id").alias("conv_id"),
                                                          F.count(F.lit(1)).alias("weight")))

    along = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.join(sequences.select("conv_id", "weight", "length"), "conv_id") \
        .withColumn("kx", F.bit_xor("x").over(along)).withColumn("ky", F.bit_xor("y").over(along)) \
        .select("conv_id", "weight", "length", "place", "bytes", *NODE,
                F.col("kx").bitwiseXOR(F.col("x")).alias("px"), F.col("ky").bitwiseXOR(F.col("y")).alias("py"))
    none = F.lit(None).cast("bigint")
    roots = sequences.select("conv_id", "weight", "length", F.lit(0).alias("place"), F.lit(0).cast("bigint").alias("bytes"),
                             *[F.lit(0).cast("bigint").alias(k) for k in NODE], none.alias("px"), none.alias("py"))
    prefixes = pinned(prefixes.unionByName(roots))

    leaves = sequences.join(prefixes.where("place < length").select(*NODE).distinct(), NODE, "left_anti") \
        .select("conv_id", F.col("conv_id").alias("leaf"))
    paths = pinned(prefixes.join(leaves, "conv_id", "left"))
    nodes = pinned(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.min("px").alias("px"), F.min("py").alias("py"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        F.max("bytes").alias("bytes")))

    # Each node's saving is booked on the path to one of its leaves. Summed from the leaf up, and
    # then over the paths through a node, every node below is counted once.
    booked = paths.where("leaf is not null").select("leaf", F.col("place").alias("depth"), *NODE, F.lit(0).alias("saved")) \
        .unionByName(nodes.select("leaf", "depth", *NODE, F.expr("(n_convs - 1) * bytes").alias("saved"))) \
        .groupBy("leaf", "depth", *NODE).agg(F.sum("saved").alias("saved"))
    upwards = Window.partitionBy("leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = booked.withColumn("below", F.sum("saved").over(upwards)) \
        .groupBy(*NODE).agg(F.sum("below").alias("saved_tokens"))

    children = nodes.where("px is not null").groupBy(F.col("px").alias("kx"), F.col("py").alias("ky")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("kx").alias("px"), F.col("ky").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(saved, NODE).join(children, NODE, "left").join(end_lists(ended), NODE, "left") \
        .join(parents, ["px", "py"], "left") \
        .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
