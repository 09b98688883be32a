"""Near duplicates: an n-gram Jaccard join with Bayesian candidate pruning.

Texts are compared by their sets of five-word shingles. Texts with the same
set are one class and are compared once. Classes that agree on a band of
MinHash values are candidates; their values are compared a few at a time, and
a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. What survives is grouped, and
within each group every pair is verified exactly from the shingles, in blocks
of bounded size. Only counts and a spanning tree of the links leave a block,
never all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.session import work_root

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4  # a pair at the threshold shares no band once in 300,000 times
STEP = 16  # MinHash values compared at a time
TOLERANCE = 1e-5
SMALL_BUCKET = 64  # candidates compared pair by pair before the exact step
BLOCK = 256  # classes on each side of an exact block
CHUNK_CHARS = 1_500_000

_draw = np.random.default_rng(11)
_BYTE_KEYS = _draw.integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_KEYS = _draw.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_KEYS = _draw.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the text each belongs to, in text order.

    Words are runs without ASCII white space, in lower case. A text of one to
    four words has one shingle, all of it; a text without words has none.
    """
    data = np.frombuffer("\n".join([*(t.lower() for t in texts), ""]).encode("utf-8", "replace"), np.uint8)
    inside = np.flatnonzero(data > 32)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(inside) > 1]))
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    words = _mix(np.add.reduceat((data[inside] + np.uint64(1)) * _BYTE_KEYS[place % len(_BYTE_KEYS)], starts)
                 + place[starts + lengths - 1].astype(np.uint64))
    ends = np.cumsum([len(t.lower().encode("utf-8", "replace")) + 1 for t in texts])
    owner = np.searchsorted(ends, inside[starts], side="right")
    total = np.zeros(len(words), np.uint64)
    for k, key in enumerate(_WORD_KEYS[:len(words)]):
        same = owner[k:] == owner[:len(owner) - k]
        total[:len(words) - k] += np.where(same, words[k:] * key, np.uint64(0))
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    full = np.zeros(len(words), bool)
    full[:max(0, len(words) - WORDS + 1)] = owner[WORDS - 1:] == owner[:max(0, len(owner) - WORDS + 1)]
    keep = full | first  # the first word's window stands for a short text
    return _mix(total[keep]), owner[keep]


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def signatures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``same`` (equal for equal shingle sets, null without words) and the MinHash values."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = [t or "" for t in whole.column(1).to_pylist()]
            for begin, end in _chunks(texts):
                hashes, owner = shingle_hashes(texts[begin:end])
                same: list[bytes | None] = [None] * (end - begin)
                minima: list[bytes | None] = [None] * (end - begin)
                if len(hashes):
                    cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                    lowest = np.stack([np.minimum.reduceat((hashes * key) >> np.uint64(32), cuts)
                                       for key in _HASH_KEYS], axis=1).astype(np.uint32)
                    for k, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(hashes)))):
                        row = int(owner[a])
                        same[row] = hashlib.blake2b(np.unique(hashes[a:b]).tobytes(), digest_size=16).digest()
                        minima[row] = lowest[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [whole.column(0).slice(begin, end - begin), pa.array(same, pa.binary()),
                     pa.array(minima, pa.binary())], ["id", "same", "minima"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(sign, f"id {rows.schema[id_col].dataType.simpleString()}, same binary, minima binary")


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values out of ``compared`` that keep a pair alive.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m matches of n is that of at most m successes in n + 1
    trials of chance t.
    """
    n, reached = compared + 1, 0.0
    for matches in range(compared + 1):
        reached += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if reached >= tolerance:
            return matches
    return compared


def surviving_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows (a, b) that no step of the comparison drops."""
    matches = np.zeros(len(a), np.int64)
    for done in range(STEP, values.shape[1] + 1, STEP):
        matches += (values[a, done - STEP:done] == values[b, done - STEP:done]).sum(axis=1)
        alive = matches >= least_matches(done)
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def spanning_tree(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The edges that join two parts not joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    tree = []
    for x, y in zip(a, b):
        if (rx := root(x)) != (ry := root(y)):
            parent[ry] = rx
            tree.append((x, y))
    return tree


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that survive the comparison within each row's list of candidates."""
    for batch in batches:
        lists = batch.column(0)
        members = lists.flatten()
        ids = members.field(0).to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        values = np.frombuffer(b"".join(members.field(1).to_pylist()), np.uint32).reshape(len(ids), -1)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        left, shift, found_a, found_b = np.arange(len(ids)), 1, [], []
        while len(left := left[left + shift < ends[left]]):
            a, b = surviving_pairs(values, left, left + shift)
            found_a += a.tolist()
            found_b += b.tolist()
            shift += 1
        tree = spanning_tree(found_a, found_b)
        yield pa.RecordBatch.from_arrays([pa.array([ids[x] for x, _ in tree], pa.int64()),
                                          pa.array([ids[y] for _, y in tree], pa.int64())], ["a", "b"])


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges whose components hold every pair that may reach the threshold, from ``rep`` and ``minima``."""
    width = 4 * ROWS
    bands = classes.select("rep", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring(F.col("minima"), k * width + 1, F.lit(width))))).alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("low")).where("n > 1")
    hits = bands.join(shared, "band").checkpoint()
    # A larger bucket is linked as a whole: that only widens the group which the exact step examines.
    whole = hits.where(F.col("n") > SMALL_BUCKET).select(F.col("low").alias("a"), F.col("rep").alias("b")).distinct()
    buckets = hits.where(F.col("n") <= SMALL_BUCKET).groupBy("band") \
        .agg(F.sort_array(F.collect_list("rep")).alias("reps")).select("reps").distinct()
    members = buckets.select(F.xxhash64("reps").alias("bucket"), F.explode("reps").alias("rep")) \
        .join(classes.select("rep", "minima"), "rep")
    lists = members.groupBy("bucket").agg(F.collect_list(F.struct("rep", "minima")).alias("members")).select("members")
    return lists.mapInArrow(_prune, "a bigint, b bigint").unionByName(whole)


def verify_block(group: pd.DataFrame) -> pd.DataFrame:
    """Exact link counts of one block's classes, and links that span what is linked."""
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    common = np.flatnonzero(uses[column] > 1)  # the rest adds to no intersection
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(common):
        _, column = np.unique(column[common], return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, rows = column[order], owner[common][order]
        for begin in range(0, int(column[-1]) + 1, 4096):
            a, b = np.searchsorted(column, [begin, begin + 4096])
            held = np.zeros((len(sets), 4096), np.float32)
            held[rows[a:b], column[a:b] - begin] = 1
            shared += held @ held.T
    linked = shared * (1 + THRESHOLD) >= THRESHOLD * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    if group["i"].iloc[0] != group["j"].iloc[0]:  # pairs inside one side belong to another block
        side = group["block"].to_numpy()
        linked &= side[:, None] != side[None, :]
    a, b = np.nonzero(np.triu(linked))
    mate = np.full(len(sets), -1)
    extra = []
    for x, y in spanning_tree(a.tolist(), b.tolist()):
        if mate[y] < 0:
            mate[y] = x
        else:
            extra.append((x, y))
    reps, links = group["rep"].to_numpy(), linked @ group["copies"].to_numpy()
    return pd.DataFrame({
        "rep": np.append(reps, [reps[y] for _, y in extra]).astype(np.int64),
        "links": np.append(links, [0] * len(extra)).astype(np.int64),
        "mate": np.append(np.where(mate >= 0, reps[mate], reps), [reps[x] for x, _ in extra]).astype(np.int64)})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        texts = [t or "" for t in whole.column("text").to_pylist()]
        for begin, end in _chunks(texts):
            hashes, owner = shingle_hashes(texts[begin:end])
            cuts = np.searchsorted(owner, np.arange(end - begin + 1))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            part = whole.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())],
                                             [*part.schema.names[:-1], "shingles"])


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of 0.8 or more with its own, exact copies included. Documents
    joined by such links, directly or through others, share a class, named by
    its lowest id. Null texts and texts without words have no links and are
    classes of their own. Ids must be unique integers.
    """
    work_root(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = signatures(rows, "id", "text").checkpoint()
    classes = signed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.min("minima").alias("minima")).checkpoint()
    groups = connected_components(candidate_edges(classes)).withColumnRenamed("node", "rep")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(classes.select("rep", "copies"), "rep") \
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    texts = members.join(rows.withColumnRenamed("id", "rep"), "rep") \
        .select("component", "blocks", "block", "rep", "copies", "text")
    shingled = texts.mapInArrow(_shingle_sets, "component bigint, blocks int, block int, rep bigint, copies bigint, "
                                               "shingles binary")
    paired = shingled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")) \
        .select("component", "i", "j", "block", "rep", "copies", "shingles")
    verified = paired.groupBy("component", "i", "j") \
        .applyInPandas(verify_block, "rep bigint, links bigint, mate bigint").checkpoint()
    linked = connected_components(verified.select(F.col("rep").alias("a"), F.col("mate").alias("b")))
    names = linked.groupBy("component").agg(F.min("node").alias("class_id"))
    named = linked.join(names, "component").select(F.col("node").alias("rep"), "class_id")
    counts = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.select("same", "rep", "copies").join(counts, "rep", "left").join(named, "rep", "left") \
        .select("same", F.coalesce("class_id", "rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "same").join(found, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document of lowest id of each near-duplicate class, with its own columns.

    Documents without an id cannot name a class and all stay. Of rows that
    repeat both id and text, one stays.
    """
    first = near_duplicates(documents, id_col, text_col).where(F.col(id_col) == F.col("class_id")).select(id_col)
    kept = documents.join(first, id_col, "left_semi").unionByName(documents.where(F.col(id_col).isNull()))
    repeated = documents.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    if not repeated.isEmpty():
        kept = kept.join(repeated, id_col, "left_anti").unionByName(
            kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))
    return kept.select(*documents.columns)
