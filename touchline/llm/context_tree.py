"""Language-model scores by context-tree weighting.

The model predicts a text byte by byte, each byte as eight yes-or-no
decisions. For every decision it knows how often either answer followed each
context of zero to five bytes, and mixes the Krichevsky-Trofimov estimates of
all these depths with the exact weights of context-tree weighting. Those
depend on counts alone, so the tree is learned from a distributed count of
six-byte windows.

Neither the windows nor the words of a corpus are ever held in one place.
Documents are dealt to blocks of bounded size; a block asks for the windows
and words it holds, and gets their values back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import pinned

DEPTH = 5  # bytes of the longest context; with the byte that follows they are three pairs
NEAR = 3  # of these, the latest bytes by which the lower tree is dealt to tasks
BLOCK_BYTES = 64_000_000
PIECE = 1_000_000  # bytes looked at together; a task holds some hundred bytes for each
PART_WINDOWS = 100_000
SCORED_TEXTS = 2000  # at most 65,536, for their number to fit beside a window
BEFORE, AFTER = b"\xff", b"\xfe"  # around each text; neither occurs in UTF-8
END_WORD = b""

WINDOWS_TYPE = "block bigint, window bigint, word binary, n bigint"
NODES_TYPE = "node bigint, zeros double, ones double, weighted double"


def log_kt(zeros, ones, log: Callable):
    """Log probability that the Krichevsky-Trofimov estimator gives these answers; for arrays and columns."""
    def log_gamma(x):
        z = x + 6
        series = (z - 0.5) * log(z) - z + 0.918938533204672742 \
            + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
        return series - log(x * (x + 1) * (x + 2)) - log((x + 3) * (x + 4) * (x + 5))

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - float(np.log(np.pi))


LOG_HALF = float(np.log(0.5))


def _windows(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Windows that end at each byte of the joined texts, piece by piece: start, windows, and which are real.

    Every text follows ``DEPTH`` bytes of padding, whose windows are not real, and ends with an end byte.
    """
    data = np.frombuffer(b"".join(BEFORE * DEPTH + text + AFTER for text in texts), np.uint8)
    for start in range(0, len(data), PIECE):
        piece = data[max(0, start - DEPTH):start + PIECE]
        if start == 0:
            piece = np.concatenate([np.full(DEPTH, BEFORE[0], np.uint8), piece])
        pairs = piece[:-1].astype(np.int64) << 8 | piece[1:]
        windows = pairs[:-4] << 32 | pairs[2:-2] << 16 | pairs[4:]
        yield start, windows, piece[DEPTH:] != BEFORE[0]


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size."""
    at = 0
    while at < len(text):
        end = min(len(text), at + PIECE)
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[at:end].split()
        at = end


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes with A-Z in lower case."""
    return [text.lower() for text in column.cast(pa.binary()).to_pylist()]


def _in_blocks(documents: DataFrame) -> DataFrame:
    """``documents`` with ``block``: a number shared by neighbours of about ``BLOCK_BYTES`` together. Written,
    since only then the numbers stay."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.array([len(t.as_buffer()) for t in batch.column("text").cast(pa.binary())], np.int64)
            held += np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task + (held // BLOCK_BYTES << 32))],
                                             [*batch.schema.names, "block"])
            held = int(held[-1]) if len(sizes) else held

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in documents.schema)
    return pinned(documents.mapInArrow(number, f"{fields}, block bigint"))


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows and words of each block, with their uses in training texts, which may be none."""
    def counted(block: int, words: Counter, windows: list) -> pa.RecordBatch:
        keys, counts = _added_up(*(np.concatenate(x) for x in zip(*windows)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys) + len(words), block)),
             pa.concat_arrays([pa.array(keys), pa.nulls(len(words), pa.int64())]),
             pa.concat_arrays([pa.nulls(len(keys), pa.binary()), pa.array(list(words), pa.binary())]),
             pa.array(np.concatenate([counts, np.fromiter(words.values(), np.int64, len(words))]))],
            ["block", "window", "word", "n"])

    block, words, windows = None, Counter(), []
    for batch in batches:
        texts = _texts(batch.column("text"))
        trained, blocks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("trained", "block"))
        for own in np.unique(blocks).tolist():
            if own != block and windows:
                yield counted(block, words, windows)
                words, windows = Counter(), []
            block = own
            for use in (True, False):
                part = [texts[i] for i in np.flatnonzero((blocks == own) & (trained == use))]
                for _, found, real in _windows(part):
                    keys = np.sort(found[real])
                    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
                    windows.append((keys[first], np.diff(np.append(first, len(keys))) * use))
                if len(windows) > 10:
                    windows = [_added_up(*(np.concatenate(x) for x in zip(*windows)))]
                for text in part:
                    for some in _words(text):
                        words.update(some if use else dict.fromkeys(some, 0))
                words[END_WORD] += len(part) * use
    if windows:
        yield counted(block, words, windows)


def _level(depth: int) -> int:
    """Mask of a node's latest ``depth`` context bytes and its decision."""
    return (1 << 8 * depth + 8) - 1


def _decisions(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and answers of the eight decisions on each window's last byte, all first ones first.

    A node is the context followed by the byte's earlier bits after a leading one.
    """
    last = windows & 255
    nodes = np.concatenate([windows - last + (1 << k) + (last >> 8 - k) for k in range(8)])
    return nodes, np.concatenate([last >> 7 - k & 1 for k in range(8)])


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the place of each key among them. Fast where keys come in sorted runs."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def _climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> tuple[tuple, list[tuple]]:
    """Weighted probabilities from the longest contexts up to those of ``NEAR`` bytes.

    Returns the columns of the topmost nodes, and per level from the bottom:
    the node of each entry below, the weight of stopping there, and the chance
    of a one.
    """
    levels, weighted = [], None
    for depth in range(DEPTH, NEAR - 1, -1):
        nodes, place = _numbered(nodes & _level(depth))
        zeros, ones = (np.bincount(place, x, len(nodes)) for x in (zeros, ones))
        own = log_kt(zeros, ones, np.log)
        if weighted is None:
            weighted, stop = own, np.ones(len(nodes))
        else:
            weighted = LOG_HALF + np.logaddexp(own, np.bincount(place, weighted, len(nodes)))
            stop = np.exp(LOG_HALF + own - weighted)
        levels.append((place, stop, (ones + 0.5) / (zeros + ones + 1)))
    return (nodes, zeros, ones, weighted), levels


def _lower_tree(part: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple, list[tuple]]:
    order = np.argsort(part["window"].to_numpy())
    windows, counts = part["window"].to_numpy()[order], part["n"].to_numpy()[order].astype(np.float64)
    nodes, bits = _decisions(windows)
    counts = np.tile(counts, 8)
    return windows, bits, *_climb(nodes, counts * (1 - bits), counts * bits)


def _near_nodes(part: pa.Table) -> pa.Table:
    """The topmost nodes of the lower tree."""
    top = _lower_tree(part)[2]
    return pa.table(dict(zip(("node", "zeros", "ones", "weighted"), top)))


def _window_values(part: pa.Table, above: pa.Table) -> pa.Table:
    """Log probability (base 10) of each window's last byte, from what the upper tree gives its topmost nodes."""
    windows, bits, top, levels = _lower_tree(part)
    order = np.argsort(above["node"].to_numpy())  # the same nodes as ``top``, which are sorted
    chance, reach = (above[c].to_numpy()[order] for c in ("chance", "reach"))
    for place, stop, one in reversed(levels):
        chance, reach = chance + reach * stop * one, reach * (1 - stop)
        chance, reach = chance[place], reach[place]
    answered = np.log10(np.where(bits == 1, chance, 1 - chance)).reshape(8, -1)
    return pa.table({"window": windows, "value": answered.sum(axis=0).astype(np.float32)})


def _upper_tree(nodes: DataFrame) -> DataFrame:
    """``node``, ``chance`` of a one from all shorter contexts, and the weight left (``reach``)."""
    levels, below = [], nodes
    for depth in range(NEAR - 1, -1, -1):
        own, deeper = log_kt(F.col("zeros"), F.col("ones"), F.log), F.col("deeper")
        below = below.groupBy(F.col("node").bitwiseAND(F.lit(_level(depth))).alias("node")) \
            .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper")) \
            .withColumn("own", own) \
            .withColumn("weighted", LOG_HALF + F.greatest("own", deeper) + F.log1p(F.exp(-F.abs(F.col("own") - deeper)))) \
            .withColumn("stop", F.exp(LOG_HALF + F.col("own") - F.col("weighted"))) \
            .withColumn("one", (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1))
        levels.append((depth, below))
    above = None
    for depth, level in reversed(levels):
        if above is None:
            level = level.withColumn("chance", F.lit(0.0)).withColumn("reach", F.lit(1.0))
        else:
            level = _under(level, above, depth - 1)
        above = level.select("node", (F.col("chance") + F.col("reach") * F.col("stop") * F.col("one")).alias("chance"),
                             (F.col("reach") * (1 - F.col("stop"))).alias("reach"))
    return _under(nodes, above, NEAR - 1).select("node", "chance", "reach")


def _under(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """``nodes`` with the chance and reach of the node above, whose context is one byte shorter."""
    return nodes.withColumn("up", F.col("node").bitwiseAND(F.lit(_level(depth)))) \
        .join(above.withColumnRenamed("node", "up"), "up")


def learn(counts: DataFrame) -> DataFrame:
    """``window`` and ``value``: the log probability (base 10) of its last byte after the others.

    ``counts`` has every window to be scored once, with its uses in training
    texts (``n``), zero for those never seen. Values have single precision,
    about seven digits, and are added up in double. All windows whose context ends
    with the same three bytes are treated together; at most 256 ** 3 exist.
    """
    held = pinned(counts)
    parts = held.count() // PART_WINDOWS + 1

    def part(column: str) -> Column:
        near = F.shiftright(column, 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
        return F.pmod(F.xxhash64(near), F.lit(parts)).alias("part")

    nodes = pinned(held.groupBy(part("window")).applyInArrow(_near_nodes, NODES_TYPE))
    return held.groupBy(part("window")).cogroup(_upper_tree(nodes).groupBy(part("node"))) \
        .applyInArrow(_window_values, "window bigint, value float")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents compressed together, about ``PIECE`` bytes of one block in a row: they shuffle at two thirds the size."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        sizes = np.array([len(t.as_buffer()) for t in batch.column("text").cast(pa.binary())], np.int64)
        pieces = np.cumsum(sizes) // PIECE
        new = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(pieces) != 0)) + 1
        for start, end in pairwise([0, *new.tolist(), batch.num_rows]):
            if end > start:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array(blocks[start:start + 1]), pa.array([sink.getvalue().to_pybytes()])],
                                                 ["block", "documents"])


def _unpacked(packed: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(row.as_buffer()).read_all() for row in packed["documents"])


def _score_packed(packed: pa.Table, values: pa.Table) -> pa.Table:
    return _score_block(_unpacked(packed), values)


def _score_block(docs: pa.Table, values: pa.Table) -> pa.Table:
    """Model and word scores of a block's documents.

    ``values`` has all its windows, and the words that other blocks hold too; the rest are counted here.
    """
    words, held = values.filter(values["word"].is_valid()), values.filter(values["window"].is_valid())
    own: Counter = Counter()
    for batch in docs.to_batches(max_chunksize=SCORED_TEXTS):
        batch = batch.filter(batch["trained"])
        own[END_WORD] += batch.num_rows
        for text in _texts(batch.column("text")):
            for some in _words(text):
                own.update(some)
    known = dict(zip(own, np.log10(np.fromiter(own.values(), np.float64, len(own)) + 1).tolist()))
    known.update(zip(words["word"].to_pylist(), words["value"].to_pylist()))
    order = np.argsort(held["window"].to_numpy())
    windows, logs = held["window"].to_numpy()[order], held["value"].to_numpy()[order]
    out = []
    for batch in docs.to_batches(max_chunksize=SCORED_TEXTS):
        texts = _texts(batch.column("text"))
        ends = np.cumsum([len(t) + DEPTH + 1 for t in texts])
        scores = np.zeros(len(texts))
        for start, some, real in _windows(texts):
            first = int(np.searchsorted(ends, start, side="right"))
            cuts = ends[first:np.searchsorted(ends, start + len(some))] - start
            owner = np.repeat(np.arange(first, first + len(cuts) + 1), np.diff([0, *cuts, len(some)]))
            # Six bytes of window and two of text in one number: a plain sort is many times faster than an indirect one.
            asked = np.sort((some[real].astype(np.uint64) << np.uint64(16)) | owner[real].astype(np.uint64))
            found = logs[np.searchsorted(windows, (asked >> np.uint64(16)).astype(np.int64))]
            scores += np.bincount((asked & np.uint64(65535)).astype(np.int64), found, len(texts))
        rows = []
        for text in texts:
            end = known.get(END_WORD, 0.0)
            n_tokens, n_known, total = 1, int(end > 0), end
            for some in _words(text):
                logs_of = np.fromiter(map(known.get, some, repeat(0.0)), np.float64, len(some))
                n_tokens, n_known = n_tokens + len(some), n_known + int(np.count_nonzero(logs_of))
                total += float(logs_of.sum())
            rows.append((n_tokens, n_known, total))
        out.append(pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))),
             pa.array(scores), pa.array(-scores / np.log10(2) / (ends - np.append(0, ends[:-1]) - DEPTH))],
            ["id", "n_tokens", "n_known", "word_score", "score", "bits_per_byte"]))
    return pa.Table.from_batches(out)


def score_texts(documents: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every document under models learned from those where ``trained`` holds.

    Columns: the id; ``n_tokens``, words and one end; ``n_known``, those that
    occur in training texts; ``train_tokens``, all tokens of these;
    ``base_score``, the log probability (base 10) of the tokens under their
    smoothed frequencies; ``score``, that of the text and its end under the
    context tree; and ``bits_per_byte``, its code length. A-Z count as lower
    case.

    Null texts are empty ones, which have an end only. A null condition does
    not hold. Repeated rows are scored, and learned, each on their own; other
    columns are not read. Without training texts every answer is as likely as
    the other. An empty table gives no rows.
    """
    rows = _in_blocks(documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(trained, F.lit(False)).alias("trained")))
    uses = pinned(rows.select("block", "text", "trained").mapInArrow(_block_counts, WINDOWS_TYPE))
    windows, words = uses.where("window is not null"), uses.where("word is not null")
    values = learn(windows.groupBy("window").agg(F.sum("n").alias("n")))
    totals = pinned(words.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("blocks")).where("n > 0"))
    size, kinds = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The bytes that differ from row to row stand side by side: the rest of a row then compresses best.
    wanted = windows.select("window", "block").join(values, "window") \
        .select(F.lit(None).cast("binary").alias("word"), F.col("value").cast("double").alias("value"), "window", "block") \
        .unionByName(words.select("block", "word").join(totals.where("blocks > 1"), "word").select(
            "block", F.lit(None).cast("bigint").alias("window"), "word", F.log10(F.col("n") + 1.0).alias("value")))
    kind = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(_packed, "block bigint, documents binary")
    scored = packed.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        _score_packed, f"id {kind}, n_tokens bigint, n_known bigint, word_score double, score double, bits_per_byte double")
    per_token = float(np.log10(size + kinds + 1))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(size).cast("bigint").alias("train_tokens"),
                         (F.col("word_score") - F.col("n_tokens") * per_token).alias("base_score"), "score", "bits_per_byte")
