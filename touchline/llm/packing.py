"""Packing documents into fixed-length training sequences.

A document's ids are cut every ``capacity`` tokens. All pieces of randomly
drawn groups of documents are packed by first-fit decreasing: largest piece
first, each into the first sequence with room, found in logarithmic time in a
tournament tree over the free space of the sequences. Groups are packed
independently, so the work spreads over any number of tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokens import END_ID, default_tokenizer, encoder

CAPACITY = 2048
GROUP_DOCS = 4096  # more waste less, and take one task longer
ENCODE_ROWS = 500


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length; bins count from 0. No length may exceed ``capacity``."""
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * size)  # a node holds the most free space among its bins
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[k]), 1
        while node < size:
            node *= 2
            if free[node] < need:
                node += 1
        bins[k], offsets[k] = node - size, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins, offsets


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, start, length, checksum of its ids and the document's token count.

    Every document ends with an end id, so null and empty texts give one
    piece of one token. ``with_ids`` adds the ids themselves as 32-bit binary.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ENCODE_ROWS):
                batch = whole.slice(at, ENCODE_ROWS)
                rows: list[tuple] = []
                for row, ids in enumerate(encoder(path).encode(batch.column(1).to_pylist(), END_ID)):
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start:4 * (start + capacity)]
                        rows.append((row, start, len(piece) // 4, zlib.crc32(piece), total, piece))
                row, start, length, crc, total, piece = zip(*rows)
                columns = [batch.column(0).take(pa.array(row)),
                           *(pa.array(c, pa.int64()) for c in (start, length, crc, total))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(piece, pa.binary())] * with_ids,
                                                 [id_col, "start", "length", "ids_crc32", "doc_tokens"]
                                                 + ["ids"] * with_ids)

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(cut, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, start bigint, "
                                "length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids binary" * with_ids)


def pack_pieces(pieces: DataFrame, documents: int, capacity: int = CAPACITY, id_col: str = "doc_id",
                group_docs: int = GROUP_DOCS, seed: int = 5) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the gapless place in the sequence.

    ``documents`` is the number of documents, which sets the number of
    groups. A piece's group is drawn by a hash of its document and start, so
    neither a long document nor a large source fills a group.
    """
    groups = max(1, -(-documents // group_docs))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([id_col, "start"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + bins, offset=offsets).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), id_col, "start"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack whole documents; one row per piece. An empty table gives no rows."""
    pieces = token_pieces(documents, capacity, tokenizer, id_col, text_col)
    return pack_pieces(pieces, documents.count(), capacity, id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, from packed pieces that carry theirs (``with_ids``)."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(ordered, F.lit(b"").cast("binary"), lambda out, p: F.concat(out, p["ids"])).alias("ids"))
