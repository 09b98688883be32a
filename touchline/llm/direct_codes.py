"""Token files with random access: directly addressable codes.

Each id is split into chunks of eight bits, lowest first. A level holds the
chunks of the ids that reach it, and a bitmap per level tells which of them
go on. How many went on before a place, counted from a directory of running
totals, is the place on the next level, so any id is read by itself without
decoding a block.

A file is a table of segments in document order; each segment holds the codes
of consecutive documents and their end positions. Segments are stored
uncompressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tokens import END_ID, default_tokenizer, encoder

RANK_BYTES = 64  # bitmap bytes between two entries of the rank directory
SEGMENT_TOKENS = 1_000_000
ENCODE_ROWS = 500
SEGMENTS_TYPE = ("part bigint, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends binary, "
                 "levels array<binary>, bitmaps array<binary>, ranks array<binary>")
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class DirectCodes:
    """Coded ids: chunk levels, continuation bitmaps and rank directories."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, np.uint32) for x in ranks]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        """Codes of unsigned 32-bit ids; the deepest level needs no bitmap."""
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            levels.append((rest & 255).astype(np.uint8).tobytes())
            rest = rest >> 8
            on = rest > 0
            if not on.any():
                return cls(levels, bitmaps, ranks)
            bitmap = np.packbits(on, bitorder="little")
            blocks = np.add.reduceat(_ONES[bitmap], np.arange(0, len(bitmap), RANK_BYTES), dtype=np.uint32)
            bitmaps.append(bitmap.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype(np.uint32).tobytes())
            rest = rest[on]

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, from one chunk per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = int(self.levels[0][place])
        for depth, (bitmap, ranks) in enumerate(zip(self.bitmaps, self.ranks), 1):
            byte, bit = divmod(place, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // RANK_BYTES
            before = int(_ONES[bitmap[block * RANK_BYTES:byte]].sum()) + int(_ONES[bitmap[byte] & ((1 << bit) - 1)])
            place = int(ranks[block]) + before
            value |= int(self.levels[depth][place]) << 8 * depth
        return value

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = self.levels[-1].astype(np.uint32)
        for level, bitmap in zip(self.levels[-2::-1], self.bitmaps[::-1]):
            out = level.astype(np.uint32)
            out[np.unpackbits(bitmap, count=len(level), bitorder="little").view(bool)] |= ids << np.uint32(8)
            ids = out
        return ids


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the ids of all documents to ``path`` in ascending order of their integer id.

    Every document ends with an end id, so null and empty texts are one token
    long. Documents with equal ids are stored one after the other, those
    without an id first. ``path`` must not exist.
    """
    vocabulary = tokenizer or default_tokenizer()

    def segment(part: int, start: int, doc_ids: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
        codes = DirectCodes.encode(np.frombuffer(b"".join(ids), "<u4"))
        ends = np.cumsum([len(x) // 4 for x in ids])
        lists = [pa.array([[x.tobytes() for x in xs]], pa.list_(pa.binary()))
                 for xs in (codes.levels, codes.bitmaps, codes.ranks)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([start], pa.int64()), pa.array([len(codes)], pa.int64()),
             pa.array([doc_ids], pa.list_(pa.int64())),
             pa.array([ends.astype("<i8").tobytes()], pa.binary()), *lists],
            ["part", "start_in_part", "n_tokens", "doc_ids", "doc_ends", "levels", "bitmaps", "ranks"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        for whole in batches:
            for at in range(0, whole.num_rows, ENCODE_ROWS):
                batch = whole.slice(at, ENCODE_ROWS)
                doc_ids += batch.column(0).to_pylist()
                held += (new := encoder(vocabulary).encode(batch.column(1).to_pylist(), END_ID))
                size += sum(map(len, new)) // 4
                if size >= segment_tokens:
                    yield segment(part, start, doc_ids, held)
                    start, size, doc_ids, held = start + size, 0, [], []
        if held:
            yield segment(part, start, doc_ids, held)

    documents.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text")) \
        .repartitionByRange("_id").sortWithinPartitions("_id") \
        .mapInArrow(encode, SEGMENTS_TYPE).write.option("compression", "none").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file with ``start``, the tokens stored before each."""
    segments = spark.read.schema(SEGMENTS_TYPE).parquet(path)
    # One row per written partition, however many tokens there are.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("_before") + F.col("start_in_part"))


def read_documents(segments: DataFrame, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per stored document: id, start, token count, checksum and, if asked for, its 32-bit ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = DirectCodes(row["levels"], row["bitmaps"], row["ranks"]).decode().astype("<u4").tobytes()
                ends = np.frombuffer(row["doc_ends"], "<i8")
                begins = np.concatenate([[0], ends[:-1]])
                texts = [ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [row["doc_ids"], begins + row["start"], ends - begins,
                           np.array([zlib.crc32(x) for x in texts], np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns] + [pa.array(texts, pa.binary())] * with_ids,
                    [id_col, "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    return segments.select("start", "doc_ids", "doc_ends", "levels", "bitmaps", "ranks").mapInArrow(
        decode, f"`{id_col}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids)
