"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each
language a zstandard raw-content dictionary is cut from labelled documents;
a text is encoded with every dictionary in blocks short enough that the
dictionary, not the text itself, decides, and the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVELS = 3, 6  # the second finds more matches, for texts on which the first leaves a narrow margin
BLOCK_CHARS = 2000
MIN_MARGIN = 0.02  # relative size by which the winner must beat the runner-up


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by checksum of the id: kept out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 200, excerpt_chars: int = 960) -> dict[str, bytes]:
    """Raw dictionary content per language, from at most ``docs_per_language`` documents each.

    The most frequent language comes first. Documents are drawn by a hash of
    their id, and each gives ``excerpt_chars`` characters from a place that
    the hash decides, so every drawn document reaches the dictionary. Rows
    with a null label or an empty text teach nothing.
    """
    draw = F.xxhash64(F.col(id_col))
    place = F.pmod(draw, F.greatest(F.length(text_col) - excerpt_chars, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)) \
        .select(F.col(lang_col).alias("lang"), draw.alias("draw"),
                F.substring(F.col(text_col), place, F.lit(excerpt_chars)).alias("text"))
    counts = rows.groupBy("lang").count()
    # A hash in 0..1 thins each language to about twice the wanted documents before any ranking.
    chance = F.pmod(F.col("draw"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    # One small row per language: broadcast, so that texts are thinned where they lie.
    few = rows.join(F.broadcast(counts), "lang") \
        .where(chance <= F.lit(2.0 * docs_per_language + 20) / F.col("count"))
    ranked = few.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    taken = ranked.where(F.col("_rank") <= docs_per_language).select("lang", "count", "_rank", "text").collect()
    out: dict[str, bytes] = {}
    for _, lang in sorted({(-r["count"], r.lang) for r in taken}):
        texts = [r.text for r in sorted((r for r in taken if r.lang == lang), key=lambda r: -r._rank)]
        out[lang] = "\n".join(texts).lower().encode()
    return out


class CompressionClassifier:
    """Chooses the dictionary under which a text becomes smallest."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.coders = [{lang: self._coder(content, level) for lang, content in dictionaries.items()} for level in LEVELS]

    @staticmethod
    def _coder(content: bytes, level: int) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False, write_checksum=False,
                                        write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin was wide enough to accept it."""
        if not text or not self.coders[0] or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        text = text.lower()
        blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
        for coders in self.coders:
            # A stable sort: texts too short to tell apart fall to the language learned first, the most frequent.
            sizes = sorted(((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items()),
                           key=lambda s: s[0])
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            margin = 1 - sizes[0][0] / sizes[1][0]
            if margin >= MIN_MARGIN:
                break
        return sizes[0][1], min(1.0, margin / (margin + MIN_MARGIN)), margin >= MIN_MARGIN


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: language, score, and ``accepted`` (false where the margin is narrow).

    Only the text decides. Null texts and texts without a letter are ``und``
    with score 0, as is everything if no language was learned.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(dictionaries)
        for batch in batches:
            found = [model.classify(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                [id_col, "lang_pred", "score", "accepted"])

    rows = documents.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(classify, f"`{id_col}` {kind}, lang_pred string, score double, accepted boolean")
