"""Personal data: fixed patterns plus terms that give a person away.

Mail addresses, IP addresses, payment cards and phone numbers have shapes of
their own. Masking them is not enough if a rare word always stands beside one
of them: whoever sees the word knows the entity. Co-occurrence over the whole
corpus estimates how strongly a term reveals a protected entity, as the share
of the term's occurrences that stand near it; terms above the threshold are
spans too, wherever they occur, and are generalised with the entities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import free_name
from touchline.llm.spans import SPANS_TYPE, Cover, Span, spans_array
from touchline.session import work_root

KINDS = ("email", "ip", "card", "phone", "term")

MAIL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w+")

NEAR_CHARS = 60  # on each side of an entity, cut to whole words
MIN_CONTEXTS = 3  # different surroundings in which term and entity meet
MIN_POSTERIOR = 0.5  # chance of the entity, given the term
FILTER_BITS = 1 << 23  # of the word filter handed to every task, one megabyte at any corpus size


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAIL_CHARS))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and non-overlapping per kind."""
    found = [("email", a, b, True) for a, b in _mails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in parts):
            found.append(("ip", m.start(), m.end(), True))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(d):
            found.append(("card", m.start(), m.end(), True))
    if "+" in text:
        found += [("phone", m.start(), m.end(), True) for m in PHONE.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entity, term, a hash of their surroundings, and how often they met there."""
    for batch in batches:
        met: Counter = Counter()
        for text in batch.column(0).to_pylist():
            spans = base_spans(text or "")
            free = Cover(spans)
            for _, start, end, _ in spans:
                a, b = max(0, start - NEAR_CHARS), end + NEAR_CHARS
                near = [m[0].lower() for m in WORD.finditer(text, a, b)
                        if free.leaves(m.start(), m.end()) and (m.start() > a or not a) and (m.end() < b)]
                around = zlib.crc32(" ".join(near).encode())
                met.update((text[start:end], term, around) for term in set(near))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in met], pa.string()), pa.array([k[1] for k in met], pa.string()),
             pa.array([k[2] for k in met], pa.int64()), pa.array(list(met.values()), pa.int64())],
            ["entity", "term", "around", "n"])


def _word_filter(terms: DataFrame) -> np.ndarray:
    """Bits set for the terms' checksums: of fixed size, for skipping words that are surely none of them."""
    slot = F.crc32(F.col("term").cast("binary")) % FILTER_BITS + 1
    rows = terms.groupBy(F.bitmap_bucket_number(slot).alias("b")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row.bits, np.uint8)
        out[(row.b - 1) * len(part):row.b * len(part)] = part
    return out


def _in_filter(word: str, bits: np.ndarray) -> bool:
    slot = zlib.crc32(word.encode("utf-8", "replace")) % FILTER_BITS
    return bool(bits[slot >> 3] >> (slot & 7) & 1)


def revealing_terms(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``term``: lower-case words that reveal a protected entity, estimated from the whole corpus."""
    work_root(documents.sparkSession)
    texts = documents.select(text_col)
    pairs = texts.mapInArrow(_meetings, "entity string, term string, around bigint, n bigint") \
        .groupBy("entity", "term", "around").agg(F.sum("n").alias("n")) \
        .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("together")) \
        .where(F.col("contexts") >= MIN_CONTEXTS).groupBy("term").agg(F.max("together").alias("together")).checkpoint()
    if pairs.isEmpty():
        return pairs.select("term")
    bits = _word_filter(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(w for text in batch.column(0).to_pylist() for w in WORD.findall((text or "").lower()))
            held = {w: n for w, n in seen.items() if _in_filter(w, bits)}
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()),
                                              pa.array(list(held.values()), pa.int64())], ["term", "n"])

    total = texts.mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("total"))
    return pairs.join(total, "term").where(F.col("together") >= F.col("total") * MIN_POSTERIOR).select("term").checkpoint()


def _with_terms(documents: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``documents`` with a column of the places of revealing terms, null where there are none, and its name.

    A document is known by its id and text together: places found in one text are never used in another.
    """
    kind = "array<struct<start:bigint,end:bigint>>"
    name, key = free_name(documents, "terms"), free_name(documents, "key")
    terms = revealing_terms(documents, text_col)
    if terms.isEmpty():
        return documents.withColumn(name, F.lit(None).cast(kind)), name
    bits = _word_filter(terms)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged: dict[str, bool] = {}
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                for m in WORD.finditer(text or ""):
                    word = m[0].lower()
                    if (hit := judged.get(word)) is None:
                        hit = judged[word] = _in_filter(word, bits)
                    if hit:
                        rows.append((i, word, m.start(), m.end()))
            i, word, start, end = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(i, pa.int64())), pa.array(word, pa.string()),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["of", "term", "start", "end"])

    keyed = documents.withColumn(key, F.xxhash64(id_col, text_col))
    found = keyed.select(key, text_col) \
        .mapInArrow(places, "of bigint, term string, start bigint, end bigint").join(terms, "term")
    grouped = found.groupBy(F.col("of").alias(key)).agg(F.collect_set(F.struct("start", "end")).alias(name))
    return keyed.join(grouped, key, "left").select(*documents.columns, name), name


def _all_spans(text: str | None, terms: list[dict] | None) -> list[Span]:
    found = base_spans(text or "")
    free = Cover(found)
    found += [("term", t["start"], t["end"], False) for t in terms or [] if free.leaves(t["start"], t["end"])]
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the spans that are or reveal personal data.

    Null and empty texts have none. Repeated rows are each scanned on their
    own; other columns are not read. An empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_all_spans(t, x) for t, x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), spans_array(spans)], [id_col, "spans"])

    rows, _ = _with_terms(documents.select(id_col, text_col), id_col, text_col)
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, spans {SPANS_TYPE}")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by its kind in angle brackets."""
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with personal data in the text generalised to its kind. Null texts stay null."""
    names, schema = documents.columns, documents.schema
    rows, found = _with_terms(documents, id_col, text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(found).to_pylist()
            texts = [None if t is None else mask(t, _all_spans(t, x))
                     for t, x in zip(batch.column(text_col).to_pylist(), terms)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == text_col else batch.column(name)
                 for name in names], names)

    return rows.mapInArrow(clean, schema)
