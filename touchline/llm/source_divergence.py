"""How the sources of a language differ in their words.

Per language, the terms that enough documents hold are kept; every source is a
smoothed distribution over them. Sources are compared with each other, and
each source's most telling terms are ranked against its whole language.

Terms are counted by a 64-bit digest, so what is shuffled for counting has a
fixed width. The smallest and the largest text of a digest show whether it
stands for several terms; those few are counted again by their text. Texts are
joined back only to the terms that are reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import pinned

MIN_DOCS = 10  # documents of the language that must hold a term
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole numbers of billionths
HELD_TERMS = 600_000  # counted by a task before it passes them on
CELLS = 250_000  # of the matrix of terms by sources that one comparison holds
PIECE = 1 << 22

# A-Z to lower case; every other byte below 128 parts terms. UTF-8 has no such bytes within other characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded size."""
    spaced, at = text.translate(_TERM_BYTES), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + PIECE)
        yield spaced[at:end if end >= 0 else None].split()
        at = end if end >= 0 else len(spaced)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, language and source, added up as far as memory allows."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, docs) in uses.items():
            if total:
                terms = list(total)
                counts = (np.fromiter(total.values(), np.int64, len(terms)),
                          np.fromiter(map(docs.__getitem__, terms), np.int64, len(terms)))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                     pa.array(terms, pa.binary()).cast(pa.string()), *map(pa.array, counts)],
                    ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            total, docs = uses.setdefault((lang, source), (Counter(), Counter()))
            before, own = len(total), set()
            for part in _terms(text.as_py()):
                total.update(part)
                own.update(part)
            docs.update(own)
            held += len(total) - before
            if held > HELD_TERMS:
                yield from flush()
                uses, held = {}, 0
    yield from flush()


def divergence(p, q):
    """How far share ``p`` lies from ``q``, in whole billionths; for numpy arrays."""
    return (p - q) * (p - q) // (p + q)


def _share(count: Column, size: Column, kinds: Column) -> Column:
    """Smoothed share of a term. Decimals keep the product exact however often a term occurs."""
    exact = (count + 2).cast("decimal(25,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", exact, size + 2 * kinds) + 1


def term_counts(documents: DataFrame, digest: Callable[[Column], Column] = F.xxhash64, min_docs: int = MIN_DOCS) \
        -> tuple[DataFrame, DataFrame]:
    """Uses of the kept terms by language and source, and the text of each digest.

    The first frame has ``lang``, ``source``, ``digest``, ``split``, ``n`` and
    ``total`` (of the language). ``split`` is the term itself where several
    share a digest, else empty.
    """
    rows = documents.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    parts = pinned(rows).withColumn("digest", digest(F.col("term")))
    sums = F.sum("n").alias("n"), F.sum("docs").alias("docs")
    # Most terms are too rare to be kept, and go no further than this count. Written first, the others are broadcast
    # if they measure small, and then no text is shuffled to pick them.
    frequent = pinned(parts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
                      .select("lang", "digest"))
    held = pinned(parts.join(frequent, ["lang", "digest"], "left_semi"))
    texts = pinned(held.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")))
    counts = held.groupBy("lang", "source", "digest").agg(*sums).withColumn("split", F.lit(""))
    shared = texts.where("low <> high").select("digest")
    if not shared.isEmpty():
        apart = held.join(shared, "digest", "left_semi").groupBy("lang", "source", "digest", "term").agg(*sums)
        counts = counts.join(shared, "digest", "left_anti") \
            .unionByName(apart.withColumnRenamed("term", "split"))
    kept = counts.groupBy("lang", "digest", "split").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= min_docs).drop("docs")
    return pinned(counts.drop("docs").join(kept, ["lang", "digest", "split"])), texts.select("digest", "low")


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources over one part of the terms, beyond that of terms neither uses."""
    sources = group[group["split"].isna()].sort_values("number")
    used = group[group["split"].notna()]
    numbers, zero = sources["number"].to_numpy(), sources["p"].to_numpy()
    terms = used.groupby(["digest", "split"], sort=False).ngroup().to_numpy()
    shares = np.tile(zero, (int(terms.max(initial=-1)) + 1, 1))
    shares[terms, np.searchsorted(numbers, used["number"])] = used["p"]
    sums = np.array([(divergence(shares, shares[:, [k]]) - divergence(zero, zero[k])).sum(axis=0)
                     for k in range(len(numbers))]).reshape(-1)
    return pd.DataFrame({"lang": group["lang"].iloc[0], "a": np.repeat(numbers, len(numbers)),
                         "b": np.tile(numbers, len(numbers)), "value": sums})


def _pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and the ``value`` over all kept terms."""
    numbered = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source"))) \
        .withColumn("zero", F.when(F.col("kinds") > 0, _share(F.lit(0), F.col("size"), F.col("kinds"))).otherwise(1))
    sources = numbered.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    numbered = pinned(numbered.join(sources, "lang")
                      .withColumn("parts", F.expr(f"kinds * sources div {CELLS} + 1")))
    part = F.pmod(F.xxhash64("digest", "split"), F.col("parts"))
    cells = uses.join(numbered, ["lang", "source"]).select(
        "lang", part.alias("part"), "number", "digest", "split",
        _share(F.col("n"), F.col("size"), F.col("kinds")).alias("p"))
    # Each part also gets every source once, with its share of a term that it does not use.
    blank = numbered.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "number",
        F.lit(0).cast("bigint").alias("digest"), F.lit(None).cast("string").alias("split"), F.col("zero").alias("p"))
    sums = cells.unionByName(blank).groupBy("lang", "part") \
        .applyInPandas(_compare, "lang string, a int, b int, value bigint").where("a <> b") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("used"))
    one = numbered.select("lang", F.col("number").alias("a"), "source", "kinds", F.col("zero").alias("p"))
    other = numbered.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("zero").alias("q"))
    return sums.join(one, ["lang", "a"]).join(other, ["lang", "b"]) \
        .select("lang", "source", "item", F.expr("used + kinds * ((p - q) * (p - q) div (p + q))").alias("value"))


def _telling_terms(uses: DataFrame, groups: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """The terms that set each source apart from its language, those tied with the last one included."""
    held = uses.join(groups, ["lang", "source"]) \
        .withColumn("p", _share(F.col("n"), F.col("size"), F.col("kinds"))) \
        .withColumn("q", _share(F.col("total"), F.col("lang_size"), F.col("kinds"))).where("p > q") \
        .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ranked = held.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    return ranked.join(texts, "digest").select(
        "lang", "source", F.when(F.col("split") == "", F.col("low")).otherwise(F.col("split")).alias("item"), "value")


def audit_sources(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  digest: Callable[[Column], Column] = F.xxhash64, min_docs: int = MIN_DOCS,
                  top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how sources differ.

    Part ``pair`` compares each source with every other one of its language;
    part ``term`` lists the terms it uses more than its language does. Terms
    are runs of letters A-Z, lower-cased, and characters beyond ASCII. Ranks
    run from 1 by falling value, then by item.

    Null texts, languages and sources count as empty strings, so they form
    groups of their own. A source without kept terms is compared like any
    other. Repeated rows count as often as they occur; other columns are not
    read. An empty table gives no rows.
    """
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(n)
                              for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    uses, texts = term_counts(rows, digest, min_docs)
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = uses.select("lang", "digest", "split", "total").distinct() \
        .groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("total").alias("lang_size"))
    groups = pinned(rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0, ["size", "kinds", "lang_size"]))
    parts = _pairs(uses, groups).withColumn("part", F.lit("pair")).unionByName(
        _telling_terms(uses, groups, texts, top_terms).withColumn("part", F.lit("term")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return parts.withColumn("rank", F.row_number().over(order)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)) \
        .select("lang", "source", "part", "item", "value", "rank")
