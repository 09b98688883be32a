"""Benchmark decontamination by question templates.

Questions leak word for word, in any letter case, or with other numbers, names
and units. Windows of the lower-cased words find the first; for the second both
texts are reduced to templates in which those values are typed placeholders.
Windows are joined by hash, and a document counts as contaminated where enough
of an item's windows of either kind line up. Between templates the slots must
agree too: each value of the item must stand for one value of the document
throughout, while different values may become equal. Everything is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import free_name

WINDOW = 6  # words
SHORT_ITEMS = range(3, WINDOW)  # words of items that are too short for a window, and found only whole
MIN_LITERALS = 4  # words of a window that are no placeholder
MIN_COVER = 0.3  # of an item's windows, in line
BROADCAST_WINDOWS = 1_000_000

SPACES = r"[\s ]+"
UNITS = ("km|cm|mm|m|kg|mg|g|lb|lbs|oz|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|"
         "meters?|metres?|feet|inch|inches|pounds?|grams?|liters?|litres?|dollars?|euros?|cents?|percent|degrees?")


def _words(text: Column) -> Column:
    return F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))), " ")


def _template(text: Column) -> Column:
    """The text with one-word placeholders, so that its words line up with the original's."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))
    # A capital that starts no sentence is a name.
    named = F.regexp_replace(spaced, r"(?<=[^.!?:] )\p{Lu}[\p{L}'-]*", "\u0001")
    counted = F.regexp_replace(named, r"[0-9]+(?:[.,][0-9]+)*", "\u0002")
    return F.lower(F.regexp_replace(counted, rf"(?<=\u0002 ?)(?:{UNITS})\b", "\u0003"))


def _places(words: Column) -> Column:
    """Where windows of the word array start.

    To be exploded with ``explode_outer``: the inner kind adds a filter that
    would compute the word array anew.
    """
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))))


def _window(words: Column, at: Column, plain: bool) -> Column:
    """Hash of one window; plain words and templates never share one."""
    return F.xxhash64(F.lit(plain), *[F.get(words, at + k) for k in range(WINDOW)])


def _hashed(texts: DataFrame) -> DataFrame:
    """One row per window of ``template`` and ``words``, with its place ``at`` and both hashes."""
    at = F.col("at")
    return texts.withColumn("at", F.explode_outer(_places(F.col("words")))) \
        .withColumn("slotted", _window(F.col("template"), at, False)) \
        .withColumn("plain", _window(F.col("words"), at, True))


def _is_slot(word: Column) -> Column:
    return word.rlike("[\u0001\u0002\u0003]")


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """One row per contaminated document and benchmark item: ids, ``cover`` and ``verbatim``.

    ``cover`` is the share of the item's windows found in line, ``verbatim``
    whether all slots hold the item's own values, in any letter case. Items of
    three to five words count where all their words stand in a row; one or two
    words say nothing about their source. Null and empty texts match nothing;
    repeated rows count once.
    """
    template, words = F.split(_template(F.col(text_col)), " ").alias("template"), _words(F.col(text_col)).alias("words")
    items = benchmark.select(F.col(item_col).alias("item"), template, words)
    own = _hashed(items).where(F.col("at").isNotNull())
    literal = F.filter(F.slice("template", F.col("at") + 1, WINDOW), lambda w: ~_is_slot(w))
    windows = own.where(F.size(literal) >= MIN_LITERALS) \
        .select("item", F.lit(False).alias("plain"), "at", F.col("slotted").alias("hash")) \
        .union(own.select("item", F.lit(True), "at", "plain")).distinct()
    sizes = windows.groupBy("item").agg(F.count_if("plain").alias("all_plain"),
                                        F.count_if(~F.col("plain")).alias("all_slotted"))
    known = F.broadcast(windows) if windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS else windows
    found = _hashed(documents.select(F.col(id_col).alias("doc"), template, words)) \
        .select("doc", F.col("at").alias("place"), F.explode_outer(F.array("slotted", "plain")).alias("hash")) \
        .join(known, "hash")
    lines = found.groupBy("doc", "item", (F.col("place") - F.col("at")).alias("shift")) \
        .agg(F.countDistinct(F.when(F.col("plain"), F.col("at"))).alias("plain"),
             F.countDistinct(F.when(~F.col("plain"), F.col("at"))).alias("slotted"),
             F.min("at").alias("first"), F.max("at").alias("last")).join(sizes, "item") \
        .withColumn("plain", F.col("plain") / F.col("all_plain")) \
        .withColumn("slotted", F.coalesce(F.try_divide("slotted", "all_slotted"), F.lit(0.0))) \
        .withColumn("cover", F.greatest("plain", "slotted")).where(F.col("cover") >= MIN_COVER)
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    aligned = lines.join(items, "item").join(texts, "doc").withColumn("doc_words", _words(F.col("doc_text")))
    places = F.filter(F.sequence("first", F.col("last") + WINDOW - 1),
                      lambda p: _is_slot(F.get(F.col("template"), p)))
    pairs = F.array_distinct(F.transform(places, lambda p: F.struct(
        F.get(F.col("words"), p).alias("ours"), F.get(F.col("doc_words"), p + F.col("shift")).alias("theirs"))))
    slots = aligned.select("doc", "item", "plain", "cover", pairs.alias("pairs"))
    agree = F.size(F.array_distinct(F.col("pairs.ours"))) == F.size("pairs")
    same = F.forall("pairs", lambda p: p["ours"].eqNullSafe(p["theirs"]))
    found = slots.where((F.col("plain") >= MIN_COVER) | agree).select("doc", "item", "cover", same.alias("verbatim"))
    short = items.where(F.size("words").isin(*SHORT_ITEMS)).select("item", "words")
    if not short.isEmpty():
        found = found.unionByName(_whole_items(documents.select(F.col(id_col).alias("doc"), words), short))
    return found.groupBy("doc", "item").agg(F.max("cover").alias("cover"), F.max("verbatim").alias("verbatim")) \
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "cover", "verbatim")


def _whole_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold all ``words`` of a short item in a row."""
    def runs(n: int) -> Column:
        last = F.size("words") - n + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda at: F.slice("words", at, F.lit(n))))

    every = F.flatten(F.array_compact(F.array(*map(runs, SHORT_ITEMS))))
    return documents.select("doc", F.explode_outer(every).alias("words")).join(items, "words") \
        .select("doc", "item", F.lit(1.0).alias("cover"), F.lit(True).alias("verbatim"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    A document is known by its id and text together, so null and repeated ids are judged by their own text.
    """
    key = free_name(documents, "key")
    keyed = documents.withColumn(key, F.xxhash64(id_col, text_col))
    leaked = find_leaks(keyed, benchmark, key, text_col).select(key).distinct()
    return keyed.join(leaked, key, "left_anti").select(*documents.columns)
