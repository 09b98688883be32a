"""Quality rules: a table of thresholds compiled into one projection.

Each measure is a built-in column expression over the text (word and line
arrays, window hashes, character counts); each rule bounds the ratio of two
measures. Nothing leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "on", "be", "at", "by", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein",
    "le", "la", "les", "et", "des", "un", "une", "est", "que", "qui", "dans", "pour", "par", "sur", "pas", "elle",
    "el", "los", "las", "y", "en", "de", "del", "se", "por", "con", "no", "una", "para", "su", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text if ``low <= measure / per <= high``; a text where ``per`` is zero passes."""

    name: str
    measure: str
    per: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("mean word length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols per word", "n_symbols", "n_words", high=0.1),
    Rule("stop words per word", "n_stop_words", "n_words", low=0.02),
    Rule("text in repeated lines", "dup_line_chars", "line_chars", high=0.3),
    Rule("exclamation marks per word", "n_shouts", "n_words", high=0.5),
)

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows


def _present(parts: Column) -> Column:
    return F.filter(parts, lambda part: part != "")


def _repeat_words(placed: Column) -> Column:
    """Words inside three-word windows that occur twice or more; each word counts once.

    ``placed`` must be a column, not an expression: the lambdas look at its
    neighbours, and would compute an expression anew for every element.
    """
    again = F.filter(placed, lambda x, k: F.coalesce(F.get(placed, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False)))
    # A window adds the words up to the next repeated window, three at most.
    return F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("before")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["before"])).alias("n"), i.alias("before")),
        lambda acc: acc["n"])


def measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the measures in one struct column ``_m``. A null text measures as an empty one.

    The one-element explode keeps filters on measures above it: pushed below,
    they would put whole expressions in place of the array columns.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, hashes = F.col("_words"), F.col("_hashes")
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))) \
        .otherwise(F.array().cast("array<bigint>"))
    # Sorting hashes with their positions brings equal windows together; most texts have none and skip it.
    placed = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    lines = F.col("_lines")
    return documents \
        .withColumn("_words", _present(F.split(text, SPACES))) \
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))) \
        .withColumn("_hashes", windows) \
        .withColumn("_placed", placed) \
        .withColumn("_m", F.explode(F.array(F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            F.length(F.array_join(lines, "")).cast("bigint").alias("line_chars"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            (F.length(F.array_join(lines, "")) - F.length(F.array_join(F.array_distinct(lines), "")))
            .cast("bigint").alias("dup_line_chars"),
            F.coalesce(_repeat_words(F.col("_placed")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("bigint").alias("n_shouts"))))) \
        .drop("_words", "_lines", "_hashes", "_placed")


def passes(measure: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        value, per = measure[rule.measure], measure[rule.per]
        if rule.low > 0:
            verdict = verdict & (value >= per * F.lit(rule.low))
        if rule.high != float("inf"):
            verdict = verdict & (value <= per * F.lit(rule.high))
    return verdict


def judge_quality(documents: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``_m`` (the measures), ``_failed`` (too short or repetitive) and ``_kept``.

    Null and empty texts have no words and fail. Repeated rows are judged
    each on their own. Column names starting with an underscore are reserved.
    """
    m = F.col("_m")
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED)
    return measures(documents, text_col).withColumn("_failed", failed) \
        .withColumn("_kept", ~F.col("_failed") & passes(m, rules))


def keep_good(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only, whatever these are called."""
    whole = documents.select(F.struct(*documents.columns).alias("row"), F.col(text_col).alias("text"))
    return judge_quality(whole, "text").where("_kept").select("row.*")
