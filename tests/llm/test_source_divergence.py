"""Source comparison against a plain version, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from touchline.llm import source_divergence

SCHEMA = "text string, lang string, source string, n int, value string, digest string"


def plain_audit(rows, min_docs, top):
    """Every group's ranked items from dictionaries of counts."""
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in rows:
        group = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add(group)
        uses[group].update(terms)
        docs[group[0]].update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((uses[g] for g in groups if g[0] == lang), Counter())

        def shares(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // size for t in kept}

        own, all_of_lang = shares(uses[lang, source]), shares(whole)
        far = {"pair": [], "term": []}
        for other in (s for name, s in groups if name == lang and s != source):
            theirs = shares(uses[lang, other])
            far["pair"].append((-sum((own[t] - theirs[t]) ** 2 // (own[t] + theirs[t]) for t in kept), other.encode()))
        for t in kept:
            p, q = own[t], all_of_lang[t]
            if uses[lang, source][t] and p > q:
                far["term"].append((-((p - q) ** 2 // (p + q)), t.encode()))
        for part, items in far.items():
            for rank, (value, item) in enumerate(sorted(items)[:None if part == "pair" else top], 1):
                found.add((lang, source, part, item.decode(), -value, rank))
    return found


def made_up_rows(count=150):
    draw = random.Random(8)
    words = [a + b for a in "Ka te ñu Ω lo".split() for b in "m s t é-x".split()]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 9))), draw.choice(["aa", "bb", None]),
             draw.choice(["hot"] * 6 + ["s1", "s2", None]), 1, "own", "own") for _ in range(count)]
    return [*rows, (None, "aa", "silent", 1, None, None), ("only one", "cc", "alone", 1, None, None), rows[0], rows[0]]


def test_sources_agree_with_a_plain_count(spark):
    rows = made_up_rows()
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=8, top_terms=4).collect()
    assert {tuple(r) for r in found} == plain_audit(rows, 8, 4) and len(found) == len(set(found))


def test_terms_that_share_a_digest_are_told_apart(spark):
    rows = made_up_rows()
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=8, top_terms=4,
                                            digest=lambda term: F.xxhash64(term) % 4)
    assert {tuple(r) for r in found.collect()} == plain_audit(rows, 8, 4)


def test_no_documents_have_no_sources(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 7)
    text = "Abc, défgh-ijklmnop 12 q".encode()
    assert sum(source_divergence._terms(text), []) == [b"abc", "défgh".encode(), b"ijklmnop", b"q"]


def test_shares_stay_exact_for_very_frequent_terms(spark):
    count, size = 10 ** 15 + 7, 3 * 10 ** 15 + 1
    row = spark.createDataFrame([(count, size, 5)], "n bigint, size bigint, kinds bigint")
    share = source_divergence._share(F.col("n"), F.col("size"), F.col("kinds"))
    assert row.select(share).first()[0] == 1 + 10 ** 9 * (count + 2) // (size + 10)
