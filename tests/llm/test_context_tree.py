"""Language-model scores against a recursive version, on texts made up for the tests."""

from collections import Counter, defaultdict
from functools import cache
from math import exp, lgamma, log, log10, pi

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import context_tree

TEXTS = [None, "", "Hello there", "hello  World\n" * 5, "abc abd abe é ü", "xyz " * 30, "hello there you", None, "HELLO", " "]
SCHEMA = "doc_id string, text string, block string, n string"


def plain_scores(training, texts, depth=context_tree.DEPTH):
    """Log probability (base 10) of each text, from the textbook recursion over context nodes."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        padded = b"\xff" * depth + text + b"\xfe"
        for i in range(depth, len(padded)):
            for k in range(8):
                yield padded[i - depth:i], padded[i] >> 8 - k | 1 << k, padded[i] >> 7 - k & 1

    for text in training:
        for context, earlier, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[depth - d:], earlier][bit] += 1
                if d:
                    longer[context[depth - d + 1:], earlier].add((context[depth - d:], earlier))

    def estimated(node):
        zeros, ones = counts[node]
        return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)

    @cache
    def weighted(node):
        own, below = estimated(node), sum(map(weighted, longer[node]))
        top = max(own, below)
        return own if len(node[0]) == depth else log(0.5) + top + log(exp(own - top) + exp(below - top))

    def chance(context, earlier, bit, d=0):
        node = context[depth - d:], earlier
        if node not in counts:
            return 0.5
        here = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
        stop = 1 if d == depth else exp(log(0.5) + estimated(node) - weighted(node))
        return here if d == depth else stop * here + (1 - stop) * chance(context, earlier, bit, d + 1)

    return [sum(log10(chance(*step)) for step in decisions(text)) for text in texts]


def test_scores_agree_with_the_recursion(spark):
    docs = spark.createDataFrame([(str(i), t, "own", None) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = sorted(context_tree.score_texts(docs, F.col("doc_id").cast("int") % 3 != 2).collect())
    texts = [(t or "").lower().encode() for t in TEXTS]
    training = [t for i, t in enumerate(texts) if i % 3 != 2]
    assert [r.score for r in rows] == pytest.approx(plain_scores(training, texts), abs=1e-6)
    tokens = [[*t.split(), ""] for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 3 != 2 for w in t)
    size = known.total()
    for row, own, text in zip(rows, tokens, texts):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(known[w] > 0 for w in own), size)
        assert row.base_score == pytest.approx(sum(log10((known[w] + 1) / (size + len(known) + 1)) for w in own))
        assert row.bits_per_byte == pytest.approx(-row.score / log10(2) / (len(text) + 1))


def test_without_training_texts_every_bit_is_even(spark):
    docs = spark.createDataFrame([("a", "four", None, None), ("b", None, None, None)], SCHEMA)
    rows = sorted(context_tree.score_texts(docs, F.lit(None).cast("boolean")).collect())
    assert [(r.bits_per_byte, r.base_score, r.n_known) for r in rows] == [(pytest.approx(8), 0, 0), (pytest.approx(8), 0, 0)]
    assert context_tree.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_small_blocks_give_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame([(str(i), f"{t} {i % 7}", None, None) for i, t in enumerate(TEXTS * 9)], SCHEMA)
    whole = sorted(context_tree.score_texts(docs, F.col("doc_id") > "3").collect())
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 100)
    small = sorted(context_tree.score_texts(docs, F.col("doc_id") > "3").collect())
    assert [r.score for r in small] == pytest.approx([r.score for r in whole])
    assert [r[:4] for r in small] == [r[:4] for r in whole]


def test_long_texts_are_scored_in_pieces(monkeypatch):
    texts = [(t or "") * 3 for t in TEXTS]
    docs = pa.table({"id": range(len(texts)), "text": texts, "trained": [False] * len(texts)})
    (_, windows, real), = context_tree._windows([t.lower().encode() for t in texts])
    distinct = np.unique(windows[real])
    words = sorted({w for t in texts for w in t.lower().encode().split()})
    values = pa.table({"window": pa.array([*distinct.tolist(), *[None] * len(words)], pa.int64()),
                       "word": pa.array([*[None] * len(distinct), *words], pa.binary()),
                       "value": [*np.linspace(-3, -1, len(distinct)), *range(1, len(words) + 1)]})
    whole = context_tree._score_block(docs, values).to_pydict()
    monkeypatch.setattr(context_tree, "PIECE", 7)
    pieces = context_tree._score_block(docs, values).to_pydict()
    assert pieces["score"] == pytest.approx(whole["score"]) and pieces["n_known"] == whole["n_known"]
    assert pieces["word_score"] == pytest.approx(whole["word_score"])


def test_documents_are_compressed_for_the_shuffle(monkeypatch):
    monkeypatch.setattr(context_tree, "PIECE", 50_000)
    draw = np.random.default_rng(1)
    texts = ["".join(map(chr, draw.choice([*range(97, 113)], 2000))) for _ in range(100)] + [""]
    docs = pa.record_batch({"id": range(101), "text": texts, "trained": [True, *[False] * 100], "block": [5] * 40 + [7] * 61})
    packed = pa.Table.from_batches(context_tree._packed(iter([docs, docs.slice(0, 0)])))
    assert packed["block"].to_pylist() == [5, 5, 7, 7, 7, 7]
    assert context_tree._unpacked(packed).to_pylist() == docs.to_pylist()
    assert packed.nbytes < 0.6 * sum(map(len, texts))
