"""Secret scan: fixed patterns plus character Markov models.

Keys in assignments, access ids and long hexadecimal strings have shapes of
their own. Other credentials are only recognisable as strings that nobody
would write by hand: two first-order character models, one of random strings
and one of ordinary words and identifiers, score the parts of every token of
twelve characters or more, and the log-likelihood ratio decides.

Both models are trained from labelled samples. Random are generated strings
over the usual key alphabets; ordinary are the names in Python's standard
library. Tokens of the corpus itself join either side: random where a fixed
pattern matches, ordinary elsewhere.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from importlib import import_module

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.spans import SPANS_TYPE, Cover, Span, spans_array

KINDS = ("assign", "access", "hex", "markov")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Tokens the models judge. The look-behind keeps a short run from being tried again at each character.
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")

SHORT_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{4,}")

KEY_ALPHABETS = {
    "hexadecimal": "0123456789abcdef",
    "base 32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base 64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

IDENTIFIER_MODULES = ("builtins", "os", "socket", "errno", "signal", "logging", "threading", "unittest", "xml.dom.minidom",
                      "http", "http.server", "email.message", "zipfile", "subprocess", "datetime", "urllib.parse", "ssl")

SAMPLE_DOCS = 2000  # documents expected in the sample that teaches the models the corpus' own words
MIN_SCORE = 12.0  # nats by which the random model must win
MIN_DISTINCT = 5  # characters; rulers and repeated letters are no keys, while short random ones repeat some
SEPARATORS = "\n/_=+-."


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and non-overlapping per kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), True) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found


def transitions(tokens: Iterable[str]) -> np.ndarray:
    """How often each ASCII character follows each other one."""
    codes = np.frombuffer("\n".join(["", *tokens, ""]).encode("ascii", "replace"), np.uint8) & 127
    return np.bincount(codes[:-1].astype(np.int64) * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)


class StringModels:
    """Log-likelihood ratio of two first-order character models."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def fit(cls, secrets: list[np.ndarray], ordinary: list[np.ndarray], smoothing: float = 0.5) -> StringModels:
        """Train both models from the transitions of labelled samples.

        Samples of one label weigh the same, however large, so that prose
        does not drown identifiers. What stands beside a separator says
        nothing about a string.
        """
        logs = []
        for samples in (secrets, ordinary):
            held = [s for s in samples if s.sum()]
            size = max((int(s.sum()) for s in held), default=0)
            counts = sum(s * (size / s.sum()) for s in held) + np.full((128, 128), smoothing)
            logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        table = logs[0] - logs[1]
        for c in map(ord, SEPARATORS):
            table[c, :] = table[:, c] = 0
        return cls(table.astype(np.float32))

    def random_runs(self, tokens: list[str], least: float = MIN_SCORE) -> list[tuple[int, int, int]]:
        """Token number, start and end of the parts in a row that look most random, where they score enough.

        Parts lie between separators: a key in a path is found without the
        path, and one that holds separators is found whole.
        """
        if not tokens:
            return []
        text = "\n" + "\n".join(tokens)
        codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8) & 127
        steps = np.append(self.table[codes[:-1], codes[1:]], np.float32(0)).astype(np.float64)
        cuts = np.flatnonzero(np.isin(codes, [ord(c) for c in SEPARATORS]))
        sums, lines = np.add.reduceat(steps, cuts), codes[cuts] == ord("\n")
        of = np.cumsum(lines) - 1
        ends, begins = np.append(cuts[1:], len(codes)), np.flatnonzero(lines)
        found = []
        for token in np.flatnonzero(np.bincount(of, np.maximum(sums, 0)) >= least).tolist():
            first, last = begins[token], begins[token + 1] if token + 1 < len(begins) else len(cuts)
            best = (0.0, 0, 0)
            score, start = 0.0, first
            for part in range(first, last):
                if score <= 0:
                    score, start = 0.0, part
                score += sums[part]
                best = max(best, (score, cuts[start] + 1, ends[part]), key=lambda b: b[0])
            if best[0] >= least:
                found.append((token, int(best[1] - cuts[first] - 1), int(best[2] - cuts[first] - 1)))
        return found


def random_strings(count: int = 2000, seed: int = 7) -> list[str]:
    """Generated samples labelled random, spread over the key alphabets."""
    draw = random.Random(seed)
    alphabets = list(KEY_ALPHABETS.values())
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=draw.randint(20, 64))) for i in range(count)]


def library_names(modules: Iterable[str] = IDENTIFIER_MODULES) -> list[str]:
    """Names defined by modules and their classes: constants, functions, classes, in every usual style."""
    found: set[str] = set()
    for module in map(import_module, modules):
        found.update(dir(module))
        for value in vars(module).values():
            if isinstance(value, type):
                found.update(dir(value))
    return sorted(found)


def _sampled_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transitions in tokens that a fixed pattern covers, and in all others."""
    counts = np.zeros((2, 128, 128), np.int64)
    for batch in batches:
        tokens: tuple[list[str], list[str]] = ([], [])
        for text in batch.column(0).to_pylist():
            free = Cover(base_spans(text) + [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)])
            for token in SHORT_TOKEN.finditer(text):
                tokens[free.leaves(token.start(), token.end())].append(token[0])
        counts += [transitions(t) for t in tokens]
    kept = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(counts.reshape(-1)[kept])], ["cell", "n"])


def fit_models(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               sample_docs: int = SAMPLE_DOCS) -> StringModels:
    """Models fitted on about ``sample_docs`` documents, drawn by a hash of their id.

    The sample is counted where it lies; at most two tables of 128 by 128
    numbers reach the driver.
    """
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = documents.where(F.col(text_col).isNotNull() & (chance * documents.count() < sample_docs)).select(text_col)
    counts = np.zeros(2 * 128 * 128, np.int64)
    for cell, n in sample.mapInArrow(_sampled_transitions, "cell bigint, n bigint").groupBy("cell").sum("n").collect():
        counts[cell] = n
    covered, ordinary = counts.reshape(2, 128, 128)
    return StringModels.fit([transitions(random_strings()) + covered], [transitions(library_names()), ordinary])


def scan_texts(texts: list[str | None], models: StringModels) -> list[list[Span]]:
    """All spans of each text, by start, then by kind as listed in KINDS."""
    rows: list[list[Span]] = []
    tokens: list[str] = []
    places: list[tuple[int, int]] = []
    for text in texts:
        text = text or ""
        found = base_spans(text)
        long_tokens = list(LONG_TOKEN.finditer(text))
        if any(m.end() - m.start() >= 24 for m in long_tokens):
            found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)]
        for m in long_tokens:
            tokens.append(m[0])
            places.append((len(rows), m.start()))
        rows.append(found)
    covers: dict[int, Cover] = {}
    for token, a, b in models.random_runs(tokens):
        row, start = places[token]
        free = covers.setdefault(row, Cover(rows[row]))
        run = tokens[token][a:b]
        # Digits alone are numbers: of accounts, orders or moments.
        if len(set(run)) >= MIN_DISTINCT and not run.isdigit() and free.leaves(start + a, start + b):
            rows[row].append(("markov", start + a, start + b, False))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return [sorted(row, key=lambda s: (s[1], order[s[0]])) for row in rows]


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 models: StringModels | None = None) -> DataFrame:
    """One row per document: its id and the spans that look like secrets.

    Null and empty texts have no spans; repeated rows are scanned each on
    their own; other columns are not read. An empty table gives no rows.
    """
    fitted = models or fit_models(documents, id_col, text_col)
    table = fitted.table

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = StringModels(table)
        for batch in batches:
            spans = spans_array(scan_texts(batch.column(1).to_pylist(), own))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], [id_col, "spans"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, spans {SPANS_TYPE}")
