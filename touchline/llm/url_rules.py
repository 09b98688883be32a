"""URL filter: glob rules matched by one bit-parallel automaton.

Every rule's characters take consecutive bits of a multiword mask. One step
of the Shift-And recurrence advances all rules at once by one character of
the address, for a whole batch of addresses in numpy; ``*`` is a self-loop on
the position before it and ``?`` a position that every character fits.

Rules are matched against ``.host#path``: neither part can hold ``#``, so a
rule on a host and its subdomains is the glob ``*.host#/path*``. Listed rules
see the path as written. General patterns see the canonical address: in lower
case, percent-encoding resolved, repeated slashes and dot segments removed, so
that no spelling hides a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


JUDGED_ROWS = 2000
STATE_WORDS = 2_000_000  # of the masks simulated together, 16 MB


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a glob over ``.host#path``; ``name`` marks a listed rule, None a general pattern.

    General patterns are written in lower case.
    """

    pattern: str
    verdict: str
    name: str | None = None


def listed_rule(verdict: str, address: str) -> Rule:
    """A rule such as ``example.net/en/``: the host, its subdomains, and paths that start so."""
    host, slash, path = address.partition("/")
    return Rule(f"*.{host}#{slash}{path}*", verdict, address)


LISTED_RULES = (
    listed_rule("block", "net/"),
    listed_rule("allow", "example.net/en/"),
    listed_rule("block", "example.com/de/"),
    listed_rule("allow", "org/fr/"),
)

# Hosts and paths of gambling, pharmacy, link-farm and advertising sites.
GENERAL_RULES = tuple(Rule(pattern, "block") for pattern in (
    "*casino*", "*free-bets*", "*-bets.*", "*poker*", "*jackpot*", "*cheap-pills*", "*-pills.*", "*viagra*",
    "*spam-*", "*-spam*", "*link-farm*", "*.ads.*#*", "*.ads-*#*", "*.adserver*#*", "*-track.*#*", "*.tracker.*#*",
    "*.porn*#*", "*.xxx#*", "*payday-loan*", "*#*/click?php*",
))


def read_rules(spark: SparkSession, path: str) -> tuple[Rule, ...]:
    """Rules from a text file, one a line: ``block`` or ``allow``, a space, and an address or pattern.

    ``block example.com/de/`` is a listed rule; with a ``*`` or ``?``, as in
    ``allow *.edu#*casino*``, it is a general pattern. Empty lines and those
    that start with ``#`` are skipped; any other line is an error.
    """
    rules = []
    for (line,) in spark.read.text(path).collect():
        verdict, _, target = line.strip().partition(" ")
        if not verdict or verdict.startswith("#"):
            continue
        if verdict not in ("allow", "block") or not target.strip():
            raise ValueError(f"no rule: {line!r}")
        target = target.strip()
        is_glob = "*" in target or "?" in target
        rules.append(Rule(target.lower(), verdict) if is_glob else listed_rule(verdict, target))
    return tuple(rules)


def canonical(host: str, path: str) -> str:
    """The address that general patterns see."""
    for _ in range(3):  # encoded more than once to get past filters
        plain = unquote(path)
        if plain == path:
            break
        path = plain
    parts: list[str] = []
    for part in path.split("/"):
        if part == ".." and parts:
            parts.pop()
        elif part not in ("", ".", ".."):
            parts.append(part)
    end = "/" if path.endswith("/") and parts else ""
    return f".{unquote(host).rstrip('.').lower()}#{'/' if path else ''}{'/'.join(parts).lower()}{end}"


class GlobAutomaton:
    """All globs of a list, simulated together."""

    def __init__(self, patterns: list[str]):
        self.always = np.array([not p.strip("*") and p != "" for p in patterns], bool)
        literals = [p.replace("*", "") for p in patterns]
        bits = max(1, sum(map(len, literals)))
        self.words = (bits + 63) // 64
        self.alphabet = np.array(sorted({ord(c) for c in "".join(literals)} - {ord("?")}), np.uint32)
        # Row 0 is for characters in no rule: only "?" positions fit them.
        self.fits = np.zeros((len(self.alphabet) + 1, self.words), np.uint64)
        self.first, self.floating, self.stay = (np.zeros(self.words, np.uint64) for _ in range(3))
        self.last = np.full(len(patterns), -1)
        at = 0
        for i, pattern in enumerate(patterns):
            start = at
            for k, c in enumerate(pattern):
                if c == "*":
                    if at > start:
                        self._set(self.stay, at - 1)
                    continue
                if at == start:
                    self._set(self.first, at)
                    if k:
                        self._set(self.floating, at)
                rows = range(len(self.fits)) if c == "?" else [1 + int(np.searchsorted(self.alphabet, ord(c)))]
                for row in rows:
                    self._set(self.fits[row], at)
                at += 1
            if at > start:
                self.last[i] = at - 1

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def match(self, texts: list[str]) -> np.ndarray:
        """Boolean matrix: one row per text, one column per glob. An empty glob matches nothing."""
        at_once = max(1, STATE_WORDS // self.words)
        parts = [self._match(texts[i:i + at_once]) for i in range(0, len(texts), at_once)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.last)), bool)

    def _match(self, texts: list[str]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le"), np.uint32)
        place = np.searchsorted(self.alphabet, codes)
        known = np.take(self.alphabet, np.minimum(place, max(0, len(self.alphabet) - 1)), mode="clip") == codes \
            if len(self.alphabet) else np.zeros(len(codes), bool)
        classes = np.where(known, place + 1, 0)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(texts) else lengths
        state = np.zeros((len(texts), self.words), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for step in range(int(lengths[0]) if len(texts) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))  # texts longer than step
            now = state[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved = (moved & ~self.first) | (self.floating if step else self.first)
            state[:live] = (moved & self.fits[classes[begins[:live] + step]]) | (now & self.stay)
        out = np.zeros((len(texts), len(self.last)), bool)
        for i, bit in enumerate(self.last.tolist()):
            if bit >= 0:
                out[order, i] = (state[:, bit // 64] >> np.uint64(bit % 64)) & one == one
        return out | self.always


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or an address without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[Rule, ...] = LISTED_RULES + GENERAL_RULES) -> DataFrame:
    """One row per page: host, path, the listed rule that decided, and the verdict.

    The longest fitting listed rule wins (of equal ones the first). Without
    one the longest fitting general pattern decides, and without that the page
    is allowed.
    Null and malformed addresses have empty parts and are allowed. Repeated
    rows are judged each on their own; other columns are not read.
    """
    by_length = sorted((r for r in rules if r.name is not None), key=lambda r: -len(r.name))
    general = sorted((r for r in rules if r.name is None), key=lambda r: -len(r.pattern))
    names = np.array([r.name for r in by_length] + [None], object)
    verdicts = np.array([r.verdict for r in by_length] + [""], object)
    decided = np.array([r.verdict for r in general] + ["allow"], object)

    def first(hits: np.ndarray) -> np.ndarray:
        """Column of each row's first hit; the number of columns if there is none."""
        return np.column_stack([hits, np.ones(len(hits), bool)]).argmax(axis=1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, loose = (GlobAutomaton([r.pattern for r in some]) for some in (by_length, general))
        for batch in (b.slice(at, JUDGED_ROWS) for b in batches for at in range(0, b.num_rows, JUDGED_ROWS)):
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            listed = first(exact.match([f".{h}#{p}" for h, p in zip(hosts, paths)]))
            other = decided[first(loose.match([canonical(h, p) for h, p in zip(hosts, paths)]))]
            verdict = np.where(listed < len(by_length), verdicts[listed], other)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(names[listed].tolist(), pa.string()),
                 pa.array(verdict.tolist(), pa.string())], [id_col, "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    rows = pages.select(id_col, host.alias("host"), path.alias("path"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
