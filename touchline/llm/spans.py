"""Text spans as an array column, and the digests derived from them.

A span is a kind, a start and an end in code points (end exclusive), and
whether a fixed pattern found it (``base``) or a statistical model.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"

Span = tuple[str, int, int, bool]


def spans_array(rows: list[list[Span]]) -> pa.ListArray:
    """Arrow list column of one span list per row."""
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    flat = [span for row in rows for span in row]
    kinds, starts, ends, base = (list(part) for part in zip(*flat)) if flat else ([], [], [], [])
    values = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
         pa.array(base, pa.bool_())],
        ["kind", "start", "end", "base"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_base(spans: Column, kind: str) -> Column:
    """How many spans of ``kind`` the fixed patterns found."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas in the order held."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: Column) -> Column:
    """SHA-256 of the joined spans that the fixed patterns found."""
    return F.sha2(joined(F.filter(spans, lambda s: s["base"])), 256)


class Cover:
    """What a list of spans covers, for looking up many places in it."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end, _ in sorted(spans, key=lambda s: s[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def leaves(self, start: int, end: int) -> bool:
        """Whether no span overlaps ``start`` to ``end``."""
        after = bisect_right(self.ends, start)
        return after == len(self.ends) or end <= self.starts[after]
