"""The conversation trie against a plain one, on chat turns made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pyarrow as pa

from touchline.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, n_convs int"


def plain_trie(rows):
    """Nodes as tuples of turns, each with the list of its members."""
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        shared = zlib.crc32(str(c).encode()) % 9
        rebuilt = tuple(own.get(c - c % 5, [])[:shared] + turns[shared:])
        ends[rebuilt].append(c)
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(c)

    def row(node):
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        return (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())

    return sorted(map(row, members), key=repr)


def trie(spark, rows):
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    return sorted(map(tuple, prefix_trie.prefix_trie(*prefix_trie.rebuild_openings(turns)).collect()), key=repr)


def test_trie_agrees_with_a_plain_one(spark):
    draw = random.Random(4)
    rows = [(c, draw.choice([None, *range(12)]), draw.choice(["user", None]), draw.choice(["hé", "yes", "", None]), "own", 0)
            for c in draw.sample(range(70), 45) for _ in range(draw.randint(1, 11))]
    rows += [(c, 0, "user", "the same", None, None) for c in range(100, 160)]  # many equal conversations
    rows += [(None, 1, "user", "of no conversation", None, None), rows[0], rows[0]]
    assert trie(spark, rows) == plain_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert trie(spark, []) == []


def test_one_turn_that_is_not_rebuilt_leaves_only_the_root(spark):
    # The checksum of 11 takes at least one turn from conversation 10, which is missing.
    assert zlib.crc32(b"11") % 9 > 0
    assert [r[:7] for r in trie(spark, [(11, 0, "user", "gone", None, None)])] == [(11, 0, None, 1, 0, 1, 0)]


def test_a_long_list_of_ends_is_hashed_in_runs(monkeypatch):
    monkeypatch.setattr(prefix_trie, "LIST_IDS", 3)
    rows = [(1, 2, i) for i in range(8)] + [(1, 3, 9)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("kx", "ky", "conv_id"), r)) for r in part])
               for part in (rows[:5], rows[5:])]
    runs = list(prefix_trie._joined_ids(iter(batches)))
    assert [r["ids"][0].as_py() for r in runs] == ["0,1,2", "3,4,5", "6,7", "9"]
    assert [r["ends_sha256"][0].as_py() for r in prefix_trie._hashed_lists(iter(runs))] == [
        hashlib.sha256(ids).hexdigest() for ids in (b"0,1,2,3,4,5,6,7", b"9")]
