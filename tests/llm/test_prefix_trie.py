"""The trie of conversations against a plain dictionary of openings.  All turns are made up."""

import hashlib
import random
import re

import pytest

from flightlens.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(turns, ids):
    """Every node by brute force: the openings of all conversations."""
    paths = {c: [] for c in ids}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            paths.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(p)) for c, p in paths.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        words = [len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n in below]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        rows.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                len(childless),
                sum((len(members[n]) - 1) * w for n, w in zip(below, words, strict=True)),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def found(spark, turns, ids=(), **options):
    table = spark.createDataFrame(turns, TURNS)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    rows = [tuple(r) for r in prefix_trie.conversation_trie(table, listed, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shards", [1, 8, 60])
def test_equals_all_openings(spark, shards, monkeypatch):
    rng = random.Random(shards)
    monkeypatch.setattr(prefix_trie, "RUN", 40)  # several runs of ids for a popular end
    turns = []
    for conv in rng.sample(range(10_000), 150):
        same = rng.random() < 0.4  # a large group of equal conversations
        for turn in range(3 if same else rng.randrange(1, 6)):
            text = "hello there" if same else rng.choice(["a b", "c", "", None, "d  e\nf", "é"])
            turns.append((conv, turn, "user" if same else rng.choice(["user", None, ""]), text, "x"))
    rng.shuffle(turns)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = found(spark, turns, (20_000, 20_001, turns[0][0]), turns_per_shard=10**9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == plain_trie(turns, (20_000, 20_001))


def test_odd_turns(spark):
    long = [(7, n, "user", f"turn {n}", "") for n in range(300)]
    turns = [
        (1, None, "user", "first", ""),  # a turn without number comes first
        (1, 0, "user", "second", ""),
        (2, 5, "user", "first", ""),
        (2, 5, "user", "first", ""),  # repeated rows are turns of their own
        (None, 0, "user", "of no conversation", ""),
        (3, 0, "us", "erfirst", ""),  # role and text are not run together
        (4, 0, None, None, ""),
        (5, 0, "", "", ""),
        (-6, 0, "user", "word " * 50_000, ""),
    ]
    turns += long + [(8, *t[1:]) for t in long[:-1]]
    got = found(spark, turns)
    assert got == plain_trie(turns, ())


def test_no_conversations(spark):
    assert found(spark, []) == set()
    assert found(spark, [(None, 1, "user", "x", "")]) == set()
    assert found(spark, [], (3, 2)) == plain_trie([], (3, 2))
