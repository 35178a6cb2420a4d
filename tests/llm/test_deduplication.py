"""Near copies of documents and lines, against brute force over small texts made by the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm import line_dedup, near_dedup, similarity
from flightlens.llm.components import connected_components

COLUMNS = "doc_id long, text string, kept string, component long"


def groups(sets, similar):
    """The smallest member that each key reaches through similar sets."""
    least = {key: key for key in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if similar(sets[a], sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def made_texts(seed, base_words, copies, edits):
    """Random texts, each with some copies that have a few words replaced."""
    rng = random.Random(seed)
    texts = []
    for words in base_words:
        base = [f"w{rng.randrange(400)}" for _ in range(words)]
        for copy in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, edits) if copy else 0):
                own[rng.randrange(words)] = f"x{rng.randrange(10_000)}"
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return texts


def test_documents_equal_brute_force(spark):
    texts = made_texts(3, (60, 60, 90, 12, 5), 9, 5)
    texts += [None, "", " \n ", "one", "ONE", "one two", texts[0].upper(), texts[0]]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)]
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))}
    want = groups(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 85 * len(a | b))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, COLUMNS), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_documents_without_id_and_repeated_rows(spark):
    text = "the same few words in both of them"
    rows = [(None, text, "", 1), (4, text, "", 1), (4, text, "", 1), (None, "alone here", "", 1)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got if r.component_id) == [
        (-1, 4, False),
        (4, 4, True),
        (4, 4, True),
    ]
    assert [r.kept for r in got if r.component_id is None] == [True]
    assert near_dedup.near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0


def test_lines_equal_brute_force(spark):
    lines = made_texts(5, (14, 20, 30), 6, 2) + ["short one", "Short one", "", "é" * 40, "é" * 41]
    lines += ["好的。", "a", "  ", "好的。", "A", "  ", "all rights reserved.", "All rights reserved", "short ones"]
    texts = ["\n".join(lines[k : k + 4]) for k in range(0, len(lines), 4)] + [None, ""]
    placed = {
        (i, n): line.lower()
        for i, text in enumerate(texts)
        for n, line in enumerate((text or "").split("\n"))
        if line.strip()
    }
    sets = {k: {v[j : j + 8] for j in range(max(len(v) - 7, 1))} for k, v in placed.items()}
    want = groups(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    df = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(df).collect()}
    for i, text in enumerate(texts):
        left = None if text is None else "\n".join(
            line for n, line in enumerate(text.split("\n")) if want.get((i, n), (i, n)) == (i, n)
        )
        assert got[i].text == left
    assert line_dedup.without_repeated_lines(df.where("false")).count() == 0


def test_lines_of_groups_too_large_for_a_task(spark, monkeypatch):
    lines = made_texts(11, (30, 30, 40), 14, 7)
    df = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(lines)], COLUMNS)
    found = []
    for limit in (similarity.GROUP_SETS, 1):
        monkeypatch.setattr(similarity, "GROUP_SETS", limit)
        found.append({(r.doc_id, *r.lines) for r in line_dedup.repeated_lines(df).collect()})
    sets = {i: {t[k : k + 8] for k in range(len(t) - 7)} for i, t in enumerate(lines)}
    want = groups(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    assert found == [{(i, 0) for i in want if want[i] != i}] * 2


def test_similar_sets_around_another_one(spark):
    """The set that its bucket's others are compared with first is like none of them."""
    alike = list(range(20))
    sets = spark.createDataFrame([(1, alike), (2, [77, *alike[:9]]), (3, alike[1:])], "node long, elements array<long>")
    buckets = spark.createDataFrame([(5, 1, 3), (5, 2, 9), (5, 3, 3)], "bucket long, node long, weight long")
    found = similarity.similar_components(
        buckets,
        80,
        confirmed=lambda pairs: similarity.similar_sets(pairs, sets, 80),
        sets_of=lambda nodes: sets.join(nodes, "node"),
        size=F.size("elements"),
    )
    assert [tuple(r) for r in found.collect()] == [(3, 1)]


def test_links_of_a_group_are_fewer_than_its_sets():
    """Pairs grow with the square of a family, so only links that join its components come back."""
    rng = random.Random(4)
    base = rng.sample(range(2**62), 200)
    sets = {k: set(base[rng.randint(0, 25) : 200 - rng.randint(0, 25)]) | {k + 1} for k in range(60)}
    sets |= {k: set(rng.sample(base, 120)) for k in range(60, 80)}
    rows = {"group": [1] * 50 + [2] * 30, "node": list(sets), "component": list(sets)}
    batch = pa.record_batch(rows | {"elements": [list(s) for s in sets.values()]})
    parts = [batch.slice(0, 20), batch.slice(20, 45), batch.slice(65)]  # groups go on over batches
    links = pa.Table.from_batches(similarity._links_in_groups(80, iter)(iter(parts))).to_pylist()
    alike = {key: set() for key in sets}
    for link in links:
        alike[link["a"]].add((link["a"], link["b"]))
        alike[link["b"]].add((link["a"], link["b"]))
    want = {}
    for keys in (range(50), range(50, 80)):
        want |= groups({k: sets[k] for k in keys}, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    assert groups(alike, lambda a, b: bool(a & b)) == want
    assert len(links) == len(sets) - len(set(want.values()))


@pytest.mark.parametrize("percent", [80, 85])
def test_open_pairs_miss_no_similar_sets(spark, percent):
    """A large family just below the threshold, pairs around it, sizes from one up, and copies."""
    rng = random.Random(percent)
    sets = []
    for base_size, members, edits in ((120, 150, 16), (100, 40, 9), (60, 30, 8), (12, 30, 2), (3, 9, 1)):
        base = rng.sample(range(10**9), base_size)
        for _ in range(members):
            own = set(base) - set(rng.sample(base, rng.randint(edits // 2, edits)))
            own |= {rng.randrange(rng.choice([300, 10**9])) for _ in range(rng.randint(0, edits))}
            sets.append(own)
    # Elements are hashes, so they spread over all 64 bits.
    rows = [(k, k % 7, [(e * 0x9E3779B97F4A7C15) % 2**64 - 2**63 for e in own]) for k, own in enumerate(sets)]
    table = spark.createDataFrame(rows, "node long, component long, elements array<long>")
    found = similarity._open_pairs(
        table.select("node", "component"), lambda nodes: table.select("node", "elements").join(nodes, "node"), percent
    )
    found = {tuple(r) for r in found.collect()}
    want = {
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if a % 7 != b % 7 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert want and want <= found
    assert len(found) < 0.3 * len(sets) ** 2 / 2


def test_filed_sets_are_shuffled_once(spark, capsys):
    """They are several times larger than the texts, so each further shuffle would fill the disks."""
    table = spark.createDataFrame([(1, 1, [5, 6]), (2, 2, [5, 6])], "node long, component long, elements array<long>")
    similarity._open_pairs(table.select("node", "component"), lambda nodes: table, 80).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(element#") == 1


def test_similar_sets_are_paired_once():
    """They share many elements, so naming them at each would multiply the pairs."""
    rng = np.random.default_rng(8)
    shared = rng.integers(2**62, size=90)
    sets = [np.append(shared, rng.integers(2**62, size=own)) for own in range(12)]
    table = pa.record_batch({"node": range(12), "component": range(12), "elements": sets})
    entries = similarity._first_elements(80, np.full(similarity.SLOTS, 12, np.int32))(iter([table]))
    entries = pa.Table.from_batches(entries).sort_by("element")
    pairs = [p for b in similarity._pairs_in_groups(entries, 80) for p in zip(*b.to_pydict().values(), strict=True)]
    assert set(pairs) == set(itertools.combinations(range(12), 2))
    assert len(pairs) < 4 * 66


def test_sets_of_a_very_common_element_meet_in_small_groups():
    sets = 6 * similarity.BLOCK
    keys, entry = similarity._group_keys(np.full(sets, 77), np.arange(sets), np.full(sets, sets))
    groups, sizes = np.unique(keys, return_counts=True)
    assert len(groups) == 6 * 7 // 2 and sizes.max() < 2.2 * similarity.BLOCK
    of_set = [set(keys[entry == k]) for k in range(0, sets, sets // 40)]
    assert all(a & b for a, b in itertools.combinations(of_set, 2))


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(7, 7), (3, 2), (2, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {3: 2} | {k: 10 for k in range(11, 61)}
