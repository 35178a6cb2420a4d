"""Operators on single texts, against plain Python over rows made by the tests."""

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import (
    chat_formatting,
    decontamination,
    html_extraction,
    packing,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
)
from flightlens.llm.page_layouts import labelled_pages

DOCUMENTS = "doc_id long, text string, item_id long, length long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], DOCUMENTS)


def prose(rng, words):
    return " ".join(rng.choice("ab cd, ef. ghij Kl mno-p".split()) + str(rng.randrange(50)) for _ in range(words))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_benchmark_items_inside_long_documents(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (5, 12, 40, 200)] + ["too short", "", None]
    cut = items[2].split()
    texts = [f"{prose(rng, 3000)} {items[k].upper()}! {prose(rng, 900)}" for k in range(4)]
    texts += [" ".join(cut[4:]), " ".join(cut[20:]), "too short", "", None, prose(rng, 100)]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id long, text string, doc_id long")

    def shingles(text):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = {
        (i, k, len(item), len(item & doc))
        for i, doc in enumerate(map(shingles, texts))
        for k, item in enumerate(map(shingles, items))
        if item and 100 * len(item & doc) >= 80 * len(item)
    }
    docs = documents(spark, texts)
    assert {tuple(r) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == want
    clean = decontamination.without_benchmark_items(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {w[0] for w in want}
    assert decontamination.benchmark_matches(docs, benchmark.where("false")).count() == 0


def test_text_statistics_and_verdict(spark):
    rng = random.Random(2)
    good = [prose(rng, 80) for _ in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(12)]
    odd = [None, "", " \n", "a b\na b\n\n x", "one two " * 40, "é * # é"]
    texts = good + junk + odd
    labels = spark.createDataFrame(
        [(i, int(i < 60)) for i in range(72)] + [(None, 1), (5, None)], "doc_id long, quality int"
    )
    got = {r.doc_id: r for r in quality_rules.judged_documents(documents(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][1:6]) == want, text
        assert got[i].base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in range(60, 72))


def test_every_labelled_row_counts_for_the_threshold(spark):
    rng = random.Random(2)
    ids = [r.id for r in spark.range(72).orderBy(F.xxhash64("id")).collect()]
    texts = dict.fromkeys(ids)
    for i in ids[:60]:
        texts[i] = prose(rng, 80)
    for i in ids[60:]:
        texts[i] = " ".join(w.upper() + "!!" for w in prose(rng, 60).split())
    labels = spark.createDataFrame([(i, int(i in ids[:60])) for i in ids], "doc_id long, quality int")
    often = labels.where("quality = 1").crossJoin(spark.range(400)).select("doc_id", "quality")
    docs = documents(spark, [texts[i] for i in range(72)])
    judged = quality_rules.judged_documents(docs, often.union(labels)).collect()
    assert {r.doc_id for r in judged if r.kept} == set(ids[:60])


@pytest.mark.parametrize("kind", ["symbols", "long words", "repeated lines"])
def test_forest_tells_odd_texts_apart(kind):
    # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper, n_marks, n_echoes, n_lines
    clean = np.array([100, 500, 0, 0, 0, 8, 2, 1, 10.0])
    odd = clean.copy()
    place, value = {"symbols": (2, 19), "long words": (1, 1200), "repeated lines": (3, 6)}[kind]
    odd[place] = value
    rows = quality_rules._features(np.array([clean] * 190 + [odd] * 10))
    scores = quality_rules.Forest.fitted(rows).scores(rows)
    assert scores[190:].min() > scores[:190].max()


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [prose(rng, rng.choice((1, 9, 60, 300))) for _ in range(80)]
    texts += [None, "", "É, ΣΑΣ l'été <|endoftext|> x\ty\x1cz", prose(rng, 900)]
    path, capacity = tokenizer_file("word_bpe_49k.json"), 256
    encoder = Tokenizer.from_file(path)
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = packing.packed_documents(documents(spark, texts), path, capacity).collect()
    for i, own in ids.items():
        pieces = [own[k : k + capacity] for k in range(0, len(own), capacity)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == [
            (k, k * capacity, len(p), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for k, p in enumerate(pieces)
        ]
    by_sequence = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    sequences = [list(g) for _, g in itertools.groupby(by_sequence, key=lambda r: r.sequence_id)]
    for own in sequences:
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert own[-1].offset + own[-1].length <= capacity
    assert len(sequences) <= -(-sum(map(len, ids.values())) // capacity) + 1
    assert packing.packed_documents(documents(spark, ["x"]).where("false"), path).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(4)
    texts = [None, "", *("é" * rng.randrange(60) for _ in range(500))]
    rows = sorted(sharding.balanced_shards(documents(spark, texts), 7).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 8 for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    share = sum(r.size for r in rows) / 7
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - share) <= max(r.size for r in rows)
    assert sharding.balanced_shards(documents(spark, ["x"]).where("false")).count() == 0


def test_token_counts_equal_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    pieces = [("▁", -2.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("▁a", -5.0), ("▁▁", -1.0), ("bab", -8.5), ("aba", -9.0)]
    counter = token_counts.UnigramCounter(pieces)
    tokenizer = Tokenizer(models.Unigram([("<unk>", -10.0), *pieces], 0, False))
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices("ab ", k=rng.randrange(1, 12)))
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text
    assert counter.count("") == 0
    assert counter.count("é") == 1 + 2  # a blank, then two bytes


def test_main_text_of_held_out_layouts():
    model = html_extraction.fitted_model(labelled_pages(300))
    wrong = total = 0
    for page, labels in labelled_pages(150, seed=99):
        found = model.labels(html_extraction.leaf_blocks(page))
        wrong += sum(a != b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert wrong <= 0.02 * total
    # A page made up for this test, with unclosed tags and text that looks like markup.
    page = (
        "<title>no</title><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>one\n <b>two"
        "<br>three<p>four&nbsp;five<script>if (a<b) '</p>'</script><div class='ad'>Buy</div></article>"
        "<div id=comments><p>First!</p></div><!-- <p>x"
    )
    assert html_extraction.main_text(page, model) == "A & B\n\none two three\n\nfour five"
    assert html_extraction.main_text(None, model) == ""


def luhn(text):
    digits = [int(d) for d in re.findall("[0-9]", text)][::-1]
    doubled = [2 * d - 9 * (d > 4) for d in digits[1::2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


STRICT = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda t: all(int(p) <= 255 for p in t.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", luhn),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(re.findall("[0-9]", t)) <= 15),
]


def test_personal_data(spark):
    # Addresses and numbers made up for this test.
    texts = [
        "mail jo.do@mail.example.org, or a@b.co@d.ef",
        "from 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 and 4111111111111112",
        "id 7536784127813050 4111111111111111 more",
        "é +1 (555) 010-9999, +12",
        "clean words only", "", None,
    ]
    got = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern, valid) in enumerate(STRICT)
            for m in re.finditer(pattern, text or "")
            if valid(m[0])
        ]
        spans = [span for _, _, span in sorted(found)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert set(spans) <= set(got[i].spans.split(","))
    assert got[3].spans == "card:20:36"  # next to another number; the strict pattern takes both
    assert [got[i].spans for i in (5, 6, 7)] == ["", "", ""]


def test_preference_examples(spark):
    # Chat turns made up for this test.
    turns = [("system", "Be kind."), ("user", "Hi <|end|>"), ("assistant", "Hello!")]
    other = [*turns[:2], ("assistant", "What?"), ("user", "Sorry"), ("assistant", None)]
    pairs = [(1, turns, other), (2, turns, turns), (3, turns[:2], turns), (4, None, turns[:1])]
    kind = "array<struct<role string, text string>>"
    df = spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")
    got = {r.pair_id: r for r in chat_formatting.preference_examples(df).collect()}
    assert [got[k].n_common for k in (1, 2, 3, 4)] == [2, 3, 2, 0]
    assert got[1].prompt == "<|start|>system\nBe kind.<|end|>\n<|start|>user\nHi < |end|><|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|start|>assistant\n", False), ("Hello!<|end|>\n", True)]
    assert [s.trained for s in got[1].rejected] == [False, True, False, False, False, True]
    assert (got[2].chosen, got[2].rejected, got[3].chosen) == ([], [], [])


def test_gathered_turns(spark):
    rows = [(1, 1, "user", "b"), (1, 0, None, "a"), (1, 1, "user", "b"), (None, 0, "user", "x"), (1, 2, "user", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (got,) = chat_formatting.gathered_turns(df).collect()
    assert [tuple(t) for t in got.turns] == [("user", "a"), ("user", "b"), ("user", "")]


@pytest.mark.parametrize("name", ["documents", "pages"])
def test_odd_tables(spark, data_root, name):
    """Nulls, repeated rows and repeated keys return a row each."""
    table = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
    if name == "pages":
        got = html_extraction.extracted_pages(table)
    else:
        got = token_counts.token_counts(table, tokenizer_file("piece_bpe_32k.model"))
    assert got.count() == table.count()
    assert got.where(F.col(got.columns[-1]).isNull()).count() == 0


def test_word_by_word_ids_equal_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    from flightlens.llm import tokens

    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)  # words are forgotten and come back
    path = tokenizer_file("word_bpe_49k.json")
    encoder, words = Tokenizer.from_file(path), tokens.WordTokenizer(path)
    # Made-up words with letters that change with their neighbours, marks, accents and digits.
    parts = ["BELLİ", "İ", "I", "Σ", "ΟΔΟΣ", "é", "é", "ß", "a", "The", "'s", "'", ",", ".",
             "...", "$$", "-", "12", "中文", " ", " ", " ", " ", "\n", "\t", "<|", "<|endoftext|>"]
    chosen = random.Random(4)
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 12)))
        ids = np.frombuffer(words.ids(text), "<u4").tolist()
        assert ids == encoder.encode(text, add_special_tokens=False).ids, ascii(text)


def test_formulas_stay_in_their_sentence():
    formula = (
        "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
        "<annotation encoding='tex'>x \\eq 2</annotation></semantics></math>"
    )
    page = f"<body><p>The value {formula} is small.</p><p>Next</p><svg/><p>Last</p></body>"
    assert [b.text for b in html_extraction.leaf_blocks(page)] == ["The value x=2 is small.", "Next", "Last"]
