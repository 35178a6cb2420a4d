"""Licence notices against plain word lists.  All texts are made up."""

import random
import re

import pytest

from flightlens.llm import queries
from flightlens.llm.licences import PHRASES, licence_notices, parsed_expression


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def places(text):
    """Where each phrase stands, by comparing it with the words at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
    return len(words), sorted(
        (k, phrase)
        for phrase in PHRASES
        for k in range(len(words))
        if words[k : k + phrase.count(" ") + 1] == phrase.split()
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pool = "cc by BY-nc General public License all Rights reserved. É  the apache \n mit lesser (sa) x1".split(" ")
    made = ["".join(rng.choice(pool) + rng.choice([" ", "\n", "-", ", "]) for _ in range(rng.randrange(400))) for _ in range(60)]
    return made + [None, "", " -- ", "cc by", "cc  BY cc by", "all rights reserved " * 20_000, "ccby", "acc by"]


def test_equals_word_by_word(spark, texts):
    rows = [(k if k else None, text, "clash") for k, text in enumerate(texts)] + [(None, "cc by", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = licence_notices(table).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    for k, text in list(enumerate(texts))[1:]:
        if text and len(text) > 100_000:
            assert [n.word for n in by_id[k].notices] == list(range(0, 60_000, 3))
            continue
        row = by_id[k]
        assert (row.n_words, sorted((n.word, n.phrase) for n in row.notices)) == places(text)
        assert 0 <= row.restriction <= 1 and (row.restriction == 0 or row.labels)
    assert licence_notices(table.where("false")).count() == 0


def test_report_counts_three_phrases(spark, texts, tmp_path):
    few = [t for t in texts if not t or len(t) < 100_000]
    table = spark.createDataFrame(list(enumerate(few)), "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    counted = queries.COUNTED_NOTICES
    for row in queries.document_licences(spark, str(tmp_path)).collect():
        n_words, found = places(few[row.doc_id])
        found = [(k, p) for k, p in found if p in counted]
        starts = [k for k, _ in found]
        labels = {PHRASES[p] for _, p in found}
        assert (row.n_words, row.n_base) == (n_words, len(found))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(","))


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("MIT", {"mit"}, 0.2),
        (": GPL-3.0-or-later OR MIT */", {"mit"}, 0.2),
        ("MIT AND GPL-2.0-only", {"mit", "gpl"}, 0.8),
        ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.5),
        ("MIT AND GPL-2.0 OR Apache-2.0", {"apache"}, 0.2),  # "and" binds closer than "or"
        ("MIT AND (GPL-2.0 OR Apache-2.0)", {"mit", "apache"}, 0.2),
        ("mit or apache-2.0 and agpl-3.0", {"mit"}, 0.2),
        ("GPL-2.0 OR", {"gpl"}, 0.8),
        ("((GPL-2.0 AND (MIT", {"gpl", "mit"}, 0.8),
        ("MIT) AND GPL-2.0", {"mit"}, 0.2),
        ("LicenseRef-Own", {"licenseref-own"}, 1.0),
        ("the terms below", set(), 0.0),
        ("", set(), 0.0),
        ("( AND", set(), 0.0),
    ],
)
def test_expressions(text, labels, restriction):
    assert parsed_expression(text)[1:] == (labels, restriction)


def test_what_binds(spark):
    cases = {
        "Copyright. All rights reserved.": (["reserved"], 1.0),
        "All rights reserved. Released under the MIT License.": (["mit"], 0.2),
        "GNU Lesser General Public License": (["lgpl"], 0.5),
        "// SPDX-License-Identifier: GPL-2.0 OR MIT\nint x;": (["mit"], 0.2),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 0.9),
        "No notice here.": ([], 0.0),
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.restriction) for r in licence_notices(table).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())
