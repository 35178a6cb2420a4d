"""Licence notices in texts: which licences bind a text, and how much they restrict its use.

One pass of an Aho-Corasick automaton finds notice phrases and the tags that announce a licence
expression; a shunting-yard parser evaluates the expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, in lower case with one blank between words, and its label.
PHRASES = {
    "all rights reserved": "reserved",
    "proprietary and confidential": "reserved",
    "public domain": "public-domain",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
#: Words after which a licence expression stands, to the end of the line.
TAGS = ("spdx license identifier", "license expression", "licensed under")
#: How much a licence restricts what a text may be used for: 0 not at all, 1 entirely.
RESTRICTIONS = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.2,
    "apache": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "zlib": 0.2,
    "bsl": 0.2,
    "cc-by": 0.2,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.8,
    "agpl": 0.9,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "cc-by-nc-sa": 0.9,
    "cc-by-nc-nd": 1.0,
    "reserved": 1.0,
}
#: An exception to a licence ("with") lifts its hold on works that merely use the text.
WITH_EXCEPTION = 0.5

_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*(?:([()])|([A-Za-z0-9][A-Za-z0-9.+:_-]*))")
#: Bytes of a text as the automaton sees them: small letters, digits and non-ASCII stay.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)

NOTICES = "array<struct<phrase: string, label: string, word: bigint>>"


def licence_notices(documents: DataFrame) -> DataFrame:
    """What every text says about its licence; takes ``doc_id, text`` and returns for each row:

    - ``n_words``: words of ASCII letters, digits and all non-ASCII characters;
    - ``notices``: each place where the words of a phrase of ``PHRASES`` follow each other, whatever
      separates them: the phrase, its label and the number of its first word (from 0), in order;
    - ``expressions``: the licence expressions that follow a tag of ``TAGS``;
    - ``labels``: the licences that bind the text, sorted;
    - ``restriction``: from 0 (free, or no notice at all) to 1 (all rights reserved).

    Of two licences joined by "or", only the less restrictive one binds; with "and", both do.  All
    notices of a text bind together, save two: a phrase within a longer one ("general public
    license" within "lesser general public license"), and reserved rights where a licence grants
    some.  A licence that the tables do not know counts as entirely restrictive.

    A null text is an empty one.  Null and repeated doc_ids are rows like any other, and further
    columns are ignored.
    """
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return lean.mapInArrow(
        _scanned,
        f"doc_id long, n_words long, notices {NOTICES}, expressions array<string>,"
        " labels array<string>, restriction double",
    )


@cache
def _automaton():
    """Finds phrases and tags between blanks, in texts whose bytes are read as characters."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_notices(text.as_py() or b"") for text in batch["text"]]
        n_words, notices, expressions, labels, restriction = zip(*rows, strict=True) if rows else [()] * 5
        word = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(n_words, pa.int64()),
                pa.array(notices, pa.list_(word)),
                pa.array(expressions, pa.list_(pa.string())),
                pa.array(labels, pa.list_(pa.string())),
                pa.array(restriction, pa.float64()),
            ],
            ["doc_id", "n_words", "notices", "expressions", "labels", "restriction"],
        )


def _notices(text: bytes) -> tuple[int, list, list, list, float]:
    plain = text.translate(_WORDS)
    words = plain.split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, tags, seen, blanks = [], [], 0, 0
    for end, (phrase, length) in _automaton().iter(joined):
        blanks += joined.count(" ", seen, end + 1)
        seen = end + 1
        word = blanks - 1 - length
        if phrase in PHRASES:
            places.append((word, word + length, phrase))
        if phrase in TAGS:
            tags.append(word + length)
    places.sort()
    expressions = [e for e in (parsed_expression(rest) for rest in _after(text, plain, tags)) if e[0]]
    named = {PHRASES[phrase] for phrase in _outermost(places)}
    if expressions or named - {"reserved"}:
        named.discard("reserved")
    held = [RESTRICTIONS[label] for label in named] + [restriction for _, _, restriction in expressions]
    return (
        len(words),
        [{"phrase": p, "label": PHRASES[p], "word": start} for start, _, p in places],
        [e for e, _, _ in expressions],
        sorted(named.union(*(labels for _, labels, _ in expressions))),
        max(held, default=0.0),
    )


def _outermost(places: list[tuple[int, int, str]]) -> Iterator[str]:
    """Phrases that are not part of a longer one; ``places`` are sorted by start, then end."""
    reached = -1
    for k, (start, end, phrase) in enumerate(places):
        longer_follows = k + 1 < len(places) and places[k + 1][0] == start
        if end > reached and not longer_follows:
            yield phrase
        reached = max(reached, end)


def _after(text: bytes, plain: bytes, words: list[int]) -> Iterator[str]:
    """What follows the given words' predecessors, up to the end of the line."""
    wanted, number = iter(words), -1
    target = next(wanted, None)
    if target is None:
        return
    for word in re.finditer(rb"[^ ]+", plain):
        number += 1
        if number == target - 1:
            stop = text.find(b"\n", word.end())
            yield text[word.end() : stop if stop >= 0 else len(text)].decode("utf-8", "replace")
            target = next(wanted, None)
            if target is None:
                return


def parsed_expression(text: str) -> tuple[str, frozenset[str], float]:
    """The licence expression at the start of a text: as written, what binds, how restrictive it is.

    "with" binds closest, then "and", then "or"; brackets group.  The expression ends where the text
    no longer continues it; open brackets count as closed there.  Without one, all is empty.
    """
    at = len(text) - len(text.lstrip(" \t:=\"'"))
    values: list[tuple[frozenset[str], float]] = []
    operators: list[str] = []
    begin = end = at
    due = True  # a licence or an opening bracket is due, not an operator
    while token := _TOKEN.match(text, at):
        bracket, word = token.groups()
        operator = (word or "").lower() if (word or "").lower() in _STRENGTH else ""
        if due:
            if bracket == "(":
                operators.append("(")
            elif word and not operator and (found := _licence(word, operators)):
                values.append(found)
                due, end = False, token.end()
            else:
                break
        elif operator:
            while operators and _STRENGTH.get(operators[-1], 0) >= _STRENGTH[operator]:
                _apply(operators.pop(), values)
            operators.append(operator)
            due = True
        elif bracket == ")" and "(" in operators:
            while (last := operators.pop()) != "(":
                _apply(last, values)
            end = token.end()
        else:
            break
        at = token.end()
    if due and operators and operators[-1] != "(" and values:
        operators.pop()  # nothing follows the last operator
    for operator in reversed(operators):
        if operator != "(" and len(values) > 1:
            _apply(operator, values)
    if not values:
        return "", frozenset(), 0.0
    return text[begin:end].strip(), *values[0]


def _licence(word: str, operators: list[str]) -> tuple[frozenset[str], float] | None:
    """The label and restriction of an identifier such as ``GPL-2.0-or-later``."""
    name = re.sub(r"(?:-v?\d.*|\+|[.:_-]+)$", "", word.lower())
    if operators and operators[-1] == "with":
        return frozenset(), 0.0
    if name not in RESTRICTIONS and not re.search(r"\d|-", word):
        return None  # a word of prose, as in "licensed under the ..."
    return frozenset([name]), RESTRICTIONS.get(name, 1.0)


def _apply(operator: str, values: list[tuple[frozenset[str], float]]) -> None:
    (labels, restriction), (others, other) = values[-2:]
    if operator == "or":
        value = (labels, restriction) if restriction <= other else (others, other)
    elif operator == "and":
        value = labels | others, max(restriction, other)
    else:
        value = labels, min(restriction, WITH_EXCEPTION)
    values[-2:] = [value]
