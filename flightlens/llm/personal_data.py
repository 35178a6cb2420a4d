"""Personal data in texts: strict patterns, plus wider candidates that boosted trees decide on.

Everything runs as DataFrame expressions: patterns, features, trees and the choice of spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The strict patterns.  Each repetition is possessive where what follows cannot be part of it, and
# starts only at the start of a run or right after the last match; this finds the same matches as
# the plain pattern, in linear time and without recursion.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Wider patterns, by the kind that they propose; their spans may overlap.
GENERATORS = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    ("card", r"(?<![0-9A-Za-z])[0-9]{13,19}(?![0-9A-Za-z])"),
    ("card", r"(?<![0-9A-Za-z])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])"),
    ("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9A-Za-z+(.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])"),
)

#: Words before a candidate that speak for a kind, or for a number that is nobody's.
_CUES = {
    "card_cue": "(?i)card|visa|credit|debit|paid|payment",
    "phone_cue": "(?i)phone|call|tel|fax|mobile|dial|reach|text me",
    "mail_cue": "(?i)mail|write|contact|send",
    "other_cue": "(?i)order|invoice|isbn|serial|version|token|page|part|date|account|tracking|item|build|batch",
}
FEATURES = (*(f"is_{k}" for k in KINDS), "digits", "separators", "luhn", "first_digit", "plus", "brackets", *_CUES)

#: Labelled lines to learn from, made up: kind proposed, whether it is personal, and the line.
#: ``#`` is a random digit.  A card line is personal only where its number passes the Luhn test.
EXAMPLES = (
    ("card", True, "paid by card 4############### on friday"),
    ("card", True, "in the end 4############### was on it"),
    ("card", True, "visa 4###-####-####-#### expires soon"),
    ("card", True, "5############### and some more words"),
    ("card", True, "credit card 5### #### #### #### please"),
    ("card", True, "they said 3############## or so"),
    ("card", False, "order 4############### has shipped"),
    ("card", False, "tracking item 5############### left"),
    ("card", False, "a count of 1############### atoms"),
    ("card", False, "in total 9############### of them"),
    ("card", False, "about 7############### or 8############### grains"),
    ("card", False, "serial 2############### on the back"),
    ("card", False, "the value 0############### was read"),
    ("phone", True, "call me at (###) ###-#### tonight"),
    ("phone", True, "my phone is ###-###-#### or so"),
    ("phone", True, "tel ### ### #### after six"),
    ("phone", True, "then +1 (###) ###-#### 4############### and more"),
    ("phone", True, "and +44 ## #### #### 12 34 in the"),
    ("phone", True, "he is at (###) ###-#### with her"),
    ("phone", False, "part ###-###-#### fits both"),
    ("phone", False, "isbn ###-###-#### in print"),
    ("phone", False, "build ###.###.#### is out"),
    ("phone", False, "between ### ### ### and less"),
    ("phone", False, "pages ###-###-### of the volume"),
    ("phone", False, "order ### ### #### has shipped"),
    ("email", True, "mail ann## (at) example (dot) org today"),
    ("email", True, "write to bo.li#[at]example.net for it"),
    ("email", True, "it was kim# (at) mail.example.com then"),
    ("email", False, "version # (at) ##.## of the page"),
    ("email", False, "item ## [at] #.## each"),
    ("ip", True, "from 20##:db8:##:#:#:#:#:#a to the host"),
    ("ip", True, "host fe80:#:#:#:a##:b##:c##:#### replied"),
    ("ip", False, "version 1:2:3:4:5:6:7:# of the part"),
    ("ip", False, "item 0:0:0:#:0:0:0:# in the batch"),
)
#: Lines made from each example; every fifth is held out to set the thresholds.
LINES = 100
#: Share of the accepted held-out candidates that must be personal data.
PRECISION = 0.98


def personal_data(documents: DataFrame, model: Model | None = None) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole text.

    Returns for each row ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the spans that the strict
    patterns find; ``base_sha256``, the SHA-256 of those spans; and ``spans``, all spans.  Spans
    are written ``kind:start:end`` in code points, end exclusive, ordered by start and then by kind
    in that order, and joined by commas.

    Strict patterns take the leftmost matches, without overlap within a kind, and drop those that
    fail: IP parts over 255, cards without 14 to 19 digits or a valid check digit, phones without
    10 to 15 digits.  Wider patterns then propose further spans, which boosted trees accept by
    format and context.  An accepted span never replaces or overlaps a strict one; of accepted
    spans that overlap, the longest stays.  A null text counts as empty.  Rows that
    repeat a doc_id each return a row.
    """
    model = model or fitted_model(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("has_digits", F.col("text").rlike("[0-9]"))
        .withColumns({k: _strict_spans(k) for k in KINDS})
        .withColumn("base", _ordered(F.concat(*KINDS)))
        .withColumn("proposed", _candidates("text"))
        .withColumn("proposed", F.filter("proposed", lambda c: ~_overlaps(F.col("base"), c)))
        .withColumn("proposed", F.transform("proposed", lambda c: _with_features(c)))
        .withColumn("proposed", F.transform("proposed", lambda c: model.scored(c)))
        .withColumn("proposed", F.filter("proposed", lambda c: c["score"] > 0))
    )
    added = F.transform(
        F.filter("proposed", lambda c: ~F.exists("proposed", lambda d: _touch(c, d) & _better(d, c))),
        lambda c: _span(c["kind"], c["start"], c["stop"]),
    )
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(_ordered(F.array_distinct(F.concat("base", added)))).alias("spans"),
    )


def _span(kind: Column, start: Column, stop: Column) -> Column:
    """Ordered by start, then by kind."""
    place = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    return F.struct(start.alias("start"), place.alias("place"), stop.alias("stop"))


def _ordered(spans: Column) -> Column:
    return F.sort_array(spans)


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"] - 1), s["start"], s["stop"])),
        ",",
    )


def _matches(text: str, pattern: str) -> Column:
    """Each match with its place and the text around it: ``start, stop, found, before, after``."""
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        transform(
          array(struct(split({text}, {quoted}, -1) as around, regexp_extract_all({text}, {quoted}, 0) as found)),
          m -> transform(
            arrays_zip(m.found, aggregate(
              sequence(0, size(m.found)),
              struct(0 as at, cast(array() as array<int>) as starts),
              (s, i) -> if(i = size(m.found), s, struct(
                s.at + length(m.around[i]) + length(m.found[i]) as at,
                array_append(s.starts, s.at + length(m.around[i])) as starts)),
              s -> s.starts)),
            (x, i) -> struct(x['1'] as start, x['1'] + length(x.found) as stop, x.found as found,
              right(m.around[i], 25) as before)))[0]
    """)


def _strict_spans(kind: str) -> Column:
    def digits(m: Column) -> Column:
        return F.regexp_replace(m["found"], "[^0-9]", "")

    pattern, wanted = {
        "email": (_EMAIL, lambda m: F.lit(True)),
        "ip": (_IP, lambda m: m["found"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": (_CARD, lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m))),
        "phone": (_PHONE, lambda m: F.length(digits(m)).between(10, 15)),
    }[kind]
    possible = F.col("text").contains({"email": "@", "phone": "+"}.get(kind, ""))
    spans = F.transform(
        F.filter(_matches("text", pattern), wanted), lambda m: _span(F.lit(kind), m["start"], m["stop"])
    )
    empty = F.expr("cast(array() as array<struct<start int, place int, stop int>>)")
    return F.when(possible & (F.col("has_digits") | F.lit(kind == "email")), spans).otherwise(empty)


def _candidates(text: str) -> Column:
    def proposed_by(kind: str, pattern: str) -> Column:
        return F.transform(
            _matches(text, pattern),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["stop"], m["found"], m["before"]),
        )

    proposed = F.concat(*(proposed_by(*generator) for generator in GENERATORS))
    empty = F.expr(
        "cast(array() as array<struct<kind string, start int, stop int, found string, before string>>)"
    )
    worth = F.col(text).rlike(r"[0-9]|[\[(]at[\])]")
    return F.when(worth, proposed).otherwise(empty)


def _touch(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda s: _touch(s, one))


def _better(a: Column, b: Column) -> Column:
    """The longer; of equal lengths the one with the better score, then the earlier."""

    def rank(c: Column) -> Column:
        return F.struct(c["stop"] - c["start"], c["score"], -c["start"], c["kind"])

    return rank(a) > rank(b)


def _with_features(c: Column) -> Column:
    found = c["found"]
    digits = F.regexp_replace(found, "[^0-9]", "")

    def number(condition: Column) -> Column:
        return F.when(condition, 1.0).otherwise(0.0)

    values = {
        **{f"is_{k}": number(c["kind"] == k) for k in KINDS},
        "digits": F.length(digits).cast("double"),
        "separators": F.length(F.regexp_replace(found, "[^ .:-]", "")).cast("double"),
        "luhn": number(F.call_function("luhn_check", digits)),
        "first_digit": F.coalesce(F.left(digits, F.lit(1)).try_cast("double"), F.lit(-1.0)),
        "plus": number(found.startswith("+")),
        "brackets": number(found.contains("(") | found.contains("[")),
        **{name: number(c["before"].rlike(words)) for name, words in _CUES.items()},
    }
    return F.struct(
        c["kind"], c["start"], c["stop"], *(values[name].alias(name) for name in FEATURES)
    )


@dataclass
class Model:
    """Boosted trees as nested tests, and the score each kind must exceed."""

    trees: list[tuple[float, tuple]]
    thresholds: dict[str, float]

    def score(self, c: Column) -> Column:
        """Half the log-odds that a candidate with ``FEATURES`` is personal data."""
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * _tests(tree, c)
        return total

    def scored(self, c: Column) -> Column:
        """The candidate with its score above the threshold of its kind."""
        threshold = F.lit(0.0)
        for kind, value in self.thresholds.items():
            threshold = F.when(c["kind"] == kind, value).otherwise(threshold)
        return F.struct(c["kind"], c["start"], c["stop"], (self.score(c) - threshold).alias("score"))


def _tests(node: tuple, c: Column) -> Column:
    if len(node) == 1:
        return F.lit(node[0])
    feature, cut, left, right = node
    return F.when(c[FEATURES[feature]] <= cut, _tests(left, c)).otherwise(_tests(right, c))


def labelled_candidates(spark: SparkSession) -> DataFrame:
    """Candidates in the lines made from ``EXAMPLES``: features, ``label`` and ``held_out``."""
    examples = spark.createDataFrame(
        [(i, *e) for i, e in enumerate(EXAMPLES)], "example int, kind string, personal boolean, line string"
    )
    fill = F.expr(
        "array_join(transform(split(line, ''), (c, i) ->"
        " if(c = '#', cast(pmod(xxhash64(example, n, i), 10) as string), c)), '')"
    )
    return (
        examples.crossJoin(spark.range(LINES).withColumnRenamed("id", "n"))  # a fixed small number
        .select("kind", "personal", (F.col("n") % 5 == 0).alias("held_out"), fill.alias("line"))
        .withColumnRenamed("kind", "of")
        .withColumn("c", F.explode(_candidates("line")))
        .where("c.kind = of")
        .withColumn("c", _with_features(F.col("c")))
        .select("c.*", "held_out", (F.col("personal") & ((F.col("of") != "card") | (F.col("c.luhn") == 1))).cast("double").alias("label"))
        .coalesce(1)
    )


def fitted_model(spark: SparkSession) -> Model:
    """Boost trees on the labelled lines; set each kind's threshold on those held out."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = labelled_candidates(spark).cache()
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    boosted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5).fit(table.where("not held_out"))
    trees = [
        (weight, _read(tree._java_obj.rootNode()))  # the fitted tree is only reachable through it
        for weight, tree in zip(boosted.treeWeights, boosted.trees, strict=True)
    ]
    model = Model(trees, {})
    best_first = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        rows.where("held_out")
        .withColumn("score", model.score(F.struct(*FEATURES)))
        .withColumn("precision", F.avg("label").over(best_first))
        .groupBy("kind")
        .agg(
            F.min(F.when(F.col("precision") >= PRECISION, F.col("score"))).alias("low"),
            F.max(F.when(F.col("precision") < PRECISION, F.col("score"))).alias("below"),
        )
        .collect()  # a row for each kind
    )
    rows.unpersist()
    for kind, low, below in cuts:
        # Halfway between the last score to accept and the first to refuse.
        model.thresholds[kind] = 1e9 if low is None else low - 1e-6 if below is None or below > low else (low + below) / 2
    return model


def _read(node) -> tuple:
    if node.getClass().getSimpleName() == "LeafNode":
        return (float(node.prediction()),)
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _read(node.leftChild()), _read(node.rightChild()))
