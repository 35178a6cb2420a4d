"""Strict parsing of JSON event messages into the fixed 17-field event schema.

A message parses only if its value is one JSON object whose keys are all event field names
(exact case) and whose values are readable:

* JSON null gives null; an absent ``id`` gives ``''``, other absent fields null;
* ``id`` must be a string;
* ``type`` must be ``SPEED``, ``ENGINE`` or ``NAV``, or the ordinal 0, 1 or 2 of one of them;
* integer fields take a JSON integer within 64 bits, a string holding only such an integer, or a
  fractional number truncated toward zero;
* double fields take any JSON number.

Anything else (unknown keys, lower-case types, text in numeric fields, integers beyond 64 bits,
truncated text, arrays, empty or null messages) gives a *blank* event: ``id = ''`` and every other
field null, so the row count holds and the job continues.

The value is parsed once into a Variant; every rule is a built-in column expression evaluated in
the JVM, with no Python in the path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.schema import DOUBLE_FIELDS, EVENT_FIELDS, EVENT_TYPES, LONG_FIELDS

_NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _field(fv: Column, kind: Column, name: str) -> tuple[Column, Column]:
    """(value, readable) for one field from its Variant value and type name.

    ``readable`` is true for absent and null fields too.
    """
    absent = fv.isNull()
    is_null = kind == F.lit("VOID")
    is_number = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    if name == "id":
        value = F.when(kind == "STRING", F.variant_get(fv, "$", "string"))
        return F.when(absent, F.lit("")).otherwise(value), absent | is_null | (kind == "STRING")
    if name == "type":
        text = F.when(kind == "STRING", F.variant_get(fv, "$", "string"))
        ordinal = F.when(kind == "BIGINT", F.variant_get(fv, "$", "bigint"))
        names = F.array(*[F.lit(t) for t in EVENT_TYPES])
        by_name = F.when(text.isin(*EVENT_TYPES), text)
        by_ordinal = F.when(
            ordinal.between(0, len(EVENT_TYPES) - 1), F.get(names, ordinal.cast("int"))
        )
        value = F.coalesce(by_name, by_ordinal)
        return value, absent | is_null | value.isNotNull()
    if name in LONG_FIELDS:
        text = F.when(kind == "STRING", F.variant_get(fv, "$", "string"))
        from_text = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        from_number = F.when(is_number, F.try_variant_get(fv, "$", "bigint"))
        value = F.coalesce(from_number, from_text)
        return value, absent | is_null | value.isNotNull()
    if name in DOUBLE_FIELDS:
        value = F.when(is_number, F.try_variant_get(fv, "$", "double"))
        return value, absent | is_null | value.isNotNull()
    raise ValueError(name)


def parse_events(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the 17 event fields parsed from the JSON column ``value``.

    The text is parsed once into a Variant; each field is extracted once and typed from its
    Variant type name.  The steps are separate projections so that the parse and the field
    extractions are each evaluated once per row.
    """
    known = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    # The JSON parser stops after the first value.  Inside brackets, anything after it shows: as a
    # second element or, if it closes the bracket itself, as text that doesn't fit into an object.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")))
    alone = F.try_variant_get(F.col("_l"), "$[1]", "variant").isNull() & (
        ~F.contains(F.col(value), F.lit("]")) | inside.isNotNull()
    )
    parsed = df.select(*keep, value, listed.alias("_l")).select(
        *keep, F.when(alone, F.try_variant_get(F.col("_l"), "$[0]", "variant")).alias("_v")
    )
    # One cast pulls every field out of the object as a Variant of its own.
    members = "struct<" + ",".join(f"`{f}`:variant" for f in EVENT_FIELDS) + ">"
    split = parsed.select(
        *keep,
        F.map_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("_keys"),
        F.try_variant_get(F.col("_v"), "$", members).alias("_m"),
    )
    keys = F.col("_keys")
    extracted = split.select(
        *keep,
        (keys.isNotNull() & (F.size(F.array_except(keys, known)) == 0)).alias("_keys_ok"),
        *[F.col(f"_m.{f}").alias(f"_f_{f}") for f in EVENT_FIELDS],
    )
    kinds = extracted.select(
        *keep,
        "_keys_ok",
        *[F.col(f"_f_{f}") for f in EVENT_FIELDS],
        *[F.schema_of_variant(F.col(f"_f_{f}")).alias(f"_k_{f}") for f in EVENT_FIELDS],
    )
    fields = {f: _field(F.col(f"_f_{f}"), F.col(f"_k_{f}"), f) for f in EVENT_FIELDS}
    values = kinds.select(
        *keep,
        "_keys_ok",
        *[F.col(f"_f_{f}") for f in EVENT_FIELDS],
        *[F.col(f"_k_{f}") for f in EVENT_FIELDS],
        *[val.alias(f"_p_{f}") for f, (val, _) in fields.items()],
    )
    # Readability refers to the typed values through their column names, so the value
    # expressions are not repeated.
    oks = []
    for f in EVENT_FIELDS:
        absent = F.col(f"_f_{f}").isNull()
        is_null = F.col(f"_k_{f}") == F.lit("VOID")
        if f == "id":
            oks.append(absent | is_null | (F.col(f"_k_{f}") == "STRING"))
        else:
            oks.append(absent | is_null | F.col(f"_p_{f}").isNotNull())
    readable = F.coalesce(reduce(lambda a, b: a & b, [F.col("_keys_ok"), *oks]), F.lit(False))
    typed = values.select(
        *keep, readable.alias("_readable"), *[F.col(f"_p_{f}") for f in EVENT_FIELDS]
    )
    event = F.struct(
        *[
            F.when(F.col("_readable"), F.col(f"_p_{f}"))
            .otherwise(F.lit("") if f == "id" else F.lit(None))
            .alias(f)
            for f in EVENT_FIELDS
        ]
    )
    # The fields leave through a one-row generator: filters on event fields then run on the
    # parsed values instead of being rewritten into the parse below.
    return typed.select(*keep, F.inline(F.array(event)))


def is_blank(event_fields: dict[str, Column] | None = None) -> Column:
    """True when an event has ``id = ''`` and every other field null."""
    cols = event_fields or {f: F.col(f) for f in EVENT_FIELDS}
    others = [c.isNull() for name, c in cols.items() if name != "id"]
    return F.coalesce(cols["id"] == "", F.lit(False)) & reduce(lambda a, b: a & b, others)
