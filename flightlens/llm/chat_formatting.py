"""Preference pairs as training examples: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role whose turns a model learns to write.
TRAINED_ROLE = "assistant"


def gathered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` (role and text in order) from a row for each turn.

    Takes ``conv_id, turn, role, text``.  Exact repeats of a row count once; turns with the same
    number follow each other by role, then text; a missing role is ``user`` and a missing text is
    empty.  Rows without conv_id are dropped, as they belong to no conversation.
    """
    return (
        turns.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct(
                        F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"),
                        F.coalesce("role", F.lit("user")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                    )
                )
            ).alias("turns")
        )
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    )


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Format ``pair_id, chosen, rejected``, two conversations as arrays of role and text.

    The longest common prefix of turns is rendered once, as ``prompt``; ``n_common`` is its number
    of turns.  What follows in each conversation comes as ``chosen`` and ``rejected``: a row of
    segments ``text, trained``, where only what the assistant says is trained on, with the mark
    that ends its turn; turn headers and the other roles' turns are masked.  Joined to the prompt,
    the segments give each conversation back in full.

    Two equal conversations express no preference and have no segments; a conversation that ends
    where the other goes on has none either.  A null conversation counts as one without turns, and
    null roles and texts as empty.  Marks of the template that occur inside a text are broken by a
    blank, so no text can pose as a turn.
    """
    nothing = F.expr("cast(array() as array<struct<role string, text string>>)")
    chosen, rejected = F.coalesce("chosen", nothing), F.coalesce("rejected", nothing)
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1))
    differ = F.filter(
        places, lambda i: ~_same(F.get(F.col("_chosen"), i), F.get(F.col("_rejected"), i))
    )
    return (
        pairs.select("pair_id", chosen.alias("_chosen"), rejected.alias("_rejected"))
        .withColumn("n_common", F.coalesce(F.get(differ, F.lit(0)), shorter))
        .select(
            "pair_id",
            "n_common",
            F.array_join(
                F.transform(
                    F.slice("_chosen", F.lit(1), F.col("n_common")),
                    lambda t: F.concat(_header(t), _body(t)),
                ),
                "",
            ).alias("prompt"),
            _segments("_chosen").alias("chosen"),
            _segments("_rejected").alias("rejected"),
        )
    )


def _same(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|start|>"), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit("<|end|>\n"))


def _segments(turns: str) -> Column:
    """Header and body of each turn after the common ones."""
    rest = F.slice(turns, F.col("n_common") + 1, F.greatest(F.size(turns) - F.col("n_common"), F.lit(0)))
    return F.flatten(
        F.transform(
            rest,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(
                    _body(t).alias("text"),
                    F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained"),
                ),
            ),
        )
    )
