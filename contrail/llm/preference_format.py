"""Formatting preference pairs for training on chosen and rejected answers.

Two conversations that begin alike share a prompt. The longest prefix of equal turns is
rendered once; what follows in either conversation becomes its completion, with the places
in it that the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written.
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"
#: Turns of this role are learned; all others are masked.
LEARNED_ROLE = "assistant"
PLACES = "array<struct<start: int, end: int>>"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """(pair_id, chosen, rejected) from one row per turn (pair_id, side, turn, role, text).

    side is ``chosen`` or ``rejected``. Turns are ordered by number, then role and text; rows that
    repeat a turn in full count once, and rows without a pair_id or a turn number are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of = lambda side: F.transform(
        F.array_sort(F.collect_set(F.when(F.col("side") == side, turn))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(side)
    return conversations.where("pair_id is not null and turn is not null").groupBy("pair_id").agg(of("chosen"), of("rejected"))


def rendered(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(CLOSING))


def learned_places(turns: Column) -> Column:
    """Where, in the rendered turns, the learned ones have their text and closing: code points, end exclusive."""
    opening = len(OPENING) - len("{role}")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + opening + F.length(turn["role"])
        end = start + F.length(turn["text"]) + len(CLOSING)
        place = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(state["places"], place)).otherwise(state["places"]).alias("places"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("places")), add, lambda state: state["places"])


def format_preferences(conversations: DataFrame) -> DataFrame:
    """One row for each pair: the shared prompt and two completions.

    Returns pair_id, prompt string, prompt_turns int, and for chosen and rejected the completion and
    its learned places. Conversations that are equal have empty completions, and so has one that the
    other continues; without a common turn the prompt is empty. See gather_turns for the input.
    """
    pairs = gather_turns(conversations)
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size(equal)).cast("int")
    pairs = pairs.withColumn("prompt_turns", common)
    text = lambda turns: F.array_join(F.transform(turns, rendered), "")
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return pairs.select(
        "pair_id", text(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"), "prompt_turns",
        *(column for side in ("chosen", "rejected")
          for column in (text(rest(side)).alias(side), learned_places(rest(side)).alias(f"{side}_learned"))),
    )
