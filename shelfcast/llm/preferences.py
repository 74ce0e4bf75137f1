"""Formatting of preference pairs: one shared prompt and two completions with masks.

The turns that the chosen and the rejected conversation have in common at the start are
rendered once, as the prompt. What follows in each is its completion, in which a mask
marks the assistant's own words, the only ones to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def gather_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``id_col`` and ``turns``, an array of (role, text) in order of ``turn``.

    ``turns`` has the columns ``turn``, ``role`` and ``text``. Rows repeated as a whole count
    once; rows with the same turn number follow each other by role and text, and those
    without a number come first.
    """
    rows = turns.select(id_col, "turn", "role", "text").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def opening(turn: Column) -> Column:
    """What introduces a turn; a turn without a role is the user's."""
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("user")), F.lit(after))


def render(turns: Column) -> Column:
    """The turns as one text; a null text is an empty one."""
    return F.array_join(F.transform(turns, lambda t: F.concat(opening(t), F.coalesce(t["text"], F.lit("")), F.lit(TURN_END))), "")


def learnt_spans(turns: Column) -> Column:
    """Where the assistant's words and their end mark stand in the rendered turns (start, end; characters)."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(opening(turn))
        end = begin + F.length(F.coalesce(turn["text"], F.lit(""))) + len(TURN_END)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt_turns``, ``prompt``, and text and ``_mask`` of both completions.

    ``chosen_col`` and ``rejected_col`` are arrays of (role, text); all other columns stay, but
    those named like a new one are replaced. Turns are equal if role and text are, nulls
    included. A missing conversation is one without turns. If one conversation begins with the
    whole other one, or both are equal, the shorter completion is empty, and so is its mask.
    """
    new = ["prompt_turns", "prompt", "chosen_completion", "chosen_mask", "rejected_completion", "rejected_mask"]
    none = F.array().cast("array<struct<role:string,text:string>>")
    df = pairs.select(F.struct("*").alias("row"), F.coalesce(chosen_col, none).alias("a"), F.coalesce(rejected_col, none).alias("b"))
    # The first place at which they differ ends the prefix.
    differ = F.transform(F.arrays_zip("a", "b"), lambda both: ~both["a"].eqNullSafe(both["b"]))
    shorter = F.least(F.size("a"), F.size("b"))
    first = F.array_position(differ, F.lit(True)).cast("int")
    df = df.select("row", "a", "b", F.when(first > 0, F.least(first - 1, shorter)).otherwise(shorter).alias("n"))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("n") + 1, F.greatest(F.size(turns) - F.col("n"), F.lit(0)))

    df = df.select("row", "n", F.slice("a", F.lit(1), F.col("n")).alias("shared"), rest("a").alias("a"), rest("b").alias("b"))
    kept = [F.col("row")[c].alias(c) for c in pairs.columns if c.lower() not in new]
    return df.select(*kept, F.col("n").alias("prompt_turns"), render(F.col("shared")).alias("prompt"),
                     render(F.col("a")).alias("chosen_completion"), learnt_spans(F.col("a")).alias("chosen_mask"),
                     render(F.col("b")).alias("rejected_completion"), learnt_spans(F.col("b")).alias("rejected_mask"))
