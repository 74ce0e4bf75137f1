"""Repair of damaged conversations with the fewest, cheapest edits.

A conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. The edits that lead there form a lattice of turns read and roles
reached. It is searched from both ends at once: each side settles its cheapest place first,
and when the sides have met, all crossings of the same cost are finished before the one with
the least audit is taken. The audit names the edits in order: K keeps a turn, R gives it
another role, D deletes it, I inserts an empty one.

Long conversations are cut into blocks, searched side by side from every role to every other,
and only the blocks' costs and audits are put together per conversation.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last comes on top for a truncated turn that stays
BLANK = " \t\n\x0b\x0c\r"
BLOCK_BITS = 10  # blocks of 1024 turns at most

# Where a conversation stands: before its first turn, or after a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INSERTS = [(state, INSERT, "I", AFTER[role]) for state in NEXT for role in NEXT[state] if role != "s"]


@lru_cache(None)
def edits(turn: str) -> list[tuple[int, int, str, int]]:
    """The edits of a turn, written as its role's initial and its fault: (state before, cost, letter, state after)."""
    initial, fault = turn
    found = [(state, DELETE, "D", state) for state in NEXT]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for state, roles in NEXT.items():
            found += [(state, KEEP + extra, "K", AFTER[r]) if r == initial else (state, REROLE + extra, "R", AFTER[r])
                      for r in roles if r == initial or r != "s"]
    return found


def cheapest(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """The least cost and audit that lead from one state to another over ``turns``, two characters each; ``None``: no way."""
    number = len(turns) // 2
    if number == 0 and start == end:
        return 0, ""
    labels = [{(0, start): (0, "")}, {(number, end): (0, "")}]
    settled: list[dict] = [{}, {}]
    # Of equal costs the place nearer to the side's own end goes first, so that free steps never come too late.
    heaps = [[(0, 0, start)], [(0, -number, end)]]
    best = None
    while any(heaps) and (best is None or sum(heap[0][0] for heap in heaps if heap) <= best[0]):
        back = not heaps[0] or (bool(heaps[1]) and heaps[1][0][0] < heaps[0][0][0])
        cost, order, state = heappop(heaps[back])
        at = abs(order)
        if (at, state) in settled[back]:
            continue
        audit = settled[back][at, state] = labels[back][at, state][1]
        beside = at - 1 if back else at + 1
        steps = [(at, step) for step in INSERTS]
        if 0 <= beside <= number:
            read = 2 * min(at, beside)
            steps += [(beside, step) for step in edits(turns[read:read + 2])]
        for there, (before, step_cost, letter, after) in steps:
            if state != (after if back else before):
                continue
            node, label = (there, before if back else after), (cost + step_cost, letter + audit if back else audit + letter)
            if node in settled[not back]:
                rest = settled[not back][node]
                whole = (label[0] + labels[not back][node][0], rest + label[1] if back else label[1] + rest)
                best = whole if best is None else min(best, whole)
            if node not in settled[back] and label < labels[back].get(node, (label[0] + 1,)):
                labels[back][node] = label
                heappush(heaps[back], (label[0], -there if back else there, node[1]))
    return best


@lru_cache(20_000)
def crossings(turns: str, first: bool) -> list[tuple[int, int, int, str]]:
    """The cheapest way through a block from each state it may begin in to every other: (start, end, cost, audit)."""
    ways = [(start, end, cheapest(turns, start, end)) for start in ([START] if first else NEXT) for end in NEXT]
    return [(start, end, *way) for start, end, way in ways if way]


def block_ways(turns: pd.Series, first: pd.Series) -> pd.Series:
    names = ("start", "end", "cost", "audit")
    return pd.Series([[dict(zip(names, way)) for way in crossings(t, f)] for t, f in zip(turns, first)])


class Way(NamedTuple):
    """A way up to the end of a block, with the way that it goes on from."""

    cost: int
    audit: str
    place: int = 0
    state: int = START
    turns: str = ""
    part: str = ""
    before: Way | None = None


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "parts array<struct<place:long,state:int,turns:string,audit:string>>")


def joined_blocks(blocks: pd.Series) -> pd.DataFrame:
    """The whole conversation's counts and cheapest way, and that way's part in each block."""
    rows = []
    for conversation in blocks:
        ways, text, distinct, highest = {START: Way(0, "")}, [], 0, None
        for block in conversation:
            reached: dict[int, Way] = {}
            for way in block["ways"]:
                if (before := ways.get(way["start"])) is None:
                    continue
                key = (before.cost + way["cost"], before.audit + way["audit"])
                if way["end"] not in reached or key < reached[way["end"]][:2]:
                    reached[way["end"]] = Way(*key, block["place"], way["start"], block["turns"], way["audit"], before)
            ways = reached
            text.append(block["turns"])
            distinct += block["distinct"] - (block["distinct"] > 0 and block["low"] == highest)
            highest = block["high"] if block["distinct"] else highest
        turns = "".join(text)
        initials, faults = turns[::2], turns[1::2]
        lowest = next((b["low"] for b in conversation if b["distinct"]), None)
        best = way = min((ways[s] for s in (START, ASSISTANT) if s in ways), key=lambda w: w[:2])
        parts = []
        while way.before is not None:
            parts.append({"place": way.place, "state": way.state, "turns": way.turns, "audit": way.part})
            way = way.before
        rows.append((int(highest - lowest) + 1 - distinct if distinct else 0, *(faults.count(f) for f in "bdt"),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), best.cost, best.audit, parts[::-1]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def kept_turns(parts: pd.DataFrame) -> pd.Series:
    """The turns that a part of a way leaves: the place of each (below 0: inserted) and its new role, null if it keeps its own."""
    found = []
    for place, state, text, audit in zip(parts["place"], parts["state"], parts["turns"], parts["audit"]):
        turns, read = [], 0
        for letter in audit:
            if letter == "K":
                state = AFTER[text[2 * read]]
                turns.append((place + read, None))
            elif letter != "D":
                state = ASSISTANT if state == USER else USER
                turns.append((place + read if letter == "R" else -place - read - 1, ROLE[state]))
            read += letter != "I"
        found.append([{"place": at, "role": role} for at, role in turns])
    return pd.Series(found)


def last_character(text: Column) -> Column:
    """The last character that is no white space; empty for a null or blank text."""
    return F.coalesce(F.right(F.rtrim(text, F.lit(BLANK)), F.lit(1)), F.lit(""))


def repair(conversations: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The repair of each conversation, and the turns that it leaves.

    ``conversations`` has a row (``id_col``, turn, role, text) for each turn; turns are ordered by
    number (nulls first), role and text. The first fault of a turn counts: it is blank, a
    duplicate of an earlier one in role and text, or truncated, not ending in . ! or ?. Blank
    turns and duplicates must go. A null text is blank; a null role is none of the three.

    The first table has one row per id, a null one included: ``gaps`` in the turn numbers; turns that
    are ``blank``, ``duplicate`` or ``truncated``; neighbours whose roles may not follow each other
    (``illegal``); and the ``cost`` and ``audit`` of the repair. The second has ``id_col``, ``part``
    and ``step``, by which a conversation's turns are in order, role and text. An empty table gives two empty ones.
    """
    order = [F.col("id"), F.col("turn"), F.col("role")]
    rows = conversations.select(F.col(id_col).alias("id"), F.col("turn").cast("long"), "role", "text")
    placed = written(rows.repartitionByRange(*order, F.left("text", F.lit(40))).sortWithinPartitions(*order, "text")
                     .withColumn("place", F.monotonically_increasing_id()), "ordered_turns")
    first = placed.groupBy("id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial, last = F.left("role", F.lit(1)), last_character(F.col("text"))
    fault = F.when(last == "", "b").when(F.col("new").isNull(), "d").when(last.isin(".", "!", "?"), ".").otherwise("t")
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)
    # The join is on single places, so no conversation and no text can crowd a task.
    coded = placed.join(first, "place", "left").select("id", "place", "turn", code.alias("code"))
    blocks = coded.groupBy("id", F.shiftright("place", BLOCK_BITS)).agg(
        F.min("place").alias("place"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("distinct"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "").alias("turns"))
    # Only a block that begins at a round number can carry on a conversation.
    ways = F.pandas_udf(block_ways, "array<struct<start:int,end:int,cost:long,audit:string>>")(
        "turns", F.col("place") % (1 << BLOCK_BITS) != 0).alias("ways")
    searched = blocks.select("id", F.struct("place", "turns", "low", "high", "distinct", ways).alias("block"))
    report = written(searched.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("block.place", "block"))).alias("blocks"))
                     .select("id", F.pandas_udf(joined_blocks, REPORT)(F.transform("blocks", lambda b: b["block"])).alias("r")).select("id", "r.*"), "conversation_repairs")
    parts = report.select("id", F.posexplode("parts").alias("part", "p"))
    steps = parts.select("id", "part", F.posexplode(F.pandas_udf(kept_turns, "array<struct<place:long,role:string>>")("p")).alias("step", "t")).select("id", "part", "step", "t.place", F.col("t.role").alias("new_role"))
    left = steps.join(placed.select("place", "role", "text"), "place", "left")
    return (report.drop("parts").withColumnRenamed("id", id_col),
            left.select(F.col("id").alias(id_col), "part", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
