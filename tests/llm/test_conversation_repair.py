"""Repaired conversations against a plain search through all edits; all turns are made up for the test."""

from __future__ import annotations

import random

from shelfcast.llm.conversation_repair import cheapest, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def least(rows):
    """Cost, audit and turns of the cheapest repair, by relaxing every edit until nothing improves."""
    best = {"": (0, "", ())}
    for i in range(len(rows) + 1):
        for _ in range(4):  # insertions
            for state, (cost, audit, kept) in list(best.items()):
                for role in FOLLOWS[state].replace("s", ""):
                    new = (cost + 5, audit + "I", (*kept, ({"u": "user", "a": "assistant"}[role], "")))
                    if role not in best or new[:2] < best[role][:2]:
                        best[role] = new
        if i == len(rows):
            break
        role, text, fault = rows[i]
        after = {}
        for state, (cost, audit, kept) in best.items():
            options = [(state, (cost + 2, audit + "D", kept))]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for r in FOLLOWS[state]:
                    if role[:1] == r:
                        options.append((r, (cost + extra, audit + "K", (*kept, (role, text)))))
                    if r != "s":
                        options.append((r, (cost + extra + 1, audit + "R", (*kept, ({"u": "user", "a": "assistant"}[r], text)))))
            for r, new in options:
                if r not in after or new[:2] < after[r][:2]:
                    after[r] = new
        best = after
    return min((best[s] for s in ("", "a") if s in best), key=lambda b: b[:2])


def turns(n, seed):
    """Random roles and texts, some blank, repeated or without an end."""
    rng = random.Random(seed)
    return [(rng.choice(["user", "assistant", "assistant", "system", None, "tool"]), rng.choice([f"{i}.", f"{i}.", f"{i}?\n", f"{i}", " ", None, "same!"])) for i in range(n)]


def coded(rows):
    seen, found = set(), []
    for role, text in rows:
        last = (text or "").rstrip()[-1:]
        found.append((role or "-", text or "", "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""))
        seen.add((role, text))
    return found


def test_a_block_is_crossed_as_cheaply_as_by_a_plain_search():
    for seed in range(300):
        rows = coded(turns(seed % 9, seed))
        text = "".join((r[0] if r[0] in "sua" else "-") + {"blank": "b", "duplicate": "d", "truncated": "t", "": "."}[f] for r, _, f in rows)
        assert min(way for way in (cheapest(text, 0, 0), cheapest(text, 0, 3)) if way) == least(rows)[:2]


def test_long_and_odd_conversations(spark):
    talks = {i: turns(n, i) for i, n in enumerate([1, 3, 5, 8, 2600])} | {None: turns(4, 7), 9: [(None, None)], 10: [("user", "Hi!"), ("assistant", "Hello.")]}
    rows = [(i, n, role, text, "own") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    reports, left = repair(spark.createDataFrame(rows, "id long, turn int, role string, text string, place string").repartition(5), id_col="id")
    got = {r.id: r for r in reports.collect()}
    assert got.keys() == talks.keys()
    kept: dict = {}
    for r in left.orderBy("part", "step").collect():
        kept.setdefault(r.id, []).append((r.role, r.text))
    for i, talk in talks.items():
        want = least(coded(talk))
        assert (got[i].cost, got[i].audit) == want[:2] and got[i].gaps == 0
        assert kept.get(i, []) == list(want[2])


def test_empty_table(spark):
    reports, left = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.collect() == [] and left.collect() == []
