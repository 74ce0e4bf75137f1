"""Benchmark passages in documents against a brute-force search, on invented texts with odd cases."""

from __future__ import annotations

import random
import re

import pytest

from shelfcast.llm.phrases import contamination, find_phrases, index_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random words of a tiny vocabulary, so that many passages repeat; some are copied from the items."""
    rng = random.Random(4)

    def run(n):
        return " ".join(rng.choice(["Ab", "ab", "c", "é x", "9", "İd"]) for _ in range(n))

    items = [(i, run(rng.choice([1, 3, 4, 6, 9]))) for i in range(12)] + [(20, None), (21, " .\n"), (3, run(5)), (None, run(5)), (0, "never here")]
    docs = [(i, "-".join([run(rng.randrange(30)), rng.choice(items)[1] or "", run(3)])) for i in range(60)]
    return docs + docs[:2] + [(100, None), (101, ""), (102, "\x7f [] "), (103, "ab " * 3000)], items


def test_hits_equal_a_search_through_every_text(spark, texts):
    docs, items = texts
    want = []
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            sought = words(item)
            size = min(len(sought), 4)
            for s in range(len(sought) - size + 1 if size else 0):
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == sought[s:s + size]:
                        hit.update(range(p, p + size))
                        names.add("" if item_id is None else str(item_id))
        want.append((doc_id, len(own), len(hit), sorted(names)))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "'own' AS item").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string"), words=4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_near_matches_allow_any_order_within_a_document(spark):
    docs = spark.createDataFrame([("a", "one x two y three"), ("b", "three two"), ("c", "one z"), ("d", "three q q q two one")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    got = find_phrases(index_documents(docs.coalesce(1)), items, within=4).collect()
    assert [(r.doc_id, r.start, r.end, r.exact) for r in got] == [("a", 0, 5, False)] or \
        sorted((r.doc_id, r.start, r.end) for r in got) == [("a", 0, 5), ("d", 0, 6)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(none, one.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert [tuple(r) for r in contamination(one, items).collect()] == [(1, 2, 0, [])]
