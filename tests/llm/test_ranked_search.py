"""Ranked search against scores worked out for every document, on invented texts with odd cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import ranked_search
from shelfcast.llm.ranked_search import index_frequencies, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def best(docs, item, most):
    """The rank, id and score of the best documents for ``item``, from scores of all documents."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    number, total = len(counted), sum(c.total() for _, c in counted)
    scored = []
    for i, c in counted:
        m = 25 + 75 * c.total() * number // total
        score = 0
        for t in terms(item):
            df = sum(t in other for _, other in counted)
            score += math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        scored.append((-score, i))
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:most]) if s < 0]


@pytest.mark.parametrize("shard_bytes", [3000, 10**7])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    rng = random.Random(8)
    # Few common and many rare words; one word stands over 255 times in a document.
    vocabulary = [f"w{i}" for i in range(300)]
    spread = np.arange(1, 301) ** -1.1
    docs = [(i, " ".join(rng.choices(vocabulary, spread, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(i + 1000, docs[i][1]) for i in range(30)] + [(2000, None), (2001, " ."), (2002, "W5 " * 300 + "ünique_W7")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 25)))) for i in range(40)]
    items += [(50, None), (51, "w0 W0 w1"), (52, "Ünique"), (53, "ünique nowhere"), (54, "w3 w3 w3 w200")]
    index = index_frequencies(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS query").repartition(2))
    found = search(index, spark.createDataFrame(items, "item_id int, text string"), most=5).collect()
    for item_id, item in items:
        assert sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item_id) == best(docs, item, 5), item


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(index_frequencies(none), items).collect() == []
    assert search(index_frequencies(items.withColumnRenamed("item_id", "doc_id")), items.limit(0)).collect() == []
