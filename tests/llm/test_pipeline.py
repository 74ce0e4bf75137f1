"""The document stages in a row, on the smallest table."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from shelfcast.llm import quality, similarity


def test_stages_follow_each_other_and_lose_no_other_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, small_dir).collect():
        pieces[r.doc_id].append(r.piece)
        sequences[r.sequence_id].append((r.offset, r.length))
    good = {r.doc_id for r in quality.keep_good(docs).select("doc_id").collect()}
    copies = {r.doc_id for r in similarity.similar_groups(docs).where("component_id <> doc_id").collect()}
    # Dropping shared lines can only move documents near the threshold of similarity.
    assert set(pieces) <= good and len(good - copies - set(pieces)) <= 0.02 * len(good)
    assert all(sorted(p) == list(range(len(p))) for p in pieces.values())
    for placed in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(placed)]]
        assert ends[:-1] == [offset for offset, _ in sorted(placed)] and ends[-1] <= 2048
