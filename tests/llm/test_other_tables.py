"""Operators on vectors, pages and conversations, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import neighbours, preferences, warc
from shelfcast.session import run_dir


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    points = np.concatenate([base, base[:6] + 0.1 * rng.standard_normal((6, 16)), base[:1].repeat(40, 0)])
    rows = [(i, p.tolist(), i % 2 if i < 12 else (i - 12) % 2 if i < 18 else 0) for i, p in enumerate(points)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, base[0].tolist(), None), (104, [1.0, None], 0)]
    got = {r.vec_id: r for r in neighbours.near_vectors(
        spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>, label int"), passes=3, window=32).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert len(got) == len(rows) + len(odd)
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert all(got[i].component_id == int(np.flatnonzero(linked[i])[0]) for i in range(len(rows)))
    assert all(got[i[0]].n_links == 0 and got[i[0]].kept for i in odd)


def test_near_vectors_are_found_in_a_label_much_larger_than_a_window(spark):
    rng = np.random.default_rng(5)
    base, other = rng.standard_normal((2, 8000, 24))
    base /= np.linalg.norm(base, axis=1)[:, None]
    other -= (other * base).sum(1)[:, None] * base
    other /= np.linalg.norm(other, axis=1)[:, None]
    points = np.concatenate([base, 0.931 * base + np.sqrt(1 - 0.931 ** 2) * other])
    rows = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = neighbours.near_vectors(rows, window=8).where("n_links > 0").count()
    print("recall", found / len(points))
    assert found >= 0.985 * len(points)


def test_archives_return_what_was_written(spark):
    # Invented pages; the long one is there three times.
    long = "<p>é</p>" * 300
    pages = [(1, "http://a.example/x y", long), (2, None, long), (5, "http://b.example/\r\nz", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_dir(spark, "test_archives"))
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 2: 5, 3: None, 4: None, 5: None, 6: None}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[page_id].payload == (None if page_id in (1, 2) else data)


def test_every_record_is_found_by_its_index_row(spark):
    # Invented pages, enough for several frames in a bundle.
    pages = [(i, f"http://a.example/{i}", f"page {i} " + f"{i % 7} text " * 3000) for i in range(200)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), run_dir(spark, "test_archives"))
    assert index.select("bundle", "frame_offset").distinct().count() > 2
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.url, bytes(r.payload).decode()) for i, r in got.items()} == {i: (url, html) for i, url, html in pages}
    assert [r.page_id for r in warc.read_records(index.where("page_id = 150")).collect()] == [150]


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert neighbours.near_vectors(vectors).count() == 0
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), run_dir(spark, "test_archives"))
    assert warc.read_archives(index).count() == warc.read_records(index).count() == 0
    turns = "array<struct<role:string,text:string>>"
    assert preferences.format_preferences(spark.createDataFrame([], f"id int, chosen {turns}, rejected {turns}")).count() == 0


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    start = [("user", "Hello"), ("assistant", "Hi"), (None, None)]
    pairs = [(1, [*start, ("assistant", "good")], [*start, ("assistant", "bad"), ("user", "why")]), (2, start, start), (3, None, start), (4, [], [])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(pairs, f"id int, chosen {turns}, rejected {turns}").withColumn("prompt", F.lit("own"))).collect()}
    assert [got[i].prompt_turns for i in (1, 2, 3, 4)] == [3, 3, 0, 0]
    learnt = [got[1].rejected_completion[s.start:s.end] for s in got[1].rejected_mask]
    assert learnt == ["bad<|end|>\n"]
    assert got[1].prompt + got[1].chosen_completion == got[2].prompt + "<|assistant|>\ngood<|end|>\n"
    assert got[2].chosen_completion == "" and got[2].chosen_mask == []
