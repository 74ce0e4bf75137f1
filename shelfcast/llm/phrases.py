"""Benchmark passages in training documents, found with a positional inverted index.

Each shard of the index holds some MB of documents: for every term the places where it
stands, in rising order. A passage is sought from its rarest term in the shard: that term's
places, moved back by its offset in the passage, are where the passage could start, and
they are intersected with the other terms' places, from the rarest on. The index is stored
once and serves any number of benchmarks, which are sent to it in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.bpe import in_slices
from shelfcast.llm.storage import written
from shelfcast.llm.terms import coded_terms, item_blocks

SHARD_BYTES = 6_000_000
CANDIDATES = 2_000_000  # places looked at together


def one_list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all ``docs``, stored: one row per shard.

    ``rows`` numbers the documents, ``ids`` names them, and ``starts`` says where each begins in
    the shard's run of terms (with the end of the last). The places of the term ``terms[i]``, a
    64-bit hash, end at ``ends[i]`` in ``places``. A null text has no terms; repeated rows and ids are documents of their own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["rows", "ids", "starts", "terms", "ends", "places"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in in_slices(batch, 1, SHARD_BYTES):
                known, row, code = coded_terms(part.column(1))
                order = np.argsort(code.astype(np.int32), kind="stable")
                columns = [first + np.arange(len(part)), part.column(0), np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32),
                           known, np.cumsum(np.bincount(code, minlength=len(known))).astype(np.int32), order.astype(np.int32)]
                first += len(part)
                yield pa.RecordBatch.from_arrays([one_list(c) for c in columns], names=names)

    return written(docs.select(id_col, text_col).mapInArrow(
        build, f"rows array<bigint>, ids array<{id_type}>, starts array<int>, terms array<bigint>, ends array<int>, places array<int>"),
        "positional_index", large_rows=True)


class Shard:
    """The postings of one shard, as one rising array of term and place."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, ends: np.ndarray, places: np.ndarray):
        self.starts, self.terms, self.ends, self.places = starts, terms, ends.astype(np.int64), places.astype(np.int64)
        self.counts = np.diff(self.ends, prepend=0)
        self.size = int(starts[-1]) + 1
        self.keys = np.repeat(np.arange(len(terms)), self.counts) * self.size + self.places

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each wanted term in the shard, -1 for those that it lacks."""
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return np.where(self.terms[at] == wanted, at, -1)

    def document(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, place, "right") - 1

    def anchors(self, rarest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the given terms, and which of the terms each belongs to."""
        count = self.counts[rarest]
        owner = np.repeat(np.arange(len(rarest)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return self.places[(self.ends[rarest] - count)[owner] + inside], owner

    def exact(self, number: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases (one row of term numbers each) stand word for word: phrase and first place."""
        every = np.arange(len(number))
        place, owner = self.anchors(number[every, order[:, 0]])
        place = place - order[owner, 0]
        for k in range(1, number.shape[1]):
            offset = order[owner, k]
            key = number[owner, offset] * self.size + place + offset
            found = (place >= 0) & (self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key)
            place, owner = place[found], owner[found]
        inside = self.document(place) == self.document(place + number.shape[1] - 1)
        return owner[inside], place[inside]

    def near(self, number: np.ndarray, order: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where all terms of a phrase stand at most ``within`` words from its rarest one: phrase, first and last place."""
        place, owner = self.anchors(number[np.arange(len(number)), order[:, 0]])
        low, high, document = place.copy(), place.copy(), self.document(place)
        for k in range(1, number.shape[1]):
            term = number[owner, order[owner, k]]
            at = np.searchsorted(self.keys, term * self.size + place)
            after = self.keys[np.minimum(at, len(self.keys) - 1)] - term * self.size
            before = self.keys[np.maximum(at - 1, 0)] - term * self.size
            far = np.int64(1) << 40
            after = np.where((after >= place) & (after < self.starts[document + 1]), after, far)
            before = np.where((before <= place) & (before >= self.starts[document]), before, -far)
            nearest = np.where(after - place <= place - before, after, before)
            kept = np.abs(nearest - place) <= within
            place, owner, document, nearest = place[kept], owner[kept], document[kept], nearest[kept]
            low, high = np.minimum(low[kept], nearest), np.maximum(high[kept], nearest)
        return owner, low, high


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of one length per owner, with those that overlap made one."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] >= end[:-1])
    return owner[new], start[new], end[np.append(new[1:], True)[:len(new)]]


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10, within: int | None = None, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Passages of ``items`` in the indexed documents: (row, doc_id, item, start, end, exact), stored.

    Sought are all runs of ``words`` words of an item, and a shorter item as a whole. Where they
    stand word for word, overlapping ones are one span from word ``start`` to before ``end`` (``exact``).
    With ``within``, places also count where a run's terms stand in any order, each at most so many
    words from the rarest. ``item`` is the id as text, empty for a null one. Items without terms match nothing.
    """
    id_type = index.schema["ids"].dataType.elementType
    schema = f"row bigint, doc_id {id_type.simpleString()}, item string, start int, end int, exact boolean"
    found = index.sparkSession.createDataFrame([], schema)
    for ids, terms in item_blocks(items, id_col, text_col):
        sizes = np.array([len(t) for t in terms])
        runs = np.maximum(sizes - words, 0) + 1
        item = np.repeat(np.arange(len(ids)), runs)
        first = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(np.cumsum(sizes) - sizes, runs)
        block = index.sparkSession.sparkContext.broadcast(
            (["" if i is None else str(i) for i in ids], np.concatenate(terms), item, first, np.minimum(sizes, words)[item]))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            names, text, item, first, length = block.value
            for batch in batches:
                for k in range(batch.num_rows):
                    rows, doc_ids, *parts = (batch.column(c)[k].values for c in range(batch.num_columns))
                    shard = Shard(*(p.to_numpy() for p in parts))
                    if not len(shard.terms):
                        continue
                    number = shard.look_up(text)
                    for size in np.unique(length):
                        phrase = np.flatnonzero(length == size)
                        grams = number[first[phrase][:, None] + np.arange(size)]
                        live = (grams >= 0).all(1)
                        phrase, grams = phrase[live], grams[live]
                        order = np.argsort(shard.counts[grams], axis=1, kind="stable")
                        work = np.cumsum(shard.counts[grams[np.arange(len(grams)), order[:, 0]]]) // CANDIDATES
                        for part in np.split(np.arange(len(grams)), np.flatnonzero(np.diff(work)) + 1):
                            owner, place = shard.exact(grams[part], order[part])
                            spans = [(*merged(item[phrase[part[owner]]], place, place + size), True)]
                            if within is not None:
                                owner, low, high = shard.near(grams[part], order[part], within)
                                spans.append((item[phrase[part[owner]]], low, high + 1, False))
                            for of, start, end, exact in spans:
                                document = shard.document(start)
                                yield pa.RecordBatch.from_arrays(
                                    [rows.take(pa.array(document)), doc_ids.take(pa.array(document)), pa.array([names[i] for i in of], pa.string()),
                                     pa.array((start - shard.starts[document]).astype(np.int32)), pa.array((end - shard.starts[document]).astype(np.int32)),
                                     pa.array(np.full(len(of), exact))], names=["row", "doc_id", "item", "start", "end", "exact"])

        found = found.unionByName(written(index.mapInArrow(search, schema), "phrase_matches"))
        block.unpersist()
    return found


def contamination(docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a passage of ``items``) and ``items`` (the passages' ids as texts, sorted).

    One row for each row of ``docs``. Null and empty texts have no words and hold no passage.
    """
    index = index_documents(docs, id_col, text_col)
    spans = find_phrases(index, items, words)
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hits = spans.withColumn("new", new).groupBy("row").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    lengths = index.select(F.explode(F.arrays_zip("rows", "ids", F.slice("starts", 1, F.size("rows")).alias("start"),
                                                  F.slice("starts", 2, F.size("rows")).alias("end"))).alias("d"))
    counted = lengths.select(F.col("d.rows").alias("row"), F.col("d.ids").alias(id_col), (F.col("d.end") - F.col("d.start")).cast("long").alias("n_words"))
    return counted.join(hits, "row", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """All documents with the benchmark passages of ten words that they hold, to drop or cut before training."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
