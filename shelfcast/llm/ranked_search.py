"""The best documents for every query text, found by Block-Max MaxScore over shards of an inverted index.

A term's postings lie in compressed blocks, each with the most occurrences in a document and
the shortest document among them, which bound what the term adds to any score there. Within a
shard a query's terms are taken by falling bound. Once the terms left could not lift a new
document among the best, only documents seen so far go on, and the bounds of their blocks
sort most of them out before a block is decompressed. Each shard's best are merged at the end.

All numbers are whole: a document of n terms has m = 25 + 75 n N div L, N being the documents
with terms and L all their terms. A term that df documents hold has the weight
w = floor(1000 ln((2 N + 2) / (2 df + 1))) and adds w (10^9 tf div (1000 tf + 8 m)).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.bpe import in_slices
from shelfcast.llm.phrases import one_list
from shelfcast.llm.storage import written
from shelfcast.llm.terms import coded_terms, item_blocks

SHARD_BYTES = 16_000_000
BLOCK = 128  # postings
# Per shard: documents and their lengths; terms and where their blocks end; blocks; their postings.
SHARD = {"lengths": "array<int>", "terms": "array<bigint>", "block_ends": "array<int>", "dfs": "array<int>", "firsts": "array<int>",
         "most": "array<int>", "shortest": "array<int>", "widths": "array<tinyint>", "ends": "array<int>", "data": "binary"}


def pack_postings(term: np.ndarray, document: np.ndarray, times: np.ndarray, lengths: np.ndarray, terms: int) -> list[np.ndarray]:
    """The columns of ``SHARD`` from ``block_ends`` on, from postings in order of term and document.

    A block holds the gaps between its documents and the occurrences in each, in 1, 2 or 4 bytes.
    """
    dfs = np.bincount(term, minlength=terms)
    inside = np.arange(len(term)) - np.repeat(np.cumsum(dfs) - dfs, dfs)
    begin = np.flatnonzero(inside % BLOCK == 0)
    size = np.diff(begin, append=len(term))
    block = np.repeat(np.arange(len(begin)), size)
    gaps = np.diff(document, prepend=0)
    gaps[begin] = 0
    values = np.stack([gaps, times], axis=1)
    most = np.maximum.reduceat(times, begin) if len(begin) else begin
    top = np.maximum(most, np.maximum.reduceat(gaps, begin)) if len(begin) else begin
    width = np.where(top < 1 << 8, 1, np.where(top < 1 << 16, 2, 4))
    ends = np.cumsum(2 * width * size)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for w in (1, 2, 4):
        chosen = np.flatnonzero(width[block] == w)
        at = (ends - 2 * w * size)[block[chosen]] + (inside[chosen] % BLOCK) * 2 * w
        data[at[:, None] + np.arange(2 * w)] = values[chosen].astype(f"<u{w}").view(np.uint8).reshape(-1, 2 * w)
    shortest = np.minimum.reduceat(lengths[document], begin) if len(begin) else begin
    return [np.cumsum(-(-dfs // BLOCK)), dfs, document[begin], most, shortest, width, ends, data]


def index_frequencies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all ``docs``, stored: one row per shard of some MB of text. A null text has no terms."""
    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = {"array<int>": np.int32, "array<bigint>": np.int64, "array<tinyint>": np.int8}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, 1, SHARD_BYTES):
                known, row, code = coded_terms(part.column(1))
                lengths = np.bincount(row, minlength=len(part))
                posting, times = np.unique(code * len(part) + row, return_counts=True)
                columns = [lengths, known, *pack_postings(posting // len(part), posting % len(part), times, lengths, len(known))]
                lists = [one_list(c.astype(kinds[t])) for c, t in zip(columns, SHARD.values()) if t != "binary"]
                yield pa.RecordBatch.from_arrays([one_list(part.column(0)), *lists, pa.array([columns[-1].tobytes()])], names=["ids", *SHARD])

    return written(docs.select(id_col, text_col).mapInArrow(
        build, ", ".join([f"ids array<{id_type}>", *(f"{name} {kind}" for name, kind in SHARD.items())])), "frequency_index", large_rows=True)


def share(times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term that stands ``times`` times in a document of ``length`` terms adds to its score, over the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * length * documents // total))


class Shard:
    """One shard's postings, with the blocks that queries have decompressed."""

    def __init__(self, columns: dict, documents: int, total: int):
        self.__dict__.update(columns)
        self.lengths = self.lengths.astype(np.int64)
        self.share = lambda times, length: share(times.astype(np.int64), length, documents, total)
        self.bounds = self.share(self.most, self.shortest.astype(np.int64))
        self.postings = lru_cache(20_000)(self.decompressed)

    def decompressed(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what its term adds to each, over its weight."""
        start, width = self.ends[block - 1] if block else 0, self.widths[block]
        gaps, times = np.frombuffer(self.data, f"<u{width}", (self.ends[block] - start) // width, start).reshape(-1, 2).T
        document = self.firsts[block] + np.cumsum(gaps, dtype=np.int64)
        return document, self.share(times, self.lengths[document])

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """At least the ``most`` best documents for the terms, and their scores; all with a score, if they are fewer."""
        score, floor = np.zeros(len(self.lengths), np.int64), 0
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        lists = []
        for k in np.flatnonzero((self.terms[at] == terms) & (weights > 0)):
            blocks = slice(self.block_ends[at[k] - 1] if at[k] else 0, self.block_ends[at[k]])
            lists.append((weights[k] * self.bounds[blocks].max(), weights[k], blocks))
        lists.sort(key=lambda entry: -entry[0])
        left = sum(entry[0] for entry in lists)
        for bound, weight, blocks in lists:
            essential = left >= floor  # a document that only the lists from here on hold may still be among the best
            left -= bound
            if essential:
                wanted = range(blocks.start, blocks.stop)
            else:
                seen = np.flatnonzero((score > 0) & (score + bound + left >= floor))
                block = blocks.start + np.maximum(np.searchsorted(self.firsts[blocks], seen, "right") - 1, 0)
                wanted = np.unique(block[score[seen] + weight * self.bounds[block] + left >= floor])
            for number in wanted:
                document, part = self.postings(int(number))
                score[document] += weight * part
            if len(score) > most:
                floor = max(floor, np.partition(score, -most)[-most])
        found = np.flatnonzero((score >= max(floor, 1)))
        return found, score[found]


def search(index: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each row of ``queries``: (id_col, rank, doc_id, score), stored.

    Equal scores stand by rising id. Queries go to the shards in blocks of bounded size. Repeated
    queries count once; one without terms, or with none that a document holds, has no rows.
    """
    spark = index.sparkSession
    id_type, doc_type = queries.schema[id_col].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    lengths = index.select(F.explode("lengths").alias("n")).where("n > 0")
    documents, total = lengths.agg(F.count("n"), F.sum("n")).first()
    ranked = spark.createDataFrame([], f"{id_col} {id_type}, rank int, doc_id {doc_type}, score bigint")
    for ids, texts in item_blocks(queries, id_col, text_col) if documents else ():
        wanted = spark.sparkContext.broadcast(np.unique(np.concatenate(texts)))

        def count(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    terms, dfs = (batch.column(c)[k].values.to_numpy() for c in (0, 1))
                    held = np.isin(terms, wanted.value)
                    yield pa.RecordBatch.from_arrays([pa.array(terms[held]), pa.array(dfs[held])], names=["term", "df"])

        counts = index.select("terms", "dfs").mapInArrow(count, "term bigint, df int").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
        weight = dict(zip(counts["term"], np.floor(1000 * np.log((2 * documents + 2) / (2 * counts["df"] + 1))).astype(np.int64)))
        sought = []
        for text in texts:
            terms, times = np.unique(text, return_counts=True)
            sought.append((terms, np.array([weight.get(t, 0) for t in terms]) * times))
        block = spark.sparkContext.broadcast(sought)

        def find(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    columns = {name: batch.column(name)[k] for name in batch.schema.names}
                    arrays = {name: c.as_py() if name == "data" else c.values.to_numpy() for name, c in columns.items() if name != "ids"}
                    if not len(arrays["terms"]):
                        continue
                    shard, doc_ids = Shard(arrays, documents, total), columns["ids"].values
                    for query, (terms, weights) in enumerate(block.value):
                        found, score = shard.best(terms, weights, most)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), doc_ids.take(pa.array(found)), pa.array(score)],
                                                         names=["query", "doc_id", "score"])

        heaps = index.mapInArrow(find, f"query bigint, doc_id {doc_type}, score bigint")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = written(heaps.withColumn("rank", place).where(F.col("rank") <= most), "ranked_documents")
        names = spark.createDataFrame(list(enumerate(ids)), f"query bigint, {id_col} {id_type}")
        ranked = ranked.unionByName(best.join(names, "query").drop("query"))
        for sent in (wanted, block):
            sent.unpersist()
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to see what a model could have learnt it from."""
    index = index_frequencies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
