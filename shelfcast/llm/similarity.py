"""Exact Jaccard join of documents on word n-grams, cut vertically into fragments of the n-gram order.

Every fragment holds one range of the n-grams of all documents, so it can count on its own
which of them several documents share, and how many two documents have in common; the
partial counts are summed. Documents that share too few n-grams with any other
drop out after the first count. The others are compared only where their rarest n-grams meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import in_slices
from shelfcast.llm.components import connected
from shelfcast.llm.storage import written

MIX = np.uint64(0x9E3779B97F4A7C15)
PARTS = 8  # fragments in which overlaps are counted
BLOCK_DOCS = 2000


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as 64-bit hashes, and the row that each belongs to.

    Words are split at white space, A-Z in lower case. A text with fewer words is one
    n-gram as a whole, a text without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = split.values.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()), np.uint64)
    word = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    row, word = row[word != 0], word[word != 0]
    count = np.bincount(row, minlength=len(texts))
    length = np.minimum(count, words)[row]
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    first = np.flatnonzero(place + length <= count[row])
    gram = length[first].astype(np.uint64)
    for k in range(words):
        more = k < length[first]
        gram[more] = (gram[more] ^ word[first[more] + k]) * MIX
        gram ^= gram >> np.uint64(31)
    row = row[first]
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return gram[new], row[new]


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def bounds_of(keys: np.ndarray, number: int) -> np.ndarray:
    return np.searchsorted(keys, np.arange(number + 1))


def shared_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document (id, text): ``size`` of its set and, if at least ``percent`` of it occur elsewhere, those as ``parts``.

    Spark deals n-grams to fragments, and what they share to groups of documents. The number of
    both follows ``spark.sql.shuffle.partitions``.
    """
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part int, ids array<bigint>, ends array<int>, grams array<bigint>, home_ids array<bigint>, home_sizes array<bigint>"
    names = ["part", "ids", "ends", "grams", "home_ids", "home_sizes"]

    def packed(part: np.ndarray, ids: np.ndarray, grams: np.ndarray, home: np.ndarray, home_ids: np.ndarray,
               home_sizes: np.ndarray) -> pa.RecordBatch:
        """One row for each destination, with all documents' n-grams that go there."""
        order = np.lexsort((ids, part))
        part, ids, grams = part[order], ids[order], grams[order]
        last = np.append((part[1:] != part[:-1]) | (ids[1:] != ids[:-1]), True)[:len(part)]
        cuts, at = bounds_of(part, number), np.flatnonzero(last)
        ends = at + 1 - cuts[part[at]]
        of_part = bounds_of(part[at], number)
        order = np.argsort(home, kind="stable")
        homes = bounds_of(home[order], number)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(number), pa.int32()), as_lists(ids[at], of_part), as_lists(ends.astype(np.int32), of_part),
             as_lists(grams.view(np.int64), cuts), as_lists(home_ids[order], homes), as_lists(home_sizes[order], homes)], names=names)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, 1, 16_000_000):
                ids = part.column(0).to_numpy()
                grams, row = shingles(part.column(1), words)
                sizes = np.bincount(row, minlength=len(ids))
                yield packed((((grams >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)).astype(np.int64), ids[row], grams,
                             np.abs(ids) % number, ids, sizes)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """All rows of a task, as flat arrays of ids and n-grams, and of ids and sizes."""
        ids, grams, home_ids, home_sizes = [], [], [], []
        for batch in batches:
            for row in range(batch.num_rows):
                ends = batch.column(2)[row].values.to_numpy()
                ids.append(np.repeat(batch.column(1)[row].values.to_numpy(), np.diff(ends, prepend=0)))
                for k, into in ((3, grams), (4, home_ids), (5, home_sizes)):
                    into.append(batch.column(k)[row].values.to_numpy())
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (ids, grams, home_ids, home_sizes))

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, grams, home_ids, home_sizes = unpacked(batches)
        order = np.argsort(grams, kind="stable")
        ids, grams = ids[order], grams[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        held = np.diff(starts, append=len(grams))
        held = np.repeat(held, held)
        ids, grams, held = ids[held > 1], grams[held > 1], held[held > 1]
        # The top bits tell how many documents hold an n-gram, in powers of four, so that rare ones sort first.
        level = np.minimum(np.log2(held).astype(np.int64) // 2, 15)
        grams = (level << 59) | (grams.view(np.uint64) >> np.uint64(5)).astype(np.int64)
        yield packed(np.abs(ids) % number, ids, grams, np.abs(home_ids) % number, home_ids, home_sizes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, grams, home_ids, home_sizes = unpacked(batches)
        home_ids, first = np.unique(home_ids, return_index=True)
        sizes = home_sizes[first]
        part = (grams.view(np.uint64) % np.uint64(PARTS)).astype(np.int64)
        order = np.lexsort((grams, part, ids))
        ids, grams, part = ids[order], grams[order], part[order]
        new = np.ones(len(ids), bool)  # repeated rows bring an n-gram twice
        new[1:] = (ids[1:] != ids[:-1]) | (grams[1:] != grams[:-1])
        ids, grams, part = ids[new], grams[new], part[new]
        at = np.searchsorted(home_ids, ids)
        live = 100 * np.bincount(at, minlength=len(home_ids)) >= percent * np.maximum(sizes, 1)
        inside = live[at]
        at, grams, part = at[inside], grams[inside], part[inside]
        for start in range(0, len(home_ids), 5000):
            end = min(start + 5000, len(home_ids))
            a, b = np.searchsorted(at, [start, end])
            inner = as_lists(grams[a:b], bounds_of((at[a:b] - start) * PARTS + part[a:b], (end - start) * PARTS))
            outer = pa.ListArray.from_arrays(pa.array(np.arange(end - start + 1) * PARTS, pa.int32()), inner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(home_ids[start:end]), pa.array(sizes[start:end]), pc.if_else(pa.array(live[start:end]), outer, None)],
                names=["id", "size", "parts"])

    scattered = docs.mapInArrow(scatter, schema).repartitionById(number, F.col("part"))
    shared = scattered.mapInArrow(keep_shared, schema).repartitionById(number, F.col("part"))
    return shared.mapInArrow(gather, "id bigint, size bigint, parts array<array<bigint>>")


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (gram, id) of each set's rarest n-grams: two sets that are similar enough share one of them.

    N-grams that no other document has are not in ``parts``. They come first in the order and only take up places.
    """
    length = F.size("grams") - F.ceil(F.col("size") * percent / 100) + 1
    own = sets.select("id", "size", F.sort_array(F.flatten("parts")).alias("grams")).withColumn("n", length.cast("int")).where("n > 0")
    return own.select(F.explode(F.slice("grams", F.lit(1), F.col("n"))).alias("gram"), "id")


def similar(queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between each query (a, block) and the sets of that block that are similar enough.

    Each fragment counts the n-grams that a query has in common with each set of the block;
    the counts of all fragments are then summed.
    """
    pieces = sets.select("id", "size", "block", F.posexplode("parts").alias("part", "grams"))
    asked = queries.join(pieces.select(F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("part").alias("a_part"),
                                       F.col("grams").alias("a_grams")), "a")

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            grams, owner = flat(right["grams"])
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            asked_grams, asked_row = flat(left["a_grams"])
            begin, end = np.searchsorted(grams, asked_grams), np.searchsorted(grams, asked_grams, "right")
            cuts = bounds_of(asked_row, left.num_rows)
            ids, sizes = right["id"].to_numpy(), right["size"].to_numpy()
            for k, (a, size) in enumerate(zip(left["a"].to_pylist(), left["a_size"].to_pylist(), strict=True)):
                runs = [owner[i:j] for i, j in zip(begin[cuts[k]:cuts[k + 1]].tolist(), end[cuts[k]:cuts[k + 1]].tolist(), strict=True)]
                common = np.bincount(np.concatenate([np.zeros(0, np.int64), *runs]), minlength=len(ids))
                some = np.flatnonzero(common)
                rows.append((a, size, ids[some], sizes[some], common[some]))
        kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        block = pa.array([left["block"][0].as_py()] * len(rows) if rows else [], pa.int64())
        return pa.Table.from_arrays([block, *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                                    names=["block", "a", "size", "ids", "sizes", "common"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for a, size, ids, sizes, common in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, where = np.unique(np.array(sum(ids, []), np.int64), return_inverse=True)
                both = np.bincount(where, weights=sum(common, []), minlength=len(ids)).astype(np.int64)
                other = np.zeros(len(ids), np.int64)
                other[where] = sum(sizes, [])
                links += [(a, b) for b in ids[100 * both >= percent * (size + other - both)].tolist() if a != b]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    counts = asked.groupBy("block", "a_part").cogroup(pieces.groupBy("block", "part")).applyInArrow(
        count, "block bigint, a bigint, size bigint, ids array<bigint>, sizes array<bigint>, common array<bigint>")
    return counts.groupBy("block", "a", "size").agg(*[F.collect_list(c).alias(c) for c in ("ids", "sizes", "common")]) \
        .select("a", "size", "ids", "sizes", "common").mapInArrow(add_up, "a bigint, b bigint")


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id reachable over similar pairs.

    Two documents are linked if the Jaccard similarity of their sets of distinct ``words``-grams is
    at least ``percent`` %. A null or empty text has no n-gram and no link. Ids are whole
    numbers; rows without one are left out, and rows repeated with one are one document.
    Other columns are ignored. An empty table gives an empty result.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    everyone = written(shared_shingles(named, words, percent), "ngram_sets")

    # Equal sets are one class, which its smallest id stands for.
    live = everyone.where("parts IS NOT NULL AND size > 0").withColumn("held", F.size(F.flatten("parts")))
    whole = F.when(F.col("held") < F.col("size"), F.col("id"))
    classes = written(live.select("id", whole.alias("own"), F.xxhash64("parts").alias("x"), F.xxhash64(F.lit(1), "parts").alias("y")),
                      "ngram_set_keys")
    firsts = written(classes.groupBy("own", "x", "y").agg(F.min("id").alias("first")), "ngram_classes")
    copies = classes.alias("c").join(firsts.alias("f"), F.col("c.own").eqNullSafe(F.col("f.own"))
                                     & (F.col("c.x") == F.col("f.x")) & (F.col("c.y") == F.col("f.y"))).select("id", "first")
    copies = written(copies.select(F.col("id").alias("a"), F.col("first").alias("b")), "equal_documents")
    sets = live.join(firsts.select(F.col("first").alias("id")), "id").select("id", "size", "parts")
    blocks = max(1, firsts.count() // BLOCK_DOCS)
    sets = written(sets.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "ngram_classes_sets")
    rare = written(rarest(sets, percent), "rare_ngrams")

    # First, in each group around a rare n-gram, the smallest id is compared with the others.
    centres = written(rare.groupBy("gram").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("gram", "a"),
                      "ngram_centres")
    prefixes = written(rare.join(centres, "gram"), "shared_rare_ngrams")
    block_of = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    queries = prefixes.where("id <> a").select("a", block_of).distinct()
    links = written(similar(queries, sets, percent), "similar_pairs")
    groups = connected(links)

    # Then only groups that still hold several components need more: all their members outside the largest one are compared.
    placed = written(prefixes.join(groups.withColumnRenamed("node", "id"), "id", "left")
                     .select("gram", "id", F.coalesce("component", "id").alias("component")), "placed_ngrams")
    held = placed.groupBy("gram", "component").agg(F.count("*").alias("n"))
    mixed = written(held.groupBy("gram").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("k")).where("k > 1"), "mixed_ngrams")
    rows = placed.join(mixed, "gram")
    asking = rows.where("component <> main").select("gram", F.col("id").alias("a"))
    queries = asking.join(rows.select("gram", block_of).distinct(), "gram").select("a", "block").distinct()
    more = similar(queries, sets, percent)

    found = connected(copies.union(links).union(more))
    return everyone.join(found, everyone["id"] == found["node"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
