"""Near-duplicate vectors from several sorted passes over random projections.

Each pass hashes every vector to the signs of random projections and sorts by them, so that
vectors of nearly the same direction come to lie near each other. Only vectors in the same
bounded window are compared. Each window overlaps the next by half, and the number of passes
grows with the largest label. A vector remembers its places, so that a pair which meets again
in a later pass counts once, and no pair ever leaves its task: a window yields counts and
one link per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected
from shelfcast.llm.storage import written

BITS = 48
STATE = ("id bigint, label string, vector array<double>, weight bigint, windows array<bigint>, "
         "links bigint, crowd bigint, roots array<bigint>")


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row, the smallest id that it reaches over ``linked`` rows."""
    root = ids.copy()
    rows, columns = np.nonzero(linked)
    while len(rows):
        best = root.copy()
        np.minimum.at(best, rows, root[columns])
        if (best == root).all():
            break
        root = best
    return root


def unmet(blocks: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Which pairs of vectors shared no window yet: in no pass were their blocks the same or neighbours."""
    new = np.ones(len(rows), bool)
    for block in blocks.T:
        new &= np.abs(block[rows] - block[columns]) > 1
    return new


def passes_needed(vectors: int, window: int, least: float, recall: float) -> int:
    """Passes that find a share ``recall`` of the pairs at a cosine of ``least`` among evenly spread vectors of a label.

    A pair surely shares a window if it agrees in as many signs as cut the label into half windows.
    """
    signs = max(0, math.ceil(math.log2(max(vectors, 1) / (window // 2))))
    missed = 1 - (1 - math.acos(max(-1.0, min(1.0, least))) / math.pi) ** signs
    return math.ceil(math.log(1 - recall) / math.log(missed)) if missed > 0 else 1


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def sorted_pass(state: DataFrame, number: int, window: int, least: float) -> DataFrame:
    """``state`` after one more pass: its links, its block and the components found in both windows there added."""
    names = state.columns
    half = window // 2
    tasks = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            keys = np.zeros(batch.num_rows, np.int64)
            for size in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == size)
                planes = np.random.default_rng([number, size]).standard_normal((size, BITS))
                signs = matrix(batch.column(2).take(pa.array(own)), len(own)) @ planes > 0
                keys[own] = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int32()), pa.array(keys)],
                                             names=[*batch.schema.names, "size", "key"])

    def compare(table: pa.RecordBatch, first: int) -> pa.RecordBatch:
        """A window's rows with what is found there; pairs within its ``first`` rows were counted in the window before."""
        n = table.num_rows
        ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
        vectors, blocks = matrix(table.column("vector"), n), matrix(table.column("windows"), n)
        label = table.column("label").dictionary_encode().indices.to_numpy()
        linked = (vectors @ vectors.T >= least) & (label[:, None] == label[None, :])
        np.fill_diagonal(linked, False)
        rows, columns = np.nonzero(linked)
        new = unmet(blocks[:, :-1], rows, columns) & ((rows >= first) | (columns >= first))
        found = np.bincount(rows[new], weights=weight[columns[new]], minlength=n).astype(np.int64)
        roots = [[*r, x] for r, x in zip(table.column("roots").to_pylist(), smallest_linked(ids, linked).tolist(), strict=True)]
        own = {"links": pa.array(table.column("links").to_numpy() + found),
               "crowd": pa.array(np.maximum(table.column("crowd").to_numpy(), linked.sum(1))),
               "roots": pa.array(roots, pa.list_(pa.int64()))}
        return pa.RecordBatch.from_arrays([own.get(c, table.column(c)) for c in names], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Blocks of half a window; vectors of different lengths share none."""
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([*([waiting] if waiting else []), batch])
            sizes, start = table["size"].to_numpy(), 0
            for end in [*(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]:
                while end - start >= half or (end > start and end < len(sizes)):
                    stop = min(start + half, end)
                    yield table.slice(start, stop - start)
                    start = stop
            waiting = table.slice(start).combine_chunks().to_batches()[0] if start < len(sizes) else None
        if waiting:
            yield pa.Table.from_batches([waiting])

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, size = TaskContext.get().partitionId() << 32, None, None
        lists = pa.list_(pa.int64())
        for block in cut(batches):
            if last and block["size"][0] != size:
                yield last
                place, last = place + 1, None  # the gap keeps blocks that weren't compared from being neighbours
            size, first = block["size"][0], len(last or [])
            blocks = np.c_[matrix(block["windows"].combine_chunks(), len(block)), np.full(len(block), place)]
            own = {"windows": pa.array(list(blocks), lists), "roots": block["roots"].cast(lists)}
            both = [*([pa.Table.from_batches([last])] if last else []), pa.table({c: own.get(c, block[c]) for c in names})]
            done = compare(pa.concat_tables(both).combine_chunks().to_batches()[0], first)
            if last:
                yield done.slice(0, first)
            place, last = place + 1, done.slice(first)
        if last:
            yield last

    keyed = state.mapInArrow(add_key, STATE + ", size int, key bigint")
    order = ["size", "label", "key", "id"]
    return keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(slide, STATE)


def crowded_links(state: DataFrame, window: int, least: float) -> DataFrame:
    """Links that windows miss in crowds: (id, links, root) of vectors that had links to a quarter of a window.

    A crowd can be wider than any window. Its vectors are dealt to blocks, and each pair of
    blocks of a label is compared in a task of its own, without the pairs that met before.
    """
    crowd = written(state.where(F.col("crowd") >= window // 4), "crowded_vectors")
    sizes = crowd.groupBy("label").agg(F.ceil(F.count("*") / window).alias("blocks"))
    dealt = crowd.join(sizes, "label").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("id", "label", "vector", "weight", "windows", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        n, ids = table.num_rows, table["id"].to_numpy()
        whole = table.combine_chunks()
        vectors, met = (matrix(whole[c].chunk(0), n) for c in ("vector", "windows"))
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        rows, columns = np.nonzero(linked)
        linked[rows, columns] = unmet(met, rows, columns)
        own = table["own"].to_numpy()
        if table["i"][0] != table["j"][0]:  # pairs within one block belong to that block's own task
            linked &= own[:, None] != own[None, :]
        return pa.table({"id": ids, "links": linked @ table["weight"].to_numpy(), "root": smallest_linked(ids, linked)})

    return pairs.groupBy("label", "i", "j").applyInArrow(compare, "id bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.93, passes: int = 12, window: int = 1024, recall: float = 0.99) -> DataFrame:
    """Per vector: ``n_links`` (others of its label with a cosine of ``least`` or more), ``component_id`` and ``kept``.

    Of each component, the vector with the smallest id is kept. Vectors without a label, or that
    are null, zero or hold null or non-finite numbers, link with nothing and are kept. Equal
    vectors are compared once and all count. Ids are whole numbers; rows without one are
    left out, and rows repeated with one count as one vector. Other columns are ignored.

    There are at least ``passes``, and as many as find a share ``recall`` of the pairs right at the
    limit among evenly spread vectors of the largest label; closer pairs are found more often.
    What is found is exact.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL").dropDuplicates(["id"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    named = named.withColumn("length", length)
    usable = F.coalesce((F.col("length") > 0) & (F.col("length") < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    named = written(named.select("id", "label", F.when(usable, F.transform("vector", lambda x: x / F.col("length"))).alias("vector")), "unit_vectors")

    keyed = named.where("vector IS NOT NULL").select("id", "label", F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))
    classes = written(keyed.groupBy("label", "x", "y").agg(F.min("id").alias("first"), F.count("*").alias("weight")), "equal_vectors")
    members = written(keyed.join(classes, ["label", "x", "y"]).select("id", "first", "weight"), "vector_classes")

    none = F.array().cast("array<bigint>")
    state = named.join(classes.select(F.col("first").alias("id"), "weight"), "id").select(
        "id", "label", "vector", "weight", none.alias("windows"), F.lit(0).cast("long").alias("links"),
        F.lit(0).cast("long").alias("crowd"), none.alias("roots"))
    state = written(state, "projection_pass")
    largest = state.groupBy("label").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    for number in range(max(passes, passes_needed(largest, window, least, recall))):
        state = written(sorted_pass(state, number, window, least), "projection_pass")
    more = written(crowded_links(state, window, least), "crowded_links")

    links = state.select("id", F.explode("roots").alias("b")).union(more.select("id", "root")).union(members.select("id", "first"))
    groups = connected(links.select(F.col("id").alias("a"), "b"))
    counts = state.select("id", "links").union(more.select("id", "links")).groupBy("id").agg(F.sum("links").alias("links"))
    of_class = members.join(counts.withColumnRenamed("id", "first"), "first").select(
        "id", (F.col("links") + F.col("weight") - 1).alias("n_links"))
    found = of_class.join(groups.withColumnRenamed("node", "id"), "id")
    component = F.coalesce("component", "id")
    return named.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label, at a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
