"""Packing of tokenised documents into training sequences of a fixed length, almost without gaps.

Only the number of pieces of each length decides how they combine, and there are no more
lengths than a sequence has tokens. So the plan is made from that small table: for each
length, from the longest down, it looks up single, pair and triple sums that fill the rest
of a sequence exactly, as often as pieces of those lengths are left. What finds no exact
partner is packed best-fit. Spark then deals the pieces out by their rank among equal lengths.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.bpe import Merges, PieceEncoder, in_slices, take_runs
from shelfcast.llm.storage import written

# Of each line, letters and marks if it is a word that splits only between them, and whose lower case has no special rules.
PLAIN_WORDS = regex.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-ÿ]++)([.,;:!?*$%&#]*+)$|.*$)", regex.MULTILINE)


class WordEncoder(PieceEncoder):
    """Encodes texts with a lower-casing vocabulary whose words end in a suffix, as the tokenizers library does.

    White space separates words and leaves no token, so each distinct word is encoded once.
    Words other than plain ones go to the library itself.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.merges = Merges(json.loads(definition)["model"])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = PLAIN_WORDS.findall("\n".join(pieces))
        plain = [i for i, (word, _) in enumerate(found) if word]
        others = [i for i, (word, _) in enumerate(found) if not word]
        # Words that differ only in capitals or in the signs after them are merged once.
        words = [part for i in plain for part in (found[i][0].lower(), found[i][1])]
        places = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids, bounds = take_runs(*self.merges.encode([w.encode() for w in places]), np.array([places[w] for w in words], np.int64))
        rest = [self.library.encode(pieces[i], add_special_tokens=False).ids for i in others]
        ids = np.r_[ids, np.array([t for r in rest for t in r], np.int64)]
        bounds = np.r_[bounds[::2], bounds[-1] + np.cumsum([len(r) for r in rest], dtype=np.int64)]
        return take_runs(ids, bounds, np.argsort(np.array(plain + others, np.int64)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.values.dictionary_encode()
        ids, ends = take_runs(*self.look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy())
        return ids, ends[words.offsets.to_numpy()]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_token: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces of ``capacity`` only if there are more.

    Columns: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``token_ids`` (little-endian unsigned 32-bit); ``block`` and ``nth`` number the pieces of
    equal length within the task that cut them. A null text has the end token alone.
    Repeated rows are pieces of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = shared.value, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in in_slices(batch, 1):
                ids, bounds = encoder.encode(part.column(1))
                ids = np.insert(ids.astype("<u4"), bounds[1:], end_token)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                begin = bounds[row] + piece * capacity
                runs = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty(len(row), np.int64)
                nth[order] = seen[length[order]] + np.arange(len(row)) - first
                seen += np.bincount(length, minlength=capacity + 1)
                columns = {"id": part.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(piece * capacity), "length": pa.array(length),
                           "ids_crc32": pa.array([zlib.crc32(r) for r in runs], pa.int64()),
                           "block": pa.array(np.full(len(row), block)), "nth": pa.array(nth)}
                if with_ids:
                    columns["token_ids"] = pa.array(runs, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long, block long, nth long" + ", token_ids binary" * with_ids)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema) \
        .withColumnRenamed("id", id_col)


class Plan:
    """How pieces of each length combine, as runs of equal sequences."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.capacity = capacity
        self.patterns: list[tuple[tuple[int, ...], int]] = []
        self.fill_exactly()
        self.fit_best()

    def partners(self, gap: int, most: int = 3) -> tuple[int, ...] | None:
        """One, two or up to ``most`` lengths still left that add up to ``gap``, large ones first."""
        if gap == 0 or self.left[gap]:
            return (gap,) if gap else ()
        if most < 2:
            return None
        small, large = self.left[1:gap // 2 + 1], self.left[gap - 1:gap - gap // 2 - 1:-1]
        enough = (small > 0) & (large > 0)
        if gap % 2 == 0:
            enough[-1:] = small[-1:] > 1
        if enough.any():
            a = int(np.argmax(enough)) + 1
            return gap - a, a
        if most < 3:
            return None
        for a in np.flatnonzero(self.left[:gap - 1])[::-1].tolist():
            self.left[a] -= 1
            rest = self.partners(gap - a, 2)
            self.left[a] += 1
            if rest:
                return a, *rest
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Uses a combination as often as pieces are left for it."""
        times = min(int(self.left[x]) // lengths.count(x) for x in set(lengths))
        for x in lengths:
            self.left[x] -= times
        return times

    def fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1
                others = self.partners(self.capacity - length)
                self.left[length] += 1
                if others is None:
                    break
                self.patterns.append(((length, *others), self.take((length, *others))))

    def fit_best(self) -> None:
        """Puts the longest pieces first, each into the fullest open sequence that has room.

        After a piece, its sequence is still the fullest, so equal pieces stack up in one until it has no room.
        """
        open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                left = int(self.left[length])
                gap = min((g for g in open_ if g >= length), default=None)
                held, number = open_[gap].pop() if gap is not None else ((), -(-left // (self.capacity // length)))
                if gap is not None and not open_[gap]:
                    del open_[gap]
                gap = self.capacity if gap is None else gap
                each = min(gap // length, left)
                used = min(number, left // each)
                self.left[length] -= used * each
                open_[gap - each * length].append((held + (length,) * each, used))
                if used < number:
                    open_[gap].append((held, number - used))
        self.patterns += [p for group in open_.values() for p in group]

    def places(self) -> np.ndarray:
        """Rows of length, rank from, sequence and offset: where the pieces from that rank on go, one a sequence."""
        rows, used, sequence = [], np.zeros(self.capacity + 1, np.int64), 0
        for lengths, times in self.patterns:
            offset = 0
            for x in lengths:
                rows.append((x, used[x], sequence, offset))
                used[x] += times
                offset += x
            sequence += times
        return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and a gapless ``offset`` in that sequence instead of ``block`` and ``nth``.

    ``pieces`` is a stored table as ``token_pieces`` makes it; lengths are 1 to ``capacity``.
    The driver sees one number for each length only. No pieces give no sequences.
    """
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    bases = written(counts.select("length", "block", "n", F.coalesce(before, F.lit(0)).alias("base")), "packing_bases")
    plan = Plan({r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    places = pieces.sparkSession.sparkContext.broadcast(plan.places())
    kept = [c for c in pieces.columns if c not in ("block", "nth")]
    ranked = pieces.join(bases.select("length", "block", "base"), ["length", "block"]) \
        .select(*kept, (F.col("base") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = places.value
        keys = rows[:, 0] << 48 | rows[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(rows[at, 2] + rank - rows[at, 1]), pa.array(rows[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"])

    schema = ranked.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(written(pieces, "token_pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
