"""Terms of texts: runs of letters and digits with A-Z in lower case. Every character beyond ASCII counts as a letter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each byte of a UTF-8 text becomes: itself, its lower-case letter, or 0 between terms.
PLAIN = np.array([b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
PLAIN[ord("A"):ord("Z") + 1] += 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_terms(texts: pa.Array, at_once: int = 300_000) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the texts (without nulls) in order, as 63-bit hashes, and the row of each.

    A term's hash is the sum of its bytes times powers of ``MIX``, mixed once more.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    plain = PLAIN[np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    begins = plain > 0
    begins[1:] &= plain[:-1] == 0
    heads = bounds[:-1][bounds[:-1] < len(plain)]
    begins[heads] = plain[heads] > 0  # the text before may end in a term
    start = np.flatnonzero(begins)
    size = np.diff(start, append=len(plain))  # with what stands between it and the next
    powers = np.cumprod(np.full(size.max(initial=0), MIX))
    hashes = np.zeros(len(start), np.uint64)
    for k in range(0, len(start), at_once):
        first = start[k:k + at_once] - start[k]
        place = np.arange(first[-1] + size[k + len(first) - 1]) - np.repeat(first, size[k:k + at_once])
        hashes[k:k + at_once] = np.add.reduceat(plain[start[k]:start[k] + len(place)] * powers[place], first)
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
    return (hashes >> np.uint64(1)).astype(np.int64), np.searchsorted(bounds, start, "right") - 1


def coded_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms as sorted hashes, and for every term in order its text's row and its place among them."""
    hashes, row = hashed_terms(texts)
    known, code = np.unique(hashes, return_inverse=True)
    return known, row, code


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int = 8_000_000) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The ids and hashed terms of all items that have terms, some MB of text at a time, so that a block can go to every task."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        known, row, code = coded_terms(pa.array([r["text"] for r in found], pa.string()))
        ends = np.searchsorted(row, np.arange(len(found) + 1))
        chosen = np.flatnonzero(np.diff(ends))
        if len(chosen):
            yield [found[i]["id"] for i in chosen], [known[code[ends[i]:ends[i + 1]]] for i in chosen]
