"""Removal of lines that many documents share, with DataFrame functions only.

Lines are normalised, hashed and counted once per document. A line found in at
least ``min_docs`` documents is dropped everywhere but in the document with the
largest id, and the other lines are put together again in their old order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import written

BLANKS = " \t\n\x0b\x0c\r"
BUCKETS = 1 << 20


def line_keys(lines: Column, min_chars: int) -> Column:
    """Of each line: 128 bits that stand for its normalised text, or null where that is too short."""
    def key(line: Column) -> Column:
        text = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(text) >= min_chars,
                      F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))
    return F.transform(lines, key)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with shared lines removed from ``text_col``, and two columns more.

    Adds ``n_lines`` (lines before) and ``n_dropped``; columns of ``docs`` with these
    names are replaced. Lines are compared with blanks stripped at both ends and A-Z
    in lower case; only those of ``min_chars`` characters or more can go.

    Each row counts as one document, repeated rows too; among rows that share the
    largest id of a line, all keep it. A row without an id counts as a document but
    never as the largest, unless no holder has an id: then all holders keep the line.
    A null text is one empty line, and stays null. An empty table gives an empty table.
    """
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        line_keys(F.split(lowered, "\n"), min_chars).alias("line_keys"))
    counted = (keyed.select("id", F.explode(F.array_distinct("line_keys")).alias("line_key"))
               .where("line_key IS NOT NULL")
               .groupBy("line_key.a", "line_key.b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")))
    shared = written(counted.where(F.col("docs") >= min_docs).select("a", "b", "keeper"), "shared_lines")

    # Repeated ids with different texts are told apart by the text's hash.
    held = (keyed.select("id", "text_hash", F.posexplode("line_keys").alias("pos", "line_key"))
            .where("line_key IS NOT NULL")
            .select("id", "text_hash", "pos", "line_key.a", "line_key.b"))
    losses = (held.join(shared, ["a", "b"])
              .where("keeper IS NOT NULL AND (id IS NULL OR id < keeper)")
              .groupBy("id", "text_hash").agg(F.collect_set("pos").alias("lost")))
    losses = written(losses, "lost_lines")

    # Texts that lose nothing stay where they are: only those that share a hash bucket with a loss are shuffled.
    bucket = F.pmod(F.xxhash64("id", "text_hash"), F.lit(BUCKETS)).alias("bucket")
    touched = F.broadcast(losses.select(bucket).distinct())  # no more than BUCKETS numbers
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = rows.select("*", bucket)
    losing = rows.join(touched, "bucket", "left_semi").alias("d").join(
        losses.alias("l"), F.col("d.id").eqNullSafe(F.col("l.id")) & (F.col("d.text_hash") == F.col("l.text_hash")), "left").select("row", "lost")
    joined = losing.unionByName(rows.join(touched, "bucket", "left_anti").select("row", F.lit(None).cast("array<int>").alias("lost")))
    text = F.col("row")[text_col]
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost"))
    cleaned = (joined.select("row", "lost", lines.alias("lines"))
               .select("row", F.size("lines").cast("long").alias("n_lines"),
                       F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
                       F.when(F.col("lost").isNull(), text)
                       .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text")))
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in others],
                          "n_lines", "n_dropped")


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
