"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before has kept:
low-quality documents go, then lines that many documents share, then all but one document
of each group of near-duplicates. Personal data is masked in the rest, and the texts are
tokenised and packed. Between stages the documents are stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.line_dedup import drop_shared_lines
from shelfcast.llm.packing import pack, token_pieces
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.quality import keep_good
from shelfcast.llm.similarity import similar_groups
from shelfcast.llm.storage import written


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with another text, and ``n_chars`` to match if there is one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(c)).alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the fixed rules or the limits of their language and source."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that five or more documents share, everywhere but in one of them."""
    return with_text(drop_shared_lines(docs), "text", docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    others = written(similar_groups(docs).where("component_id <> doc_id").select("doc_id"), "near_duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces addresses and numbers of persons, plain or disguised, by their kind."""
    return with_text(find_personal_data(docs), "masked_text", docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the texts and packs them into sequences of 2048 tokens; one row per piece."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)
    return pack(written(pieces, "token_pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("personal data", personal_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
