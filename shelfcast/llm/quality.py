"""Quality rules whose limits adapt to each language and source, with DataFrame functions only.

Fixed base rules reject very short and very repetitive documents. For the rest, the
limits come from the corpus itself: quantile sketches of each measure are built per
language and source and merged upwards to the language and to the whole corpus, so that
a small source leans on its language, and none strays far from it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import written

WORD_BREAK = "[ \t-\r]+"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
# Ordinary text always has some punctuation and some capitals, so both shares have a spread to learn from.
MEASURES = {"marks_share": "n_marks / word_chars", "upper_share": "n_upper / word_chars"}


def joined_runs(step: int) -> Column:
    """Each hash in ``runs`` combined with the one ``step`` places on: runs of twice as many words."""
    return F.transform("runs", lambda x, i: F.xxhash64(x, F.get("runs", i + step)))


def count_text(docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, and the counts of ``text`` beside it.

    ``n_repeat_words`` counts the words that lie in a run of eight words found twice or
    more in the text. The runs are compared by 64-bit hashes, built from hashes of two
    and four words. ``n_marks`` counts what is neither letter, digit nor white space.
    """
    text = F.coalesce(text, F.lit(""))
    df = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit("[^\\p{L}\\p{M}\\p{N}\\s]")).cast("long").alias("n_marks"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("lines"))
    df = df.select("row", "n_symbols", "n_upper", "n_marks", F.size("words").cast("long").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform("words", lambda word: F.xxhash64(word)).alias("runs"))
    others = [c for c in df.columns if c != "runs"]
    for step in (1, 2, 4):
        df = df.select(*others, joined_runs(step).alias("runs"))
    df = df.select(*others, F.slice("runs", F.lit(1), F.greatest(F.size("runs") - (WINDOW - 1), F.lit(0))).alias("runs"))
    # In (hash, position) order, equal runs are neighbours.
    ordered = F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("pos"))))
    df = df.select(*others, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), ordered).alias("ordered"))
    repeated = F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: (x["run"] == F.get("ordered", i + 1)["run"])
                 | ((i > 0) & (x["run"] == F.get("ordered", F.greatest(i - 1, F.lit(0)))["run"]))),
        lambda x: x["pos"]))
    df = df.select(*others, repeated.alias("starts"))
    # A run covers eight words, or as many as lie before the next repeated run.
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    counted = F.struct(*others, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # Spark doesn't move later filters below a generator, where it would repeat all of this for each count.
    return df.select(F.inline(F.array(counted)))


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def adaptive_limits(counts: DataFrame, prior_docs: int = 200, spread: float = 8.0, slack: float = 1.5) -> DataFrame:
    """The highest accepted value of each measure per ``lang`` and ``source``.

    ``counts`` has the counts of documents that pass the base rules. A limit is the median
    plus ``spread`` times the distance from the lowest tenth to the median, so that bad
    documents don't lift it as long as they are fewer than half. A source's quantiles are averaged
    with those of its language, which weigh as much as ``prior_docs`` documents, and a language's with
    those of the corpus. A source's distance is never below its language's, since many copies of one
    text would narrow it. No limit is above ``slack`` times that of the language or of the corpus, so
    that a source of mostly bad documents can't accept itself, however large it is.
    """
    sketches = counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(m)).alias(name) for name, m in MEASURES.items()])
    sketches = written(sketches, "quality_sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    quantiles = F.struct(*[F.array(*[F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.1, 0.5)]).alias(name)
                           for name in MEASURES])

    def averaged(own: str, n: str, wider: str) -> Column:
        return F.struct(*[F.zip_with(F.col(own)[name], F.col(wider)[name], lambda a, b: (a * F.col(n) + b * prior_docs) / (F.col(n) + prior_docs))
                          .alias(name) for name in MEASURES])

    def limit(of: str, name: str, wider: str) -> Column:
        distances = [F.col(group)[name][1] - F.col(group)[name][0] for group in (of, wider)]
        return F.col(of)[name][1] + spread * F.greatest(*distances)

    own = sketches.select("lang", "source", F.col("n").alias("own_n"), quantiles.alias("own"))
    by_lang = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("key"), F.col("n").alias("lang_n"), quantiles.alias("of_lang"))
    everywhere = sketches.agg(*merged).where("n > 0").select(quantiles.alias("of_all"))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("key"))).join(F.broadcast(everywhere))
    joined = joined.withColumn("of_lang", averaged("of_lang", "lang_n", "of_all")).withColumn("own", averaged("own", "own_n", "of_lang"))
    most = [F.least(limit("own", name, "of_lang"), slack * limit("of_lang", name, "of_all"), slack * limit("of_all", name, "of_all")).alias(name)
            for name in MEASURES]
    return joined.select("lang", "source", F.struct(*most).alias("most"))


def passes(most: str) -> Column:
    """Whether the base rules hold and no measure is above its limit in the struct ``most``."""
    within = functools.reduce(lambda a, b: a & b, [F.expr(m) <= F.col(most)[name] for name, m in MEASURES.items()])
    return F.when(base_failed(), False).otherwise(within)


def with_limits(counts: DataFrame, lang: Column, source: Column, limits: DataFrame) -> DataFrame:
    """``counts`` with the limits of their language and source as ``most``; null is a value of its own."""
    limits = limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "most")
    return counts.join(limits, lang.eqNullSafe(F.col("limit_lang")) & source.eqNullSafe(F.col("limit_source")), "left")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``id_col``, the counts of its text, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and no measure is above the limit of its
    language and source. Null languages and sources are groups of their own; a null text has
    no words and is rejected. Repeated rows are judged alike, and an empty table gives none.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    counts = written(count_text(named, F.col("text")).select("row.id", "row.lang", "row.source", *COUNTS), "quality_counts")
    limits = written(adaptive_limits(counts.where(~base_failed())), "quality_limits")
    return with_limits(counts, F.col("lang"), F.col("source"), limits).select(
        F.col("id").alias(id_col), *COUNTS, base_failed().alias("base_failed"), passes("most").alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    The texts are counted twice, for the limits and for the verdicts, and never shuffled.
    """
    def counts() -> DataFrame:
        return count_text(docs, F.col(text_col)).select("row", *COUNTS)

    lang, source = F.col("row")[lang_col], F.col("row")[source_col]
    good = counts().where(~base_failed()).select(lang.alias("lang"), source.alias("source"), *COUNTS)
    limits = written(adaptive_limits(good), "quality_limits")
    kept = with_limits(counts(), lang, source, limits).where(passes("most"))
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    verdicts = judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")
