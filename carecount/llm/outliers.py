"""Reject documents whose statistics lie far from those of their language and source.

Each document becomes a vector of transformed statistics. For every pair of
language and source, a minimum-covariance-determinant estimate finds the centre
and the covariance of the most concentrated part of the documents, which junk
cannot move. Documents at a large Mahalanobis distance from it are rejected.

A concentration step needs the closest part of each group. Documents fall into
bins of their distance, each bin keeps its moments, and the closest bins are
added up, so no group is ever sorted or collected, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.shared import read_documents, saved, words

REPEAT_WORDS = 8
#: Statistics by the least spread that counts as real: rates near zero in a whole group would
#: otherwise make a single symbol or repeated line an outlier.
STATISTICS = {"word_length": 0.10, "symbols": 0.02, "capitals": 0.04, "dup_lines": 0.10, "repeats": 0.10, "stutter": 0.05}
#: Part of a group that an estimate rests on.
CORE = 0.75
STEPS = 5
#: Groups with fewer documents are estimated together.
LEAST_GROUP = 200
#: Squared distance beyond which a document is rejected.
CUTOFF = 200.0


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text: words, their characters, symbols, repeated lines and repeated words.

    ``n_stutter_words`` counts the words equal to the word before them. ``n_repeat_words`` counts the words inside windows of eight words that stand
    in the text twice or more. Windows are compared by 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "lang", "source", text.alias("text"), words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    last = F.size("words") - REPEAT_WORDS + 1
    windows = F.when(
        last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WORDS)))
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(F.filter(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: a == b), lambda same: same))
        .cast("long")
        .alias("n_stutter_words"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    twice = counted.withColumn("n_windows", F.size(F.array_distinct("windows"))).withColumn(
        "sorted",
        F.when(
            F.col("n_windows") < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    repeated = F.zip_with(
        "sorted",
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,at:int>")), F.col("sorted")),
        lambda one, before: F.struct(one["h"].alias("h"), one["at"].alias("at"), (one["h"] == before["h"]).alias("same")),
    )
    starts = F.array_sort(
        F.flatten(
            F.zip_with(
                "marked",
                F.slice("marked", 2, F.size("marked")),
                lambda one, after: F.when(
                    F.coalesce(one["same"], F.lit(False)) | F.coalesce(after["same"], F.lit(False)), F.array(one["at"])
                ).otherwise(F.array().cast("array<int>")),
            )
        )
    )
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(b - a, F.lit(REPEAT_WORDS))),
        F.lit(0),
        lambda total, gap: total + F.coalesce(gap, F.lit(0)),
    )
    # least() skips nulls, so the last window counts in full.
    marked = twice.withColumn("marked", F.slice(repeated, 1, F.size("sorted")))
    return marked.withColumn("starts", starts).select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("starts").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
        "n_capitals",
        "n_stutter_words",
        F.size("lines").cast("long").alias("n_lines"),
    )


def _vectors(counted: DataFrame) -> DataFrame:
    chars, n_words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "word_length": F.log(1 + chars / n_words),
            "symbols": F.sqrt(F.col("n_symbols") / chars),
            "capitals": F.sqrt(F.col("n_capitals") / chars),
            "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeats": F.col("n_repeat_words") / n_words,
            "stutter": F.col("n_stutter_words") / n_words,
        }
    )


def _start(vectors: DataFrame) -> DataFrame:
    """Median and spread of each statistic in each group."""
    quartiles = vectors.groupBy("group").agg(
        *[F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in STATISTICS]
    )
    return quartiles.select(
        F.col("group").alias("of_group"),
        *[F.col(s)[1].alias(f"middle_{s}") for s in STATISTICS],
        *[F.greatest((F.col(s)[2] - F.col(s)[0]) / 1.349, F.lit(least)).alias(f"spread_{s}") for s, least in STATISTICS.items()],
    )


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimate."""
    names = range(len(STATISTICS))
    parts = [
        F.pow(sum((F.col(f"u{i}{j}") * (F.col(f"z{j}") - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)), 2)
        for i in names
    ]
    joined = rows.join(estimates, F.col("group") == F.col("of_group"))
    return joined.withColumn("distance", sum(parts, F.lit(0.0))).drop(*estimates.columns)


def _estimate(moments: DataFrame) -> DataFrame:
    """Centre and inverse Cholesky factor of the covariance, from sums over each group's core.

    A quarter of the unit variance is added to every statistic, so groups
    without any variation keep a defined distance.
    """
    names = range(len(STATISTICS))
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in names})
    for i in names:
        for j in range(i + 1):
            covariance = F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}") + (0.25 if i == j else 0.0)
            rest = covariance - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i in names:
        out = out.withColumn(f"u{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in reversed(range(i)):
            inner = sum((F.col(f"l{i}{k}") * F.col(f"u{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"u{i}{j}", -inner / F.col(f"l{i}{i}"))
    return out.select("of_group", *[f"m{i}" for i in names], *[f"u{i}{j}" for i in names for j in range(i + 1)])


def _concentrate(rows: DataFrame, core: float) -> DataFrame:
    """Moments of the closest part of each group, by bins of the distance."""
    names = range(len(STATISTICS))
    sums = [F.sum(f"z{i}").alias(f"s{i}") for i in names]
    products = [F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"p{i}{j}") for i in names for j in range(i + 1)]
    bins = rows.groupBy("group", F.floor(16 * F.log(F.col("distance") + 0.01)).alias("bin")).agg(
        F.count("*").alias("n"), *sums, *products
    )
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    closest = bins.withColumn("before", before).withColumn("all", F.sum("n").over(group)).where(F.col("before") < core * F.col("all"))
    values = [c for c in bins.columns if c not in ("group", "bin")]
    return closest.groupBy(F.col("group").alias("of_group")).agg(*[F.sum(c).alias(c) for c in values])


def quality_verdicts(documents: DataFrame, cutoff: float = CUTOFF, core: float = CORE, steps: int = STEPS) -> DataFrame:
    """Base counts and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance``. A document fails the base
    rules with fewer than 20 words or over 30% repeated words; of the others,
    those at a squared distance over ``cutoff`` are rejected. Documents that
    fail the base rules take no part in the estimates. A null text has no words;
    null languages and sources form groups of their own.
    """
    counted = text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    named = _vectors(counted).withColumn("named", F.to_json(F.struct("lang", "source")))
    vectors = saved(named, "outlier-statistics")
    sizes = vectors.where("not base_failed").groupBy(F.col("named").alias("of_name")).count()
    large = saved(sizes.where(F.col("count") >= LEAST_GROUP), "outlier-groups")
    grouped = vectors.join(large, F.col("named") == F.col("of_name"), "left").withColumn("group", F.coalesce("of_name", F.lit("others")))
    start = saved(_start(grouped.where("not base_failed")), "outlier-start")
    scaled = grouped.join(start, F.col("group") == F.col("of_group"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "group",
        *[
            (F.least(F.greatest((F.col(s) - F.col(f"middle_{s}")) / F.col(f"spread_{s}"), F.lit(-1e3)), F.lit(1e3))).alias(f"z{i}")
            for i, s in enumerate(STATISTICS)
        ],
    )
    rows = saved(scaled, "outlier-vectors")
    judged = rows.where("not base_failed")
    nearest = judged.withColumn("distance", sum((F.pow(f"z{i}", F.lit(2)) for i in range(len(STATISTICS))), F.lit(0.0)))
    for _ in range(steps):
        estimates = saved(_estimate(_concentrate(nearest, core)), "outlier-estimates")
        nearest = _distance(judged, estimates)
    known = estimates.withColumnRenamed("of_group", "key")
    measured = _distance(rows.withColumn("of", F.col("group")), known.withColumnRenamed("key", "of_group"))
    failed_only = rows.join(known, F.col("group") == F.col("key"), "left_anti").withColumn("distance", F.lit(None).cast("double"))
    return measured.drop("of").unionByName(failed_only).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"),
        "distance",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document of ``documents``."""
    return quality_verdicts(read_documents(spark, tables_dir))
