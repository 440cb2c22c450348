"""Mix the sources of a corpus to target weights, to the exact word.

Every document gets a hash-random key. The keys' order within a source is the
order in which the mix takes its documents: whole epochs first, then documents
up to the word at which the source's budget ends. Prefix sums over fixed key
ranges find the range in which that happens, and only that range is sorted, so a
source that holds most rows is spread like any other and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.shared import key_range, read_documents, saved, words

#: Weights of the sources in code-point order, repeating; the null source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Times that a source may be repeated at most.
MOST_EPOCHS = 2.0


def source_targets(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """Words that each source gives to the mix: ``source, source_size, target``.

    Targets are proportional to the weights; a source whose part would exceed
    ``most_epochs`` times its size stops there and the others share the excess
    by weight. With sources ordered by the level at which they stop, the final
    level is the highest one that any suffix of them can share.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight_of = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn(
        "weight", F.get(weight_of, (F.row_number().over(by_name) - 1) % len(weights))
    ).withColumn("most", F.col("source_size") * most_epochs)
    by_stop = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    stopped = F.coalesce(F.sum("most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("total", F.sum("source_size").over(everything) * share).withColumn(
        "level", (F.col("total") - stopped) / sharing
    )
    return levels.select(
        "source",
        "source_size",
        F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the mix stops in each source, one row per source.

    ``epochs`` whole passes, then every document with a key below ``cut_key``
    and ``cut_words`` of the ``cut_size`` words under ``cut_key`` itself.
    """
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", budget - F.col("epochs") * F.col("source_size")
    )
    rest = plan.where("rest > 0").select(F.col("source").alias("cut_source"), "rest")

    def reached(groups: DataFrame, step: str) -> DataFrame:
        """The step of each source in which its prefix sum reaches the rest."""
        order = Window.partitionBy("source").orderBy(step)
        return (
            groups.withColumn("upto", F.sum("words").over(order))
            .join(rest, F.col("source").eqNullSafe(F.col("cut_source")))
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
            .select("cut_source", step, "words", (F.col("rest") - F.col("upto") + F.col("words")).alias("inside"))
        )

    ranges = sized.groupBy("source", key_range(F.col("key")).alias("range")).agg(F.sum("size").alias("words"))
    cut_range = reached(ranges, "range").select(
        F.col("cut_source").alias("range_source"), F.col("range").alias("cut_range"), F.col("inside").alias("left")
    )
    within = sized.join(
        cut_range,
        F.col("source").eqNullSafe(F.col("range_source")) & (key_range(F.col("key")) == F.col("cut_range")),
    )
    keys = within.groupBy("source", "left", "key").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    cut = (
        keys.withColumn("upto", upto)
        .where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("words") < F.col("left")))
        .select(
            F.col("source").alias("cut_source"),
            F.col("key").alias("cut_key"),
            F.col("words").alias("cut_size"),
            (F.col("left") - F.col("upto") + F.col("words")).alias("cut_words"),
        )
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")


def _sized(documents: DataFrame) -> list[Column]:
    text = documents["text"]
    return [F.size(words(text)).cast("long").alias("size"), F.xxhash64(documents["doc_id"], text).alias("key")]


def _part_taken() -> Column:
    """Words that the mix takes of a document after its whole epochs."""
    shared = F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")).cast("long")
    return (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), shared)
        .otherwise(F.lit(0).cast("long"))
    )


def words_taken(documents: DataFrame, **shares) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, taken``: words of the
    text, of its source, the source's target, and words taken with repeats
    counted. A null text has no words; a null source is a source of its own.
    Repeated rows share one key and are cut alike. An empty table gives none.
    """
    sized = saved(documents.select("doc_id", "source", *_sized(documents)), "mixing-sizes")
    cuts = saved(source_cuts(sized, source_targets(sized, **shares)), "mixing-cuts")
    return sized.join(cuts.withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + _part_taken()).alias("taken")
    )


def mixed(documents: DataFrame, **shares) -> DataFrame:
    """The mix itself, with the columns of ``documents``.

    A document stands there once for each epoch that takes it. The one document
    at which a source's budget ends keeps its leading words only. Documents
    without words carry nothing to the mix and are left out.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("source"), *_sized(documents))
    sized = saved(rows.select("source", "size", "key"), "mixing-sizes")
    cuts = saved(source_cuts(sized, source_targets(sized, **shares)), "mixing-cuts").withColumnRenamed("source", "cut_source")
    taken = rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).withColumn("part", _part_taken())
    copies = F.concat(
        F.array_repeat(F.col("size"), F.col("epochs").cast("int")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")),
    )
    leading = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0), 1, F.col("keep").cast("int")), "")
    text = F.when(F.col("keep") < F.col("size"), leading).otherwise(F.col("row.text"))
    cut = taken.where("size > 0").select("row", "size", F.explode(copies).alias("keep")).withColumn("cut_text", text)
    renewed = {"text": F.col("cut_text"), "n_chars": F.char_length("cut_text")}
    return cut.select(
        *[
            (renewed[name].cast(kind) if name in renewed else F.col("row")[name]).alias(name)
            for name, kind in documents.dtypes
        ]
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document of ``documents``."""
    return words_taken(read_documents(spark, tables_dir)).drop("source")
