"""Mix sources to target weights by thresholds on a hash of the document id.

Each source gets a word budget. Whole copies of the source fill it as far as
they fit; for the rest, documents are taken whose hash lies below a threshold.
The threshold comes from histograms: words per source and hash bucket show in
which bucket the budget ends, and only that bucket is split further. No
document is sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.small import if_small
from marketframe.session import reuse

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 10, 4  # 1024 buckets a level; four levels tell 2**40 hash values apart


def _hash(id_col: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), one row each.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together
    they get ``share`` times all words. A source gets ``most`` times its own
    words at the utmost; what it can't take goes to the others by weight. So
    the sources that reach their limit are those with the smallest limit per
    weight, and a running sum in that order finds the common level of the rest.
    The windows run over the sources, not over documents.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("per_weight", F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    cyclic = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(cyclic, ((F.row_number().over(in_order) - 1) % len(weights) + 1)))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("per_weight", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(whole) * float(share)
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.min(F.when(F.col("left") <= F.col("per_weight") * F.col("open"),
                                          F.struct("per_weight", (F.col("left") / F.col("open")).alias("level"))))
                    .over(whole)["level"])
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _thresholds(spark: SparkSession, rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and hash threshold of each source: source, source_size, target, copies, below.

    A document is taken ``copies`` times, and once more if its hash is less than ``below``.
    """
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = targets.withColumn("copies", full.cast("int")).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        state = reuse(spark, state)
        shift = BITS * (LEVELS - level)
        bucket = F.shiftrightunsigned("hash", shift)
        inside = (rows.withColumnRenamed("source", "of").join(
            if_small(state.select("source", "prefix")), F.col("of").eqNullSafe(F.col("source"))
            & (F.shiftrightunsigned("hash", shift + BITS) == F.col("prefix")))
            .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        inside = inside.withColumn("up_to", up_to)
        edge = inside.withColumnRenamed("source", "of").join(
            if_small(state.select("source", "need")), F.col("of").eqNullSafe(F.col("source"))
        ).where(F.col("up_to") > F.col("need")).groupBy("source").agg(
            F.min(F.struct("bucket", (F.col("up_to") - F.col("words")).alias("taken"), "words")).alias("edge")
        ).withColumnRenamed("source", "of")
        state = state.join(edge, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("need") - F.coalesce("edge.taken", F.lit(0))).alias("need"),
            F.coalesce("edge.bucket", (F.col("prefix") + 1) * (1 << BITS)).alias("prefix"),
            F.coalesce("edge.words", F.lit(0)).alias("words"))
    nearer = (F.col("words") > 0) & (F.col("need") * 2 >= F.col("words"))
    return state.select("source", "source_size", "target", "copies",
                        (F.col("prefix") + nearer.cast("long")).alias("below"))


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float],
          share: float, most: float) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = reuse(spark, docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    size.alias("size"), _hash(F.col(id_col)).alias("hash")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return rows, reuse(spark, _thresholds(spark, rows, source_targets(sizes, weights, share, most)))


def _times() -> Column:
    return F.col("copies") + (F.col("hash") < F.col("below")).cast("int")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` of the
    source and ``taken`` (words with repeats). The sum of a source differs from
    its target by half a document at most. Null texts have no words, null
    sources are a source of their own, and rows that repeat an id are taken
    alike. An empty table gives an empty result.
    """
    rows, limits = _plan(docs, id_col, text_col, source_col, weights, share, most)
    limits = limits.withColumnRenamed("source", "of")
    return rows.join(if_small(limits), F.col("of").eqNullSafe(F.col("source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (_times() * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    _, limits = _plan(docs, id_col, text_col, source_col, weights, share, most)
    limits = if_small(limits.select(F.struct("source", "copies", "below").alias("mix_limit")))
    own = [F.col(f"`{c}`") for c in docs.columns]
    docs = docs.select(F.struct(*own).alias("row"), _hash(F.col(id_col)).alias("hash"), F.col(source_col).alias("of"))
    taken = docs.join(limits, F.col("of").eqNullSafe(F.col("mix_limit.source"))).select(
        "row", "hash", "mix_limit.copies", "mix_limit.below")
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), _times().cast("int")))).select("row.*")
