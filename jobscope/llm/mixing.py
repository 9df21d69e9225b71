"""Mix sources to target weights by capped water-filling.

Every source asks for words in proportion to its weight.  A source that would
need more than a set number of passes over its own words is clamped there, and
what it leaves is shared again by weight among the others, until no source is
above its limit.  Documents are then repeated whole: every document of a source
as often as all of them fit, and once more those that still fit, taken in a
seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import count_words
from jobscope.session import materialize

# A source's documents are cut into this many slices by their place in the
# seeded order, so that no task sorts a whole source.
SLICES_LOG2 = 10
TRIED = 1_000  # documents tried at once to fill what is left of a source's target


def _source_key(source: Column) -> Column:
    """A join key that is never null and keeps null apart from every text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _place(key: Column, seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), key)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3) -> DataFrame:
    """Words each source gives to the mix: ``source``, ``source_size``, ``target``.

    `sizes` has ``source`` and ``size``.  Weights go round the sources in code
    point order, null last.  All targets together equal all sizes together.

    Taken in the order in which a rising water level would reach their limits,
    the level is what's left of the total, shared among the sources not yet
    clamped.  It rises while sources are clamped and falls after the last of
    them, so its maximum is the level at which nothing is left to share again.
    The windows run over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_weight", weight)
               .withColumn("_limit", F.col("source_size") * float(max_epochs)))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("_limit").over(order) - F.col("_limit"))
    unclamped = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("_level", left / unclamped)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", F.least("_limit", F.col("_weight") * F.col("_level")).alias("target")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Measure `docs` and decide how often each source's documents are repeated.

    Returns the stored sizes (``id, source, size``) and, for each source, its
    ``source_size``, ``target`` and ``whole`` repetitions of every document.  One
    more go to the documents up to the place ``cut`` in the seeded order and to
    those at the places in ``extra``.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    count_words(F.col(text_col)).alias("size")), "mix-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(
        source_targets(sizes, weights, max_epochs)
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("_quota", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("_source", _source_key(F.col("source"))), "mix-targets")

    places = sizes.select(_source_key(F.col("source")).alias("_source"), _place(F.col("id"), seed).alias("_place"), "size") \
        .withColumn("_slice", F.shiftright("_place", 64 - SLICES_LOG2))
    slices = places.groupBy("_source", "_slice").agg(F.sum("size").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_size")
    # Only the slice in which a source's quota runs out needs its documents in order.
    last = (slices.withColumn("_earlier", earlier).join(targets.select("_source", "_quota"), "_source")
            .where((F.col("_earlier") < F.col("_quota")) & (F.col("_earlier") + F.col("_size") >= F.col("_quota"))))
    within = Window.partitionBy("_source", "_slice").orderBy("_place", "size").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("_earlier") + F.sum("size").over(within) <= F.col("_quota")
    cuts = materialize(
        places.join(last.drop("_size"), ["_source", "_slice"]).withColumn("_in", fits)
        .groupBy("_source", "_earlier", "_quota")
        .agg(F.coalesce(F.max(F.when(F.col("_in"), F.col("_place"))), F.min("_place") - 1).alias("cut"),
             F.coalesce(F.sum(F.when(F.col("_in"), F.col("size"))), F.lit(0)).alias("_taken"))
        .select("_source", "cut", (F.col("_quota") - F.col("_earlier") - F.col("_taken")).alias("_missing")), "mix-cuts")
    plan = (targets.join(cuts, "_source", "left").join(_fill(places, cuts), "_source", "left")
            .select("_source", "source_size", "target", "whole", "cut", "extra"))
    return sizes, materialize(plan, "mix-plan")


def _fill(places: DataFrame, cuts: DataFrame) -> DataFrame:
    """``_source`` and ``extra``: the places after the cut whose documents fit into what is missing, taken in order.

    A document too large for what is left never fits later, so each pass looks at
    the next :data:`TRIED` documents that fit at its start.  What is left shrinks
    quickly, and the passes end when no document fits.
    """
    state = cuts.select("_source", F.col("cut").alias("_after"), F.col("_missing").alias("_left"))
    start = lambda left: F.struct(left.alias("left"), F.array().cast("array<bigint>").alias("taken"))
    take = lambda so_far, d: F.when(d["size"] <= so_far["left"], F.struct(
        (so_far["left"] - d["size"]).alias("left"), F.concat(so_far["taken"], F.array(d["_place"])).alias("taken"))).otherwise(so_far)
    passes = []
    while True:
        fitting = (places.join(state, "_source").where("_place > _after and size > 0 and size <= _left")
                   .withColumn("_n", F.row_number().over(Window.partitionBy("_source").orderBy("_place"))).where(F.col("_n") <= TRIED))
        tried = fitting.groupBy("_source", "_left").agg(F.sort_array(F.collect_list(F.struct("_place", "size"))).alias("_tried"))
        passes.append(materialize(
            tried.select("_source", F.element_at("_tried", -1)["_place"].alias("_after"),
                         F.aggregate("_tried", start(F.col("_left")), take).alias("_filled")), "mix-fill"))
        if passes[-1].isEmpty():
            break
        state = passes[-1].select("_source", "_after", F.col("_filled.left").alias("_left"))
    return (reduce(DataFrame.union, passes).groupBy("_source")
            .agg(F.flatten(F.collect_list("_filled.taken")).alias("extra")))


def _repeats(place: Column, plan: DataFrame) -> Column:
    once_more = F.coalesce(place <= plan["cut"], F.lit(False)) | F.coalesce(F.array_contains(plan["extra"], place), F.lit(False))
    return plan["whole"] + once_more.cast("bigint")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """How much of every document the mix takes.

    Returns `id_col`, ``size`` (words), ``source_size``, ``target`` (words its
    source gives) and ``taken`` (words of this document, repetitions counted).
    A source's taken words stay below its target by less than the smallest of its
    documents that aren't repeated once more.
    No document is taken more than `max_epochs` times, rounded up.  Null texts
    have size 0; null sources form one source; the same seed gives the same
    mix.  Rows that share an id share their place in the order.
    """
    sizes, plan = plan_mix(docs, id_col, text_col, source_col, weights, max_epochs, seed)
    return (sizes.withColumn("_source", _source_key(F.col("source"))).join(plan, "_source")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * _repeats(_place(F.col("id"), seed), plan)).cast("bigint").alias("taken")))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """The mix itself: each row of `docs` as often as :func:`mix_sources` takes it.

    The texts meet a table of one row per source, so they stay where they are.
    """
    _, plan = plan_mix(docs, id_col, text_col, source_col, weights, max_epochs, seed)
    times = _repeats(_place(docs[id_col], seed), plan).cast("int")
    return (docs.join(plan, _source_key(docs[source_col]) == plan["_source"])
            .select(*[docs[c] for c in docs.columns],
                    F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias("__repetition"))
            .drop("__repetition"))
