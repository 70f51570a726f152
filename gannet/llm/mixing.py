"""Mix document sources to target weights by repeating documents.

Each source has a target amount of text.  Its rate is the target divided by
the text it has; every document is taken ``floor(rate)`` times, plus once more
when a hash of the document falls below the rate's fraction.  The draw depends
on the seed and the document alone, so reruns and other partitionings take the
same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.common import SPACED_WORD, stored


def word_count(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Share ``share`` times all text among sources by weight, none above ``max_repeat`` times its own.

    ``sources`` has one row per source: source, source_size and a positive
    weight.  What a full source cannot take is shared again among the others
    by weight.  Sorted by ``source_size / weight`` the full sources come
    first, so their number follows from running totals and no loop is needed.
    Columns added: ``target`` and ``rate`` (target per unit of text; 0 for a
    source without text).
    """
    cap = F.col("source_size") * F.lit(max_repeat)
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    goal = F.sum("source_size").over(everything) * F.lit(share)
    left = goal - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sources.withColumn("_level", left / open_weight).withColumn(
        "_open", F.col("_level") * F.col("weight") < cap)
    # The first source that stays below its cap fixes the level for itself and all later ones.
    level = F.min(F.when(F.col("_open"), F.struct(F.col("source_size") / F.col("weight"), F.col("_level")))).over(everything)
    target = F.least(cap, F.coalesce(level.getField("_level") * F.col("weight"), cap))
    return (levels.withColumn("target", target.cast("double")).drop("_level", "_open")
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                        .otherwise(F.lit(0.0))))


def weigh_sources(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(turn, (rank - 1) % len(weights)))


def copies(rate: Column, seed: int, *identity: Column | str) -> Column:
    """``floor(rate)`` copies plus one with a probability of the remaining fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeat: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Per document: how often the mix takes it.

    ``docs`` needs doc_id, text and source; its columns are kept, and
    ``_size`` (words), ``_source_size``, ``_target`` and ``_copies`` are added.
    A missing source is a source of its own; documents without words have size
    0 and are taken like the others of their source.  Rows that repeat exactly
    share one draw.  An empty table gives an empty table.  The sources are
    ranked in one task, which gets one row per source.
    """
    sized = docs.withColumn("_size", word_count("text"))
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    plan = stored(source_targets(weigh_sources(sizes, weights), share, max_repeat), "source-targets").select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("rate").alias("_rate"))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["_source"]), "left")
            .withColumn("_copies", copies(F.col("_rate"), seed, "doc_id", "text"))
            .drop("_source", "_rate"))


def emit_mix(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus itself: every document as many times as it is taken, with its copy number in ``copy``.

    The copy number of an earlier mix is replaced.
    """
    return (mixed.where(F.col("_copies") > 0)
            .select(*[c for c in columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy")))
