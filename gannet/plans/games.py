"""Word-guessing rounds: guesses inside the time limit, running scores, levels and results.

Rounds are ``player, start`` (plus attributes such as a room); guesses are
``player, seq, ts, correct``.  A guess counts when ``start <= ts < start +
limit``; each correct guess is worth ten points; the level is Hard from 100
points, Medium from 50, else Easy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gannet.functions.numeric import level
from gannet.operators.ranking import last_n

ROUND_SECONDS = 60
POINTS = 10


def round_guesses(rounds: DataFrame, guesses: DataFrame, seconds: int = ROUND_SECONDS) -> DataFrame:
    """Guesses inside their round's time limit: an equi-join on the player plus a time-range filter."""
    r = rounds.select("player", "start")
    within = ((F.col("ts") >= F.col("start"))
              & (F.col("ts") < F.col("start") + F.make_dt_interval(secs=F.lit(seconds))))
    return guesses.join(r, "player", "inner").where(within)


def running_scores(counted: DataFrame, points: int = POINTS) -> DataFrame:
    """Running score of each round (points per correct guess so far) with the level reached.

    A round's counted guesses are bounded by its time limit, so a window per round is small.
    """
    w = Window.partitionBy("player").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    score = F.sum(F.when(F.col("correct"), points).otherwise(0)).over(w).cast("bigint")
    return counted.select("player", "seq", score.alias("score")).withColumn("level", level("score"))


def round_results(rounds: DataFrame, counted: DataFrame, points: int = POINTS) -> DataFrame:
    """Final score and level per round, with the line shown to the player; no correct guess scores 0."""
    per = counted.groupBy("player").agg((F.count_if(F.col("correct")) * points).cast("bigint").alias("score"))
    out = rounds.join(per, "player", "left").withColumn("score", F.coalesce("score", F.lit(0)).cast("bigint"))
    return (out.withColumn("level", level("score"))
            .withColumn("summary", F.format_string("Score: %d, Level reached: %s", F.col("score"), F.col("level"))))


def recent_results(results: DataFrame, group: str = "room_id", n: int = 5) -> DataFrame:
    """The ``n`` latest rounds of each group (by start, ties by player descending), oldest first."""
    return last_n(results, group, [F.desc("start"), F.desc("player")], n)
