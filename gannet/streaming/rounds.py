"""Streaming round results: score each timed round and close it once its time is up.

Starts and guesses are two streams.  An interval join gives every guess the
round that it falls into, and an aggregation keeps one running count for each
round that is still open.  When the watermark has passed a round's time limit, the
round's result is handed on and its state is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gannet.functions.numeric import level
from gannet.plans.games import POINTS, ROUND_SECONDS

OPEN_ROUND = "player long, start timestamp, correct long"


def correct_guesses(guesses: DataFrame, rounds: DataFrame, lateness_seconds: int,
                    seconds: int = ROUND_SECONDS) -> DataFrame:
    """``player, start, correct``: the number of right guesses of each round, once the round is over.

    ``guesses`` (player, ts, correct) and ``rounds`` (player, start) are streams
    whose rows come at most ``lateness_seconds`` after later ones.
    """
    # A round's start has to stay in memory until its last guess can no longer come.
    patience = f"{lateness_seconds + seconds} seconds"
    # Watermarks need a zoned timestamp; the session clock is UTC, so the instant is unchanged.
    starts = rounds.select("player", F.col("start").cast("timestamp").alias("start")).withWatermark("start", patience)
    guessed = (guesses.select(F.col("player").alias("_player"), F.col("ts").cast("timestamp").alias("_ts"), "correct")
               .withWatermark("_ts", patience))
    within = F.expr(f"player = _player AND _ts >= start AND _ts < start + INTERVAL {seconds} SECONDS")
    points = guessed.join(starts, within).select("player", "start", F.col("correct").cast("long").alias("correct"))
    # The start itself is worth nothing, but gives a round without guesses a result.
    return (points.unionByName(starts.withColumn("correct", F.lit(0).cast("long"))).groupBy("player", "start")
            .agg(F.sum(F.coalesce("correct", F.lit(0))).alias("correct")))


def start_scoring_rounds(guesses: DataFrame, rounds: DataFrame, run_dir: str, lateness_seconds: int = 600,
                         available_now: bool = True) -> StreamingQuery:
    """Write the result of every finished round under ``run_dir``; a restart goes on where it stopped."""
    writer = (correct_guesses(guesses, rounds, lateness_seconds).writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(run_dir, "finished"))
              .option("checkpointLocation", os.path.join(run_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finished_rounds(spark: SparkSession, run_dir: str) -> DataFrame:
    """``player, start, correct`` of the rounds that the stream has closed."""
    return spark.read.schema(OPEN_ROUND).parquet(os.path.join(run_dir, "finished"))


def open_rounds(spark: SparkSession, run_dir: str) -> DataFrame:
    """The same for the rounds that are still open, read from the stream's state while it is stopped."""
    state = spark.read.format("statestore").option("operatorId", 0).load(os.path.join(run_dir, "checkpoint"))
    return state.select("key.player", "key.start", F.col("value.sum").alias("correct"))


def round_results(closed: DataFrame, points: int = POINTS) -> DataFrame:
    """``player, score, level, summary`` of each round."""
    return (closed.select("player", (F.col("correct") * points).alias("score")).withColumn("level", level("score"))
            .withColumn("summary", F.format_string("Score: %d, Level reached: %s", F.col("score"), F.col("level"))))
