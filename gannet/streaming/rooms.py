"""Streaming room leaderboard: presence, scores and ranks kept current as the change log streams in.

The room state is a per-player aggregate of maxima (last membership change,
last join, last score change, last ready change), so it merges
incrementally.  Each micro-batch (``foreachBatch``):

1. aggregates its changes per player and merges them with the stored state
   of the same players, writing the merged rows under ``state/batch=<id>``;
2. rebuilds the leaderboard of the rooms it touched from their players'
   latest state rows, writing them (and one marker row per touched room, so
   emptied rooms clear) under ``board/batch=<id>``.

The current table is, per player or room, the rows of the latest batch that
touched it.  A batch whose folder already holds a finished write is skipped,
so a replay after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gannet.plans.rooms import MEMBERSHIP, _ord, room_leaderboard
from gannet.streaming.ordered import apply_in_order

_STATE_COLS = ["_member", "_join", "_score", "_ready"]


def _partial(changes: DataFrame) -> DataFrame:
    ord_ = _ord()
    return changes.groupBy("room_id", "player").agg(
        F.max(F.when(F.col("kind").isin(*MEMBERSHIP), F.struct(ord_.alias("o"), F.col("kind").alias("k"))))
        .alias("_member"),
        F.max(F.when(F.col("kind") == "join", ord_)).alias("_join"),
        F.max(F.when(F.col("kind") == "score", F.struct(ord_.alias("o"), F.col("score").alias("s")))).alias("_score"),
        F.max(F.when(F.col("kind") == "ready", ord_)).alias("_ready"))


def _present(state: DataFrame) -> DataFrame:
    present = state.where(F.col("_member.k") == "join")
    return present.select(
        "room_id", "player",
        F.when(F.col("_score.o") > F.col("_join"), F.col("_score.s")).otherwise(F.lit(0)).cast("bigint").alias("score"),
        F.coalesce(F.col("_ready") > F.col("_join"), F.lit(False)).alias("ready"))


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key (the batch column comes from the folder names)."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max("batch").over(w)).where(F.col("batch") == F.col("_last")).drop("_last")


def _semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, nulls matching nulls."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols]
    return df.join(k, cond, "left_semi")


def _done(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch of changes into the state and leaderboard tables under ``table_dir``."""
    spark = batch.sparkSession
    state_dir, board_dir = os.path.join(table_dir, "state"), os.path.join(table_dir, "board")
    state_out = os.path.join(state_dir, f"batch={batch_id}")
    board_out = os.path.join(board_dir, f"batch={batch_id}")
    part = _partial(batch).cache()
    if not _done(spark, state_out):
        merged = part
        if _exists(spark, state_dir):
            prev = _latest(spark.read.parquet(state_dir).where(F.col("batch") < batch_id), ["room_id", "player"])
            prev = _semi(prev, part, ["room_id", "player"])
            merged = (prev.drop("batch").unionByName(part).groupBy("room_id", "player")
                      .agg(*[F.max(c).alias(c) for c in _STATE_COLS]))
        merged.write.mode("append").parquet(state_out)
    if not _done(spark, board_out):
        rooms = part.select("room_id").distinct()
        state = _latest(spark.read.parquet(state_dir).where(F.col("batch") <= batch_id), ["room_id", "player"])
        board = room_leaderboard(_present(_semi(state, rooms, ["room_id"])))
        markers = rooms.select("room_id", F.lit(None).cast("bigint").alias("player"),
                               F.lit(None).cast("bigint").alias("score"), F.lit(None).cast("int").alias("rank"))
        board.unionByName(markers).write.mode("append").parquet(board_out)
    part.unpersist()


def start_leaderboard(changes: DataFrame, table_dir: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Run the change stream into the leaderboard tables under ``table_dir``."""
    writer = (changes.writeStream.foreachBatch(lambda df, i: merge_batch(df, i, table_dir))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current leaderboard: per room, the rows of the latest batch that touched it."""
    board = _latest(spark.read.parquet(os.path.join(table_dir, "board")), ["room_id"])
    return board.where(F.col("player").isNotNull()).select("room_id", "player", "score", "rank")


# --------------------------------------------------------------------------- starts and name claims, in order of time

STARTS = "room_id long, event_id long, micros long"
CLAIMS = "event_id long, name string, accepted boolean"


def start_rules(room, events: list[list], memory: dict) -> list[tuple]:
    """A room starts at a ready change that finds all its players ready; a waiting change re-arms it."""
    ready = memory.setdefault("ready", {})
    starts = []
    for micros, event_id, kind, player in events:
        player = str(player)
        if kind == "join" or kind == "ready" and player in ready:
            ready[player] = kind == "ready"
        elif kind == "leave":
            ready.pop(player, None)
        elif kind == "waiting":
            memory["started"] = False
        if kind == "ready" and not memory.get("started") and ready and all(ready.values()):
            memory["started"] = True
            starts.append((room, event_id, micros))
    return starts


def claim_rules(name, events: list[list], memory: dict) -> list[tuple]:
    """A name goes to the first claim; a release frees it."""
    claims = []
    for _, event_id, kind in events:
        if kind == "claim":
            claims.append((event_id, name, not memory.get("held")))
        memory["held"] = kind == "claim"
    return claims


def stream_room_starts(changes: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """The starts of ``gannet.plans.rooms.room_starts`` on a stream; ``micros`` is the time in microseconds."""
    return apply_in_order(changes, "room_id", ["kind", "player"], start_rules, STARTS, lateness)


def stream_name_claims(events: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """The claims of ``gannet.plans.rooms.name_claims`` on a stream."""
    return apply_in_order(events, "name", ["kind"], claim_rules, CLAIMS, lateness)
