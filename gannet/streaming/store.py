"""A folder that micro-batches are written to exactly once.

A micro-batch can run again after a stop, and the first run may have left half
of its files.  So every attempt writes a folder of its own, and it counts only
once a row in ``commits`` names it.  Such a row is one file, which is there as a
whole or not at all.  Readers see what the named attempts wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch long, attempt string"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(path, "commits"))


def open_store(spark: SparkSession, path: str) -> None:
    """Make sure that the folders of a store exist; what they hold stays."""
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(os.path.join(path, "commits"))
    (spark.createDataFrame([], "attempt string, nothing string").write.mode("append").partitionBy("attempt")
     .parquet(os.path.join(path, "attempts")))


def append_once(batch: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch to the store, unless it is there already."""
    spark = batch.sparkSession
    if not _commits(spark, path).where(F.col("batch") == batch_id).isEmpty():
        # The rows still have to be read, because that is what moves the stream's own state on.
        batch.write.format("noop").mode("overwrite").save()
        return
    attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    (batch.write.mode("errorifexists").partitionBy(*partition_by)
     .parquet(os.path.join(path, "attempts", f"attempt={attempt}")))
    (spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(os.path.join(path, "commits")))


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that count, with the number of their ``batch``."""
    written = spark.read.schema(f"{schema}, attempt string").parquet(os.path.join(path, "attempts"))
    # An attempt can be named twice if the stream stopped while it was being named.
    return written.join(_commits(spark, path).distinct(), "attempt").drop("attempt")
