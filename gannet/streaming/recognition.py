"""Streaming face recognition: the first recognized detection of every scan session.

Detections may arrive in any order, so what is first can change as long as
earlier detections still come in.  Spark keeps one row per session as state and
hands on the sessions that changed in a micro-batch; readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gannet.plans.recognition import first_recognition
from gannet.streaming import store

FIRST = "session_id long, scan_id long, ts timestamp_ntz, label string"


def start_first_recognition(detections: DataFrame, store_dir: str, checkpoint_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Follow the stream ``detections`` (session_id, scan_id, ts, label, prob); a restart goes on where it stopped."""
    store.open_store(detections.sparkSession, store_dir)
    writer = (first_recognition(detections).writeStream.outputMode("update")
              .foreachBatch(lambda batch, i: store.append_once(batch, i, store_dir))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_recognition(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per session: its first recognized detection among all that have arrived."""
    latest = (store.read_store(spark, store_dir, FIRST).groupBy("session_id")
              .agg(F.max_by(F.struct("scan_id", "ts", "label"), "batch").alias("first")))
    return latest.select("session_id", "first.*")
