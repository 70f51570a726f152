"""Restartable clock-log recording: accepted logs to the log store, rejected ones to a quarantine.

The stream itself drops second deliveries: Spark keeps the ids it has seen in
its checkpointed state, however many batches lie between two copies.  Each
micro-batch writes both tables in one go to a store in which it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gannet.plans.attendance import validate_logs
from gannet.streaming import store

LOG_COLUMNS = ["id", "user_id", "log_type", "timestamp"]
# ``accepted`` is written as a folder name, so each of the two tables has files of its own.
RECORDED = "id long, user_id long, log_type string, timestamp timestamp_ntz, accepted boolean"


def append_batch(logs: DataFrame, batch_id: int, store_dir: str) -> None:
    """Validate one micro-batch and write it to both tables, once."""
    store.append_once(validate_logs(logs), batch_id, store_dir, partition_by=("accepted",))


def start_recording(logs: DataFrame, store_dir: str, checkpoint_path: str,
                    available_now: bool = True) -> StreamingQuery:
    """Record the stream ``logs`` (id, user_id, log_type, timestamp) into the store at ``store_dir``.

    A log is accepted if its type is null, ``IN`` or ``OUT``.  An accepted log
    without a time gets that of its batch.  Start it again with the same two
    folders to go on where it stopped.
    """
    store.open_store(logs.sparkSession, store_dir)
    writer = (logs.dropDuplicates(["id"]).writeStream
              .foreachBatch(lambda batch, i: append_batch(batch, i, store_dir))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_recorded(spark: SparkSession, store_dir: str) -> DataFrame:
    """The log store and the quarantine as one table, told apart by ``accepted``."""
    return store.read_store(spark, store_dir, RECORDED).select(*LOG_COLUMNS, "accepted")


def read_store(spark: SparkSession, store_dir: str, table: str = "logs") -> DataFrame:
    """The log store (``logs``) or the quarantine (``quarantine``)."""
    return read_recorded(spark, store_dir).where(F.col("accepted") == (table == "logs")).drop("accepted")
