"""Streaming late-risk scoring: orders are scored once, when they arrive delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gannet.plans.delivery import DELIVERED
from gannet.plans.risk_model import RiskModel, score
from gannet.sources.tables import SCHEMAS


def scored_order_stream(orders: DataFrame, features: DataFrame, model: RiskModel) -> DataFrame:
    """Delivered orders of the stream, each once, scored from its row of the (static) order table.

    Second deliveries of an order are dropped with streaming de-duplication on
    ``order_id`` (state: one key per delivered order).  The per-order table is
    a static lookup joined on ``order_id``.
    """
    delivered = (orders.where(F.col("order_status") == DELIVERED).select("order_id")
                 .dropDuplicates(["order_id"]))
    return score(model, delivered.join(features, "order_id", "inner"))


def start_scoring(spark: SparkSession, orders_dir: str, features: DataFrame, model_path: str, sink_path: str,
                  checkpoint_path: str, files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Stream the order files in ``orders_dir`` into a Parquet sink of ``order_id, late_risk``."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = scored_order_stream(reader.parquet(orders_dir), features, RiskModel.load(model_path))
    writer = (stream.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
