"""Face recognition results: acceptance gate, first result per scan, identity resolution, enrolment.

Detections are ``session_id, scan_id, ts, label, prob``; samples are stored
face embeddings with the enrolled person's label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.operators.ranking import cap_per_key
from gannet.plans.attendance import valid_log_type
from gannet.sources.sinks import write_parquet
from gannet.sources.tables import Tables

THRESHOLD = 0.85
UNKNOWN = "unknown"
SAMPLES_PER_LABEL = 20


def accept_matches(detections: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``accepted``: probability at least the threshold and a label naming someone."""
    ok = (F.col("prob") >= threshold) & (F.col("label") != UNKNOWN) & F.col("label").isNotNull()
    return detections.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def _scan_order() -> F.Column:
    """Sort key of detections: time (missing times last), then scan id."""
    return F.struct(F.col("ts").isNull().alias("_late"), "ts", "scan_id")


def first_recognition(detections: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per session, the first accepted detection in ``(ts, scan_id)`` order; later ones are ignored.

    A grouped ``min_by`` (partial aggregation per partition, then one row per
    session), so a long session never gathers its rows in one place.
    """
    acc = accept_matches(detections, threshold).where("accepted")
    first = acc.groupBy("session_id").agg(F.min_by(F.struct("scan_id", "ts", "label"), _scan_order()).alias("f"))
    return first.select("session_id", "f.scan_id", "f.ts", "f.label")


def resolve_identity(detections: DataFrame, users: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per scan, the first accepted detection whose label is a registered name, else ``unrecognized``.

    ``detections`` needs scan_id, ts, label and prob.  Names are not unique: a
    name resolves to its lowest user id.  Detections of the same instant count in
    order of that id.  Returns scan_id, user_id, name, recognized_at and status.
    """
    by_name = users.groupBy(F.col("name").alias("label")).agg(F.min("id").alias("user_id"))
    found = accept_matches(detections, threshold).join(by_name, "label", "left")
    recognized = F.when(F.col("accepted") & F.col("user_id").isNotNull(),
                        F.struct(F.col("ts").isNull().alias("late"), "ts", "user_id"))
    first = found.groupBy("scan_id").agg(F.min_by(F.struct("user_id", "label", "ts"), recognized).alias("first"))
    return first.select("scan_id", "first.user_id", F.col("first.label").alias("name"),
                        F.col("first.ts").alias("recognized_at"),
                        F.when(F.col("first").isNull(), "unrecognized").otherwise("recognized").alias("status"))


def clock_scans(scans: DataFrame, detections: DataFrame, users: DataFrame) -> DataFrame:
    """What became of every scan at the clock: ``logged``, ``rejected`` or ``unrecognized``.

    ``scans`` holds scan_id and the log_type that the person chose.  A scan is
    logged for the resolved user at the time of recognition if the type is valid
    (see ``attendance.valid_log_type``).  Returns scan_id, status, user_id, log_type
    and logged_at; user and time are null unless logged.
    """
    known = resolve_identity(detections, users).withColumnRenamed("status", "_status")
    status = (F.when(F.coalesce("_status", F.lit("unrecognized")) == "unrecognized", "unrecognized")
              .when(valid_log_type("log_type"), "logged").otherwise("rejected"))
    logged = F.col("status") == "logged"
    return (scans.select("scan_id", "log_type").join(known, "scan_id", "left").withColumn("status", status)
            .select("scan_id", "status", F.when(logged, F.col("user_id")).alias("user_id"), "log_type",
                    F.when(logged, F.col("recognized_at")).alias("logged_at")))


def record_scans(scans: DataFrame, detections: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """Write logged scans to ``clock_log`` and rejected ones to ``quarantine`` under ``out_dir``; returns all scans."""
    spark = scans.sparkSession
    outcomes = os.path.join(out_dir, "scans")
    write_parquet(clock_scans(scans, detections, users), outcomes)
    stored = spark.read.parquet(outcomes)
    write_parquet(stored.where("status = 'logged'").select("scan_id", "user_id", "log_type", F.col("logged_at").alias(
        "timestamp")), os.path.join(out_dir, "clock_log"))
    write_parquet(stored.where("status = 'rejected'").select("scan_id", "log_type"), os.path.join(out_dir, "quarantine"))
    return stored


def enrolment_status(users: DataFrame, samples: DataFrame, label: str = "label") -> DataFrame:
    """Per registered user, whether any stored sample carries the user's name (an existence join)."""
    names = samples.select(F.col(label).alias("name")).distinct().withColumn("_has", F.lit(True))
    return (users.join(names, "name", "left")
            .select("id", "name", F.coalesce("_has", F.lit(False)).alias("has_face_data")))


def cap_samples_per_label(samples: DataFrame, n: int = SAMPLES_PER_LABEL) -> DataFrame:
    """At most the first ``n`` samples of each label by id, numbered 1..n."""
    labelled = samples.where(F.col("label").isNotNull())
    return cap_per_key(labelled, "label", ["vec_id"], n).select("vec_id", "label", "position")


def cap_samples_per_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_samples_per_label(Tables(spark, tables_dir).embeddings)


CAP_SAMPLES_PER_LABEL_SQL = """
SELECT vec_id, label, CAST(r AS INTEGER) AS position FROM (
  SELECT vec_id, label, row_number() OVER (PARTITION BY label ORDER BY vec_id) AS r FROM embeddings
  WHERE label IS NOT NULL) WHERE r <= 20
"""
