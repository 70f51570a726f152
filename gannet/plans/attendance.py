"""Attendance: user registry from sign-up submissions, the clock log and its history.

Rules: a submission needs a name and an email; an email belongs to the first
accepted submission (exact string match); a user's id is its submission id,
and ids are never reissued.  A clock log row must have ``log_type`` exactly
``IN`` or ``OUT`` (a null type passes); rows delivered twice share an id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.operators.history import day_bucket, prior_aggregates
from gannet.operators.ranking import global_positions
from gannet.session import fresh_path, work_root
from gannet.sources.sinks import write_csv, write_parquet
from gannet.sources.tables import Tables

VALID_LOG_TYPES = ("IN", "OUT")


def registration_decisions(signups: DataFrame, registered_emails: DataFrame | None = None,
                           high_water_mark: int | None = None) -> DataFrame:
    """One row per submission: ``signup_id, accepted, reason`` (reason null when accepted).

    Reasons in order of checking: ``missing_name``, ``missing_email``,
    ``stale_id`` (at or below ``high_water_mark``, the largest id ever issued),
    ``duplicate_email`` (an earlier accepted submission, or an existing
    registry entry, has exactly this email).  A grouped minimum per email over
    the submissions that could be accepted decides the winner, so later batches
    never change earlier outcomes.
    """
    stale = F.lit(False) if high_water_mark is None else F.col("signup_id") <= high_water_mark
    valid = signups.where(F.col("name").isNotNull() & F.col("email").isNotNull() & ~stale)
    winners = valid.groupBy("email").agg(F.min("signup_id").alias("_winner"))
    if registered_emails is not None:
        taken = registered_emails.select("email").distinct().withColumn("_taken", F.lit(True))
        winners = winners.join(taken, "email", "left")
    else:
        winners = winners.withColumn("_taken", F.lit(False))
    joined = signups.join(winners, "email", "left")
    reason = (F.when(F.col("name").isNull(), "missing_name")
              .when(F.col("email").isNull(), "missing_email")
              .when(stale, "stale_id")
              .when(F.coalesce(F.col("_taken"), F.lit(False)) | (F.col("signup_id") != F.col("_winner")),
                    "duplicate_email"))
    return joined.select("signup_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                         "name", "email", "submitted_at")


def register_users(signups: DataFrame, existing_users: DataFrame | None = None,
                   high_water_mark: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registry update: ``(decisions, new_users, quarantine)``.

    ``new_users`` has ``id, name, email, created_at``; ``quarantine`` holds the
    rejected submissions with their reason.  Submissions at or below the
    registry's id high-water mark are rejected as ``stale_id``, so deleted
    ids are never reissued.
    """
    d = registration_decisions(signups, existing_users, high_water_mark)
    users = d.where("accepted").select(F.col("signup_id").alias("id"), "name", "email",
                                       F.col("submitted_at").alias("created_at"))
    quarantine = d.where(~F.col("accepted")).select("signup_id", "name", "email", "submitted_at", "reason")
    return d.select("signup_id", "accepted", "reason"), users, quarantine


def registered_users(signups: DataFrame) -> DataFrame:
    """The registry built from all submissions: ``id, name, email, created_at``."""
    return register_users(signups)[1]


def valid_log_type(log_type: str) -> F.Column:
    """Whether a log type is null or exactly ``IN`` or ``OUT``."""
    return F.col(log_type).isNull() | F.col(log_type).isin(*VALID_LOG_TYPES)


def validate_logs(logs: DataFrame, batch_time=None) -> DataFrame:
    """One row per distinct log id with ``accepted``; accepted rows without a time get the batch time."""
    when = batch_time if batch_time is not None else F.localtimestamp()
    distinct = logs.dropDuplicates(["id"])
    ok = valid_log_type("log_type")
    return distinct.select(
        "id", "user_id", "log_type",
        F.when(ok & F.col("timestamp").isNull(), when.cast("timestamp_ntz")).otherwise(F.col("timestamp"))
        .alias("timestamp"),
        ok.alias("accepted"))


def attendance_history(logs: DataFrame, users: DataFrame, day=None, user_id: int | None = None) -> DataFrame:
    """Logs of registered users with names and display fields, ranked newest first.

    Inner join on the user id (orphan and null-user logs drop out).  ``day``
    (a date or ISO date text) and ``user_id`` filter when given.  ``rank`` is
    1 for the newest time (missing times last, ties by higher id first),
    numbered over the whole table.
    """
    distinct = logs.dropDuplicates(["id"])
    j = distinct.join(users.select(F.col("id").alias("user_id"), "name"), "user_id", "inner")
    if day is not None:
        j = j.where(F.to_date("timestamp") == F.lit(day).cast("date"))
    if user_id is not None:
        j = j.where(F.col("user_id") == F.lit(user_id))
    out = j.select("id", "name", "log_type", "timestamp", F.to_date("timestamp").alias("day"),
                   F.date_format("timestamp", "HH:mm:ss").alias("time"),
                   F.when(F.col("log_type") == "IN", "Clock In").otherwise("Clock Out").alias("action"))
    return global_positions(out, [F.desc_nulls_last("timestamp"), F.desc("id")], name="rank")


def daily_hours(logs: DataFrame) -> DataFrame:
    """Working time per user and day: shifts, worked seconds and logs that lack a partner.

    An ``IN`` directly followed by an ``OUT`` of the same user is a shift and
    belongs to the day it began; every other log is unmatched.  Logs without a
    user, a time or one of the two types don't take part.
    """
    valid = (logs.dropDuplicates(["id"]).where(F.col("log_type").isin(*VALID_LOG_TYPES))
             .dropna(subset=["user_id", "timestamp"]))
    # The log before each one is the greatest of all earlier ones, which needs no task that holds a user's whole history.
    ordered = prior_aggregates(valid, by=["user_id"], order=["timestamp", "id"], bucket=day_bucket("timestamp"),
                               maxes={"before": F.struct("timestamp", "id", "log_type")})
    ends_shift = (F.col("log_type") == "OUT") & (F.coalesce("before.log_type", F.lit("")) == "IN")
    begun, ended = F.col("before.timestamp"), F.col("timestamp")
    seconds = F.timestamp_diff("MICROSECOND", begun, ended) / 1e6

    def entry(time, shifts: int, worked, unmatched: int):
        return F.struct(F.to_date(time).alias("day"), F.lit(shifts).alias("shifts"), worked.alias("worked"),
                        F.lit(unmatched).alias("unmatched"))

    none = F.lit(0.0)
    # Every log counts as unmatched until the end of a shift takes both of its logs back.
    entries = F.when(ends_shift, F.array(entry(begun, 1, seconds, -1), entry(ended, 0, none, 0))).otherwise(
        F.array(entry(ended, 0, none, 1)))
    return (ordered.select("user_id", F.explode(entries).alias("entry")).groupBy("user_id", "entry.day")
            .agg(F.sum("entry.shifts").alias("shifts"), F.sum("entry.worked").alias("worked_seconds"),
                 F.sum("entry.unmatched").alias("unmatched_logs"))
            .where("shifts > 0 or unmatched_logs > 0"))


def delete_users(users: DataFrame, logs: DataFrame, samples: DataFrame, ids: DataFrame,
                 sample_label: str = "name") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the users in ``ids`` (column ``id``) and cascade to their logs and face samples.

    Returns the new ``(users, logs, samples)`` snapshots: logs by user id,
    samples by the deleted users' names.  Logs with a null or unknown user
    stay; unknown ids change nothing.
    """
    gone = ids.select("id").distinct()
    gone_users = users.join(gone, "id", "left_semi")
    kept_users = users.join(gone, "id", "left_anti")
    kept_logs = logs.dropDuplicates(["id"]).join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    kept_samples = samples.join(gone_users.select(F.col("name").alias(sample_label)), sample_label, "left_anti")
    return kept_users, kept_logs.select(*logs.columns), kept_samples


def delete_users_job(spark: SparkSession, tables_dir: str, ids: DataFrame, samples: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """Delete ``ids`` from the registry built from the sign-ups and return the new log store.

    The new registry, log store, face samples and the id high-water mark (taken
    before the deletion) are written as Parquet snapshots to ``out_dir``, by
    default a new folder under the work folder.
    """
    out_dir = out_dir or fresh_path(work_root(spark), "after-deletion")
    t = Tables(spark, tables_dir)
    users = registered_users(t.user_signups)
    kept_users, kept_logs, kept_samples = delete_users(users, t.attendance_logs, samples, ids)
    write_parquet(id_high_water_mark(users), os.path.join(out_dir, "id_high_water_mark"))
    write_parquet(kept_users, os.path.join(out_dir, "users"))
    write_parquet(kept_samples, os.path.join(out_dir, "face_samples"))
    write_parquet(kept_logs, os.path.join(out_dir, "attendance_logs"))
    return spark.read.parquet(os.path.join(out_dir, "attendance_logs"))


def id_high_water_mark(users: DataFrame) -> DataFrame:
    """The largest id ever issued (kept beside the registry so deleted ids are not reused)."""
    return users.agg(F.max("id").alias("high_water_mark"))


# --------------------------------------------------------------------------- jobs over a table folder

def register_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       registry_dir: str | None = None) -> DataFrame:
    """Registration decisions for the sign-ups in ``tables_dir``.

    The new users, the quarantined submissions and the id high-water mark are
    written to ``out_dir``, by default a new folder under the work folder.  With ``registry_dir`` (an earlier
    ``out_dir``) the submissions are merged into that registry: emails it
    holds are duplicates and ids at or below its high-water mark are never
    issued again; the written users table is the old registry plus the new
    users.
    """
    signups = Tables(spark, tables_dir).user_signups
    existing, mark = None, None
    if registry_dir is not None:
        existing = spark.read.parquet(os.path.join(registry_dir, "users"))
        mark = spark.read.parquet(os.path.join(registry_dir, "id_high_water_mark")).first().high_water_mark
    decisions, users, quarantine = register_users(signups, existing, mark)
    out_dir = out_dir or fresh_path(work_root(spark), "registry")
    registry = users if existing is None else existing.unionByName(users)
    write_parquet(registry, os.path.join(out_dir, "users"))
    write_parquet(quarantine, os.path.join(out_dir, "quarantine"))
    stored = spark.read.parquet(os.path.join(out_dir, "users"))
    marks = id_high_water_mark(stored)
    if mark is not None:
        marks = marks.select(F.greatest(F.col("high_water_mark"), F.lit(mark)).alias("high_water_mark"))
    write_parquet(marks, os.path.join(out_dir, "id_high_water_mark"))
    return decisions


def record_attendance_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the clock log and write accepted and rejected rows as two tables; returns both with ``accepted``.

    They are written to ``out_dir``, by default a new folder under the work folder.
    """
    out_dir = out_dir or fresh_path(work_root(spark), "attendance")
    checked = validate_logs(Tables(spark, tables_dir).attendance_logs)
    # One write serves both tables, so that they can't disagree.
    write_parquet(checked, out_dir, partition_by=["accepted"])
    return spark.read.schema(checked.schema).parquet(out_dir)


def daily_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_hours(Tables(spark, tables_dir).attendance_logs)


def attendance_history_job(spark: SparkSession, tables_dir: str, day=None, user_id: int | None = None,
                           out_path: str | None = None) -> DataFrame:
    """The history with optional filters, exported as header CSV, newest first.

    It is written to ``out_path``, by default a new folder under the work folder.
    """
    t = Tables(spark, tables_dir)
    history = attendance_history(t.attendance_logs, registered_users(t.user_signups), day, user_id)
    write_csv(history, out_path or fresh_path(work_root(spark), "attendance-history"), order_by=["rank"])
    return history


REGISTER_USERS_SQL = """
WITH w AS (SELECT email, min(signup_id) AS winner FROM user_signups
           WHERE name IS NOT NULL AND email IS NOT NULL GROUP BY email),
d AS (SELECT s.signup_id, CASE WHEN s.name IS NULL THEN 'missing_name' WHEN s.email IS NULL THEN 'missing_email'
             WHEN s.signup_id <> w.winner THEN 'duplicate_email' END AS reason
      FROM user_signups s LEFT JOIN w USING (email))
SELECT signup_id, reason IS NULL AS accepted, reason FROM d
"""

RECORD_ATTENDANCE_SQL = """
SELECT id, user_id, log_type, timestamp, log_type IS NULL OR log_type IN ('IN', 'OUT') AS accepted
FROM (SELECT DISTINCT * FROM attendance_logs)
"""

ATTENDANCE_HISTORY_SQL = """
WITH w AS (SELECT email, min(signup_id) AS winner FROM user_signups
           WHERE name IS NOT NULL AND email IS NOT NULL GROUP BY email),
u AS (SELECT s.signup_id AS id, s.name FROM user_signups s JOIN w ON s.email = w.email AND s.signup_id = w.winner),
l AS (SELECT DISTINCT * FROM attendance_logs)
SELECT l.id, u.name, l.log_type, l.timestamp, CAST(l.timestamp AS DATE) AS day, strftime(l.timestamp, '%H:%M:%S') AS time,
  CASE WHEN l.log_type = 'IN' THEN 'Clock In' ELSE 'Clock Out' END AS action,
  row_number() OVER (ORDER BY l.timestamp DESC NULLS LAST, l.id DESC) AS rank
FROM l JOIN u ON l.user_id = u.id
"""

DAILY_HOURS_SQL = """
WITH l AS (SELECT DISTINCT * FROM attendance_logs WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
           AND log_type IN ('IN', 'OUT')),
n AS (SELECT *, lead(log_type) OVER w AS next_type, lag(log_type) OVER w AS last_type, lead(timestamp) OVER w AS next_time
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)),
m AS (SELECT *, log_type = 'IN' AND next_type IS NOT DISTINCT FROM 'OUT' AS begins,
        log_type = 'OUT' AND last_type IS NOT DISTINCT FROM 'IN' AS ends FROM n)
SELECT user_id, CAST(timestamp AS DATE) AS day, count(*) FILTER (WHERE begins) AS shifts,
  coalesce(sum(epoch_us(next_time) - epoch_us(timestamp)) FILTER (WHERE begins), 0) / 1e6 AS worked_seconds,
  count(*) FILTER (WHERE NOT begins AND NOT ends) AS unmatched_logs
FROM m GROUP BY user_id, day HAVING shifts > 0 OR unmatched_logs > 0
"""
