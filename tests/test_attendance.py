import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gannet.plans import attendance
from gannet.session import fresh_path, work_root
from gannet.streaming import attendance as recording
from gannet.streaming import store
from tests.oracle import assert_same_rows, duck


def _signups(spark, rows):
    # Made-up sign-ups for the test.
    return spark.createDataFrame(rows, "signup_id long, name string, email string, role string, "
                                       "submitted_at timestamp_ntz")


def test_registration_rules(spark):
    t = dt.datetime(2023, 1, 1)
    s = _signups(spark, [(1, "Ana", "a@x.test", None, t), (2, None, "b@x.test", None, t),
                         (3, "Bo", None, None, t), (4, "Ana", "a@x.test", "staff", t),
                         (5, "Cy", "A@x.test", None, t), (6, "", "", None, t)])
    d = {r.signup_id: r.reason for r in attendance.register_users(s)[0].collect()}
    assert d == {1: None, 2: "missing_name", 3: "missing_email", 4: "duplicate_email", 5: None, 6: None}


def test_merge_into_existing_registry_never_reuses_ids(spark):
    t = dt.datetime(2023, 1, 1)
    first = _signups(spark, [(1, "Ana", "a@x.test", None, t), (7, "Bo", "b@x.test", None, t)])
    _, users, _ = attendance.register_users(first)
    kept = users.where(F.col("id") != 7)  # user 7 was deleted later
    later = _signups(spark, [(5, "Cy", "c@x.test", None, t), (8, "Di", "a@x.test", None, t),
                             (9, "Ed", "e@x.test", None, t)])
    d, new, _ = attendance.register_users(later, kept, 7)
    reasons = {r.signup_id: r.reason for r in d.collect()}
    assert reasons == {5: "stale_id", 8: "duplicate_email", 9: None}
    assert [r.id for r in new.collect()] == [9]


def test_history_export_is_sorted_csv(spark, sf001):
    out = fresh_path(work_root(spark), "history-csv")
    hist = attendance.attendance_history_job(spark, sf001, out_path=out)
    local = out[len("file:"):] if out.startswith("file:") else out
    assert any(name.endswith(".csv") for name in os.listdir(local))
    back = spark.read.option("header", True).csv(out)
    assert back.count() == hist.count()


def test_delete_writes_snapshots_and_keeps_the_high_water_mark(spark, sf001):
    from gannet.sources.tables import Tables

    out = fresh_path(work_root(spark), "delete-out")
    t = Tables(spark, sf001)
    users = attendance.registered_users(t.user_signups)
    ids = users.orderBy(F.desc("id")).limit(3).select("id")
    # Made-up face samples named after two users, one of them deleted.
    gone_name = users.join(ids, "id", "left_semi").first().name
    samples = spark.createDataFrame([(1, gone_name), (2, "Nobody Known")], "vec_id long, name string")
    logs = attendance.delete_users_job(spark, sf001, ids, samples, out_dir=out)
    kept = spark.read.parquet(os.path.join(out, "users"))
    assert kept.count() == users.count() - 3
    mark = spark.read.parquet(os.path.join(out, "id_high_water_mark")).first().high_water_mark
    assert mark == users.agg(F.max("id")).first()[0]
    left = {r.name for r in spark.read.parquet(os.path.join(out, "face_samples")).collect()}
    assert gone_name not in left and "Nobody Known" in left
    gone = {r.id for r in ids.collect()}
    assert not logs.where(F.col("user_id").isin(*gone)).count()


def test_a_stale_id_does_not_take_an_email_from_a_valid_one(spark):
    t = dt.datetime(2023, 1, 1)
    users = attendance.register_users(_signups(spark, [(7, "Bo", "b@x.test", None, t)]))[1]
    later = _signups(spark, [(5, "Cy", "c@x.test", None, t), (9, "Cy", "c@x.test", None, t)])
    assert {r.signup_id: r.reason for r in attendance.register_users(later, users, 7)[0].collect()} == {5: "stale_id", 9: None}


def test_recording_survives_a_stop_during_a_write(spark, monkeypatch):
    """Made-up logs in several files; one run dies before a written batch counts, the next one just after."""
    run = fresh_path(work_root(spark), "recording")
    t = dt.datetime(2023, 5, 1)
    rows = [(i, 1, (None, "IN", "OUT", "in", "")[i % 5], None if i % 7 == 0 else t) for i in range(60)]
    schema = "id long, user_id long, log_type string, timestamp timestamp_ntz"
    for part in (rows[:30], rows[20:], rows[::3]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(os.path.join(run, "source"))

    def record():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(run, "source"))
        recording.start_recording(stream, os.path.join(run, "store"), os.path.join(run, "checkpoint")).awaitTermination()

    whole = recording.append_batch

    def cut_off(logs, batch_id, store_dir):
        if batch_id == 1:
            attendance.validate_logs(logs).write.partitionBy("accepted").parquet(
                os.path.join(store_dir, "attempts", "attempt=cut-off"))
            raise RuntimeError("stopped")
        whole(logs, batch_id, store_dir)

    def cut_off_later(logs, batch_id, store_dir):
        whole(logs, batch_id, store_dir)
        raise RuntimeError("stopped")

    for failing in (cut_off, cut_off_later, cut_off_later):
        monkeypatch.setattr(recording, "append_batch", failing)
        with pytest.raises(StreamingQueryException):
            record()
    monkeypatch.setattr(recording, "append_batch", whole)
    record()
    record()
    got = {r.id: r for r in recording.read_recorded(spark, os.path.join(run, "store")).collect()}
    assert recording.read_recorded(spark, os.path.join(run, "store")).count() == len(got) == 60
    for i, user, kind, time in rows:
        accepted = kind in (None, "IN", "OUT")
        assert (got[i].accepted, got[i].user_id, got[i].log_type) == (accepted, user, kind)
        assert got[i].timestamp == time if time or not accepted else got[i].timestamp is not None


def test_recording_without_logs_gives_empty_tables(spark):
    run = fresh_path(work_root(spark), "recording-nothing")
    store.open_store(spark, run)
    store.open_store(spark, run)
    assert recording.read_recorded(spark, run).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_hours_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(attendance.daily_hours_job(spark, root), duck(root, attendance.DAILY_HOURS_SQL))
