import os

from gannet.session import fresh_path, work_root
from gannet.streaming import sequences


def test_phrase_state_is_not_shared_between_sessions(spark):
    """Sessions handled by the same task start from an empty buffer."""
    run = fresh_path(work_root(spark), "phrase-sessions")
    # Made-up label events: session 1 builds a word, session 2 only commits.
    rows = [(1, s, "prediction", "go") for s in range(1, 7)] + [(1, 7, "commit", None), (2, 1, "commit", None)]
    spark.createDataFrame(rows, "session long, seq long, kind string, label string") \
        .coalesce(1).write.parquet(os.path.join(run, "source"))
    schema = "session long, seq long, kind string, label string"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        stream = spark.readStream.schema(schema).parquet(os.path.join(run, "source"))
        (sequences.stream_phrases(stream).writeStream.format("parquet")
         .option("path", os.path.join(run, "sink")).option("checkpointLocation", os.path.join(run, "ckpt"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    got = {r.session: (list(r.words), r.prompt) for r in spark.read.parquet(os.path.join(run, "sink")).collect()}
    assert got == {1: (["go"], "fix: go"), 2: ([], "fix: ")}
