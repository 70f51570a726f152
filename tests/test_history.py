"""Running totals and positions: against plain Python, with null keys, ties and hot values, and their shuffles."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gannet.operators.history import prior_aggregates
from gannet.operators.ranking import global_positions
from gannet.plans import delivery


def totals(spark, rows):
    df = spark.createDataFrame(rows, "key string, t int, id int, v int")
    return prior_aggregates(df, by=["key"], order=["t", "id"], bucket=F.floor(F.col("t") / 10), sums={"before": F.col("v")},
                            maxes={"last": F.col("t")}, key_totals=True)


def test_running_totals_match_plain_sums(spark):
    rows = [(("a", "b", None)[i % 3], (i * 7) % 40, i, i % 5) for i in range(120)]
    got = {r["id"]: (r["before"], r["last"], r["before_total"]) for r in totals(spark, rows).collect()}
    seen, last, whole = defaultdict(int), {}, defaultdict(int)
    for key, _, _, v in rows:
        whole[key] += v
    for key, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        assert got[i] == (seen[key], last.get(key), whole[key])
        seen[key] += v
        last[key] = t


def test_rows_without_a_time_neither_see_nor_are_seen(spark):
    got = {r["id"]: (r["before"], r["last"]) for r in totals(spark, [("a", None, 1, 5), ("a", 3, 2, 1), ("a", 4, 3, 1)]).collect()}
    assert got == {1: (0, None), 2: (0, None), 3: (1, 3)}


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_running_totals_shuffle_the_rows_once(spark, no_broadcast):
    df = spark.range(1000).select((F.col("id") % 3).alias("key"), "id", F.col("id").cast("string").alias("payload"))
    out = prior_aggregates(df, by=["key"], order=["id"], bucket=F.floor(F.col("id") / 100), sums={"n": F.lit(1)})
    plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # The other shuffles move one row a bucket, without the payload.
    assert sum("Exchange" in line and "payload" in below for line, below in zip(plan, plan[1:])) == 1


@pytest.fixture
def shop(spark):
    """Made-up orders, items and reviews: one repeated item, one repeated review, and one that differs in its text alone."""
    orders = spark.createDataFrame([("o1", "delivered"), ("o2", "delivered")], "order_id string, order_status string").withColumns(
        {c: F.lit("2022-03-04").cast("timestamp_ntz") for c in
         ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")})
    items = spark.createDataFrame([("o1", 1, "s"), ("o1", 1, "s"), ("o1", 2, "s"), ("o2", 1, "s")],
                                  "order_id string, order_item_id int, seller_id string")
    reviews = spark.createDataFrame([("r1", "o1", 5, None, "good"), ("r1", "o1", 5, None, "good"), ("r1", "o1", 5, None, "fine")],
                                    "review_id string, order_id string, review_score int, review_comment_title string, "
                                    "review_comment_message string")
    return orders, items, reviews


def test_items_and_reviews_meet_their_orders_in_one_shuffle_each(shop, no_broadcast):
    orders, items, reviews = shop
    for joined, rows in ((delivery.delivered_pairs(orders, items), 2), (delivery.review_rows(reviews, items), 2)):
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
        assert joined.count() == rows


@pytest.mark.parametrize("by", [[], ["room"]])
def test_positions_of_equal_scores(spark, by):
    rows = [(("x", None)[i % 2], 0 if i % 10 else i % 7, i) for i in range(400)]
    df = spark.createDataFrame(rows, "room string, score int, id int").repartition(5)
    got = {r["id"]: r["position"] for r in global_positions(df, [F.desc("score"), "id"], by=by).collect()}
    place = defaultdict(int)
    for room, score, i in sorted(rows, key=lambda r: (-r[1], r[2])):
        group = room if by else ""
        place[group] += 1
        assert got[i] == place[group]


def test_one_common_score_is_spread_over_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_positions(spark.range(8000).withColumn("score", F.lit(0.5)), [F.desc("score"), "id"], total="n")
        ranges = len(ranked.inputFiles())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert ranges > 4
    assert ranked.where("position != id + 1 or n != 8000").isEmpty()


def test_positions_of_no_rows(spark):
    assert global_positions(spark.range(0), ["id"], total="n").collect() == []
