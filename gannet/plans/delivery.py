"""Delivery risk: per-order features of delivered orders, seller histories and the training split.

Inputs are the marketplace tables (orders, items, reviews, customers, sellers,
products, geolocation).  The central output is ``order_features``: one row
per delivered order with basket, place, calendar and seller-history features
and the late-delivery label, ready for the risk model.

Scale notes
- Every per-order aggregate groups on ``order_id`` (at most a few dozen items
  per order), and the per-order parts are joined on ``order_id``, so the
  partitioning is reused along the chain.
- Seller histories are running aggregates and an as-of join per seller.  One
  seller may hold a large share of all rows, so they use the bucketed
  operators of ``gannet.operators.history`` (month buckets): a hot seller is
  spread over as many tasks as it has active months.
- Items and reviews are dealt out by ``order_id`` once and then de-duplicated,
  reduced and joined in place; what several steps of the history read is stored.
- Zip centroids, sellers and products are dimension tables; adaptive
  execution broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gannet.functions.calendar import days_between, purchase_calendar
from gannet.functions.geo import haversine_km
from gannet.functions.numeric import exact_sum, late_label, safe_ratio
from gannet.operators.history import asof_join, prior_aggregates
from gannet.operators.ranking import ordered_split
from gannet.session import fresh_path, work_root
from gannet.sources.sinks import materialize, write_csv, write_parquet
from gannet.sources.tables import Tables

DELIVERED = "delivered"
# Statuses of orders on their way.
OPEN_STATUSES = ["created", "approved", "processing", "invoiced", "shipped"]
MULTI = "MULTI"

FEATURE_COLUMNS = [
    "order_id", "order_purchase_timestamp", "order_weekday", "order_month", "SLA_days", "approval_delay_days",
    "n_items", "n_sellers", "total_price", "total_freight", "avg_shipping_limit_gap_days", "customer_state",
    "seller_state", "same_state", "geo_distance_km", "avg_product_weight_g", "avg_product_volume_cm3",
    "product_category_mode", "seller_delay_rate_hist", "avg_review_score_hist", "bad_review_rate_hist",
    "is_weekend_purchase", "is_holiday_period", "late_delivery",
]
NUMERIC_FEATURES = [
    "order_weekday", "order_month", "SLA_days", "approval_delay_days", "n_items", "n_sellers", "total_price",
    "total_freight", "avg_shipping_limit_gap_days", "same_state", "geo_distance_km", "avg_product_weight_g",
    "avg_product_volume_cm3", "seller_delay_rate_hist", "avg_review_score_hist", "bad_review_rate_hist",
    "is_weekend_purchase", "is_holiday_period",
]
CATEGORICAL_FEATURES = ["customer_state", "seller_state", "product_category_mode"]
LABEL = "late_delivery"
REVIEW_TEXT = ("review_comment_title", "review_comment_message")


def history_bucket(ts) -> F.Column:
    """Bucket of the seller-history operators: the month of the event time.

    Most sellers have a few orders a week, so the totals of shorter buckets would be as many as the rows.
    """
    return F.date_trunc("month", ts if not isinstance(ts, str) else F.col(ts))


# --------------------------------------------------------------------------- base tables

def distinct_orders(orders: DataFrame) -> DataFrame:
    """Order rows with repeated deliveries of an order collapsed (they are copies)."""
    return orders.dropDuplicates(["order_id"])


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders whose status is exactly ``delivered`` (case and spaces matter)."""
    return distinct_orders(orders.where(F.col("order_status") == DELIVERED))


def known_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders that are delivered or still on their way; one that has come in both ways is delivered."""
    known = orders.where(F.col("order_status").isin(DELIVERED, *OPEN_STATUSES))
    return (known.groupBy("order_id").agg(F.max_by(F.struct(*known.columns), F.col("order_status") == DELIVERED).alias("_order"))
            .select("_order.*"))


def known_label() -> F.Column:
    """The late label of a delivered order; null for one that is still on its way."""
    return F.when(F.col("order_status") == DELIVERED, late_label("order_delivered_customer_date", "order_estimated_delivery_date"))


def distinct_items(items: DataFrame) -> DataFrame:
    """Item rows with exact repeats collapsed (rows equal in order and item number are copies)."""
    return items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with exact repeats collapsed, without their text.

    Reviews that differ in their text alone stay apart; digests stand for the
    texts, which can be long, while rows are compared.
    """
    digests = {c: F.unhex(F.sha2(c, 256)) for c in REVIEW_TEXT}
    return reviews.withColumns(digests).repartition("order_id").distinct().drop(*REVIEW_TEXT)


def order_sellers(items: DataFrame, ready: bool = False) -> DataFrame:
    """Distinct (order, seller) pairs of the items, which are distinct already with ``ready``."""
    rows = items.select("order_id", "seller_id").repartition("order_id") if ready else distinct_items(items)
    return rows.select("order_id", "seller_id").distinct()


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix, repeated points counting each time."""
    return (geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")))


def enriched_order_items(items: DataFrame, sellers: DataFrame, products: DataFrame,
                         orders: DataFrame) -> DataFrame:
    """Each distinct item with its seller's place, product category and size, and purchase time."""
    it = distinct_items(items)
    return (it.join(sellers.select("seller_id", "seller_zip_code_prefix", "seller_state"), "seller_id", "left")
            .join(products.select("product_id", "product_category_name", "product_weight_g", "product_length_cm",
                                  "product_height_cm", "product_width_cm"), "product_id", "left")
            .join(distinct_orders(orders).select("order_id", "order_purchase_timestamp"), "order_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                    "shipping_limit_date", "seller_zip_code_prefix", "seller_state", "product_category_name",
                    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
                    "order_purchase_timestamp"))


def delivered_order_outcomes(orders: DataFrame, ready: bool = False) -> DataFrame:
    """Per delivered order: promised and approval delays in days, calendar flags and the late label.

    With ``ready`` the orders are already the distinct delivered orders.
    """
    d = orders if ready else delivered_orders(orders)
    cal = purchase_calendar("order_purchase_timestamp")
    return d.select(
        "order_id", "order_purchase_timestamp",
        days_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("SLA_days"),
        days_between("order_purchase_timestamp", "order_approved_at").alias("approval_delay_days"),
        cal["order_weekday"].alias("order_weekday"), cal["order_month"].alias("order_month"),
        cal["is_weekend_purchase"].alias("is_weekend_purchase"), cal["is_holiday_period"].alias("is_holiday_period"),
        known_label().alias(LABEL))


def order_basket_summary(orders: DataFrame, items: DataFrame, products: DataFrame,
                         sellers: DataFrame, ready: bool = False) -> DataFrame:
    """Per delivered order with items: counts, sums, mean product size, modal category and seller state.

    With ``ready`` the orders are the distinct delivered orders and the items distinct.
    """
    d = (orders if ready else delivered_orders(orders)).select("order_id", "order_purchase_timestamp")
    # Orders come last, so that their join deals the items out for the sums too.
    rows = ((items if ready else distinct_items(items))
            .join(products.select("product_id", "product_category_name", "product_weight_g",
                                  "product_length_cm", "product_height_cm", "product_width_cm"),
                  "product_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(d, "order_id", "inner"))
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        exact_sum("price").alias("total_price"),
        exact_sum("freight_value").alias("total_freight"),
        F.avg("product_weight_g").alias("avg_product_weight_g"),
        F.avg("product_length_cm").alias("avg_product_length_cm"),
        F.avg("product_height_cm").alias("avg_product_height_cm"),
        F.avg("product_width_cm").alias("avg_product_width_cm"),
        F.mode("product_category_name", True).alias("product_category_mode"),
        F.mode("seller_state", True).alias("seller_state_mode"),
        F.avg(days_between("order_purchase_timestamp", "shipping_limit_date")).alias("avg_shipping_limit_gap_days"))


def order_places(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                 geo: DataFrame, ready: bool = False) -> DataFrame:
    """Per delivered order: customer state, seller state or MULTI, same-state flag and distance in km."""
    d = (orders if ready else delivered_orders(orders)).select("order_id", "customer_id")
    cents = zip_centroids(geo)
    seller_pos = (sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
                  .join(cents.withColumnRenamed("zip_code_prefix", "seller_zip_code_prefix"),
                        "seller_zip_code_prefix", "left"))
    per_order = ((items if ready else distinct_items(items)).select("order_id", "seller_id")
                 .join(seller_pos, "seller_id", "left")
                 .groupBy("order_id").agg(
                     F.count_distinct("seller_id").alias("_n_sellers"),
                     F.first("seller_state", True).alias("_one_state"),
                     F.avg("lat").alias("_s_lat"), F.avg("lng").alias("_s_lng")))
    cust = (customers.select("customer_id", "customer_state", "customer_zip_code_prefix")
            .join(cents.withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix"),
                  "customer_zip_code_prefix", "left"))
    joined = d.join(cust, "customer_id", "left").join(per_order, "order_id", "left")
    seller_state = F.when(F.col("_n_sellers") == 1, F.col("_one_state")).otherwise(F.lit(MULTI))
    return joined.select(
        "order_id", "customer_state", seller_state.alias("seller_state"),
        F.when(F.col("customer_state") == seller_state, 1).otherwise(0).alias("same_state"),
        haversine_km(F.col("lat"), F.col("lng"), F.col("_s_lat"), F.col("_s_lng")).alias("geo_distance_km"))


# --------------------------------------------------------------------------- seller histories

def delivered_pairs(orders: DataFrame, items: DataFrame, ready: bool = False) -> DataFrame:
    """Distinct (order, seller) pairs of delivered orders with purchase time, delivery time and label."""
    d = (orders if ready else delivered_orders(orders)).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        known_label().alias(LABEL))
    return order_sellers(items, ready).join(d, "order_id", "inner")


def seller_prior_late_rate(orders: DataFrame, items: DataFrame, pairs: DataFrame | None = None,
                           past: DataFrame | None = None) -> DataFrame:
    """Per delivered pair: the seller's earlier delivered pairs and their late share (0.0 if none).

    Pairs of orders that are still on their way have no label.  They see the
    delivered pairs, but are not counted themselves.  ``past`` are further
    delivered pairs that are counted only.
    """
    pairs = delivered_pairs(orders, items) if pairs is None else pairs
    line = pairs.withColumn("_asks", F.lit(True))
    if past is not None:
        line = line.unionByName(past.withColumn("_asks", F.lit(False)))
    counted = F.col(LABEL).isNotNull().cast("bigint")
    hist = prior_aggregates(line, by=["seller_id"], order=["order_purchase_timestamp", "order_id"],
                            bucket=history_bucket("order_purchase_timestamp"),
                            sums={"prior_orders": counted, "_late": F.col(LABEL).cast("bigint")}).where("_asks")
    return hist.select("order_id", "seller_id", F.col("prior_orders").cast("bigint").alias("prior_orders"),
                       safe_ratio("_late", "prior_orders").alias("seller_delay_rate_hist"))


def seller_late_rate_point_in_time(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per delivered pair: late share of the seller's other pairs already delivered at purchase time.

    Deliveries and purchases are merged into one time line per seller; a
    delivery sorts before a purchase of the same instant, so "at or before"
    holds.  The running sums over that line give, at each purchase, the
    deliveries known so far.
    """
    pairs = delivered_pairs(orders, items)
    deliveries = pairs.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "seller_id", "order_id", F.col("order_delivered_customer_date").alias("_t"), F.lit(0).alias("_side"),
        F.lit(1).alias("_d"), F.col(LABEL).alias("_l"))
    purchases = pairs.select("seller_id", "order_id", F.col("order_purchase_timestamp").alias("_t"),
                             F.lit(1).alias("_side"), F.lit(0).alias("_d"), F.lit(0).alias("_l"))
    line = prior_aggregates(deliveries.unionByName(purchases), by=["seller_id"], order=["_t", "_side", "order_id"],
                            bucket=history_bucket("_t"),
                            sums={"_known": F.col("_d").cast("bigint"), "_late": F.col("_l").cast("bigint")},
                            include_current=True)
    at_purchase = line.where(F.col("_side") == 1).select("seller_id", "order_id", "_known", "_late")
    # A pair's own delivery never counts for itself.
    own = pairs.select("seller_id", "order_id",
                       F.when(F.col("order_delivered_customer_date") <= F.col("order_purchase_timestamp"), 1)
                       .otherwise(0).alias("_own"), F.col(LABEL).alias("_own_late"))
    j = at_purchase.join(own, ["seller_id", "order_id"], "inner")
    known = (F.col("_known") - F.col("_own")).cast("bigint")
    late = F.col("_late") - F.col("_own") * F.col("_own_late")
    return j.select("order_id", "seller_id", known.alias("known_orders"),
                    safe_ratio(late, known).alias("seller_delay_rate_pit"))


def review_rows(reviews: DataFrame, items: DataFrame, ready: bool = False) -> DataFrame:
    """Each distinct review joined to every distinct seller of its order (any order status), without its text."""
    return distinct_reviews(reviews).join(order_sellers(items, ready), "order_id", "inner")


def seller_prior_review_stats(reviews: DataFrame, items: DataFrame, ready: bool = False) -> DataFrame:
    """Per review and seller: mean score and share of scores <= 2 over the seller's earlier reviews.

    ``earlier_reviews`` counts these, and so also gives the place of the review among its seller's.
    """
    # Running totals read their rows twice.
    rows = materialize(review_rows(reviews, items, ready), "seller-reviews")
    # Reviews that tie in all of these have the same score, so their order changes no result.
    order = ["review_creation_date", "order_id", "review_id", "review_score", "review_answer_timestamp"]
    scored = F.col("review_score").isNotNull()
    hist = prior_aggregates(rows, by=["seller_id"], order=order, bucket=history_bucket("review_creation_date"),
                            sums={"earlier_reviews": F.lit(1).cast("bigint"), "_s": F.col("review_score").cast("bigint"),
                                  "_c": F.when(scored, 1).otherwise(0).cast("bigint"),
                                  "_bad": F.when(F.col("review_score") <= 2, 1).otherwise(0).cast("bigint")})
    return hist.select("review_id", "order_id", "seller_id", "review_creation_date", "earlier_reviews",
                       safe_ratio("_s", "_c").alias("avg_review_hist"),
                       safe_ratio("_bad", "_c").alias("bad_review_rate_hist"))


def seller_review_asof(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                       pairs: DataFrame | None = None, ready: bool = False) -> DataFrame:
    """Per delivered pair: the statistics of the seller's last review at or before purchase time."""
    pairs = (delivered_pairs(orders, items) if pairs is None else pairs).select(
        "order_id", "seller_id", "order_purchase_timestamp")
    # The join reads the statistics twice. A review's place stands for the ids that order reviews of the same time.
    stats = materialize(seller_prior_review_stats(reviews, items, ready).drop("review_id", "order_id"), "seller-review-stats")
    m = asof_join(pairs, stats, by=["seller_id"], left_time="order_purchase_timestamp",
                  right_time="review_creation_date", right_order=["earlier_reviews"],
                  payload=["avg_review_hist", "bad_review_rate_hist"], bucket=history_bucket)
    return m.select("order_id", "seller_id",
                    F.coalesce(F.col("match.avg_review_hist"), F.lit(0.0)).alias("avg_review_score_hist"),
                    F.coalesce(F.col("match.bad_review_rate_hist"), F.lit(0.0)).alias("bad_review_rate_hist"))


def order_seller_history(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                         ready: bool = False, past: DataFrame | None = None) -> DataFrame:
    """Per delivered order with items: unweighted mean over its sellers of the three history features.

    ``past``: further delivered orders that count in the sellers' history, but get no row.
    """
    pairs = materialize(delivered_pairs(orders, items, ready), "seller-pairs")
    late = seller_prior_late_rate(orders, items, pairs, None if past is None else delivered_pairs(past, items, ready))
    asof = seller_review_asof(orders, items, reviews, pairs, ready)
    # Both hold each pair once, so their rows need not be matched: means skip the columns that the other part lacks.
    return (late.unionByName(asof, allowMissingColumns=True).where("seller_id is not null").groupBy("order_id")
            .agg(F.avg("seller_delay_rate_hist").alias("seller_delay_rate_hist"),
                 F.avg("avg_review_score_hist").alias("avg_review_score_hist"),
                 F.avg("bad_review_rate_hist").alias("bad_review_rate_hist")))


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with an item in a delivered order: orders, revenue, lateness and reviews of these orders.

    An order of several sellers, and its reviews, count fully for each of them.
    Each of the three parts is summed up per seller before they are joined.
    """
    orders, items = delivered_orders(orders), distinct_items(items)
    handed_over = F.col("order_delivered_carrier_date").isNotNull()
    late_handover = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    own_items = (items.join(orders.select("order_id", "order_delivered_carrier_date"), "order_id").groupBy("seller_id")
                 .agg(exact_sum("price").alias("revenue"),
                      F.try_divide(F.count_if(late_handover), F.count_if(handed_over)).alias("late_handover_rate")))
    pairs = delivered_pairs(orders, items, ready=True)
    deliveries = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.avg(LABEL).alias("late_rate"))
    scores = distinct_reviews(reviews).where("review_score is not null").select("order_id", "review_score")
    reviewed = (pairs.select("order_id", "seller_id").join(scores, "order_id").groupBy("seller_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"),
                     F.avg((F.col("review_score") <= 2).cast("int")).alias("bad_review_rate")))
    return (own_items.join(deliveries, "seller_id").join(reviewed, "seller_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "revenue", "late_rate", "late_handover_rate",
                    F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_review_score", "bad_review_rate"))


# --------------------------------------------------------------------------- the order table

def order_features(orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame,
                   sellers: DataFrame, products: DataFrame, geo: DataFrame, ready: bool = False,
                   past: DataFrame | None = None) -> DataFrame:
    """One row per delivered order with the 24 feature and label columns.

    Orders without items keep their row with null basket and history
    columns and seller state ``MULTI``.  With ``ready`` the orders are
    already the distinct delivered orders and the items distinct.

    Ready orders may also be ones still on their way: such a row is what it
    would be if this order alone were delivered too, without a label.  The
    delivered orders are then among ``orders``, or in ``past`` if they need no row.
    """
    # Every part takes the same de-duplicated orders and items.
    if not ready:
        orders = delivered_orders(orders)
        items = distinct_items(items)
    outcomes = delivered_order_outcomes(orders, ready=True)
    basket = order_basket_summary(orders, items, products, sellers, ready=True).select(
        "order_id", "n_items", "n_sellers", "total_price", "total_freight", "avg_shipping_limit_gap_days",
        "avg_product_weight_g",
        (F.col("avg_product_length_cm") * F.col("avg_product_height_cm") * F.col("avg_product_width_cm"))
        .alias("avg_product_volume_cm3"), "product_category_mode")
    places = order_places(orders, items, customers, sellers, geo, ready=True)
    history = order_seller_history(orders, items, reviews, ready=True, past=past)
    return (outcomes.join(basket, "order_id", "left").join(places, "order_id", "left")
            .join(history, "order_id", "left").select(*FEATURE_COLUMNS))


def time_ordered_split(orders: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Delivered orders by purchase time then id: the first ``floor(fraction * n)`` train, the rest test."""
    d = delivered_orders(orders).select("order_id", "order_purchase_timestamp")
    return split_by_purchase_time(d, fraction).select("order_id", "split", "position")


def split_by_purchase_time(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``split`` and ``position`` to rows with ``order_id`` and ``order_purchase_timestamp``."""
    return ordered_split(df, ["order_purchase_timestamp", "order_id"], fraction)


def class_weight(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """Negatives, positives and the positive-class weight ``max(1, neg / max(1, pos))``."""
    counts = labelled.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                          F.count_if(F.col(label) == 1).alias("positives"))
    return counts.select(
        F.col("negatives").cast("bigint"), F.col("positives").cast("bigint"),
        F.greatest(F.lit(1.0), F.col("negatives") / F.greatest(F.lit(1), F.col("positives")))
        .cast("double").alias("pos_weight"))


def late_class_weight(orders: DataFrame) -> DataFrame:
    """Class counts and positive weight of the late label on training orders."""
    out = delivered_order_outcomes(orders).select("order_id", "order_purchase_timestamp", LABEL)
    train = split_by_purchase_time(out).where(F.col("split") == "train")
    return class_weight(train)


def facet_values(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                 products: DataFrame, geo: DataFrame | None = None) -> DataFrame:
    """Sorted distinct non-null values of the seller-state, customer-state and category filters."""
    spark = orders.sparkSession
    geo = geo if geo is not None else spark.createDataFrame(
        [], "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double")
    places = order_places(orders, items, customers, sellers, geo).select("order_id", "seller_state", "customer_state")
    basket = order_basket_summary(orders, items, products, sellers).select("order_id", "product_category_mode")
    per_order = places.join(basket, "order_id", "left")
    values = per_order.select(F.explode(F.array(
        F.struct(F.lit("seller_state").alias("facet"), F.col("seller_state").alias("value")),
        F.struct(F.lit("customer_state").alias("facet"), F.col("customer_state").alias("value")),
        F.struct(F.lit("product_category").alias("facet"), F.col("product_category_mode").alias("value")),
    )).alias("f")).select("f.facet", "f.value").where(F.col("value").isNotNull()).distinct()
    # One row per distinct facet value: bounded by the number of states and categories.
    w = Window.partitionBy("facet").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------- fill values and encoding

def feature_fill_values(features: DataFrame) -> DataFrame:
    """Fill values learnt on the given (training) rows: medians of numbers, modes of categories.

    Features with no non-null value are left out.  The rows are read once and
    counted per distinct value.  The counts are stored in ranges of values, and
    running counts over these ranges find the exact middle, so no task holds
    all values of a feature.
    """
    values = ([F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                        F.lit(None).cast("string").alias("category")) for c in NUMERIC_FEATURES]
              + [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                          F.col(c).alias("category")) for c in CATEGORICAL_FEATURES])
    counts = (features.select(F.explode(F.array(*values)).alias("v")).select("v.*")
              .where("number is not null or category is not null")
              .groupBy("feature", "number", "category").agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("feature", "number").withColumn("value_range", F.spark_partition_id()))
    spark = features.sparkSession
    path = fresh_path(work_root(spark), "value-counts")
    write_parquet(counts, path)
    counts = spark.read.parquet(path)

    upto = prior_aggregates(counts.where("number is not null").drop("category"), by=["feature"], order=["number"],
                            bucket=F.col("value_range"), sums={"upto": F.col("n")}, include_current=True,
                            key_totals=True)
    # The middle rank, or the two middle ranks of an even count, lie in one or two distinct values.
    first, last = F.ceil(F.col("upto_total") / 2), F.floor(F.col("upto_total") / 2) + 1
    medians = (upto.where((F.col("upto") >= first) & (F.col("upto") - F.col("n") < last))
               .groupBy("feature").agg(F.avg("number").alias("numeric_fill"))
               .select("feature", F.lit("numeric").alias("kind"), "numeric_fill",
                       F.lit(None).cast("string").alias("category_fill")))
    modes = (counts.where("category is not null").groupBy("feature")
             .agg(F.min(F.struct((-F.col("n")).alias("rarity"), "category"))["category"].alias("category_fill"))
             .select("feature", F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("numeric_fill"),
                     "category_fill"))
    return medians.unionByName(modes)


def training_rows(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The orders of the table, one row each, that ``split_by_purchase_time`` trains on.

    Only times and ids are sorted, to find the last of these orders; the wide rows are not moved.
    """
    place = F.struct("order_purchase_timestamp", "order_id")
    split = split_by_purchase_time(features.select("order_purchase_timestamp", "order_id"), fraction)
    last = split.where(F.col("split") == "train").agg(F.max(place).alias("_last"))
    return features.join(F.broadcast(last), place <= F.col("_last")).drop("_last")


class FeatureEncoding:
    """Fill values and category lists learnt on training rows, as column expressions.

    The learnt state is small (one value per feature, one list of categories
    per categorical feature) and is kept on the driver, like a fitted
    ``StringIndexer``.
    """

    def __init__(self, numeric_fills: dict[str, float], category_fills: dict[str, str],
                 vocabularies: dict[str, list[str]]):
        self.numeric_fills = numeric_fills
        self.category_fills = category_fills
        self.vocabularies = vocabularies

    @classmethod
    def fit(cls, train: DataFrame) -> "FeatureEncoding":
        fills = feature_fill_values(train).collect()
        numeric = {r.feature: r.numeric_fill for r in fills if r.kind == "numeric"}
        cats = {r.feature: r.category_fill for r in fills if r.kind == "categorical"}
        filled = train.select(*[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in cats.items()])
        vocab: dict[str, list[str]] = {}
        if cats:
            seen = (filled.select(F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v"))
                                                      for c in cats])).alias("x"))
                    .select("x.f", "x.v").where(F.col("v").isNotNull()).distinct().collect())
            for c in cats:
                vocab[c] = sorted((r.v for r in seen if r.f == c), key=lambda s: s.encode("utf-8"))
        return cls(numeric, cats, vocab)

    def names(self) -> list[str]:
        out = [c for c in NUMERIC_FEATURES if c in self.numeric_fills]
        for c in CATEGORICAL_FEATURES:
            if c in self.category_fills:
                out += [f"{c}={v}" for v in self.vocabularies[c]]
        return out

    def one_hot(self) -> list[range]:
        """The places of each categorical feature's columns among the encoded ones."""
        ends = list(accumulate([len(self.vocabularies[c]) for c in CATEGORICAL_FEATURES if c in self.category_fills],
                               initial=len(self.numeric_fills)))
        return [range(start, end) for start, end in pairwise(ends)]

    def columns(self) -> list[F.Column]:
        cols = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.numeric_fills[c])))
                for c in NUMERIC_FEATURES if c in self.numeric_fills]
        for c in CATEGORICAL_FEATURES:
            if c not in self.category_fills:
                continue
            filled = F.coalesce(F.col(c), F.lit(self.category_fills[c]))
            cols += [F.when(filled == F.lit(v), 1.0).otherwise(0.0) for v in self.vocabularies[c]]
        return cols

    def sql_items(self) -> list[str]:
        """The same encoding as SQL expressions (for a saved ``SQLTransformer``)."""
        def q(s: str) -> str:
            return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
        items = [f"coalesce(CAST({c} AS DOUBLE), CAST({float(self.numeric_fills[c])!r} AS DOUBLE))"
                 for c in NUMERIC_FEATURES if c in self.numeric_fills]
        for c in CATEGORICAL_FEATURES:
            if c not in self.category_fills:
                continue
            filled = f"coalesce({c}, {q(self.category_fills[c])})"
            items += [f"CASE WHEN {filled} = {q(v)} THEN 1.0D ELSE 0.0D END" for v in self.vocabularies[c]]
        return items

    def encode(self, features: DataFrame) -> DataFrame:
        return features.select("order_id", F.array(*self.columns()).alias("features"))


def encode_features(features: DataFrame) -> DataFrame:
    """All rows as one vector: filled numbers, then sorted one-hot categories learnt on training rows."""
    enc = FeatureEncoding.fit(training_rows(features))
    return enc.encode(features)


# --------------------------------------------------------------------------- jobs over a table folder

def order_features_from(t: Tables) -> DataFrame:
    return order_features(t.shop_orders, t.order_items, t.order_reviews, t.customers, t.sellers, t.products,
                          t.geolocation)


def open_order_features(spark: SparkSession, t: Tables) -> DataFrame:
    """The features of every order still on its way, without the label that it can't have yet."""
    orders, items = _stored_inputs(spark, known_orders(t.shop_orders), distinct_items(t.order_items))
    is_open = F.col("order_status") != DELIVERED
    return order_features(orders.where(is_open), items, t.order_reviews, t.customers, t.sellers, t.products,
                          t.geolocation, ready=True, past=orders.where(~is_open)).drop(LABEL)


def _stored_inputs(spark: SparkSession, orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    root = work_root(spark)
    paths = fresh_path(root, "feature-orders"), fresh_path(root, "distinct-items")
    write_parquet(orders, paths[0])
    write_parquet(items, paths[1])
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def order_features_stored_inputs(spark: SparkSession, t: Tables) -> DataFrame:
    """``order_features`` over de-duplicated orders and items written once under the work folder.

    The feature parts read orders and items several times between them (basket,
    places, seller pairs and review sellers).  Writing the two de-duplicated
    inputs first makes each of those reads a scan of a clean, smaller table
    instead of a fresh scan and de-duplicating shuffle of the raw input, and
    cuts the lineage.
    """
    orders, items = _stored_inputs(spark, delivered_orders(t.shop_orders), distinct_items(t.order_items))
    return order_features(orders, items, t.order_reviews, t.customers, t.sellers, t.products, t.geolocation, ready=True)


def zip_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_centroids(Tables(spark, tables_dir).geolocation)


def enriched_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enriched_order_items(t.order_items, t.sellers, t.products, t.shop_orders)


def delivered_order_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_order_outcomes(Tables(spark, tables_dir).shop_orders)


def order_basket_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_basket_summary(t.shop_orders, t.order_items, t.products, t.sellers)


def order_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_places(t.shop_orders, t.order_items, t.customers, t.sellers, t.geolocation)


def seller_prior_late_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seller_prior_late_rate(t.shop_orders, t.order_items)


def seller_late_rate_point_in_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seller_late_rate_point_in_time(t.shop_orders, t.order_items)


def seller_prior_review_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seller_prior_review_stats(t.order_reviews, t.order_items).drop("review_creation_date", "earlier_reviews")


def seller_review_asof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seller_review_asof(t.shop_orders, t.order_items, t.order_reviews)


def order_seller_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_seller_history(t.shop_orders, t.order_items, t.order_reviews)


def order_features_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The per-order table, written as header CSV to ``out_path``, by default a new folder under the work folder."""
    feats = stored_order_features(spark, tables_dir)
    write_csv(feats, out_path or fresh_path(work_root(spark), "order-features-csv"), order_by=["order_id"])
    return feats


def seller_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seller_scorecard(t.shop_orders, t.order_items, t.order_reviews, t.sellers)


def time_ordered_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_ordered_split(Tables(spark, tables_dir).shop_orders)


def late_class_weight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_class_weight(Tables(spark, tables_dir).shop_orders)


def facet_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return facet_values(t.shop_orders, t.order_items, t.customers, t.sellers, t.products, t.geolocation)


def stored_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-order table written once as Parquet under the work folder and read back.

    Jobs that pass over the table several times (learning fill values and
    vocabularies, then encoding) read the stored copy instead of re-running
    the joins and history windows; the write also cuts the long lineage.
    """
    path = fresh_path(work_root(spark), "order-features")
    write_parquet(order_features_stored_inputs(spark, Tables(spark, tables_dir)), path)
    return spark.read.parquet(path)


def stored_known_order_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """What ``stored_order_features`` and ``open_order_features`` return, from one pass over the tables."""
    t = Tables(spark, tables_dir)
    orders, items = _stored_inputs(spark, known_orders(t.shop_orders), distinct_items(t.order_items))
    features = materialize(order_features(orders, items, t.order_reviews, t.customers, t.sellers, t.products, t.geolocation,
                                          ready=True), "known-order-features")
    return features.where(F.col(LABEL).isNotNull()), features.where(F.col(LABEL).isNull()).drop(LABEL)


def feature_fill_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_fill_values(training_rows(stored_order_features(spark, tables_dir)))


def encode_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_features(stored_order_features(spark, tables_dir))
