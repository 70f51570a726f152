import pytest
from pyspark.sql import functions as F

from gannet.plans import delivery
from gannet.plans import delivery_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (delivery.zip_centroids_job, sql.ZIP_CENTROIDS_SQL),
    (delivery.enriched_order_items_job, sql.ENRICHED_ORDER_ITEMS_SQL),
    (delivery.delivered_order_outcomes_job, sql.DELIVERED_ORDER_OUTCOMES_SQL),
    (delivery.order_basket_summary_job, sql.ORDER_BASKET_SUMMARY_SQL),
    (delivery.order_places_job, sql.ORDER_PLACES_SQL),
    (delivery.seller_prior_late_rate_job, sql.SELLER_PRIOR_LATE_RATE_SQL),
    (delivery.seller_late_rate_point_in_time_job, sql.SELLER_LATE_RATE_POINT_IN_TIME_SQL),
    (delivery.seller_prior_review_stats_job, sql.SELLER_PRIOR_REVIEW_STATS_SQL),
    (delivery.seller_review_asof_job, sql.SELLER_REVIEW_ASOF_SQL),
    (delivery.order_seller_history_job, sql.ORDER_SELLER_HISTORY_SQL),
    (delivery.order_features_job, sql.DELIVERY_ORDER_FEATURES_SQL),
    (delivery.time_ordered_split_job, sql.TIME_ORDERED_SPLIT_SQL),
    (delivery.late_class_weight_job, sql.LATE_CLASS_WEIGHT_SQL),
    (delivery.facet_values_job, sql.FACET_VALUES_SQL),
    (delivery.feature_fill_values_job, sql.FEATURE_FILL_VALUES_SQL),
    (delivery.seller_scorecard_job, sql.SELLER_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_matches_sql(spark, request, folder, job, query):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, query))


def test_encoded_vectors_have_fixed_width(spark, sf001):
    enc = delivery.encode_features_job(spark, sf001)
    widths = {r[0] for r in enc.selectExpr("size(features)").distinct().collect()}
    assert len(widths) == 1
    assert enc.count() == delivery.delivered_order_outcomes_job(spark, sf001).count()


def test_medians_and_modes_of_small_columns(spark):
    """An even count averages its middle values, repeats count, and a column without values is left out."""
    columns = {"total_price": [1.0, 2.0, 3.0, 4.0, None], "n_items": [5, 5, 5, 1, 9], "SLA_days": [7, None, None, None, None],
               "total_freight": [1.0, 1.0, 1.0, 8.0, None], "customer_state": ["b", "a", "b", "a", None]}
    every = delivery.NUMERIC_FEATURES + delivery.CATEGORICAL_FEATURES
    schema = ", ".join(f"{c} {'string' if c in delivery.CATEGORICAL_FEATURES else 'double'}" for c in every)
    rows = [tuple(v if v is None or isinstance(v, str) else float(v)
                  for v in (columns.get(c, [None] * 5)[i] for c in every)) for i in range(5)]
    filled = delivery.feature_fill_values(spark.createDataFrame(rows, schema))
    assert {r.feature: r.numeric_fill if r.kind == "numeric" else r.category_fill for r in filled.collect()} == {
        "total_price": 2.5, "n_items": 5.0, "SLA_days": 7.0, "total_freight": 1.0, "customer_state": "a"}


def test_training_rows_are_found_without_moving_wide_rows(spark):
    """Made-up orders, several of the same time."""
    table = spark.range(50).select(F.col("id").cast("string").alias("order_id"), F.lit("wide").alias("total_price"),
                                   F.timestamp_seconds(F.col("id") % 7).cast("timestamp_ntz").alias("order_purchase_timestamp"))
    got = delivery.training_rows(table)
    expected = delivery.split_by_purchase_time(table).where("split = 'train'")
    assert sorted(r.order_id for r in got.collect()) == sorted(r.order_id for r in expected.collect())
    assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()
