"""Reference SQL (DuckDB) for the delivery queries, used by the tests as an independent check."""

_BASE = """
delivered AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
items AS (SELECT DISTINCT * FROM order_items),
cents AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
          FROM geolocation GROUP BY 1),
pairs AS (SELECT DISTINCT i.order_id, i.seller_id, d.order_purchase_timestamp AS p,
                 d.order_delivered_customer_date AS dl,
                 CASE WHEN d.order_delivered_customer_date > d.order_estimated_delivery_date THEN 1 ELSE 0 END AS late
          FROM items i JOIN delivered d USING (order_id)),
outcomes AS (
  SELECT order_id, order_purchase_timestamp,
    date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS SLA_days,
    date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0 AS approval_delay_days,
    CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS order_weekday,
    CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
    CASE WHEN isodow(order_purchase_timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend_purchase,
    CASE WHEN month(order_purchase_timestamp) = 12 THEN 1 ELSE 0 END AS is_holiday_period,
    CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late_delivery
  FROM delivered),
brows AS (
  SELECT i.*, d.order_purchase_timestamp, p.product_category_name, p.product_weight_g, p.product_length_cm,
         p.product_height_cm, p.product_width_cm, s.seller_state
  FROM items i JOIN delivered d USING (order_id)
  LEFT JOIN products p USING (product_id) LEFT JOIN sellers s USING (seller_id)),
cat_mode AS (
  SELECT order_id, c FROM (SELECT order_id, product_category_name AS c, count(*) AS n FROM brows
                           WHERE product_category_name IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, c) = 1),
state_mode AS (
  SELECT order_id, c FROM (SELECT order_id, seller_state AS c, count(*) AS n FROM brows
                           WHERE seller_state IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, c) = 1),
basket AS (
  SELECT b.order_id, count(*) AS n_items, count(DISTINCT b.seller_id) AS n_sellers,
    sum(price) AS total_price, sum(freight_value) AS total_freight,
    avg(product_weight_g) AS avg_product_weight_g, avg(product_length_cm) AS avg_product_length_cm,
    avg(product_height_cm) AS avg_product_height_cm, avg(product_width_cm) AS avg_product_width_cm,
    any_value(cm.c) AS product_category_mode, any_value(sm.c) AS seller_state_mode,
    avg(date_diff('microsecond', order_purchase_timestamp, shipping_limit_date) / 86400000000.0)
      AS avg_shipping_limit_gap_days
  FROM brows b LEFT JOIN cat_mode cm USING (order_id) LEFT JOIN state_mode sm USING (order_id)
  GROUP BY b.order_id),
sp AS (SELECT s.seller_id, s.seller_state, c.lat, c.lng FROM sellers s LEFT JOIN cents c ON c.z = s.seller_zip_code_prefix),
po AS (SELECT i.order_id, count(DISTINCT i.seller_id) AS ns, min(sp.seller_state) AS st,
              avg(sp.lat) AS slat, avg(sp.lng) AS slng
       FROM items i LEFT JOIN sp USING (seller_id) GROUP BY 1),
places AS (
  SELECT d.order_id, cu.customer_state,
    CASE WHEN po.ns = 1 THEN po.st ELSE 'MULTI' END AS seller_state,
    CASE WHEN cu.customer_state = (CASE WHEN po.ns = 1 THEN po.st ELSE 'MULTI' END) THEN 1 ELSE 0 END AS same_state,
    2 * 6371.0 * asin(sqrt(pow(sin((radians(po.slat) - radians(cc.lat)) / 2), 2)
      + cos(radians(cc.lat)) * cos(radians(po.slat)) * pow(sin((radians(po.slng) - radians(cc.lng)) / 2), 2)))
      AS geo_distance_km
  FROM delivered d LEFT JOIN customers cu USING (customer_id)
  LEFT JOIN cents cc ON cc.z = cu.customer_zip_code_prefix
  LEFT JOIN po USING (order_id)),
prior_late AS (
  SELECT order_id, seller_id, count(*) OVER w AS prior_orders,
         coalesce(sum(late) OVER w / count(*) OVER w, 0.0) AS seller_delay_rate_hist
  FROM pairs
  WINDOW w AS (PARTITION BY seller_id ORDER BY p, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rr AS (SELECT r.*, s.seller_id FROM (SELECT DISTINCT * FROM order_reviews) r
       JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) s USING (order_id)),
review_stats AS (
  SELECT review_id, order_id, seller_id, review_creation_date,
    coalesce(avg(review_score) OVER w, 0.0) AS avg_review_hist,
    coalesce(avg(CASE WHEN review_score <= 2 THEN 1.0 WHEN review_score IS NOT NULL THEN 0.0 END) OVER w, 0.0)
      AS bad_review_rate_hist
  FROM rr
  WINDOW w AS (PARTITION BY seller_id ORDER BY review_creation_date, order_id, review_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
review_asof AS (
  SELECT a.order_id, a.seller_id, coalesce(s.avg_review_hist, 0.0) AS avg_review_score_hist,
         coalesce(s.bad_review_rate_hist, 0.0) AS bad_review_rate_hist
  FROM pairs a LEFT JOIN review_stats s ON s.seller_id = a.seller_id AND s.review_creation_date <= a.p
  QUALIFY row_number() OVER (PARTITION BY a.order_id, a.seller_id
                             ORDER BY s.review_creation_date DESC NULLS LAST, s.order_id DESC, s.review_id DESC) = 1),
history AS (
  SELECT l.order_id, avg(l.seller_delay_rate_hist) AS seller_delay_rate_hist,
         avg(r.avg_review_score_hist) AS avg_review_score_hist, avg(r.bad_review_rate_hist) AS bad_review_rate_hist
  FROM prior_late l JOIN review_asof r USING (order_id, seller_id) GROUP BY l.order_id),
features AS (
  SELECT o.order_id, o.order_purchase_timestamp, o.order_weekday, o.order_month, o.SLA_days, o.approval_delay_days,
    b.n_items, b.n_sellers, b.total_price, b.total_freight, b.avg_shipping_limit_gap_days,
    pl.customer_state, pl.seller_state, pl.same_state, pl.geo_distance_km, b.avg_product_weight_g,
    b.avg_product_length_cm * b.avg_product_height_cm * b.avg_product_width_cm AS avg_product_volume_cm3,
    b.product_category_mode, h.seller_delay_rate_hist, h.avg_review_score_hist, h.bad_review_rate_hist,
    o.is_weekend_purchase, o.is_holiday_period, o.late_delivery
  FROM outcomes o LEFT JOIN basket b USING (order_id) LEFT JOIN places pl USING (order_id)
  LEFT JOIN history h USING (order_id)),
split AS (
  SELECT order_id,
    CASE WHEN row_number() OVER (ORDER BY order_purchase_timestamp, order_id) <= floor(0.8 * count(*) OVER ())
         THEN 'train' ELSE 'test' END AS split,
    row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS position
  FROM delivered)
"""


def _q(body: str) -> str:
    return "WITH " + _BASE.strip() + "\n" + body


ZIP_CENTROIDS_SQL = ("SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, "
                     "avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1")

ENRICHED_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, i.shipping_limit_date,
       s.seller_zip_code_prefix, s.seller_state, p.product_category_name, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm, o.order_purchase_timestamp
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) o ON o.order_id = i.order_id
"""

DELIVERED_ORDER_OUTCOMES_SQL = _q("SELECT * FROM outcomes")
ORDER_BASKET_SUMMARY_SQL = _q("SELECT * FROM basket")
ORDER_PLACES_SQL = _q("SELECT * FROM places")
SELLER_PRIOR_LATE_RATE_SQL = _q("SELECT * FROM prior_late")
SELLER_LATE_RATE_POINT_IN_TIME_SQL = _q("""
SELECT a.order_id, a.seller_id, count(b.order_id) AS known_orders, coalesce(avg(b.late), 0.0) AS seller_delay_rate_pit
FROM pairs a LEFT JOIN pairs b
  ON b.seller_id = a.seller_id AND b.order_id <> a.order_id AND b.dl IS NOT NULL AND b.dl <= a.p
GROUP BY a.order_id, a.seller_id
""")
SELLER_PRIOR_REVIEW_STATS_SQL = _q(
    "SELECT review_id, order_id, seller_id, avg_review_hist, bad_review_rate_hist FROM review_stats")
SELLER_REVIEW_ASOF_SQL = _q("SELECT * FROM review_asof")
ORDER_SELLER_HISTORY_SQL = _q("SELECT * FROM history")
DELIVERY_ORDER_FEATURES_SQL = _q("SELECT * FROM features")
TIME_ORDERED_SPLIT_SQL = _q("SELECT * FROM split")
LATE_CLASS_WEIGHT_SQL = _q("""
SELECT count(*) FILTER (WHERE late_delivery = 0) AS negatives, count(*) FILTER (WHERE late_delivery = 1) AS positives,
  greatest(1.0, count(*) FILTER (WHERE late_delivery = 0) / greatest(1, count(*) FILTER (WHERE late_delivery = 1)))
    AS pos_weight
FROM outcomes JOIN split USING (order_id) WHERE split = 'train'
""")
FACET_VALUES_SQL = _q("""
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM (
  SELECT DISTINCT 'seller_state' AS facet, seller_state AS value FROM places WHERE seller_state IS NOT NULL
  UNION SELECT DISTINCT 'customer_state', customer_state FROM places WHERE customer_state IS NOT NULL
  UNION SELECT DISTINCT 'product_category', product_category_mode FROM basket WHERE product_category_mode IS NOT NULL)
""")
_NUMERIC = ["order_weekday", "order_month", "SLA_days", "approval_delay_days", "n_items", "n_sellers", "total_price",
            "total_freight", "avg_shipping_limit_gap_days", "same_state", "geo_distance_km", "avg_product_weight_g",
            "avg_product_volume_cm3", "seller_delay_rate_hist", "avg_review_score_hist", "bad_review_rate_hist",
            "is_weekend_purchase", "is_holiday_period"]
_CATEGORICAL = ["customer_state", "seller_state", "product_category_mode"]
FEATURE_FILL_VALUES_SQL = _q(
    ", train AS (SELECT f.* FROM features f JOIN split USING (order_id) WHERE split = 'train')\n"
    + "SELECT * FROM (\n"
    + "\nUNION ALL ".join(
        [f"SELECT '{c}' AS feature, 'numeric' AS kind, median(CAST({c} AS DOUBLE)) AS numeric_fill, "
         f"CAST(NULL AS VARCHAR) AS category_fill FROM train" for c in _NUMERIC]
        + [f"SELECT '{c}', 'categorical', CAST(NULL AS DOUBLE), "
           f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM train WHERE {c} IS NOT NULL GROUP BY 1) "
           f"ORDER BY n DESC, v LIMIT 1) FROM (SELECT 1)" for c in _CATEGORICAL])
    + ") WHERE numeric_fill IS NOT NULL OR category_fill IS NOT NULL")

SELLER_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
own AS (SELECT seller_id, sum(price) AS revenue,
          count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date)
            / nullif(count(order_delivered_carrier_date), 0) AS late_handover_rate
        FROM i JOIN o USING (order_id) GROUP BY seller_id),
p AS (SELECT DISTINCT seller_id, order_id FROM i JOIN o USING (order_id)),
d AS (SELECT seller_id, count(*) AS orders, avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
          THEN 1 ELSE 0 END) AS late_rate FROM p JOIN o USING (order_id) GROUP BY seller_id),
r AS (SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score,
        avg(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS bad_review_rate
      FROM p JOIN (SELECT DISTINCT * FROM order_reviews) v USING (order_id) WHERE review_score IS NOT NULL GROUP BY seller_id)
SELECT own.seller_id, s.seller_state, d.orders, own.revenue, d.late_rate, own.late_handover_rate,
  coalesce(r.reviews, 0) AS reviews, r.avg_review_score, r.bad_review_rate
FROM own JOIN d USING (seller_id) LEFT JOIN r USING (seller_id) LEFT JOIN sellers s USING (seller_id)
"""
