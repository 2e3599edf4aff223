"""Reference SQL (DuckDB dialect) stating what the jobs return, used as test oracles.

Each constant is a complete query over the source tables registered as views
under their own names.  The delay flag reads ``CURRENT_DATE``, as the jobs do
by default.  Jobs whose result needs a function DuckDB lacks (the normal tail
probability, Student-t quantiles, approximate sketches) or whose output
depends on training have no entry.
"""

from __future__ import annotations

_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)

# An order is late if it arrived after the estimate, or hasn't arrived and today is after it.
CLEANED_ORDERS_SQL = """
WITH delivered AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_time,
    order_delivered_customer_date AS delivered_to_customer_time, order_estimated_delivery_date AS estimated_delivery_time
  FROM shop_orders WHERE order_status = 'delivered'
)
SELECT *,
  date_sub('day', purchase_time, delivered_to_customer_time) AS actual_delivery_days,
  COALESCE(COALESCE(delivered_to_customer_time, CURRENT_DATE::TIMESTAMP) > estimated_delivery_time, FALSE)::INTEGER AS is_delayed,
  date_sub('day', estimated_delivery_time, delivered_to_customer_time) AS delivery_diff_days
FROM delivered
"""

CLEANED_PRODUCTS_SQL = f"""
WITH english AS (SELECT product_category_name, product_category_name_english AS name FROM category_names)
SELECT product_id, COALESCE(english.name, product_category_name, 'unknown') AS product_category,
  {", ".join(f"IFNULL({c}, 0)::INTEGER AS {c.replace('lenght', 'length')}" for c in _MEASURES)}
FROM products LEFT JOIN english USING (product_category_name)
"""

# A basket is summed once per order; k reviews with one score then count it k times.
_BASE = f"""
WITH RECURSIVE co AS ({CLEANED_ORDERS_SQL}),
cp AS ({CLEANED_PRODUCTS_SQL}),
pairs AS (
  SELECT order_id, review_score, is_delayed, actual_delivery_days, customer_id, purchase_time,
    IF(is_delayed = 1, 'delayed', 'on_time') AS cohort
  FROM co JOIN order_reviews USING (order_id) WHERE review_score IS NOT NULL
),
basket AS (
  SELECT order_id, COUNT(*) AS items, SUM(price) AS goods, SUM(freight_value) AS freight,
    AVG(product_weight_g) AS weight, AVG(product_photos_qty) AS photos, AVG(product_description_length) AS description
  FROM order_lines JOIN cp USING (product_id) GROUP BY order_id
),
scores AS (SELECT order_id, review_score, COUNT(*) AS k FROM order_reviews GROUP BY order_id, review_score),
rollup AS (
  SELECT order_id, review_score, actual_delivery_days, delivery_diff_days, is_delayed,
    (k * items)::BIGINT AS items_count, (k * goods)::DOUBLE AS total_order_value, (k * freight)::DOUBLE AS total_freight_value,
    weight AS avg_product_weight, photos AS avg_photos_qty, description AS avg_description_length
  FROM scores JOIN basket USING (order_id) JOIN co USING (order_id)
),
training AS (
  SELECT order_id, CAST(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_low_rating,
    actual_delivery_days, delivery_diff_days, is_delayed, items_count, total_order_value, total_freight_value,
    avg_product_weight, avg_photos_qty, avg_description_length
  FROM rollup
  WHERE actual_delivery_days IS NOT NULL AND delivery_diff_days IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5(order_id), 1, 8) AS UBIGINT) % 100 >= 80
    THEN 'validation' ELSE 'train' END AS split
  FROM training
)
"""

REVIEW_DELAY_PAIRS_SQL = _BASE + """
SELECT order_id, review_score, is_delayed, actual_delivery_days, cohort FROM pairs
"""

COHORT_SCORE_MEANS_SQL = _BASE + """
SELECT cohort, COUNT(*) AS n, AVG(review_score) AS avg_score FROM pairs GROUP BY cohort
"""

ORDER_ROLLUP_SQL = _BASE + "SELECT * FROM rollup"

TRAINING_TABLE_SQL = _BASE + "SELECT * FROM training"

DATASET_SHAPE_SQL = _BASE + "SELECT COUNT(*) AS row_count, CAST(11 AS INTEGER) AS column_count FROM training"

SCORE_DISTRIBUTION_BY_COHORT_SQL = _BASE + """
, all_pairs AS (
  SELECT CASE WHEN co.is_delayed = 1 THEN 'delayed' ELSE 'on_time' END AS cohort, r.review_score
  FROM order_reviews r JOIN co ON r.order_id = co.order_id
)
SELECT cohort, review_score, COUNT(*) AS n,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY cohort) AS share
FROM all_pairs GROUP BY cohort, review_score
"""

LOW_RATING_RATE_BY_DEVIATION_SQL = _BASE + """
SELECT delivery_diff_days, COUNT(*) AS n, CAST(SUM(is_low_rating) AS BIGINT) AS low_rating_rows,
  AVG(is_low_rating) AS low_rating_rate, CAST(SUM(is_delayed) AS BIGINT) AS delayed_rows
FROM training GROUP BY delivery_diff_days
"""

# U per month from the reviews per score; z with the tie-corrected variance.
DELAY_IMPACT_BY_MONTH_SQL = _BASE + """
, m AS (SELECT CAST(date_trunc('month', purchase_time) AS DATE) AS purchase_month, * FROM pairs),
c AS (SELECT purchase_month, cohort, review_score, COUNT(*) AS k FROM m GROUP BY ALL),
u AS (
  SELECT a.purchase_month,
    SUM(a.k * b.k * CASE WHEN a.review_score > b.review_score THEN 1.0 WHEN a.review_score = b.review_score THEN 0.5 ELSE 0 END) AS u
  FROM c a JOIN c b ON a.purchase_month = b.purchase_month AND a.cohort = 'on_time' AND b.cohort = 'delayed'
  GROUP BY a.purchase_month
),
ties AS (
  SELECT purchase_month, SUM(CAST(t AS DOUBLE) * t * t - t) AS tie_term
  FROM (SELECT purchase_month, review_score, COUNT(*) AS t FROM m GROUP BY purchase_month, review_score)
  GROUP BY purchase_month
),
agg AS (
  SELECT purchase_month, COUNT(*) AS reviews,
    COUNT(*) FILTER (WHERE cohort = 'on_time') AS n1, COUNT(*) FILTER (WHERE cohort = 'delayed') AS n2,
    AVG(review_score) FILTER (WHERE cohort = 'on_time') AS avg_score_on_time,
    AVG(review_score) FILTER (WHERE cohort = 'delayed') AS avg_score_delayed
  FROM m GROUP BY purchase_month
)
SELECT agg.purchase_month, agg.reviews, CAST(agg.n2 AS DOUBLE) / agg.reviews AS delayed_share,
  agg.avg_score_on_time, agg.avg_score_delayed,
  CAST(COALESCE(u.u, 0) AS DOUBLE) AS u_statistic,
  CASE WHEN agg.n1 > 0 AND agg.n2 > 0
        AND agg.n1 * agg.n2 / 12.0 * (agg.reviews + 1 - ties.tie_term / (agg.reviews * (agg.reviews - 1.0))) > 0
    THEN (COALESCE(u.u, 0) - agg.n1 * agg.n2 / 2.0 - 0.5)
         / sqrt(agg.n1 * agg.n2 / 12.0 * (agg.reviews + 1 - ties.tie_term / (agg.reviews * (agg.reviews - 1.0))))
  END AS z_score
FROM agg LEFT JOIN u USING (purchase_month) JOIN ties USING (purchase_month)
"""

# Effect size of the delay from the reviews per score.
DELAY_EFFECT_SIZE_SQL = _BASE + """
, n AS (SELECT COUNT(*) FILTER (WHERE cohort = 'on_time') AS n1, COUNT(*) FILTER (WHERE cohort = 'delayed') AS n2,
          AVG(review_score) FILTER (WHERE cohort = 'on_time') - AVG(review_score) FILTER (WHERE cohort = 'delayed') AS d
        FROM pairs),
c AS (SELECT cohort, review_score, COUNT(*) AS k FROM pairs GROUP BY ALL),
u AS (SELECT SUM(a.k * b.k * CASE WHEN a.review_score > b.review_score THEN 1.0 WHEN a.review_score = b.review_score THEN 0.5 ELSE 0 END) AS u
      FROM c a JOIN c b ON a.cohort = 'on_time' AND b.cohort = 'delayed')
SELECT n1 AS n_on_time, n2 AS n_delayed,
  CASE WHEN n1 * n2 > 0 THEN CAST(u AS DOUBLE) / (n1 * n2) END AS prob_on_time_higher,
  CASE WHEN n1 * n2 > 0 THEN 2.0 * u / (n1 * n2) - 1.0 END AS rank_biserial,
  d AS mean_score_difference
FROM n, u
"""

LATE_RATE_BY_SELLER_SQL = _BASE + """
, os AS (SELECT DISTINCT co.order_id, l.seller_id, co.is_delayed, co.actual_delivery_days
         FROM co JOIN order_lines l ON co.order_id = l.order_id)
SELECT seller_id, COUNT(*) AS orders, CAST(SUM(is_delayed) AS BIGINT) AS late_orders,
  SUM(is_delayed) / COUNT(*) AS late_rate, AVG(actual_delivery_days) AS mean_delivery_days
FROM os GROUP BY seller_id
"""

LATE_RATE_BY_CATEGORY_SQL = _BASE + """
, oc AS (SELECT DISTINCT co.order_id, cp.product_category, co.is_delayed
         FROM co JOIN order_lines l ON co.order_id = l.order_id JOIN cp ON l.product_id = cp.product_id),
rv AS (SELECT order_id, COUNT(*) AS scored, COUNT(*) FILTER (WHERE review_score <= 2) AS low
       FROM order_reviews WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT product_category, COUNT(*) AS orders, CAST(SUM(is_delayed) AS BIGINT) AS late_orders,
  SUM(is_delayed) / COUNT(*) AS late_rate,
  CASE WHEN SUM(rv.scored) > 0 THEN CAST(SUM(rv.low) AS DOUBLE) / SUM(rv.scored) END AS low_rating_share
FROM oc LEFT JOIN rv USING (order_id) GROUP BY product_category
"""

_FIRST_ORDERS = """
, placed AS (SELECT customer_unique_id, order_purchase_timestamp AS t FROM shop_orders JOIN shoppers USING (customer_id)),
firsts AS (
  SELECT customer_unique_id, customer_state, purchase_time, IF(is_delayed = 1, 'delayed', 'on_time') AS cohort
  FROM co JOIN shoppers USING (customer_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY purchase_time, order_id) = 1
),
b AS (
  SELECT *, EXISTS (SELECT 1 FROM placed p WHERE p.customer_unique_id = f.customer_unique_id AND p.t > f.purchase_time) AS repeats
  FROM firsts f
)
"""

REPEAT_PURCHASE_AFTER_DELAY_SQL = _BASE + _FIRST_ORDERS + """
SELECT cohort, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE repeats) AS repeat_buyers, AVG(repeats::INTEGER) AS repeat_rate
FROM b GROUP BY cohort
"""

REPEAT_RATE_BY_STATE_SQL = _BASE + _FIRST_ORDERS + """
SELECT customer_state, cohort, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE repeats) AS repeat_buyers, AVG(repeats::INTEGER) AS repeat_rate
FROM b GROUP BY customer_state, cohort
"""

# Bands of freight relative to goods value: floor(freight / value * 10), capped at 10.
LOW_RATING_RATE_BY_FREIGHT_SHARE_SQL = _BASE + """
SELECT CAST(LEAST(COALESCE(floor(CASE WHEN total_order_value <> 0 THEN total_freight_value / total_order_value END * 10), 10), 10) AS INTEGER) AS freight_band,
  COUNT(*) AS n, CAST(SUM(is_low_rating) AS BIGINT) AS low_rating_rows, AVG(is_low_rating) AS low_rating_rate,
  AVG(CASE WHEN is_delayed = 1 THEN 1.0 ELSE 0.0 END) AS delayed_share
FROM training GROUP BY 1
"""

HOLDOUT_SPLIT_SQL = _BASE + "SELECT order_id, is_low_rating, split FROM split"

ORDERED_HOLDOUT_SPLIT_SQL = _BASE + """
, numbered AS (
  SELECT ROW_NUMBER() OVER (ORDER BY order_id, is_low_rating, actual_delivery_days, delivery_diff_days, is_delayed,
      items_count, total_order_value, total_freight_value, avg_product_weight, avg_photos_qty,
      avg_description_length) AS row_number,
    order_id, is_low_rating, COUNT(*) OVER () AS n
  FROM training
)
SELECT row_number, order_id, is_low_rating,
  CASE WHEN row_number <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
FROM numbered
"""

LABEL_BALANCE_BY_SPLIT_SQL = _BASE + """
SELECT split, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders, CAST(SUM(is_low_rating) AS BIGINT) AS positives,
  SUM(is_low_rating) / COUNT(*) AS positive_rate
FROM split GROUP BY split
"""

FEATURE_PROFILE_SQL = _BASE + """
, f AS (
  SELECT 'actual_delivery_days' AS feature, 1 AS position, CAST(actual_delivery_days AS DOUBLE) AS v FROM training
  UNION ALL SELECT 'delivery_diff_days', 2, delivery_diff_days FROM training
  UNION ALL SELECT 'is_delayed', 3, is_delayed FROM training
  UNION ALL SELECT 'items_count', 4, items_count FROM training
  UNION ALL SELECT 'total_order_value', 5, total_order_value FROM training
  UNION ALL SELECT 'total_freight_value', 6, total_freight_value FROM training
  UNION ALL SELECT 'avg_product_weight', 7, avg_product_weight FROM training
  UNION ALL SELECT 'avg_photos_qty', 8, avg_photos_qty FROM training
  UNION ALL SELECT 'avg_description_length', 9, avg_description_length FROM training
)
SELECT feature, CAST(position AS INTEGER) AS position, COUNT(v) AS n, AVG(v) AS mean, stddev_samp(v) AS stddev,
  MIN(v) AS min, MAX(v) AS max
FROM f GROUP BY feature, position
"""

# Margin of the stored trees: walk every (row, tree) from the root with a recursive CTE.
_SCORED = """
, nodes AS (SELECT DISTINCT * FROM booster_nodes),
trees AS (SELECT DISTINCT tree FROM nodes),
rows AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM scored_input),
walk AS (
  SELECT r.*, t.tree AS _tree, 0 AS _node FROM rows r CROSS JOIN trees t
  UNION ALL
  SELECT w.* EXCLUDE (_node),
    CASE WHEN (CASE cur.feature
          WHEN 'actual_delivery_days' THEN w.actual_delivery_days WHEN 'delivery_diff_days' THEN w.delivery_diff_days
          WHEN 'is_delayed' THEN w.is_delayed WHEN 'items_count' THEN w.items_count
          WHEN 'total_order_value' THEN w.total_order_value WHEN 'total_freight_value' THEN w.total_freight_value
          WHEN 'avg_product_weight' THEN w.avg_product_weight WHEN 'avg_photos_qty' THEN w.avg_photos_qty
          ELSE w.avg_description_length END) <= cur.threshold
      THEN cur.left_child ELSE cur.right_child END AS _node
  FROM walk w JOIN nodes cur ON cur.tree = w._tree AND cur.node = w._node AND cur.leaf_value IS NULL
),
margins AS (
  SELECT w.* EXCLUDE (_tree, _node), SUM(n.tree_weight * n.leaf_value ORDER BY w._tree) AS margin
  FROM walk w JOIN nodes n ON n.tree = w._tree AND n.node = w._node AND n.leaf_value IS NOT NULL
  GROUP BY ALL
),
scored AS (SELECT *, 1.0 / (1.0 + exp(-2.0 * margin)) AS probability FROM margins)
"""

PREDICT_PROBA_FROZEN_SQL = _BASE + ", scored_input AS (SELECT * FROM training)" + _SCORED + """
SELECT order_id, is_low_rating, margin, probability, probability >= 0.5 AS is_high_risk FROM scored
"""

ROC_AUC_FROZEN_SQL = _BASE + ", scored_input AS (SELECT * FROM split WHERE split = 'validation')" + _SCORED + """
, c AS (SELECT probability, COUNT(*) FILTER (WHERE is_low_rating = 1) AS a, COUNT(*) FILTER (WHERE is_low_rating = 0) AS b
        FROM scored GROUP BY probability),
u AS (SELECT SUM(x.a * (y.b * CASE WHEN x.probability > y.probability THEN 1.0
                                   WHEN x.probability = y.probability THEN 0.5 ELSE 0 END)) AS u
      FROM c x CROSS JOIN c y),
n AS (SELECT SUM(a) AS p, SUM(b) AS q FROM c)
SELECT CAST(n.p AS BIGINT) AS n_positive, CAST(n.q AS BIGINT) AS n_negative,
  CASE WHEN n.p > 0 AND n.q > 0 THEN u.u / (n.p * n.q) END AS roc_auc
FROM n, u
"""

ROC_CURVE_FROZEN_SQL = _BASE + ", scored_input AS (SELECT * FROM split WHERE split = 'validation')" + _SCORED + """
, t AS (SELECT COUNT(*) FILTER (WHERE is_low_rating = 1) AS p, COUNT(*) FILTER (WHERE is_low_rating = 0) AS q FROM scored),
v AS (SELECT DISTINCT probability AS threshold FROM scored),
pts AS (
  SELECT v.threshold,
    (SELECT COUNT(*) FROM scored s WHERE s.is_low_rating = 1 AND s.probability >= v.threshold) AS tp,
    (SELECT COUNT(*) FROM scored s WHERE s.is_low_rating = 0 AND s.probability >= v.threshold) AS fp
  FROM v
)
SELECT threshold, tp, fp, CASE WHEN t.p > 0 THEN tp / t.p END AS tpr, CASE WHEN t.q > 0 THEN fp / t.q END AS fpr
FROM pts, t
"""

CONFUSION_AT_THRESHOLD_SQL = _BASE + ", scored_input AS (SELECT * FROM split)" + _SCORED + """
, c AS (
  SELECT split,
    COUNT(*) FILTER (WHERE probability >= 0.5 AND is_low_rating = 1) AS tp,
    COUNT(*) FILTER (WHERE probability >= 0.5 AND is_low_rating = 0) AS fp,
    COUNT(*) FILTER (WHERE probability < 0.5 AND is_low_rating = 0) AS tn,
    COUNT(*) FILTER (WHERE probability < 0.5 AND is_low_rating = 1) AS fn
  FROM scored GROUP BY split
)
SELECT split, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

CALIBRATION_BY_DECILE_SQL = _BASE + ", scored_input AS (SELECT * FROM training)" + _SCORED + """
SELECT CAST(LEAST(floor(probability * 10), 9) AS INTEGER) AS bin, COUNT(*) AS n,
  AVG(probability) AS mean_probability, AVG(is_low_rating) AS low_rating_rate
FROM scored GROUP BY 1
"""

_ORDER_FEATURES = """
, of AS (
  SELECT order_id, customer_id, purchase_time, actual_delivery_days, delivery_diff_days, is_delayed, items AS items_count,
    goods::DOUBLE AS total_order_value, freight::DOUBLE AS total_freight_value, weight AS avg_product_weight,
    photos AS avg_photos_qty, description AS avg_description_length
  FROM co JOIN basket USING (order_id) WHERE actual_delivery_days IS NOT NULL AND delivery_diff_days IS NOT NULL
),
scored_input AS (SELECT * FROM of)
"""

SCORE_ORDERS_FROM_TABLES_SQL = _BASE + _ORDER_FEATURES + _SCORED + """
SELECT order_id, customer_id, actual_delivery_days, delivery_diff_days, is_delayed, items_count, total_order_value,
  total_freight_value, avg_product_weight, avg_photos_qty, avg_description_length, probability,
  probability >= 0.5 AS is_high_risk
FROM scored
"""

HIGH_RISK_ORDERS_TOP_K_SQL = _BASE + _ORDER_FEATURES + _SCORED + """
SELECT CAST(rk AS INTEGER) AS rank, order_id, customer_id, probability FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY probability DESC, order_id) AS rk, order_id, customer_id, probability FROM scored
) WHERE rk <= 100
"""

RISK_BY_STATE_SQL = _BASE + _ORDER_FEATURES + _SCORED + """
SELECT s.customer_state, COUNT(*) AS orders, COUNT(*) FILTER (WHERE probability >= 0.5) AS high_risk_orders,
  AVG(probability) AS mean_probability, COUNT(*) FILTER (WHERE is_delayed = 1) AS delayed_orders
FROM scored LEFT JOIN shoppers s USING (customer_id) GROUP BY s.customer_state
"""

RISK_DRIFT_BY_MONTH_SQL = _BASE + _ORDER_FEATURES + _SCORED + """
SELECT CAST(date_trunc('month', purchase_time) AS DATE) AS purchase_month, COUNT(*) AS orders,
  AVG(probability) AS mean_probability, AVG(CASE WHEN probability >= 0.5 THEN 1.0 ELSE 0.0 END) AS high_risk_share,
  AVG(CASE WHEN is_delayed = 1 THEN 1.0 ELSE 0.0 END) AS delayed_share
FROM scored GROUP BY 1
"""

CATEGORY_TRANSLATION_GAPS_SQL = """
SELECT p.product_category_name, COUNT(*) AS products
FROM products p
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
GROUP BY p.product_category_name
"""

PRODUCT_ATTRIBUTE_NULLS_SQL = """
SELECT column_name, null_count, total_rows FROM (
  SELECT 'product_category_name' AS column_name, COUNT(*) FILTER (WHERE product_category_name IS NULL) AS null_count, COUNT(*) AS total_rows FROM products
  UNION ALL SELECT 'product_name_lenght', COUNT(*) FILTER (WHERE product_name_lenght IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_description_lenght', COUNT(*) FILTER (WHERE product_description_lenght IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_photos_qty', COUNT(*) FILTER (WHERE product_photos_qty IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_weight_g', COUNT(*) FILTER (WHERE product_weight_g IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_length_cm', COUNT(*) FILTER (WHERE product_length_cm IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_height_cm', COUNT(*) FILTER (WHERE product_height_cm IS NULL), COUNT(*) FROM products
  UNION ALL SELECT 'product_width_cm', COUNT(*) FILTER (WHERE product_width_cm IS NULL), COUNT(*) FROM products
)
"""

ORDER_STATUS_PROFILE_SQL = """
SELECT order_status, COUNT(*) AS orders, order_status = 'delivered' AS kept,
  lower(trim(order_status)) = 'delivered' AND order_status <> 'delivered' AS near_delivered
FROM shop_orders GROUP BY order_status
"""

MULTI_REVIEW_ORDERS_SQL = """
WITH d AS (SELECT order_id, COUNT(*) AS c FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id)
SELECT r.order_id, COUNT(*) AS review_rows, COUNT(DISTINCT r.review_score) AS distinct_scores,
  COUNT(*) - ANY_VALUE(d.c) AS repeated_rows
FROM order_reviews r JOIN d USING (order_id)
GROUP BY r.order_id HAVING COUNT(*) >= 2
"""

REUSED_REVIEW_IDS_SQL = """
SELECT review_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rows
FROM order_reviews GROUP BY review_id HAVING COUNT(DISTINCT order_id) >= 2
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id,
  NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) AS missing_order,
  NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS missing_product
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""

DELIVERY_ANOMALIES_SQL = """
SELECT order_id, order_status, 'delivered_before_purchase' AS anomaly FROM shop_orders
  WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, order_status, 'delivered_without_date' FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, order_status, 'date_without_delivered' FROM shop_orders
  WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'
UNION ALL SELECT order_id, order_status, 'no_estimate' FROM shop_orders
  WHERE order_estimated_delivery_date IS NULL
"""

LATE_REQUEST_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late_requests,
  MAX((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_lag_seconds
FROM risk_requests GROUP BY 1
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs whose result SQL can state."""
    return {
        "cleaned_orders": CLEANED_ORDERS_SQL,
        "cleaned_products": CLEANED_PRODUCTS_SQL,
        "review_delay_pairs": REVIEW_DELAY_PAIRS_SQL,
        "cohort_score_means": COHORT_SCORE_MEANS_SQL,
        "order_rollup": ORDER_ROLLUP_SQL,
        "training_table": TRAINING_TABLE_SQL,
        "dataset_shape": DATASET_SHAPE_SQL,
        "score_distribution_by_cohort": SCORE_DISTRIBUTION_BY_COHORT_SQL,
        "low_rating_rate_by_deviation": LOW_RATING_RATE_BY_DEVIATION_SQL,
        "delay_impact_by_month": DELAY_IMPACT_BY_MONTH_SQL,
        "delay_effect_size": DELAY_EFFECT_SIZE_SQL,
        "late_rate_by_seller": LATE_RATE_BY_SELLER_SQL,
        "late_rate_by_category": LATE_RATE_BY_CATEGORY_SQL,
        "repeat_purchase_after_delay": REPEAT_PURCHASE_AFTER_DELAY_SQL,
        "repeat_rate_by_state": REPEAT_RATE_BY_STATE_SQL,
        "low_rating_rate_by_freight_share": LOW_RATING_RATE_BY_FREIGHT_SHARE_SQL,
        "holdout_split": HOLDOUT_SPLIT_SQL,
        "ordered_holdout_split": ORDERED_HOLDOUT_SPLIT_SQL,
        "label_balance_by_split": LABEL_BALANCE_BY_SPLIT_SQL,
        "feature_profile": FEATURE_PROFILE_SQL,
        "predict_proba_frozen": PREDICT_PROBA_FROZEN_SQL,
        "roc_auc_frozen": ROC_AUC_FROZEN_SQL,
        "roc_curve_frozen": ROC_CURVE_FROZEN_SQL,
        "confusion_at_threshold": CONFUSION_AT_THRESHOLD_SQL,
        "calibration_by_decile": CALIBRATION_BY_DECILE_SQL,
        "score_orders_from_tables": SCORE_ORDERS_FROM_TABLES_SQL,
        "high_risk_orders_top_k": HIGH_RISK_ORDERS_TOP_K_SQL,
        "risk_by_state": RISK_BY_STATE_SQL,
        "risk_drift_by_month": RISK_DRIFT_BY_MONTH_SQL,
        "category_translation_gaps": CATEGORY_TRANSLATION_GAPS_SQL,
        "product_attribute_nulls": PRODUCT_ATTRIBUTE_NULLS_SQL,
        "order_status_profile": ORDER_STATUS_PROFILE_SQL,
        "multi_review_orders": MULTI_REVIEW_ORDERS_SQL,
        "reused_review_ids": REUSED_REVIEW_IDS_SQL,
        "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
        "delivery_anomalies": DELIVERY_ANOMALIES_SQL,
        "late_request_report": LATE_REQUEST_REPORT_SQL,
    }
