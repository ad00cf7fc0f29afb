"""Independent statements of job results, as DuckDB SQL over the landing tables.

Each statement reads the landing tables registered as views under their
table names (raw_orders, raw_customers, ...) and restates one job's result
from first principles, with window functions and subqueries instead of the
library's set-based operators.  Tests compare the jobs with them.
"""

from __future__ import annotations

from ordermart.functions.text import NULL_TOKENS, WHITESPACE

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"


def _n(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE trim({c}, '{WHITESPACE}') END)"


def _d(c: str) -> str:
    t = _n(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _i(c: str) -> str:
    d = _d(c)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"


def _ts(c: str) -> str:
    t = _n(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR CAST({c} AS VARCHAR) = '')"


# Ratio of a whole number of hundredths to a positive count, rounded half
# away from zero to two places in integer arithmetic:
# sign(h) * ((2 |h| + n) // (2 n)) / 100.
def _mean(hundredths: str, n: str) -> str:
    h = f"CAST({hundredths} AS HUGEINT)"
    return f"CAST(sign({h}) * ((2 * abs({h}) + {n}) // (2 * {n})) / 100 AS DECIMAL(38,2))"


_ORDER_TS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CLEANED = f"""
c_customers AS (
  SELECT source_file, source_line, landed_at, {_n('customer_id')} AS customer_id,
         {_n('customer_unique_id')} AS customer_unique_id, {_i('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {_n('customer_city')} AS customer_city, upper({_n('customer_state')}) AS customer_state
  FROM raw_customers),
c_orders AS (
  SELECT source_file, source_line, landed_at, {_n('order_id')} AS order_id, {_n('customer_id')} AS customer_id,
         lower({_n('order_status')}) AS order_status,
         {", ".join(f"{_ts(c)} AS {c}" for c in _ORDER_TS)}
  FROM raw_orders),
c_items AS (
  SELECT source_file, source_line, landed_at, {_n('order_id')} AS order_id, {_i('order_item_id')} AS order_item_id,
         {_n('product_id')} AS product_id, {_n('seller_id')} AS seller_id, {_d('price')} AS price,
         {_d('freight_value')} AS freight_value
  FROM raw_order_items),
c_products AS (
  SELECT source_file, source_line, landed_at, {_n('product_id')} AS product_id,
         {_n('product_category_name')} AS product_category_name
  FROM raw_products),
c_payments AS (
  SELECT source_file, source_line, landed_at, {_n('order_id')} AS order_id, {_i('payment_sequential')} AS payment_sequential,
         lower({_n('payment_type')}) AS payment_type, {_i('payment_installments')} AS payment_installments,
         {_d('payment_value')} AS payment_value
  FROM raw_payments),
c_reviews AS (
  SELECT source_file, source_line, landed_at, {_n('review_id')} AS review_id, {_n('order_id')} AS order_id,
         {_i('review_score')} AS review_score
  FROM raw_reviews),
c_sellers AS (
  SELECT source_file, source_line, landed_at, {_n('seller_id')} AS seller_id, {_i('seller_zip_code_prefix')} AS seller_zip_code_prefix,
         {_n('seller_city')} AS seller_city, upper({_n('seller_state')}) AS seller_state
  FROM raw_sellers),
c_translation AS (
  SELECT {_n('product_category_name')} AS product_category_name,
         {_n('product_category_name_english')} AS product_category_name_english
  FROM raw_category_translation)
"""

VALIDATED = (
    CLEANED
    + f""",
f_customers AS (
  SELECT *, NOT ({_blank('customer_id')} OR count(*) OVER (PARTITION BY customer_id) > 1) AS valid FROM c_customers),
f_products AS (
  SELECT *, NOT ({_blank('product_id')} OR count(*) OVER (PARTITION BY product_id) > 1) AS valid FROM c_products),
f_sellers AS (
  SELECT *, NOT ({_blank('seller_id')} OR count(*) OVER (PARTITION BY seller_id) > 1) AS valid FROM c_sellers),
f_orders AS (
  SELECT *, NOT ({_blank('order_id')} OR count(*) OVER (PARTITION BY order_id) > 1
                OR order_purchase_timestamp IS NULL
                OR NOT coalesce(customer_id IN (SELECT customer_id FROM f_customers WHERE valid), false)) AS valid
  FROM c_orders),
f_items AS (
  SELECT *, NOT ({_blank('order_id')} OR {_blank('order_item_id')} OR {_blank('product_id')}
                OR count(*) OVER (PARTITION BY order_id, order_item_id) > 1
                OR coalesce(price < 0, true) OR coalesce(freight_value < 0, true)
                OR NOT coalesce(order_id IN (SELECT order_id FROM f_orders WHERE valid), false)
                OR NOT coalesce(product_id IN (SELECT product_id FROM f_products WHERE valid), false)
                OR NOT coalesce(seller_id IN (SELECT seller_id FROM f_sellers WHERE valid), false)) AS valid
  FROM c_items),
f_payments AS (
  SELECT *, NOT ({_blank('order_id')} OR {_blank('payment_sequential')}
                OR count(*) OVER (PARTITION BY order_id, payment_sequential) > 1
                OR coalesce(payment_value < 0, true)
                OR NOT coalesce(order_id IN (SELECT order_id FROM f_orders WHERE valid), false)) AS valid
  FROM c_payments),
f_reviews AS (
  SELECT *, NOT ({_blank('review_id')} OR {_blank('order_id')}
                OR count(*) OVER (PARTITION BY review_id, order_id) > 1
                OR coalesce(NOT review_score BETWEEN 1 AND 5, true)
                OR NOT coalesce(order_id IN (SELECT order_id FROM f_orders WHERE valid), false)) AS valid
  FROM c_reviews),
usable AS (
  SELECT product_category_name, max(product_category_name_english) AS product_category_name_english
  FROM c_translation WHERE product_category_name IS NOT NULL AND product_category_name <> ''
  GROUP BY product_category_name HAVING count(*) = 1),
o AS (SELECT * FROM f_orders WHERE valid),
cu AS (SELECT * FROM f_customers WHERE valid),
pr AS (SELECT p.*, u.product_category_name_english FROM f_products p
       LEFT JOIN usable u ON u.product_category_name = p.product_category_name WHERE p.valid),
se AS (SELECT * FROM f_sellers WHERE valid),
pa AS (SELECT *, CAST(payment_value AS DECIMAL(12,2)) AS paid FROM f_payments WHERE valid),
re AS (SELECT * FROM f_reviews WHERE valid),
fa AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.product_id, o.customer_id, o.order_purchase_timestamp,
         CAST(i.price AS DECIMAL(12,2)) + CAST(i.freight_value AS DECIMAL(12,2)) AS revenue
  FROM f_items i JOIN o ON o.order_id = i.order_id JOIN cu ON cu.customer_id = o.customer_id
  JOIN pr ON pr.product_id = i.product_id
  WHERE i.valid)
"""
)


def _with(body: str, prefix: str = VALIDATED) -> str:
    return f"WITH {prefix}\n{body}"


ORACLE_SQL: dict[str, str] = {
    "coerce_numeric": f"SELECT source_file, source_line, {_d('price')} AS price, {_d('freight_value')} AS freight_value FROM raw_order_items",
    "coerce_integer": f"SELECT source_file, source_line, {_i('payment_sequential')} AS payment_sequential, "
    f"{_i('payment_installments')} AS payment_installments FROM raw_payments",
    "coerce_timestamp": "SELECT source_file, source_line, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _ORDER_TS)
    + " FROM raw_orders",
    "normalize_text": "SELECT source_file, source_line, "
    + ", ".join(
        f"{_n(c)} AS {c}"
        for c in ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    )
    + " FROM raw_customers",
    "clean_customers": _with(
        "SELECT source_file, source_line, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, "
        "customer_state FROM c_customers",
        CLEANED,
    ),
    "line_total": _with(
        "SELECT source_file, source_line, order_id, order_item_id, price + freight_value AS line_total FROM c_items",
        CLEANED,
    ),
    "delivery_days": _with(
        "SELECT source_file, source_line, order_id, "
        "CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 86400000000.0 "
        "AS delivery_days FROM c_orders",
        CLEANED,
    ),
    "dq_invalid_dates": _with("SELECT count(*) AS invalid_dates FROM c_orders WHERE order_purchase_timestamp IS NULL", CLEANED),
    "dq_review_scores": _with(
        "SELECT count(*) AS invalid_review_scores FROM c_reviews WHERE coalesce(NOT review_score BETWEEN 1 AND 5, true)",
        CLEANED,
    ),
    "dq_negative_amounts": _with(
        "SELECT 'order_items' AS dataset, count(*) AS negative_amounts FROM c_items "
        "WHERE coalesce(price < 0, true) OR coalesce(freight_value < 0, true) "
        "UNION ALL SELECT 'payments', count(*) FROM c_payments WHERE coalesce(payment_value < 0, true)",
        CLEANED,
    ),
    "dq_dataset_report": _with(
        f"""SELECT dataset, rows_received, rows_received - invalid_rows AS valid_rows, invalid_rows,
       CASE WHEN rows_received = 0 THEN 'FAIL' WHEN invalid_rows > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (
  SELECT 'customers' AS dataset, count(*) AS rows_received, count(*) FILTER (WHERE NOT valid) AS invalid_rows FROM f_customers
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE NOT valid) FROM f_products
  UNION ALL SELECT 'sellers', count(*), count(*) FILTER (WHERE NOT valid) FROM f_sellers
  UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE NOT valid) FROM f_orders
  UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE NOT valid) FROM f_items
  UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE NOT valid) FROM f_payments
  UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE NOT valid) FROM f_reviews
  UNION ALL SELECT 'category_translation', count(*),
         count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = '' OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY product_category_name) AS copies FROM c_translation)
  UNION ALL SELECT 'geolocation', count(DISTINCT {_i('geolocation_zip_code_prefix')}), 0 FROM raw_geolocation
    WHERE {_i('geolocation_zip_code_prefix')} IS NOT NULL AND {_d('geolocation_lat')} IS NOT NULL
      AND {_d('geolocation_lng')} IS NOT NULL
)"""
    ),
    "monthly_revenue": _with(
        """SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       count(DISTINCT fa.order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_merchandise_value
FROM fa JOIN o USING (order_id) WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 1"""
    ),
    "status_distribution": _with(
        f"""SELECT order_status, count(*) AS orders,
       CAST({_mean('count(*) * 10000', 'sum(count(*)) OVER ()')} AS DECIMAL(5,2)) AS percentage
FROM o GROUP BY order_status ORDER BY orders DESC, order_status NULLS LAST"""
    ),
    "average_delivery_time": _with(
        f"""SELECT CASE WHEN count(*) > 0 THEN CAST(
         sign(sum(us)) * floor((2 * abs(sum(us)) * 100 + count(*) * 86400000000) / (2 * count(*) * 86400000000)) / 100
         AS DECIMAL(10,2)) END AS average_delivery_days, count(*) AS delivered_orders
FROM (SELECT CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS HUGEINT) AS us
      FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)"""
    ),
    "category_revenue": _with(
        """SELECT coalesce(pr.product_category_name_english, pr.product_category_name, 'unknown') AS category,
       count(*) AS items, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM fa JOIN pr USING (product_id) GROUP BY 1 ORDER BY revenue DESC, category"""
    ),
    "payments_vs_revenue": _with(
        """SELECT count(*) AS orders, CAST(coalesce(sum(item_revenue), 0) AS DECIMAL(38,2)) AS item_revenue,
       CAST(coalesce(sum(coalesce(paid, 0)), 0) AS DECIMAL(38,2)) AS paid_value
FROM (SELECT order_id, sum(revenue) AS item_revenue FROM fa GROUP BY order_id) s
LEFT JOIN (SELECT order_id, sum(paid) AS paid FROM pa GROUP BY order_id) p USING (order_id)"""
    ),
    "daily_average_ticket": _with(
        f"""SELECT purchase_date, count(*) AS orders, CAST(sum(r) AS DECIMAL(38,2)) AS revenue,
       {_mean('sum(r) * 100', 'count(*)')} AS average_ticket
FROM (SELECT fa.order_id, CAST(min(fa.order_purchase_timestamp) AS DATE) AS purchase_date, sum(revenue) AS r
      FROM fa JOIN o USING (order_id) WHERE o.order_status = 'delivered' GROUP BY fa.order_id)
GROUP BY purchase_date ORDER BY purchase_date"""
    ),
    "review_score_by_state": _with(
        f"""SELECT cu.customer_state, count(DISTINCT re.order_id) AS reviewed_orders,
       CAST({_mean('sum(re.review_score) * 100', 'count(*)')} AS DECIMAL(10,2)) AS average_review_score
FROM re JOIN o USING (order_id) JOIN cu ON cu.customer_id = o.customer_id
GROUP BY cu.customer_state ORDER BY reviewed_orders DESC, customer_state NULLS LAST"""
    ),
    "late_delivery_by_state": _with(
        f"""SELECT cu.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       CAST({_mean('count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) * 10000', 'count(*)')}
            AS DECIMAL(5,2)) AS late_percentage
FROM o JOIN cu ON cu.customer_id = o.customer_id
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY cu.customer_state ORDER BY delivered_orders DESC, customer_state NULLS LAST"""
    ),
    "seller_revenue": _with(
        """SELECT se.seller_id, se.seller_state, count(*) AS items, count(DISTINCT fa.order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM fa JOIN se ON se.seller_id = fa.seller_id GROUP BY se.seller_id, se.seller_state
ORDER BY revenue DESC, seller_id"""
    ),
    "payment_type_mix": _with(
        f"""SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid_value,
       CASE WHEN count(payment_installments) > 0 THEN
         CAST({_mean('sum(payment_installments) * 100', 'count(payment_installments)')} AS DECIMAL(10,2)) END AS average_installments
FROM pa GROUP BY payment_type ORDER BY payments DESC, payment_type NULLS LAST"""
    ),
    "repeat_buyers": _with(
        """SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers
FROM (SELECT cu.customer_state, cu.customer_unique_id, count(*) AS n
      FROM o JOIN cu ON cu.customer_id = o.customer_id WHERE cu.customer_unique_id IS NOT NULL
      GROUP BY 1, 2)
GROUP BY customer_state ORDER BY buyers DESC, customer_state NULLS LAST"""
    ),
    "customer_cohorts": _with(
        """SELECT cohort_month, datediff('month', cohort_month, m) AS months_since,
       max(count(DISTINCT person)) FILTER (WHERE m = cohort_month) OVER (PARTITION BY cohort_month) AS cohort_size,
       count(DISTINCT person) AS buyers, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT cu.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
             min(CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)) OVER (PARTITION BY cu.customer_unique_id) AS cohort_month,
             (SELECT sum(fa.revenue) FROM fa WHERE fa.order_id = o.order_id) AS revenue
      FROM o JOIN cu ON cu.customer_id = o.customer_id WHERE cu.customer_unique_id <> '')
GROUP BY cohort_month, m"""
    ),
    "payments_vs_revenue_by_type": _with(
        """SELECT payment_type, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS item_revenue,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid_value
FROM (SELECT order_id, payment_type, sum(paid) AS paid FROM pa GROUP BY ALL)
JOIN (SELECT order_id, sum(revenue) AS revenue FROM fa GROUP BY ALL) USING (order_id)
GROUP BY payment_type"""
    ),
    "products_bought_together": _with(
        """SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders,
       count(DISTINCT a.order_id) * (SELECT count(DISTINCT order_id) FROM fa)::DOUBLE
       / ((SELECT count(DISTINCT order_id) FROM fa x WHERE x.product_id = a.product_id)
          * (SELECT count(DISTINCT order_id) FROM fa x WHERE x.product_id = b.product_id)) AS lift
FROM fa a JOIN fa b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id"""
    ),
    "order_state_history": _with(
        f"""SELECT order_id, row_number() OVER w AS state_number, customer_id, order_status, {", ".join(_ORDER_TS)},
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM (SELECT *, row(customer_id, order_status, {", ".join(_ORDER_TS)}) AS state,
             lag(row(customer_id, order_status, {", ".join(_ORDER_TS)})) OVER w AS before, row_number() OVER w AS n
      FROM c_orders WHERE order_id <> '' WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, source_file, source_line))
WHERE n = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, source_file, source_line)""",
        CLEANED,
    ),
    "curate_geolocation": f"""WITH p AS (
  SELECT {_i('geolocation_zip_code_prefix')} AS z, {_d('geolocation_lat')} AS lat, {_d('geolocation_lng')} AS lng,
         {_n('geolocation_city')} AS city, upper({_n('geolocation_state')}) AS state, landed_at, source_file, source_line
  FROM raw_geolocation),
k AS (SELECT * FROM p WHERE z IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL),
la AS (SELECT z, avg(lat) AS lat FROM (
         SELECT z, lat, row_number() OVER (PARTITION BY z ORDER BY lat) AS r, count(*) OVER (PARTITION BY z) AS n FROM k)
       WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY z),
ln AS (SELECT z, avg(lng) AS lng FROM (
         SELECT z, lng, row_number() OVER (PARTITION BY z ORDER BY lng) AS r, count(*) OVER (PARTITION BY z) AS n FROM k)
       WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY z),
nm AS (SELECT z, min_by(city, (landed_at, source_file, source_line)) FILTER (WHERE city IS NOT NULL) AS city,
              min_by(state, (landed_at, source_file, source_line)) FILTER (WHERE state IS NOT NULL) AS state
       FROM k GROUP BY z)
SELECT nm.z AS geolocation_zip_code_prefix, la.lat AS geolocation_lat, ln.lng AS geolocation_lng,
       nm.city AS geolocation_city, nm.state AS geolocation_state
FROM nm JOIN la USING (z) JOIN ln USING (z)""",
}
