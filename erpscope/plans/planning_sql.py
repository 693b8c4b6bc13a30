"""Reference SQL (DuckDB) for the planning reports."""

from __future__ import annotations

from erpscope.plans.extract_jobs_sql import REASONS_CTE, _nm
from erpscope.plans.frame_reports_sql import FILTERED_FRAME
from erpscope.plans.outcome_drivers import DIMENSIONS

PRODUCTS_BOUGHT_TOGETHER = """WITH h AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS n FROM h),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS k
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, k AS orders_together, k / t.n AS support, k / a.n AS confidence_a_b,
  k / b.n AS confidence_b_a, CAST(k AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b, t
"""

CUSTOMER_COHORT_RETENTION = """WITH o AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
g AS (
  SELECT cohort, n, unnest(range(CAST(date_diff('month', cohort, (SELECT max(m) FROM o)) AS BIGINT) + 1)) AS k FROM s),
a AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(*) AS active FROM o JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, CAST(g.k AS INTEGER) AS months_since, n AS cohort_customers,
  coalesce(active, 0) AS active_customers, coalesce(active, 0) / n * 100 AS retention_pct
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.k = g.k
"""

ORDER_STATUS_HISTORY = f"""WITH {REASONS_CTE},
s AS (
  SELECT order_id, NULL AS seen, min(trim({_nm('order_status')})) AS status FROM sales_orders
  GROUP BY order_id HAVING count(DISTINCT trim({_nm('order_status')})) = 1
  UNION ALL
  SELECT order_id, extracted_at, max_by(trim({_nm('order_status')}), landing_seq) FROM good
  WHERE {_nm('order_status')} IS NOT NULL GROUP BY order_id, extracted_at),
c AS (
  SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY seen NULLS FIRST) AS before FROM s)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, status AS order_status, seen AS valid_from,
  lead(seen) OVER w AS valid_to
FROM c WHERE before IS DISTINCT FROM status WINDOW w AS (PARTITION BY order_id ORDER BY seen NULLS FIRST)
"""


def _driver(outcome: str, dimension: str) -> str:
    hit = "late_delivery_risk = 1" if outcome == "late" else "coalesce(benefit_per_order < 0, false)"
    known = "late_delivery_risk IS NOT NULL" if outcome == "late" else "true"
    return f"""SELECT '{outcome}' AS outcome, '{dimension}' AS dimension, count(*) AS n_groups,
  min(100.0 * k / n) AS lowest_pct, max(100.0 * k / n) AS highest_pct,
  CASE WHEN any_value(p) > 0 AND any_value(p) < 1
    THEN round(100 * sum(n * (k / n - p) ** 2) / (sum(n) * any_value(p) * (1 - any_value(p))), 6) END AS explained_pct
FROM (SELECT *, sum(k) OVER () / sum(n) OVER () AS p FROM (
  SELECT count(*) AS n, count_if({hit}) AS k FROM f WHERE {known} AND {dimension} IS NOT NULL GROUP BY {dimension}))"""


OUTCOME_DRIVERS = f"WITH f AS ({FILTERED_FRAME}) " + " UNION ALL ".join(
    _driver(o, d) for o in ("late", "loss") for d in [*DIMENSIONS, *(["late_delivery_risk"] if o == "loss" else [])]
)
