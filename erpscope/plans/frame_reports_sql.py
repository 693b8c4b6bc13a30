"""Reference SQL (DuckDB) for the frame and its analyses with default filters.

``WIDE`` is the joined frame; ``SCOPE`` the rows passing the default filters
(non-null market, mode and date; dates up to midnight of the latest date).
"""

from __future__ import annotations

from erpscope.plans.sql_text import half_even, scaled

WIDE_SELECT = """
SELECT oi.order_item_id, oi.order_id, oi.product_id, oi.quantity, oi.product_price, oi.discount,
       oi.discount_rate, oi.sales, oi.profit_ratio, oi.order_item_total, oi.benefit_per_order,
       o.customer_id, o.order_date, o.shipping_date, o.order_status, o.delivery_status,
       o.late_delivery_risk, o.shipping_mode, o.days_for_shipping_real,
       o.days_for_shipment_scheduled, o.market, o.order_region, o.order_country, o.order_state,
       o.order_city, p.product_name, p.category_id, p.category_name, p.department_id,
       p.department_name, p.price, c.fname, c.lname, c.segment, c.city, c.state, c.country,
       c.zipcode
FROM order_items oi
LEFT JOIN sales_orders o ON oi.order_id = o.order_id
LEFT JOIN products p ON oi.product_id = p.product_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
"""

_PRED = """market IS NOT NULL AND shipping_mode IS NOT NULL AND order_date IS NOT NULL
  AND order_date <= CAST(CAST((SELECT max(order_date) FROM w) AS DATE) AS TIMESTAMP)"""

_CTE = f"WITH w AS ({WIDE_SELECT}), f AS (SELECT * FROM w WHERE {_PRED})"

WIDE_FRAME = WIDE_SELECT

FILTERED_FRAME = f"{_CTE} SELECT * FROM f"

FILTER_DOMAINS = f"""
WITH w AS ({WIDE_SELECT})
SELECT list_sort(list(DISTINCT market) FILTER (WHERE market IS NOT NULL)) AS markets,
       list_sort(list(DISTINCT shipping_mode) FILTER (WHERE shipping_mode IS NOT NULL)) AS modes,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM w
"""

SCOPE_SHARE = f"""
WITH w AS ({WIDE_SELECT})
SELECT count(*) FILTER (WHERE {_PRED}) AS in_scope, count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE {_PRED}) AS DOUBLE) * 100 / count(*) AS share_pct
FROM w
"""

_LATE = "CAST(sum(late_delivery_risk) AS DOUBLE) * 100 / count(late_delivery_risk)"
_ACT = "CAST(sum(days_for_shipping_real) AS DOUBLE) / count(days_for_shipping_real)"
_SCH = "CAST(sum(days_for_shipment_scheduled) AS DOUBLE) / count(days_for_shipment_scheduled)"

_KPI = f"""CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit,
       {_LATE} AS late_pct, {_ACT} AS avg_actual_days, {_SCH} AS avg_scheduled_days,
       {_ACT} - {_SCH} AS gap_days"""

_LOSS = """CAST(count(*) FILTER (WHERE benefit_per_order < 0) AS DOUBLE) * 100 / count(*) AS loss_share_pct,
       CAST(coalesce(sum(benefit_per_order) FILTER (WHERE benefit_per_order < 0), 0) AS DOUBLE) AS loss_value,
       CAST(sum(profit_ratio) AS DOUBLE) / count(profit_ratio) AS avg_profit_ratio"""

KPI_SUMMARY = f"{_CTE} SELECT {_KPI} FROM f"

LOSS_SUMMARY = f"{_CTE} SELECT {_LOSS} FROM f"

_PVA = f"""pva AS (
  SELECT shipping_mode, {_SCH} AS scheduled, {_ACT} AS actual, {_ACT} - {_SCH} AS gap,
         {_LATE} AS late_pct, count(DISTINCT order_id) AS orders
  FROM f WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode)"""

PROMISE_VS_ACTUAL = f"{_CTE}, {_PVA} SELECT * FROM pva"

_SPREAD = """max(actual) - min(actual) AS spread_actual,
       max(scheduled) - min(scheduled) AS spread_scheduled,
       (SELECT shipping_mode FROM pva WHERE late_pct IS NOT NULL ORDER BY late_pct DESC, shipping_mode LIMIT 1) AS worst_mode,
       max(late_pct) AS worst_late_pct,
       (SELECT shipping_mode FROM pva WHERE late_pct IS NOT NULL ORDER BY late_pct ASC, shipping_mode LIMIT 1) AS best_mode,
       min(late_pct) AS best_late_pct"""

MODE_SPREAD_SUMMARY = f"{_CTE}, {_PVA} SELECT {_SPREAD} FROM pva"

FINDINGS = f"""{_CTE}, {_PVA},
k AS (SELECT {_KPI} FROM f), l AS (SELECT {_LOSS} FROM f), s AS (SELECT {_SPREAD} FROM pva)
SELECT k.*, s.*, l.* FROM k, s, l
"""

TOP_CATEGORIES_FRAME = f"""{_CTE}
SELECT category_name, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue
FROM f WHERE category_name IS NOT NULL GROUP BY category_name
ORDER BY revenue DESC, category_name LIMIT 10
"""

MONTHLY_ORDERS_FILLED = f"""{_CTE},
c AS (SELECT last_day(order_date) AS month_end, count(DISTINCT order_id) AS orders
      FROM f WHERE order_date IS NOT NULL GROUP BY 1),
m AS (SELECT last_day(CAST(d AS DATE)) AS month_end
      FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)),
                                          date_trunc('month', max(month_end)),
                                          INTERVAL 1 MONTH)) AS d FROM c))
SELECT m.month_end, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM m LEFT JOIN c ON m.month_end = c.month_end ORDER BY 1
"""

LATE_PCT_BY_MODE = f"""{_CTE}
SELECT shipping_mode, {_LATE} AS late_pct FROM f WHERE shipping_mode IS NOT NULL GROUP BY 1
"""

PROFIT_BY_MARKET_FRAME = f"""{_CTE}
SELECT market, CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit
FROM f WHERE market IS NOT NULL GROUP BY 1
"""

ORDERS_BY_DELIVERY_STATUS = f"""{_CTE}
SELECT delivery_status, count(DISTINCT order_id) AS orders
FROM f WHERE delivery_status IS NOT NULL GROUP BY 1
"""

CATEGORY_PROFIT_VS_RISK = f"""{_CTE}
SELECT category_name, CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit,
       count(DISTINCT order_id) AS orders, {_LATE} AS late_pct
FROM f WHERE category_name IS NOT NULL GROUP BY 1
"""

PRODUCT_DELIVERY_DETAIL = f"""{_CTE}
SELECT category_name, product_name, count(DISTINCT order_id) AS orders,
       {half_even('CAST(sum(late_delivery_risk) AS HUGEINT) * 100', 'count(late_delivery_risk)', 1)} AS late_pct,
       CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit
FROM f WHERE category_name IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
"""

MARGIN_BY_DISCOUNT_BAND = f"""{_CTE},
b AS (SELECT CASE
  WHEN discount_rate > -0.01 AND discount_rate <= 0.05 THEN 1
  WHEN discount_rate > 0.05 AND discount_rate <= 0.10 THEN 2
  WHEN discount_rate > 0.10 AND discount_rate <= 0.15 THEN 3
  WHEN discount_rate > 0.15 AND discount_rate <= 0.20 THEN 4
  WHEN discount_rate > 0.20 AND discount_rate <= 1.0 THEN 5 END AS band_no, profit_ratio FROM f)
SELECT CAST(band_no AS INTEGER) AS band_no,
       ['0-5%', '5-10%', '10-15%', '15-20%', '20%+'][band_no] AS band,
       CAST(sum(profit_ratio) AS DOUBLE) / count(profit_ratio) AS margin
FROM b WHERE band_no IS NOT NULL GROUP BY band_no ORDER BY band_no
"""

MARGIN_BY_DEPARTMENT = f"""{_CTE},
g AS (SELECT department_name, coalesce(sum(benefit_per_order), 0) AS p, coalesce(sum(sales), 0) AS r
      FROM f WHERE department_name IS NOT NULL GROUP BY 1)
SELECT department_name, CAST(p AS DOUBLE) AS profit, CAST(r AS DOUBLE) AS revenue,
       CASE WHEN r = 0 THEN NULL ELSE CAST(p AS DOUBLE) * 100 / CAST(r AS DOUBLE) END AS margin_pct
FROM g
"""

WORST_PRODUCTS = f"""{_CTE}
SELECT category_name, product_name, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit,
       {half_even(scaled('sum(discount_rate)', 4) + ' * 100', 'CAST(count(discount_rate) AS HUGEINT) * 10000', 1)} AS avg_discount_pct
FROM f WHERE category_name IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
ORDER BY coalesce(sum(benefit_per_order), 0) ASC, category_name, product_name LIMIT 15
"""

REVENUE_PER_CUSTOMER_BY_SEGMENT = f"""{_CTE},
g AS (SELECT segment, coalesce(sum(sales), 0) AS r, count(DISTINCT customer_id) AS customers
      FROM f WHERE segment IS NOT NULL GROUP BY 1)
SELECT segment, CAST(r AS DOUBLE) AS revenue, customers,
       CASE WHEN customers = 0 THEN NULL ELSE CAST(r AS DOUBLE) / customers END AS revenue_per_customer
FROM g
"""

TOP_CUSTOMERS_FRAME = f"""{_CTE}
SELECT customer_id, segment, country, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(benefit_per_order), 0) AS DOUBLE) AS profit
FROM f WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY revenue DESC, customer_id, segment, country LIMIT 20
"""

_PARETO = f"""{_CTE},
pc AS (SELECT customer_id, coalesce(sum(sales), 0) AS rev, count(DISTINCT order_id) AS orders,
              coalesce(sum(benefit_per_order), 0) AS prof
       FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id ASC) AS rank_no,
             sum(rev) OVER (ORDER BY rev DESC, customer_id ASC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(rev) OVER () AS total, count(*) OVER () AS n
      FROM pc),
p AS (SELECT customer_id, CAST(rev AS DOUBLE) AS revenue, orders, CAST(prof AS DOUBLE) AS profit,
             CAST(rank_no AS BIGINT) AS rank_no,
             CAST(cum AS DOUBLE) * 100 / CAST(total AS DOUBLE) AS cum_revenue_pct,
             CAST(rank_no AS DOUBLE) * 100 / n AS cust_pct, n, rev
      FROM r)"""

CUSTOMER_PARETO = f"""{_PARETO}
SELECT customer_id, revenue, orders, profit, rank_no, cum_revenue_pct, cust_pct FROM p
"""

PARETO_CURVE = f"""{_PARETO}
SELECT customer_id, rank_no, cust_pct, cum_revenue_pct FROM p
WHERE (rank_no - 1) % greatest(1, n // 300) = 0
"""

CONCENTRATION_SUMMARY = f"""{_PARETO}
SELECT CAST(coalesce(sum(rev) FILTER (WHERE rank_no * 5 <= n), 0) AS DOUBLE) * 100 / CAST(sum(rev) AS DOUBLE) AS top20_revenue_pct,
       CAST(count(*) FILTER (WHERE orders > 1) AS DOUBLE) * 100 / count(*) AS repeat_customer_pct,
       avg(orders) AS avg_orders_per_customer
FROM p
"""

MODEL_INPUT = f"""{_CTE}
SELECT order_item_id, days_for_shipment_scheduled, CAST(discount_rate AS DOUBLE) AS discount_rate,
       CAST(sales AS DOUBLE) AS sales, shipping_mode, market, segment,
       CAST(late_delivery_risk AS INTEGER) AS late_delivery_risk
FROM f
WHERE days_for_shipment_scheduled IS NOT NULL AND discount_rate IS NOT NULL AND sales IS NOT NULL
  AND shipping_mode IS NOT NULL AND market IS NOT NULL AND segment IS NOT NULL
  AND late_delivery_risk IS NOT NULL
"""

_MI_BODY = MODEL_INPUT.split(f"{_CTE}", 1)[1]


def _indicators(col: str) -> str:
    name = col.upper()
    return (f"SELECT mi.order_item_id, '{name}_' || l.v AS feature, "
            f"CASE WHEN mi.{col} = l.v THEN 1.0 ELSE 0.0 END AS value "
            f"FROM mi, (SELECT DISTINCT {col} AS v FROM mi WHERE {col} > (SELECT min({col}) FROM mi)) l")


MODEL_DESIGN_MATRIX = f"""{_CTE}, mi AS ({_MI_BODY})
SELECT order_item_id, 'DAYS_FOR_SHIPMENT_SCHEDULED' AS feature, CAST(days_for_shipment_scheduled AS DOUBLE) AS value FROM mi
UNION ALL SELECT order_item_id, 'DISCOUNT_RATE', discount_rate FROM mi
UNION ALL SELECT order_item_id, 'SALES', sales FROM mi
UNION ALL {_indicators('shipping_mode')}
UNION ALL {_indicators('market')}
UNION ALL {_indicators('segment')}
"""
