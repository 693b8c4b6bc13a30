"""Reference SQL (DuckDB) for the order-grain reports.

Each constant states the same result as the DataFrame plan of the same name
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from erpscope.plans.sql_text import full_name, half_up, ratio, scaled

_DELAY = "CAST(days_for_shipping_real AS BIGINT) - days_for_shipment_scheduled"
_OPEN_LATE = "late_delivery_risk = 1 AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')"

TOP_CATEGORIES_BY_REVENUE = f"""
WITH g AS (
  SELECT p.category_name,
         count(DISTINCT oi.order_id) AS total_orders,
         CAST(sum(oi.quantity) AS BIGINT) AS total_units_sold,
         sum(oi.sales) AS rev, count(oi.sales) AS n
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id
  GROUP BY p.category_name)
SELECT category_name, total_orders, total_units_sold,
       CAST(round(rev, 2) AS DECIMAL(22,2)) AS total_revenue,
       {ratio('rev', 2, 'n', 0)} AS avg_revenue_per_line
FROM g ORDER BY rev DESC NULLS FIRST, category_name ASC NULLS LAST LIMIT 10
"""

LATE_RATE_BY_SHIPPING_MODE = f"""
WITH g AS (
  SELECT shipping_mode, count(*) AS total_orders,
         CAST(sum(late_delivery_risk) AS BIGINT) AS late_orders,
         sum({_DELAY}) AS dsum, count({_DELAY}) AS dn
  FROM sales_orders GROUP BY shipping_mode)
SELECT shipping_mode, total_orders, late_orders,
       {half_up('CAST(late_orders AS HUGEINT) * 100', 'total_orders')} AS late_delivery_pct,
       {half_up('CAST(dsum AS HUGEINT)', 'dn')} AS avg_delay_days
FROM g ORDER BY late_delivery_pct DESC NULLS FIRST, shipping_mode ASC NULLS LAST
"""

TOP_CUSTOMERS_BY_SPEND = f"""
WITH g AS (
  SELECT c.customer_id, {full_name('c.fname', 'c.lname')} AS customer_name, c.segment, c.country,
         count(DISTINCT o.order_id) AS total_orders, sum(oi.sales) AS spend, count(oi.sales) AS n
  FROM customers c JOIN sales_orders o ON c.customer_id = o.customer_id
  JOIN order_items oi ON o.order_id = oi.order_id
  GROUP BY c.customer_id, c.fname, c.lname, c.segment, c.country)
SELECT customer_id, customer_name, segment, country, total_orders,
       CAST(round(spend, 2) AS DECIMAL(22,2)) AS lifetime_spend,
       {ratio('spend', 2, 'n', 0)} AS avg_order_value
FROM g ORDER BY spend DESC NULLS FIRST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
  segment ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10
"""

MONTHLY_ORDER_VOLUME = f"""
WITH g AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS total_orders,
         count(*) AS n, sum(CASE WHEN late_delivery_risk = 1 THEN 1 ELSE 0 END) AS late
  FROM sales_orders GROUP BY 1)
SELECT order_month, total_orders, {half_up('CAST(late AS HUGEINT) * 100', 'n')} AS late_delivery_pct
FROM g ORDER BY order_month ASC NULLS LAST
"""

PROFIT_BY_MARKET = f"""
WITH g AS (
  SELECT o.market, count(DISTINCT o.order_id) AS total_orders,
         sum(oi.sales) AS rev, sum(oi.benefit_per_order) AS prof
  FROM sales_orders o JOIN order_items oi ON o.order_id = oi.order_id
  GROUP BY o.market)
SELECT market, total_orders, CAST(round(rev, 2) AS DECIMAL(22,2)) AS total_revenue,
       CAST(round(prof, 2) AS DECIMAL(22,2)) AS total_profit,
       {half_up(scaled('prof', 2) + ' * 100', scaled('rev', 2))} AS profit_margin_pct
FROM g ORDER BY total_profit DESC NULLS FIRST, market ASC NULLS LAST
"""

CUSTOMER_SEGMENT_ANALYSIS = f"""
WITH g AS (
  SELECT c.segment, count(DISTINCT c.customer_id) AS total_customers,
         count(DISTINCT o.order_id) AS total_orders, sum(oi.sales) AS rev,
         sum(oi.discount_rate) AS rs, count(oi.discount_rate) AS rn
  FROM customers c JOIN sales_orders o ON c.customer_id = o.customer_id
  JOIN order_items oi ON o.order_id = oi.order_id
  GROUP BY c.segment)
SELECT segment, total_customers, total_orders, CAST(round(rev, 2) AS DECIMAL(22,2)) AS total_revenue,
       {ratio('rev', 2, 'total_customers', 0)} AS revenue_per_customer,
       {half_up(scaled('rs', 4) + ' * 100', 'CAST(rn AS HUGEINT) * 10000')} AS avg_discount_pct
FROM g ORDER BY total_revenue DESC NULLS FIRST, segment ASC NULLS LAST
"""

BEST_SELLING_PRODUCTS = f"""
WITH g AS (
  SELECT p.product_name, p.category_name, p.department_name,
         CAST(sum(oi.quantity) AS BIGINT) AS total_units_sold, sum(oi.sales) AS rev,
         sum(oi.discount_rate) AS rs, count(oi.discount_rate) AS rn
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id
  GROUP BY p.product_name, p.category_name, p.department_name)
SELECT product_name, category_name, department_name, total_units_sold,
       CAST(round(rev, 2) AS DECIMAL(22,2)) AS total_revenue,
       {half_up(scaled('rs', 4) + ' * 100', 'CAST(rn AS HUGEINT) * 10000')} AS avg_discount_pct
FROM g ORDER BY total_units_sold DESC NULLS FIRST, product_name ASC NULLS LAST,
  category_name ASC NULLS LAST, department_name ASC NULLS LAST
LIMIT 10
"""

ORDER_STATUS_DISTRIBUTION = f"""
WITH g AS (SELECT order_status, count(*) AS total_orders FROM sales_orders GROUP BY order_status),
     t AS (SELECT sum(total_orders) AS n FROM g)
SELECT order_status, total_orders,
       {half_up('CAST(total_orders AS HUGEINT) * 100', 'CAST(t.n AS HUGEINT)')} AS pct_of_total
FROM g, t ORDER BY total_orders DESC, order_status ASC NULLS LAST
"""

DELIVERY_BY_REGION = f"""
WITH g AS (
  SELECT order_region, count(*) AS total_orders, sum(late_delivery_risk) AS late,
         sum(CAST(days_for_shipping_real AS BIGINT)) AS rs, count(days_for_shipping_real) AS rn,
         sum(CAST(days_for_shipment_scheduled AS BIGINT)) AS ss, count(days_for_shipment_scheduled) AS sn,
         sum({_DELAY}) AS ds, count({_DELAY}) AS dn
  FROM sales_orders GROUP BY order_region)
SELECT order_region, total_orders,
       {half_up('CAST(late AS HUGEINT) * 100', 'total_orders')} AS late_delivery_pct,
       {half_up('CAST(rs AS HUGEINT)', 'rn')} AS avg_actual_days,
       {half_up('CAST(ss AS HUGEINT)', 'sn')} AS avg_scheduled_days,
       {half_up('CAST(ds AS HUGEINT)', 'dn')} AS avg_delay_days
FROM g ORDER BY CAST(late AS DOUBLE) / total_orders DESC NULLS FIRST, order_region ASC NULLS LAST
LIMIT 15
"""

_MEAN_ORDER_VALUE = """
mov AS (SELECT sum(v) AS vs, count(v) AS vn
        FROM (SELECT order_id, sum(sales) AS v FROM order_items GROUP BY order_id))
"""

HIGH_VALUE_LATE_ORDERS = f"""
WITH {_MEAN_ORDER_VALUE},
g AS (
  SELECT o.order_id, {full_name('c.fname', 'c.lname')} AS customer_name, c.segment, o.order_date,
         o.shipping_mode, o.order_region, CAST(round(sum(oi.sales), 2) AS DECIMAL(22,2)) AS order_value,
         o.days_for_shipping_real, o.days_for_shipment_scheduled, o.delivery_status
  FROM sales_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_items oi ON o.order_id = oi.order_id
  WHERE o.{_OPEN_LATE.replace(' AND order_status', ' AND o.order_status')}
  GROUP BY o.order_id, 2, c.segment, o.order_date, o.shipping_mode, o.order_region,
           o.days_for_shipping_real, o.days_for_shipment_scheduled, o.delivery_status)
SELECT g.* FROM g, mov
WHERE CAST(g.order_value AS DECIMAL(38,2)) * mov.vn > mov.vs
ORDER BY order_value DESC NULLS FIRST, order_id ASC NULLS LAST, customer_name ASC NULLS LAST,
  segment ASC NULLS LAST, order_date ASC NULLS LAST, shipping_mode ASC NULLS LAST,
  order_region ASC NULLS LAST, days_for_shipping_real ASC NULLS LAST,
  days_for_shipment_scheduled ASC NULLS LAST, delivery_status ASC NULLS LAST
LIMIT 20
"""

ORDER_TOTALS = """
SELECT order_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS order_value,
       CAST(sum(order_item_total) AS DECIMAL(22,2)) AS order_total,
       CAST(sum(benefit_per_order) AS DECIMAL(22,2)) AS profit
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

MONTHLY_MARKET_REVENUE = """
SELECT strftime(o.order_date, '%Y-%m') AS order_month, o.market,
       count(DISTINCT o.order_id) AS orders,
       CAST(sum(oi.sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(oi.benefit_per_order) AS DECIMAL(22,2)) AS profit
FROM sales_orders o JOIN order_items oi ON o.order_id = oi.order_id
GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

MONTHLY_LATE_RATE_BY_MODE = f"""
WITH g AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, shipping_mode, count(*) AS total_orders,
         count(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late_orders
  FROM sales_orders GROUP BY 1, 2)
SELECT order_month, shipping_mode, total_orders, late_orders,
       {half_up('CAST(late_orders AS HUGEINT) * 100', 'total_orders')} AS late_delivery_pct
FROM g ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

LATE_OPEN_ORDERS_WORKLIST = f"""
SELECT o.order_id, o.order_status, o.shipping_mode, o.market, min(o.order_date) AS order_date,
       count(*) AS n_lines, CAST(sum(oi.sales) AS DECIMAL(22,2)) AS order_value
FROM sales_orders o JOIN order_items oi ON o.order_id = oi.order_id
WHERE o.late_delivery_risk = 1 AND o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
GROUP BY o.order_id, o.order_status, o.shipping_mode, o.market
"""

HIGH_VALUE_LATE_ORDERS_BY_MARKET = f"""
WITH {_MEAN_ORDER_VALUE},
w AS ({LATE_OPEN_ORDERS_WORKLIST}),
a AS (SELECT w.market, w.order_id, CAST(round(w.order_value, 2) AS DECIMAL(22,2)) AS order_value
      FROM w, mov WHERE CAST(round(w.order_value, 2) AS DECIMAL(38,2)) * mov.vn > mov.vs),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY market
                 ORDER BY order_value DESC NULLS FIRST, order_id ASC NULLS LAST) AS INTEGER) AS rank_in_market
      FROM a)
SELECT market, order_id, order_value, rank_in_market FROM r WHERE rank_in_market <= 20
"""

CATEGORY_REVENUE_SHARE = f"""
WITH g AS (
  SELECT p.category_name, sum(oi.sales) AS revenue
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id GROUP BY p.category_name),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT category_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       {half_up(scaled('revenue', 2) + ' * 100', scaled('t.total', 2))} AS share_pct
FROM g, t ORDER BY revenue DESC NULLS LAST, category_name ASC NULLS LAST
"""

CUSTOMER_LIFETIME_SUMMARY = """
SELECT o.customer_id, count(DISTINCT o.order_id) AS orders, count(*) AS n_lines,
       CAST(sum(oi.sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(oi.benefit_per_order) AS DECIMAL(22,2)) AS profit,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM sales_orders o JOIN order_items oi ON o.order_id = oi.order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
"""

DISCOUNT_BAND_SQL = """CASE
  WHEN discount_rate > -0.01 AND discount_rate <= 0.05 THEN 1
  WHEN discount_rate > 0.05 AND discount_rate <= 0.10 THEN 2
  WHEN discount_rate > 0.10 AND discount_rate <= 0.15 THEN 3
  WHEN discount_rate > 0.15 AND discount_rate <= 0.20 THEN 4
  WHEN discount_rate > 0.20 AND discount_rate <= 1.0 THEN 5 END"""

DISCOUNT_BAND_BY_CATEGORY = f"""
WITH b AS (
  SELECT p.category_name, CAST({DISCOUNT_BAND_SQL.replace('discount_rate', 'oi.discount_rate')} AS INTEGER) AS band_no,
         oi.sales, oi.profit_ratio
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id)
SELECT category_name, band_no, count(*) AS n_lines, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit_ratio) AS DOUBLE) / count(profit_ratio) AS avg_profit_ratio
FROM b WHERE band_no IS NOT NULL GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2
"""

REGION_MODE_DELIVERY = f"""
WITH g AS (
  SELECT order_region, shipping_mode, count(*) AS total_orders, sum(late_delivery_risk) AS late,
         sum({_DELAY}) AS ds, count({_DELAY}) AS dn
  FROM sales_orders GROUP BY 1, 2)
SELECT order_region, shipping_mode, total_orders,
       {half_up('CAST(late AS HUGEINT) * 100', 'total_orders')} AS late_delivery_pct,
       {half_up('CAST(ds AS HUGEINT)', 'dn')} AS avg_delay_days
FROM g ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

LOSS_LINES = """
SELECT oi.order_item_id, oi.order_id, p.product_name, p.category_name, o.market, o.order_status,
       oi.sales, oi.discount_rate, oi.benefit_per_order, oi.profit_ratio
FROM order_items oi
LEFT JOIN products p ON oi.product_id = p.product_id
LEFT JOIN sales_orders o ON oi.order_id = o.order_id
WHERE oi.benefit_per_order < 0
"""

# Exact distinct counts: the estimates of the two approximate reports must
# lie within 5 % of these.
APPROX_DISTINCT_CUSTOMERS_BY_MARKET = """
SELECT market, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_est
FROM sales_orders GROUP BY market ORDER BY market ASC NULLS LAST
"""

APPROX_DISTINCT_ORDERS_BY_CATEGORY = """
SELECT p.category_name, CAST(count(DISTINCT oi.order_id) AS DOUBLE) AS orders_est
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
GROUP BY p.category_name ORDER BY 1 ASC NULLS LAST
"""

DELIVERY_STATUS_BY_MODE = f"""
WITH g AS (SELECT shipping_mode, delivery_status, count(*) AS total_orders
           FROM sales_orders GROUP BY 1, 2),
m AS (SELECT shipping_mode, sum(total_orders) AS n FROM g GROUP BY 1)
SELECT g.shipping_mode, g.delivery_status, g.total_orders,
       {half_up('CAST(g.total_orders AS HUGEINT) * 100', 'CAST(m.n AS HUGEINT)')} AS pct_of_mode
FROM g JOIN m ON g.shipping_mode IS NOT DISTINCT FROM m.shipping_mode
"""

SEGMENT_MARKET_REVENUE = f"""
WITH g AS (
  SELECT c.segment, o.market, count(DISTINCT o.order_id) AS orders,
         sum(oi.sales) AS rev, sum(oi.benefit_per_order) AS prof
  FROM customers c JOIN sales_orders o ON c.customer_id = o.customer_id
  JOIN order_items oi ON o.order_id = oi.order_id
  GROUP BY c.segment, o.market)
SELECT segment, market, orders, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CAST(prof AS DECIMAL(22,2)) AS profit,
       {half_up(scaled('prof', 2) + ' * 100', scaled('rev', 2))} AS margin_pct
FROM g
"""

DISCOUNT_BAND_BY_MARKET = f"""
WITH b AS (
  SELECT o.market, CAST({DISCOUNT_BAND_SQL.replace('discount_rate', 'oi.discount_rate')} AS INTEGER) AS band_no,
         oi.sales, oi.profit_ratio
  FROM order_items oi JOIN sales_orders o ON oi.order_id = o.order_id)
SELECT market, band_no, count(*) AS n_lines, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit_ratio) AS DOUBLE) / count(profit_ratio) AS avg_profit_ratio
FROM b WHERE band_no IS NOT NULL GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2
"""

CUSTOMER_REPEAT_INTERVAL = """
WITH g AS (
  SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, orders, first_order_date, last_order_date,
       CAST(epoch_us(last_order_date) - epoch_us(first_order_date) AS DOUBLE)
         / ((orders - 1) * 86400000000.0) AS mean_days_between_orders
FROM g
"""

DELIVERY_DELAY_DISTRIBUTION = f"""
WITH g AS (SELECT shipping_mode, {_DELAY} AS delay_days, count(*) AS total_orders
           FROM sales_orders GROUP BY 1, 2),
m AS (SELECT shipping_mode, sum(total_orders) AS n FROM g GROUP BY 1)
SELECT g.shipping_mode, g.delay_days, g.total_orders,
       {half_up('CAST(g.total_orders AS HUGEINT) * 100', 'CAST(m.n AS HUGEINT)')} AS pct_of_mode
FROM g JOIN m ON g.shipping_mode IS NOT DISTINCT FROM m.shipping_mode
"""
