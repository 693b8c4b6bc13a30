"""Reference SQL (DuckDB) for the extract quarantine, normalisation and merges."""

from __future__ import annotations

_MARKERS = "('', 'NA', 'n/a', 'null', 'None', 'NaN')"


def _nm(c: str) -> str:
    """Null for missing-value markers."""
    return f"(CASE WHEN {c} IS NULL OR trim({c}) IN {_MARKERS} THEN NULL ELSE {c} END)"


def _bad_date(c: str) -> str:
    return (f"({c} IS NOT NULL AND trim({c}) NOT IN {_MARKERS} "
            f"AND try_strptime({c}, '%m/%d/%Y %H:%M') IS NULL)")


_AMOUNT = " OR ".join(
    f"abs(round({c}, 2)) >= {10 ** d}"
    for c, d in [("product_price", 8), ("discount", 8), ("sales", 10), ("order_item_total", 10),
                 ("benefit_per_order", 10)]
)

REASONS_CTE = f"""r AS (
  SELECT *,
    coalesce({_bad_date('order_date')} OR {_bad_date('shipping_date')}, false) AS bad_date,
    coalesce(abs(quantity) > 999999, false) AS quantity_range,
    coalesce(abs(round(discount_rate, 4)) >= 10 OR abs(round(profit_ratio, 4)) >= 10, false) AS rate_range,
    coalesce({_AMOUNT}, false) AS amount_range
  FROM raw_supply_lines),
good AS (SELECT * FROM r WHERE NOT (bad_date OR quantity_range OR rate_range OR amount_range))"""

EXTRACT_QUARANTINE = f"""WITH {REASONS_CTE},
b AS (
  SELECT landing_seq, source_file, order_item_id, 'bad_date' AS reason FROM r WHERE bad_date
  UNION ALL SELECT landing_seq, source_file, order_item_id, 'quantity_range' FROM r WHERE quantity_range
  UNION ALL SELECT landing_seq, source_file, order_item_id, 'rate_range' FROM r WHERE rate_range
  UNION ALL SELECT landing_seq, source_file, order_item_id, 'amount_range' FROM r WHERE amount_range)
SELECT landing_seq, reason, min(source_file) AS source_file, min(order_item_id) AS order_item_id
FROM b GROUP BY landing_seq, reason
"""

EXTRACT_PROFILE = """
SELECT count(*) AS n_rows, CAST(52 AS INTEGER) AS n_columns FROM raw_supply_lines
"""

_LATEST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY extracted_at DESC, landing_seq DESC) = 1"

NORMALISE_CUSTOMERS = f"""WITH {REASONS_CTE}
SELECT customer_id, {_nm('customer_fname')} AS fname, {_nm('customer_lname')} AS lname,
       {_nm('customer_segment')} AS segment, {_nm('customer_city')} AS city,
       {_nm('customer_state')} AS state, {_nm('customer_country')} AS country,
       {_nm('customer_zipcode')} AS zipcode
FROM good WHERE customer_id IS NOT NULL
{_LATEST.format(k='customer_id')}
"""

NORMALISE_PRODUCTS = f"""WITH {REASONS_CTE}
SELECT product_id, {_nm('product_name')} AS product_name, category_id,
       {_nm('category_name')} AS category_name, department_id,
       {_nm('department_name')} AS department_name,
       CAST(round(product_price, 2) AS DECIMAL(10,2)) AS price
FROM good WHERE product_id IS NOT NULL
{_LATEST.format(k='product_id')}
"""

_TS = "CAST(try_strptime({c}, '%m/%d/%Y %H:%M') AS TIMESTAMP)"

NORMALISE_ORDERS_SELECT = f"""
SELECT order_id, order_customer_id AS customer_id,
       {_TS.format(c=_nm('order_date'))} AS order_date,
       {_TS.format(c=_nm('shipping_date'))} AS shipping_date,
       {_nm('order_status')} AS order_status, {_nm('delivery_status')} AS delivery_status,
       CAST(late_delivery_risk AS INTEGER) AS late_delivery_risk, {_nm('shipping_mode')} AS shipping_mode,
       CAST(days_for_shipping_real AS INTEGER) AS days_for_shipping_real,
       CAST(days_for_shipment_scheduled AS INTEGER) AS days_for_shipment_scheduled,
       {_nm('market')} AS market, {_nm('order_region')} AS order_region,
       {_nm('order_country')} AS order_country, {_nm('order_state')} AS order_state,
       {_nm('order_city')} AS order_city
FROM good
{_LATEST.format(k='order_id')}
"""

NORMALISE_ORDERS = f"WITH {REASONS_CTE} {NORMALISE_ORDERS_SELECT}"

NORMALISE_ORDER_ITEMS_SELECT = f"""
SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(round(product_price, 2) AS DECIMAL(10,2)) AS product_price,
       CAST(round(discount, 2) AS DECIMAL(10,2)) AS discount,
       CAST(round(discount_rate, 4) AS DECIMAL(5,4)) AS discount_rate,
       CAST(round(sales, 2) AS DECIMAL(12,2)) AS sales,
       CAST(round(profit_ratio, 4) AS DECIMAL(6,4)) AS profit_ratio,
       CAST(round(order_item_total, 2) AS DECIMAL(12,2)) AS order_item_total,
       CAST(round(benefit_per_order, 2) AS DECIMAL(12,2)) AS benefit_per_order
FROM good
{_LATEST.format(k='order_item_id')}
"""

NORMALISE_ORDER_ITEMS = f"WITH {REASONS_CTE} {NORMALISE_ORDER_ITEMS_SELECT}"

NORMALISE_CUSTOMERS_SELECT = f"""
SELECT customer_id, {_nm('customer_fname')} AS fname, {_nm('customer_lname')} AS lname,
       {_nm('customer_segment')} AS segment, {_nm('customer_city')} AS city,
       {_nm('customer_state')} AS state, {_nm('customer_country')} AS country,
       {_nm('customer_zipcode')} AS zipcode
FROM good WHERE customer_id IS NOT NULL
{_LATEST.format(k='customer_id')}
"""

MERGE_CUSTOMERS = f"""WITH {REASONS_CTE}, n AS ({NORMALISE_CUSTOMERS_SELECT})
SELECT * FROM customers c WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.customer_id = c.customer_id)
UNION ALL SELECT * FROM n
"""

MERGE_ORDERS = f"""WITH {REASONS_CTE}, n AS ({NORMALISE_ORDERS_SELECT})
SELECT * FROM sales_orders o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.order_id = o.order_id)
UNION ALL SELECT * FROM n
"""

MERGE_ORDER_ITEMS = f"""WITH {REASONS_CTE}, n AS ({NORMALISE_ORDER_ITEMS_SELECT})
SELECT * FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.order_item_id = i.order_item_id)
UNION ALL SELECT * FROM n
"""

QUALITY_MONITOR = f"""WITH {REASONS_CTE},
b AS (
  SELECT source_file, landing_seq, 'bad_date' AS reason FROM r WHERE bad_date
  UNION ALL SELECT source_file, landing_seq, 'quantity_range' FROM r WHERE quantity_range
  UNION ALL SELECT source_file, landing_seq, 'rate_range' FROM r WHERE rate_range
  UNION ALL SELECT source_file, landing_seq, 'amount_range' FROM r WHERE amount_range)
SELECT source_file, reason, count(DISTINCT landing_seq) AS bad_lines
FROM b GROUP BY source_file, reason ORDER BY source_file, reason
"""

LATE_ORDER_ALERTS = f"""WITH {REASONS_CTE},
o AS ({NORMALISE_ORDERS_SELECT}),
i AS ({NORMALISE_ORDER_ITEMS_SELECT}),
v AS (SELECT order_id, CAST(sum(sales) AS DECIMAL(22,2)) AS order_value
      FROM i WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.order_status, o.shipping_mode, o.market, v.order_value
FROM o LEFT JOIN v ON o.order_id = v.order_id
WHERE o.late_delivery_risk = 1 AND o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
"""

LATE_DELIVERY_BY_PAYMENT_TYPE = f"""WITH {REASONS_CTE},
o AS (SELECT order_id, {_nm('payment_type')} AS payment_type, late_delivery_risk FROM good
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, landing_seq DESC) = 1),
g AS (SELECT payment_type, count(*) AS orders,
             count(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late_orders FROM o GROUP BY 1)
SELECT payment_type, orders, late_orders,
       (CASE WHEN orders = 0 THEN NULL ELSE CAST((CAST(late_orders AS HUGEINT) * 100 * 200 + orders)
             // (2 * orders) AS DOUBLE) / 100 END) AS late_pct
FROM g ORDER BY 1 ASC NULLS LAST
"""
