"""erpscope: sales, delivery and profitability analytics on Spark.

The package reads four order tables (products, customers, sales_orders,
order_items) and a weekly flat extract (raw_supply_lines), checks and loads
them, answers business reports with DataFrame operators, keeps tables merged
from extracts in batch and streaming jobs, and trains a late-delivery model.
"""

from erpscope.sources.tables import Tables

__all__ = ["Tables"]
