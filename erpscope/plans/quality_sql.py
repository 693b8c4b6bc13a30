"""Reference SQL (DuckDB) for the quality report, typed loads and rejects.

The statements are written out from the declared limits in ``schemas`` so
the SQL and the DataFrame plans check the same constraints.
"""

from __future__ import annotations

from erpscope import schemas

_TABLES = ["customers", "products", "sales_orders", "order_items"]


def _checks(table: str) -> list[tuple[str, str, str]]:
    key = schemas.PRIMARY_KEYS[table]
    out = [("pk_null", key, f"{key} IS NULL")]
    out += [("not_null", c, f"{c} IS NULL") for c in schemas.NOT_NULL.get(table, [])]
    out += [("max_length", c, f"coalesce(length({c}) > {n}, false)")
            for c, n in schemas.TEXT_LIMITS.get(table, {}).items()]
    out += [("numeric_range", c, f"coalesce(abs(CAST({c} AS BIGINT)) > {b}, false)")
            for c, b in schemas.NUMERIC_RANGES.get(table, {}).items()]
    return out


def _report() -> str:
    parts = []
    for t in _TABLES:
        key = schemas.PRIMARY_KEYS[t]
        for rule, col, pred in _checks(t):
            parts.append(f"SELECT '{t}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {t}")
        parts.append(f"SELECT '{t}', 'pk_duplicate', '{key}', CAST(count(*) AS BIGINT) FROM "
                     f"(SELECT {key} FROM {t} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
    for child, col, parent in schemas.FOREIGN_KEYS:
        pk = schemas.PRIMARY_KEYS[parent]
        parts.append(f"SELECT '{child}', 'fk_orphan', '{col}', CAST(count(*) AS BIGINT) FROM {child} c "
                     f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})")
    return "\nUNION ALL ".join(parts)


QUALITY_REPORT = _report()

# Foreign keys of the typed loads: (table, column, CTE of accepted parent keys).
_LOAD_REFS = {
    "customers": [],
    "products": [],
    "sales_orders": [("customer_id", "acc_customers", "customer_id")],
    "order_items": [("order_id", "acc_sales_orders", "order_id"),
                    ("product_id", "acc_products", "product_id")],
}


def _load_ctes() -> str:
    ctes = []
    for t in _TABLES:
        key = schemas.PRIMARY_KEYS[t]
        cols = [f.name for f in schemas.TABLE_SCHEMAS[t].fields]
        flags = [f"({pred})" for _, _, pred in _checks(t)]
        fk_cols = []
        for col, parent_cte, pcol in _LOAD_REFS[t]:
            flags.append(f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent_cte}))")
            fk_cols.append(f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent_cte})) AS _fk_{col}")
        fk_sel = (", " + ", ".join(fk_cols)) if fk_cols else ""
        ctes.append(f"d_{t} AS (SELECT {', '.join(cols)}, count(*) AS _n FROM {t} GROUP BY ALL)")
        ctes.append(f"f_{t} AS (SELECT *, ({' OR '.join(flags)}) AS _bad{fk_sel} FROM d_{t})")
        ctes.append(f"k_{t} AS (SELECT {key}, count(*) AS _v, bool_or(_bad) AS _b FROM f_{t} "
                    f"WHERE {key} IS NOT NULL GROUP BY {key})")
        ctes.append(f"acc_{t} AS (SELECT {', '.join('f.' + c for c in cols)} FROM f_{t} f "
                    f"JOIN k_{t} k ON f.{key} = k.{key} WHERE k._v = 1 AND NOT k._b)")
    return "WITH " + ",\n".join(ctes)


_CTES = _load_ctes()

LOAD_CUSTOMERS = f"{_CTES}\nSELECT * FROM acc_customers"
LOAD_PRODUCTS = f"{_CTES}\nSELECT * FROM acc_products"
LOAD_ORDERS = f"{_CTES}\nSELECT * FROM acc_sales_orders"
LOAD_ORDER_ITEMS = f"{_CTES}\nSELECT * FROM acc_order_items"


def _rejects() -> str:
    parts = []
    for t in _TABLES:
        key = schemas.PRIMARY_KEYS[t]
        by_rule: dict[str, list[str]] = {}
        for rule, _, pred in _checks(t):
            by_rule.setdefault(rule, []).append(f"({pred})")
        for col, _, _ in _LOAD_REFS[t]:
            by_rule.setdefault("fk_orphan", []).append(f"_fk_{col}")
        by_rule["pk_conflict"] = [f"{key} IN (SELECT {key} FROM k_{t} WHERE _v > 1)"]
        for rule, preds in by_rule.items():
            parts.append(f"SELECT '{t}' AS table_name, {key} AS key_value, '{rule}' AS rule, "
                         f"CAST(sum(_n) AS BIGINT) AS n_rows FROM f_{t} WHERE {' OR '.join(preds)} GROUP BY {key}")
    return f"{_CTES}\n" + "\nUNION ALL ".join(parts)


QUALITY_REJECTS = _rejects()
