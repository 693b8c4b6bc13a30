"""Declared-constraint checks, typed loads and the reject quarantine.

The typed tables declare a primary key, not-null columns, references, text
sizes and integer ranges. ``quality_report`` counts violations in the tables
as given. The ``load_*`` jobs return the rows a keyed, typed table would
accept: exact repeats count once; a key with two or more different rows is
rejected as a whole; references must point to accepted parent keys.
``quality_rejects`` lists every rejected key with each rule it breaks.

Scale: each table is scanned once for its row rules (one aggregate). Reports
count keys and references with partial aggregation, so a hot key or a hot
reference costs one row per task before any shuffle. A load needs one
aggregate of full rows per key, from which both the accepted rows and the
rejects are read; only keys and references meet the parent tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope import schemas
from erpscope.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, fits
from erpscope.sources.tables import Tables, as_tables

PK_NULL = "pk_null"
PK_DUPLICATE = "pk_duplicate"
PK_CONFLICT = "pk_conflict"
NOT_NULL = "not_null"
FK_ORPHAN = "fk_orphan"
MAX_LENGTH = "max_length"
NUMERIC_RANGE = "numeric_range"

REPORT_TABLES = ["customers", "products", "sales_orders", "order_items"]


def _too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def _out_of_range(col: str, bound: int) -> Column:
    return F.coalesce(F.abs(F.col(col).cast("bigint")) > bound, F.lit(False))


def _row_checks(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, violation predicate) checks that look at one row."""
    key = schemas.PRIMARY_KEYS[table]
    checks = [(PK_NULL, key, F.col(key).isNull())]
    checks += [(NOT_NULL, c, F.col(c).isNull()) for c in schemas.NOT_NULL.get(table, [])]
    checks += [(MAX_LENGTH, c, _too_long(c, n)) for c, n in schemas.TEXT_LIMITS.get(table, {}).items()]
    checks += [
        (NUMERIC_RANGE, c, _out_of_range(c, b)) for c, b in schemas.NUMERIC_RANGES.get(table, {}).items()
    ]
    return checks


def _report_row(table: str, rule: str, col: str, n: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(col).alias("column_name"), n.cast("bigint").alias("violations"),
    )


def quality_report_of(t: Tables) -> DataFrame:
    """One row per declared check with its violation count (zeros included)."""
    parts: list[DataFrame] = []
    for table in REPORT_TABLES:
        df = t.get(table)
        checks = _row_checks(table)
        one_pass = df.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(checks)])
        parts.append(
            one_pass.select(
                F.explode(F.array(*[_report_row(table, r, c, F.col(f"c{i}"))
                                    for i, (r, c, _) in enumerate(checks)])).alias("x")
            ).select("x.*")
        )
        key = schemas.PRIMARY_KEYS[table]
        dup = (
            df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(dup.select(_report_row(table, PK_DUPLICATE, key, F.col("n")).alias("x")).select("x.*"))
    for child, col, parent in schemas.FOREIGN_KEYS:
        refs = t.get(child).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parent_keys = t.get(parent).select(F.col(schemas.PRIMARY_KEYS[parent]).alias(col)).distinct()
        orphans = refs.join(parent_keys, col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        parts.append(orphans.select(_report_row(child, FK_ORPHAN, col, F.col("n")).alias("x")).select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "rule", "column_name")


def quality_report(spark: SparkSession, source) -> DataFrame:
    """Violations of keys, not-null, references, text sizes and ranges in the four tables."""
    return quality_report_of(as_tables(spark, source))


# ----------------------------------------------------------------- typed loads


class _Load:
    """One row per key of a table, with what its rows break, and the outputs derived from it.

    Full rows are moved once, to their key. References are checked apart, on the
    key and reference columns only, and give the number of orphans per key.
    ``persist`` keeps that state while several outputs use it.
    """

    def __init__(self, table: str, df: DataFrame, refs: list[tuple[str, DataFrame]], persist: bool = False):
        self.table = table
        self._kept: list[DataFrame] = []
        self.key = schemas.PRIMARY_KEYS[table]
        broken: dict[str, Column] = {}
        for rule, _, p in _row_checks(table):
            broken[rule] = broken[rule] | p if rule in broken else p
        rows = df
        self._orphans = None
        if persist:
            for col, parent_keys in refs:
                # Few references lack a parent as a rule: those are sent to the rows, which need not move.
                lost = df.select(col).filter(F.col(col).isNotNull()).distinct().join(parent_keys, col, "left_anti")
                self._kept.append(lost.persist(StorageLevel.MEMORY_AND_DISK))
                rows = rows.join(bounded_broadcast(lost.withColumn(f"_lost_{col}", F.lit(True))), col, "left")
                orphan = F.col(f"_lost_{col}").isNotNull()
                broken[FK_ORPHAN] = broken[FK_ORPHAN] | orphan if FK_ORPHAN in broken else orphan
        elif refs:
            self._orphans = self._orphans_per_key(df, refs)
        self.rules = list(broken)
        key, row = F.col(self.key), F.struct(*[F.col(c) for c in df.columns])
        counts = [F.count_if(p).alias(rule) for rule, p in broken.items()]
        # A key has several versions exactly if its smallest and largest row differ.
        conflict = F.when(F.min(row).eqNullSafe(F.max(row)), 0).otherwise(F.count(F.lit(1)))
        self._per_key = rows.filter(key.isNotNull()).groupBy(key.alias("key_value")).agg(
            *counts, conflict.alias(PK_CONFLICT), F.max(row).alias("row")
        )
        # Rows without a key cannot contradict each other: they are only counted.
        self._no_key = rows.filter(key.isNull()).groupBy(key.alias("key_value")).agg(*counts)
        if persist:
            self._kept.append(self._per_key.persist(StorageLevel.MEMORY_AND_DISK))

    def _orphans_per_key(self, df: DataFrame, refs: list[tuple[str, DataFrame]]) -> DataFrame:
        """Keys with rows that refer to a missing parent, and how many such rows."""
        links = df.select(F.col(self.key).alias("key_value"), *[col for col, _ in refs])
        orphan = F.lit(False)
        for col, parent_keys in refs:
            links = links.join(parent_keys.withColumn(f"_ok_{col}", F.lit(True)), col, "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull())
        return links.filter(orphan).groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))

    def unpersist(self) -> None:
        for df in self._kept:
            df.unpersist()

    def _good(self) -> DataFrame:
        good = self._per_key
        for rule in [*self.rules, PK_CONFLICT]:
            good = good.filter(F.col(rule) == 0)
        return good if self._orphans is None else good.join(self._orphans, "key_value", "left_anti")

    def accepted(self) -> DataFrame:
        return self._good().select("row.*")

    def accepted_keys(self) -> DataFrame:
        return self._good().select(F.col("key_value").alias(self.key))

    def _broken(self, state: DataFrame, rules: list[str]) -> DataFrame:
        found = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n_rows")) for rule in rules]
        return state.select("key_value", F.inline(F.array(*found))).filter(F.col("n_rows") > 0)

    def rejects(self) -> DataFrame:
        found = self._broken(self._per_key, [*self.rules, PK_CONFLICT]).unionByName(
            self._broken(self._no_key, self.rules)
        )
        if self._orphans is not None:
            found = found.unionByName(self._orphans.withColumn("rule", F.lit(FK_ORPHAN)))
        return found.select(F.lit(self.table).alias("table_name"), "key_value", "rule", "n_rows")


def _loads(t: Tables, persist: bool = False) -> dict[str, _Load]:
    """The four loads; ``persist`` keeps each load's state for multi-output jobs.

    Parents are built first so a persisted parent feeds its children's
    reference checks instead of being recomputed for them.
    """
    customers = _Load("customers", t.customers, [], persist)
    products = _Load("products", t.products, [], persist)
    acc_c = customers.accepted_keys()
    orders = _Load("sales_orders", t.sales_orders, [("customer_id", acc_c)], persist)
    acc_o = orders.accepted_keys()
    # Accepted products are a subset of the products table: its bound holds.
    small = t.fact(f"fits:products:{DEFAULT_BROADCAST_ROWS}", ["products"], lambda: fits(t.products))
    acc_p = bounded_broadcast(products.accepted_keys(), known_small=small)
    items = _Load("order_items", t.order_items, [("order_id", acc_o), ("product_id", acc_p)], persist)
    return {"customers": customers, "products": products, "sales_orders": orders, "order_items": items}


def load_customers(spark: SparkSession, source) -> DataFrame:
    """Customer rows a keyed, typed table accepts (one per customer_id, values unchanged)."""
    return _loads(as_tables(spark, source))["customers"].accepted()


def load_products(spark: SparkSession, source) -> DataFrame:
    """Product rows a keyed, typed table accepts."""
    return _loads(as_tables(spark, source))["products"].accepted()


def load_orders(spark: SparkSession, source) -> DataFrame:
    """Order headers a keyed, typed table with a customer reference accepts."""
    return _loads(as_tables(spark, source))["sales_orders"].accepted()


def load_order_items(spark: SparkSession, source) -> DataFrame:
    """Order lines a keyed, typed table with order and product references accepts."""
    return _loads(as_tables(spark, source))["order_items"].accepted()


def quality_rejects(spark: SparkSession, source) -> DataFrame:
    """Rejected keys of the four typed loads, one row per key and broken rule."""
    loads = _loads(as_tables(spark, source))
    out = None
    for name in REPORT_TABLES:
        r = loads[name].rejects()
        out = r if out is None else out.unionByName(r)
    return out


def write_typed_tables(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write the four accepted tables and the reject quarantine to ``out_dir``."""
    from erpscope.plans.extract_jobs import _write_all

    loads = _loads(as_tables(spark, source), persist=True)
    try:
        frames = {name: loads[name].accepted() for name in REPORT_TABLES}
        rejects = None
        for name in REPORT_TABLES:
            r = loads[name].rejects()
            rejects = r if rejects is None else rejects.unionByName(r)
        frames["quality_rejects"] = rejects
        return _write_all(spark, frames, out_dir)
    finally:
        for load in loads.values():
            load.unpersist()
