"""The four order tables and the landed extract as typed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from erpscope import schemas
from erpscope.functions.dates import EXTRACT_TIME_FORMAT, parse_time
from erpscope.sources.csv_io import CSV_OPTIONS
from erpscope.sources.extract import extract_path, normalise_header, read_extract


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Small facts derived from input files (a row-count bound, a latest date),
# remembered per session and keyed by the files' size and modification time.
_FACTS: dict[tuple, object] = {}


def _file_stamp(path: str):
    """(path, size, mtime) of every file under a local path; None if not local."""
    if "://" in path and not path.startswith("file:"):
        return None
    path = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(path):
        st = os.stat(path)
        return ((path, st.st_size, st.st_mtime_ns),)
    if os.path.isdir(path):
        out = []
        for root, _, files in os.walk(path):
            for f in sorted(files):
                st = os.stat(os.path.join(root, f))
                out.append((os.path.join(root, f), st.st_size, st.st_mtime_ns))
        return tuple(out)
    return None


def _file_schema(spark: SparkSession, path: str, name: str):
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        raise FileNotFoundError(f"input table {name!r} not found at {path}: {err}") from err


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table as Parquet with its declared column types.

    The file's own schema is checked once per session and file (every
    declared column must be present); the scan then uses the declared schema
    directly, so no schema inference runs per query. A file written with
    other column types is read as written and cast to the declared types. A
    missing input raises an error that names the table and path.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    path = table_path(base_dir, name)
    stamp = _file_stamp(path)
    if stamp == ():
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    if stamp is None:
        found = _file_schema(spark, path, name)
    else:
        key = (spark.sparkContext.applicationId, "schema", stamp)
        if key not in _FACTS:
            _FACTS[key] = _file_schema(spark, path, name)
        found = _FACTS[key]
    names = {f.name: f.dataType for f in found.fields}
    for f in schema.fields:
        if f.name not in names:
            raise ValueError(f"table {name!r} at {path} lacks column {f.name!r}")
    if all(names[f.name] == f.dataType for f in schema.fields):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Fields of a clean-table CSV that mean "no value", compared exactly.
CSV_NULLS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_table_csv(
    spark: SparkSession, path: str, name: str, encoding: str = "UTF-8", time_format: str = EXTRACT_TIME_FORMAT
) -> DataFrame:
    """Read one clean table from a CSV file with a header, typed as declared.

    Header names are matched after trimming and upper-casing. A field that
    equals one of CSV_NULLS is null; other text stays as it is. Whole numbers
    may end in ``.0``. Times are written as ``time_format``. Values that do not
    convert become null. A missing file raises an error that names it.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    try:
        raw = spark.read.options(**CSV_OPTIONS | {"encoding": encoding, "emptyValue": ""}).csv(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"input table {name!r} not found at {path}: {err}") from err
    by_name = {normalise_header(c): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = by_name.get(normalise_header(f.name))
        if src is None:
            raise ValueError(f"table {name!r} at {path} lacks column {f.name!r}")
        text = F.col(f"`{src}`")
        value = F.when(~text.isin(CSV_NULLS), text)
        if isinstance(f.dataType, TimestampNTZType):
            value = parse_time(value, time_format)
        elif isinstance(f.dataType, IntegralType):
            value = F.regexp_replace(value, r"\.0+$", "").try_cast(f.dataType)
        else:
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def csv_tables(spark: SparkSession, folder: str, time_format: str = EXTRACT_TIME_FORMAT) -> "Tables":
    """The four order tables from ``<table>.csv`` files of a folder."""
    names = ["products", "customers", "sales_orders", "order_items"]
    return Tables.of(spark, **{
        n: read_table_csv(spark, os.path.join(folder, f"{n}.csv"), n, time_format=time_format) for n in names
    })


@dataclass
class Tables:
    """The order tables of one data source, read lazily on first use."""

    spark: SparkSession
    base_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def fact(self, name: str, tables: list[str], compute):
        """``compute()`` once per session and unchanged input files.

        Facts over frames given directly (not read from a folder) or over
        non-local storage are computed every time.
        """
        if self.base_dir is None:
            return compute()
        stamps = [_file_stamp(table_path(self.base_dir, t)) for t in tables]
        if any(s is None for s in stamps):
            return compute()
        key = (self.spark.sparkContext.applicationId, name, tuple(stamps))
        if key not in _FACTS:
            _FACTS[key] = compute()
        return _FACTS[key]

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.base_dir is None:
                raise KeyError(f"no frame for table {name!r}")
            self.frames[name] = read_table(self.spark, self.base_dir, name)
        return self.frames[name]

    @property
    def products(self) -> DataFrame:
        return self.get("products")

    @property
    def customers(self) -> DataFrame:
        return self.get("customers")

    @property
    def sales_orders(self) -> DataFrame:
        return self.get("sales_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.get("order_items")

    @property
    def raw_supply_lines(self) -> DataFrame:
        if "raw_supply_lines" not in self.frames and self.base_dir is not None:
            self.frames["raw_supply_lines"] = read_extract(self.spark, extract_path(self.base_dir))
        return self.get("raw_supply_lines")

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables from given DataFrames (for example hand-made rows)."""
        return cls(spark=spark, base_dir=None, frames=dict(frames))


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder holding ``<table>.parquet`` files or Tables."""
    if isinstance(source, Tables):
        return source
    return Tables(spark=spark, base_dir=str(source))
