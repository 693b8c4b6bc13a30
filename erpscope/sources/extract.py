"""Reader of the landed flat extract (Parquet or CSV) with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from erpscope.schemas import RAW_SUPPLY_LINES

# Encoding the weekly extract files are written in.
EXTRACT_ENCODING = "ISO-8859-1"


def normalise_header(name: str) -> str:
    """Header names are compared after trimming blanks and upper-casing."""
    return name.strip().upper()


def read_extract(
    spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = EXTRACT_ENCODING
) -> DataFrame:
    """Read an extract and return it with the declared column names and types.

    CSV files are read as text in their stored encoding (no inference),
    quoted fields may span lines, and each declared column is matched to the
    file's header after normalising both. Values that do not convert become
    null (``try_cast``) and are caught later by the quarantine rules.
    """
    try:
        if fmt == "csv":
            df = (
                spark.read.option("header", True)
                .option("encoding", encoding)
                .option("multiLine", True)
                .option("escape", '"')
                .option("inferSchema", False)
                .csv(path)
            )
        else:
            df = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"extract input not readable at {path}: {err}") from err
    by_name = {normalise_header(c): c for c in df.columns}
    cols = []
    for f in RAW_SUPPLY_LINES.fields:
        src = by_name.get(normalise_header(f.name))
        if src is None:
            raise ValueError(f"extract at {path} lacks column {f.name.upper()}")
        c = F.col(f"`{src}`")
        if df.schema[src].dataType != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def extract_path(base_dir: str) -> str:
    return os.path.join(base_dir, "raw_supply_lines.parquet")
