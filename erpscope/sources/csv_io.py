"""CSV export that reads back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Writer and reader options that round-trip values: quotes are doubled, blanks
# at either end are kept (Spark's writer trims them by default), a null is an
# empty field and an empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header line; one file unless told otherwise.

    A single file goes through one task, so use it for report-sized results;
    large exports keep their partitions and write one part file each. The
    target folder must not exist yet; nothing is overwritten.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


# Stand-in the reader gives a quoted empty field, so it is not taken for the
# null token (an unquoted empty field); mapped back to "" after reading.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with its declared schema (no inference)."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    df = spark.read.schema(schema).options(**opts).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
