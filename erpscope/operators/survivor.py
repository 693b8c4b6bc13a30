"""One surviving row per key: the newest version wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: list[str], columns: list[str]) -> DataFrame:
    """Per non-null ``key``, the row with the greatest ``version`` tuple.

    Implemented as ``max(struct(version..., columns...))``: Spark takes a
    partial maximum in every task before the shuffle (a sort-based aggregate,
    as the buffer is a struct), so a key that holds a large share of the rows
    costs one row per task, not one task. Rows tied
    on the whole version tuple must be identical (the extract promises that
    for repeated landings); the struct order then still picks one value.
    ``columns`` may name version columns, to keep them in the result.
    """
    packed = F.struct(*[F.col(c) for c in version], *[F.col(c).alias(f"_v_{c}") for c in columns if c not in version])
    best = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
    )
    field = {c: f"_best.{c}" if c in version else f"_best._v_{c}" for c in columns}
    out = [F.col(key)] + [F.col(field[c]).alias(c) for c in columns if c != key]
    return best.select(*out)
