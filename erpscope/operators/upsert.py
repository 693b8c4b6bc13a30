"""Keyed upsert of new rows into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Existing rows whose key is not among the new keys, plus every new row.

    ``new`` must hold one row per key. Existing rows keep their repeats; a key
    present in both yields the new row once. Applying the same ``new`` rows to
    the result again gives the same table (idempotent), so a restarted job
    that applies an extract twice changes nothing.

    The anti join shuffles only the new keys and the existing table once;
    when the new key set is small AQE turns it into a broadcast at run time.
    """
    cols = existing.columns
    keys = new.select(F.col(key)).filter(F.col(key).isNotNull())
    kept = existing.join(keys, on=key, how="left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))
