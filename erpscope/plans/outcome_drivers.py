"""How much each attribute explains late deliveries and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.plans.frame import FrameFilter, scoped_frame
from erpscope.sources.tables import as_tables

DIMENSIONS = ["shipping_mode", "days_for_shipment_scheduled", "market", "order_region", "segment",
              "category_name", "product_price", "discount_rate"]
# The late flag is itself an outcome, so it explains only the other one.
_LATE = "late_delivery_risk"


def outcome_drivers_of(frame: DataFrame) -> DataFrame:
    """See ``outcome_drivers``. All groupings are counted in one pass over ``frame``."""
    late = F.when(F.col(_LATE).isNotNull(), (F.col(_LATE) == 1).cast("long"))
    loss = F.coalesce(F.col("benefit_per_order") < 0, F.lit(False)).cast("long")
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in [*DIMENSIONS, _LATE]]
    groups = (
        frame.select(late.alias("late"), loss.alias("loss"), F.explode(F.array(*values)).alias("g"))
        .filter("g.value IS NOT NULL").groupBy("g.dimension", "g.value")
        .agg(F.count("late").alias("late_n"), F.sum("late").alias("late_k"), F.count("loss").alias("loss_n"), F.sum("loss").alias("loss_k"))
    )
    outcomes = F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"{o}_n").alias("n"), F.col(f"{o}_k").alias("k")) for o in ("late", "loss")
    ])
    each = groups.select("dimension", F.explode(outcomes).alias("o")).select("dimension", "o.*").filter("n > 0")
    share = F.col("k") / F.col("n")
    totals = each.groupBy("outcome", "dimension").agg(
        F.count("*").alias("n_groups"), F.min(share * 100).alias("lowest_pct"), F.max(share * 100).alias("highest_pct"),
        F.sum("n").alias("all_n"), F.sum("k").alias("all_k"), F.sum(F.col("k") * share).alias("squares"),
    )
    p = F.col("all_k") / F.col("all_n")
    between = F.greatest(F.col("squares") - F.col("all_k") * p, F.lit(0.0))
    explained = F.when((p > 0) & (p < 1), F.round(100 * between / (F.col("all_k") * (1 - p)), 6))
    wanted = [(o, d) for o in ("late", "loss") for d in DIMENSIONS] + [("loss", _LATE)]
    every = frame.sparkSession.createDataFrame(wanted, "outcome string, dimension string")
    return every.join(totals, ["outcome", "dimension"], "left").select(
        "outcome", "dimension", F.coalesce("n_groups", F.lit(0)).alias("n_groups"), "lowest_pct", "highest_pct",
        explained.alias("explained_pct"),
    )


def outcome_drivers(spark: SparkSession, source, markets=None, modes=None, start=None, end=None) -> DataFrame:
    """Share of the variation in late deliveries and loss-making lines that each attribute explains."""
    flt = FrameFilter(*(tuple(v) if v is not None else None for v in (markets, modes)), start, end)
    return outcome_drivers_of(scoped_frame(as_tables(spark, source), flt))
