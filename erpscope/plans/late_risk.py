"""Uses of the late-delivery model: new orders, and one model per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.functions.text import clean_text
from erpscope.operators import logistic
from erpscope.operators.ranking import rank_rows, rank_with_running_sum
from erpscope.operators.survivor import latest_per_key
from erpscope.plans import late_model as mdl
from erpscope.plans.extract_jobs import VERSION, good_lines
from erpscope.session import checkpoint_dir
from erpscope.sources.tables import as_tables

_KEY = "_model_key"


def new_order_late_risk(spark: SparkSession, source) -> DataFrame:
    """Late-delivery probability of every order line that the extract adds.

    The model learns from all loaded orders. Each new line is judged by its
    newest good extract line. Probability and prediction are null where a
    feature is missing or has a value that no loaded order has.
    """
    t = as_tables(spark, source)
    checkpoint_dir(spark)
    train = mdl.model_input(spark, t).withColumn(_KEY, F.lit("")).checkpoint()
    models = logistic.measure(train, _KEY, mdl.NUMERIC, mdl.CATEGORICAL)
    labels = sorted(r[0] for r in train.select(mdl.LABEL).distinct().collect())
    if len(labels) < 2:
        raise mdl.OneClassError(f"loaded orders hold only the label value(s) {labels}; the model needs both")
    logistic.fit(train, models, _KEY, mdl.LABEL)
    lines = good_lines(t.raw_supply_lines).select(
        *VERSION, "order_item_id", "order_id", "days_for_shipment_scheduled",
        F.round("discount_rate", 4).cast("decimal(5,4)").cast("double").alias("discount_rate"),
        F.round("sales", 2).cast("decimal(12,2)").cast("double").alias("sales"),
        *[clean_text(F.col(c)).alias(c) for c in ("shipping_mode", "market")],
        clean_text(F.col("customer_segment")).alias("segment"),
    )
    newest = latest_per_key(lines, "order_item_id", VERSION, ["order_id", *mdl.NUMERIC, *mdl.CATEGORICAL])
    new = newest.join(t.sales_orders.select("order_id"), "order_id", "left_anti").withColumn(_KEY, F.lit(""))
    return logistic.score(new, models, _KEY).select("order_item_id", "order_id", "probability", "prediction")


def _split_by_market(rows: DataFrame, quotas: dict[tuple[str, int], int], counts: dict[tuple[str, int], int], seed: int) -> DataFrame:
    """``rows`` with ``test``: whether a row is among its market's and label's first ones by content hash."""
    offsets, before = [], 0
    for k in sorted(counts):
        offsets.append((*k, before, quotas[k]))
        before += counts[k]
    places = rows.sparkSession.createDataFrame(offsets, "market string, late_delivery_risk int, _before long, _quota long")
    content = [F.col(c) for c in mdl.MODEL_COLS]
    order = [F.col("market"), F.col(mdl.LABEL), F.xxhash64(F.lit(seed), *content), *content]
    ranked = rank_rows(rows, order, "_rank").join(F.broadcast(places), ["market", mdl.LABEL])
    return ranked.withColumn("test", F.col("_rank") - F.col("_before") <= F.col("_quota")).drop("_rank", "_before", "_quota")


def market_metrics_of(scored: DataFrame) -> DataFrame:
    """accuracy, auc, baseline and lift_points per market, from scored test rows of any number.

    The area under the curve counts, for every late row, the market's other
    rows with a lower probability, ties half. The running count goes over all
    markets at once, so no market has to fit one task.
    """
    late = F.col(mdl.LABEL) == 1
    per_score = scored.groupBy("market", "probability").agg(
        F.count_if(late).alias("pos"), F.count_if(~late).alias("neg"),
        F.count_if(F.col("prediction") == F.col(mdl.LABEL)).alias("right"),
    )
    ranked = rank_with_running_sum(per_score, "neg", [F.col("market"), F.col("probability")], "_rank", "below")
    sums = ranked.groupBy("market").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("right").alias("right"),
        F.sum(F.col("pos") * (F.col("below") - F.col("neg") * 0.5)).alias("over"),
        F.min(F.col("below") - F.col("neg")).alias("earlier"),
    )
    n = F.col("pos") + F.col("neg")
    accuracy, baseline = F.col("right") / n, F.greatest("pos", "neg") / n
    return sums.select(
        "market", accuracy.alias("accuracy"),
        F.try_divide(F.col("over") - F.col("earlier") * F.col("pos"), F.col("pos").cast("double") * F.col("neg")).alias("auc"),
        baseline.alias("baseline"), ((accuracy - baseline) * 100).alias("lift_points"),
    )


def late_model_by_market(
    spark: SparkSession, source, markets=None, modes=None, start=None, end=None, seed: int = 42
) -> DataFrame:
    """Test accuracy, AUC, baseline and lift of a late-delivery model of each market alone.

    All markets are split, standardised and fitted in the same Spark jobs, over
    all their rows. The four measures are null for a market whose training or
    test rows hold one label only.
    """
    checkpoint_dir(spark)
    rows = mdl.model_input(spark, source, markets, modes, start, end).withColumn(_KEY, F.col("market")).checkpoint()
    counts = {(r.market, r[mdl.LABEL]): r["count"] for r in rows.groupBy("market", mdl.LABEL).count().collect()}
    quotas, sizes, sound = {}, [], []
    for market in sorted({m for m, _ in counts}):
        own = {label: n for (m, label), n in counts.items() if m == market}
        quota = mdl._test_quota(own)
        quotas |= {(market, label): n for label, n in quota.items()}
        n_test = sum(quota.values())
        sizes.append((market, sum(own.values()) - n_test, n_test))
        if len(own) > 1 and all(0 < quota[label] < own[label] for label in own):
            sound.append(market)
    result = spark.createDataFrame(sizes, "market string, n_train bigint, n_test bigint")
    if not sound:
        return result.selectExpr("*", *(f"CAST(NULL AS double) AS {c}" for c in ("accuracy", "auc", "baseline", "lift_points")))
    split = _split_by_market(rows.filter(F.col("market").isin(sound)), quotas, counts, seed).checkpoint()
    train = split.filter("NOT test")
    models = logistic.measure(train, _KEY, mdl.NUMERIC, mdl.CATEGORICAL, logistic.category_levels(rows, _KEY, mdl.CATEGORICAL))
    logistic.fit(train, models, _KEY, mdl.LABEL)
    return result.join(market_metrics_of(logistic.score(split.filter("test"), models, _KEY)), "market", "left")
