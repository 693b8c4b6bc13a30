"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the stage before it kept. Its result is written as
Parquet to the shared folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.packing import pack_documents
from erpscope.llm.quality_model import score_quality, train
from erpscope.llm.quality_rules import apply_quality_rules, trusted_documents
from erpscope.llm.secret_scan import scan_secrets
from erpscope.llm.simhash import simhash_groups
from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

# What stands in a text in place of a secret.
SECRET_MASK = "[SECRET]"


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], good: str) -> DataFrame:
    """The rows of ``docs`` for which ``judge`` adds values that fit the condition ``good``.

    Other columns are numbered meanwhile, so none can clash with an added one.
    """
    names = [c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).filter(good).select(names).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good."""
    model = train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _judged(docs, lambda d: score_quality(d, model), "predicted = 1")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = trusted_documents(spark.read.parquet(table_path(sf_dir, "labels")))
    return _judged(docs, lambda d: apply_quality_rules(d, trusted), "kept")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Repeated rows of that document are reduced to one.
    """
    groups = simhash_groups(docs, shingle_words=3, max_bits=2)
    kept = written(groups.filter("doc_id = component_id").groupBy("doc_id").count(), "kept-documents")
    # The ids grow with the corpus, so they are never broadcast.
    only = lambda some: docs.join(some.hint("merge"), "doc_id", "left_semi").select(*_columns(docs))
    if kept.filter("count > 1").isEmpty():
        return only(kept)
    return only(kept.filter("count = 1")).union(only(kept.filter("count > 1")).dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret and n_chars to match."""
    masked = _judged(docs, lambda d: scan_secrets(d, mask=SECRET_MASK), "true")
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.col("n_chars"))
        masked = masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", apply_rules),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the packed pieces.

    Results name documents by doc_id, so rows without one are left out. A null
    text counts as empty.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
