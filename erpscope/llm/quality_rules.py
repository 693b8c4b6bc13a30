"""Keep texts that read more like trusted text than like the raw corpus.

Single words and word pairs are hashed into buckets. Two multinomials over the
buckets are counted: one from trusted texts, one from the whole corpus. A
text's score is its mean log-likelihood ratio per n-gram, so its length does
not matter, and a fixed threshold decides. Texts that are very short or mostly
repeat themselves fail before that. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

BUCKETS = 1 << 14
# Mean log ratio that a text needs.
LEAST_SCORE = -0.1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# ASCII white space, which separates words.
_SPACE = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("smallint")


def _word_buckets(words: Column) -> Column:
    return F.transform(words, lambda w: _bucket(F.xxhash64(w)))


def _ngrams(single: Column) -> Column:
    """Buckets of all words and word pairs, given those of the words."""
    def both(own: Column) -> Column:
        first, second = F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))), F.slice(own, 2, F.size(own))
        return F.concat(own, F.zip_with(first, second, lambda a, b: _bucket(F.xxhash64(a, b))))

    return _let(single, both)


def _joined(hashes: Column, apart: int) -> Column:
    """Hashes of pairs of neighbours: each value with the one ``apart`` places on."""
    return F.zip_with(hashes, F.slice(hashes, 1 + apart, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(pairs: Column) -> Column:
    """How many words lie in windows of 8 words that occur twice or more.

    ``pairs`` has a hash of each word with its successor; two rounds of joining
    neighbours make hashes of 8 words.
    """
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            twice = F.filter(rows, lambda r, k: (r["h"] == F.get(rows, k - 1)["h"]) | (r["h"] == F.get(rows, k + 1)["h"]))
            return F.array_sort(F.transform(twice, lambda r: r["i"]))

        def width(at: Column) -> Column:
            # Each window adds the words up to the next one, 8 at most.
            added = F.transform(at, lambda i, k: F.least(F.lit(8), F.coalesce(F.get(at, k + 1) - i, F.lit(8))))
            return F.aggregate(added, F.lit(0), lambda total, n: total + n)

        return _let(_let(ordered, places), width)

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0)

    eights = _let(_let(pairs, lambda h: _joined(h, 2)), lambda h: _joined(h, 4))
    # The last seven words start no window.
    return F.when(F.size(pairs) > 8, _let(F.slice(eights, 1, F.size(pairs) - 7), count)).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text, ``base_failed`` and ``buckets``.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in 8-word windows that occur twice or more). A text fails with
    under 20 words or with over 30 % repeated words. A null text has no words.
    ``_buckets`` holds the bucket of every word and word pair.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: F.btrim(l, F.lit(_SPACE)) != "")
    counted = docs.withColumn("_words", _words(text)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.when(
            text.rlike(r"[#*$%&|<>]"), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
        ).otherwise(0).cast("long"),
        "n_dup_lines": _let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "_pairs": _joined(F.transform("_words", lambda w: F.xxhash64(w)), 1),
    })
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.withColumn("n_repeat_words", _repeated_words(F.col("_pairs")).cast("long"))
        .withColumn("_buckets", _ngrams(_word_buckets(F.col("_words"))))
        .withColumn("base_failed", failed).drop("_words", "_pairs")
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``_ratios``: log(trusted share / corpus share) for every bucket in order.

    ``trusted`` has the doc_id of trusted texts, each once, however many. Only
    the buckets of single words travel to their labels, two bytes a word.
    """
    texts = docs.select("doc_id", _word_buckets(_words(F.coalesce("text", F.lit("")))).alias("single"))
    # Both sides grow with the corpus, so neither is broadcast.
    labelled = texts.join(trusted.select("doc_id", F.lit(1).alias("good")).hint("merge"), "doc_id", "left")
    counts = (
        labelled.select("good", F.explode(_ngrams(F.col("single"))).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("good"))
    )
    total = counts.agg(F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good"))
    # BUCKETS extra n-grams, spread like the corpus, keep rare ones near zero.
    likeness = (F.col("good") * F.col("all_raw") / F.col("raw") + BUCKETS) / (F.col("all_good") + BUCKETS)
    known = counts.crossJoin(F.broadcast(total)).select("bucket", F.log(likeness).alias("ratio"))  # one row
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("smallint").alias("bucket"))
    ordered = F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))))
    return every.join(known, "bucket", "left").agg(ordered["ratio"].alias("_ratios"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``score`` and ``kept``.

    ``score`` is the mean log ratio of the text's n-grams, 0 without any. A
    text is kept if it passes the base rules and scores ``least_score`` or
    more. Without trusted texts all ratios are 0. Every row of ``docs`` gives
    one row; its columns with the name of a result column are replaced.
    """
    ratios = written(log_ratios(docs, trusted), "log-ratios")
    total = F.aggregate("_buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get("_ratios", b))
    score = F.when(F.size("_buckets") > 0, total / F.size("_buckets")).otherwise(0.0)
    results = [*COUNTS, "base_failed", "score"]
    # A caller's filter on a result would be moved below the steps it is made in
    # and repeat them. It stays above an explode, here of one element.
    judged = (
        text_counts(docs).crossJoin(F.broadcast(ratios))  # one row of BUCKETS numbers
        .withColumn("score", score)
        .withColumn("_result", F.explode_outer(F.array(F.struct(*results))))
    )
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (*results, "kept")]
    return judged.select(*rest, "_result.*").withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least_score)
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """doc_id of every text labelled as good."""
    return labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict for all documents."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    trusted = trusted_documents(spark.read.parquet(table_path(tables, "labels")))
    return apply_quality_rules(docs, trusted).drop("text")
