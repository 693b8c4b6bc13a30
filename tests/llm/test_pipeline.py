"""The corpus pipeline from documents to packed pieces, on made-up texts."""

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the cat sat on a mat and then it ran off to find some more food for its young".split()


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "own", len(t or "")) for i, t in texts], COLUMNS)


def _prose(rng):
    return " ".join(rng.choices(WORDS, k=60)) + "."


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    one, two = _prose(rng), _prose(rng)
    docs = _docs(spark, [(1, one), (1, one), (2, one), (3, two), (4, None), (5, ""), (None, two)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_secrets_are_masked_and_rows_stay(spark):
    # The credential is made up for the test.
    docs = _docs(spark, [(1, "my password = abcdefgh1 ok"), (2, None), (3, "plain")])
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert found == {1: ("my [SECRET] ok", 14), 2: (None, 0), 3: ("plain", 5)}


def test_stages_keep_clashing_columns(spark, scratch):
    # Columns named like what the operators add.
    rng = random.Random(7)
    own = "1 AS predicted, 2 AS held_out, 3 AS kept, 4 AS secrets, 5 AS score, 6 AS buckets, 7 AS component_id"
    docs = _docs(spark, [(i, _prose(rng) if i % 2 else "!!") for i in range(60)]).selectExpr("*", *own.split(", "))
    spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns[5:] == [c.split()[-1] for c in own.split(", ")]
    found = docs.collect()
    assert found and all(tuple(r)[5:] == (1, 2, 3, 4, 5, 6, 7) for r in found)


def test_all_stages_keep_good_texts_once(spark, scratch):
    rng = random.Random(6)
    # Made-up prose is good, made-up shouting is not.
    texts = [(i, _prose(rng) if i % 3 else _prose(rng).upper() + "!!") for i in range(240)]
    docs = _docs(spark, [*texts, (1000, texts[1][1]), texts[1], (1001, None), (1002, "")])
    folder = os.path.join(scratch, "corpus")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == [i for i in range(240) if i % 3]
