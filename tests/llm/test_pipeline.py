"""The corpus pipeline over the small tables: each stage does its own part."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept[name] = docs.count()
    assert 200 > kept["quality classifier"] > kept["exact dedup"] >= kept["near dedup"] > 100
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == kept["source mixing"] and result.where("size(tokens) = 0").count() == 0


def test_rows_that_repeat_or_lack_an_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (3, None), (4, "")],
                                 "doc_id long, text string")
    got = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "b"), (1, "a"), (3, "")]


def test_stages_keep_extra_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("score", "copy", "digest", "mix", "target", "row"):
        docs = docs.withColumn(name, F.col("doc_id") + 7)
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.join(docs, docs.columns, "left_semi").count() == kept.count() > 0


def test_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
