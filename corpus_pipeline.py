"""Preparing a training corpus: from raw documents to tokens, in stages.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps, with
the columns of the documents table; the last one returns tokens. ``run`` writes the result
of each stage as Parquet and hands what it reads back to the next, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelens.llm.common import read_table, text_or_empty, written
from invoicelens.llm.exact_duplicates import exact_duplicates
from invoicelens.llm.near_duplicates import near_duplicate_groups
from invoicelens.llm.piece_encoding import encode_texts, read_model
from invoicelens.llm.quality_classifier import fit_line_field, quality_scores
from invoicelens.llm.queries import QUALITY_THRESHOLD
from invoicelens.llm.source_mixing import mix_sources


def packed(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, beside the columns that the stages use.

    Whatever a stage adds can't clash with other columns of the documents then.
    """
    return docs.select(F.struct("*").alias("row"), *[c for c in ("doc_id", "text", "source") if c in docs.columns])


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents in ``rows`` with their own columns."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def with_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed documents with the score of a classifier fitted on the labelled ones of ``folder``."""
    field = fit_line_field(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality_scores(packed(docs), field)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return unpacked(with_quality(spark, docs, folder).where(F.col("score") >= QUALITY_THRESHOLD), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with identical texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = packed(docs).withColumn("digest", F.sha2(text_or_empty("text"), 256))
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["kept_text"]), "left_semi")
    # Rows that repeat both id and text can't be told apart by the join.
    once = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("digest"))
    return unpacked(rows.withColumn("copy", once).where("copy = 1"), docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, good ones first."""
    mixed = mix_sources(with_quality(spark, docs, folder), quality=F.col("score"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "mix.copies"))
    return unpacked(mixed.where("mix.copies > 0").withColumn("copy", copies), docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of each document."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
