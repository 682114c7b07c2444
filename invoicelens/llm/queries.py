"""The corpus operators applied to whole tables, with production settings.

Functions of (spark, folder) read the Parquet datasets of that folder; the others take a
DataFrame that has been prepared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import read_table
from .conversation_repair import repair_conversations
from .exact_duplicates import exact_duplicates
from .language_profiles import fit_language_profiles, identify_languages
from .near_duplicates import near_duplicate_groups
from .nearest_vectors import nearest_vectors
from .piece_encoding import decode_tokens, encode_texts, read_model
from .quality_classifier import fit_line_field, quality_scores
from .repeated_passages import remove_repeated_passages
from .repeated_windows import remove_repeated_windows
from .source_mixing import mix_sources
from .token_counts import apply_edits, count_trees, read_ranks
from .web_archives import convert_archives, mark_revisits, read_warc, write_warc

# Documents whose score is lower are rejected.
QUALITY_THRESHOLD = 0.3


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 100-byte strings seen earlier are removed."""
    cut = remove_repeated_windows(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that earlier documents have."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and the text that they decode to."""
    model = read_model()
    encoded = encode_texts(read_table(spark, folder, "documents"), model)
    return decode_tokens(encoded, model).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "text")


def archived_pages(spark: SparkSession, archives: DataFrame, id_header: str) -> DataFrame:
    """Convert ARC files of web pages to WARC files, read those back and list the pages.

    ``id_header`` names the HTTP header field that holds a page's number.
    """
    number = F.col("headers")[id_header.lower()].cast("long")
    folder = f"{new_work_dir(spark, 'warc')}/files"
    write_warc(mark_revisits(convert_archives(archives), number), folder)
    records = read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", number.alias("page_id"))
    kept = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("kept_page"))
    return records.join(kept, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("kept_page").alias("refers_to"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source")


def edited_token_counts(documents: DataFrame) -> DataFrame:
    """Tokens of each document before and after its edits, and what had to be encoded again."""
    ranks = read_ranks()
    counted = count_trees(documents, ranks).withColumn("n_tokens_before", F.col("n_tokens"))
    return apply_edits(counted, ranks).select("doc_id", "n_tokens_before", "n_tokens", "n_encoded",
                                              F.length("text").alias("n_chars"))


def repaired_conversations(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``ids``, those without any row included."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repair_conversations(rows).select(
        "conv_id", *counts, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("digest"))
    same = ids["conv_id"].eqNullSafe(found["conv_id"])
    return ids.join(found, same, "left").select(
        ids["conv_id"], *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    found = exact_duplicates(read_table(spark, folder, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    field = fit_line_field(documents, read_table(spark, folder, "labels").where(~held_out))
    return quality_scores(documents.select("doc_id", "text"), field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = fit_language_profiles(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
