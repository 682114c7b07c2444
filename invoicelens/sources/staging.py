"""Staging maintenance: resolving reloaded extracts and checking delivery manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_loads(staging: DataFrame) -> DataFrame:
    """One row per extract file: the time of its latest load and that load's row count."""
    per_load = staging.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    return per_load.groupBy("source_file").agg(
        F.max_by(F.struct("loaded_at", "rows"), "loaded_at").alias("_latest")).select(
        "source_file", F.col("_latest.loaded_at").alias("loaded_at"), F.col("_latest.rows").alias("rows"))


def resolve_extract_reloads(staging: DataFrame) -> DataFrame:
    """Keep only the rows of the latest load of each extract file; rows are returned unchanged.

    The table of latest loads has one row per file, so it is broadcast to the scan of
    the staging rows; running the job on its own output returns the same rows.
    """
    latest = latest_loads(staging).select("source_file", "loaded_at")
    return staging.join(F.broadcast(latest), ["source_file", "loaded_at"], "left_semi").select(*staging.columns)


def manifest_reconciliation(staging: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Declared versus loaded line counts per extract file, with PASS / FAIL / NO_MANIFEST / NOT_LOADED."""
    loaded = latest_loads(staging).select("source_file", (F.col("rows") + 1).alias("loaded_lines"))
    declared = (load_manifest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("manifests"),
        F.max_by("declared_lines", F.when(F.col("declared_lines").isNotNull(),
                                          F.struct("delivered_at", "delivery_id"))).alias("declared_lines")))
    out = loaded.join(declared, "source_file", "full")
    status = (F.when(F.col("declared_lines").isNull(), F.lit("NO_MANIFEST"))
              .when(F.col("loaded_lines").isNull(), F.lit("NOT_LOADED"))
              .when(F.col("declared_lines") == F.col("loaded_lines"), F.lit("PASS"))
              .otherwise(F.lit("FAIL")))
    return out.select("source_file", F.coalesce("manifests", F.lit(0)).cast("bigint").alias("manifests"),
                      F.col("declared_lines").cast("bigint").alias("declared_lines"),
                      F.col("loaded_lines").cast("bigint").alias("loaded_lines"),
                      status.alias("status")).orderBy("source_file")
