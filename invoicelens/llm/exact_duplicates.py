"""Exact duplicates by a tree of merges over digest runs.

Documents are dealt into runs. A run holds each digest once, with the identifier that
stays and the number of copies. Rounds then merge groups of runs, keeping the winner and
the sum at every level, until one run is left. Texts never move, and a text that fills a
third of the corpus reaches a merging task once per run, not once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_or_empty, written

RUNS = 256
FAN_IN = 16


def _merge(runs: DataFrame, smallest: bool) -> DataFrame:
    """One entry for each digest of each run: the row that stays and the number of copies."""
    winner = F.min("winner") if smallest else F.max("winner")
    return runs.groupBy("run", "digest", "n_bytes").agg(winner.alias("winner"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest",
                     runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents with identical texts; one row of each group stays.

    ``keep`` says whether the ``smallest`` or the ``largest`` doc_id stays. Returns one row
    per input row: doc_id, keep_id, group_size, kept and text_sha256 (of the UTF-8 text).
    Texts are equal when digest and length agree.

    NULL text counts as empty. Of rows that repeat both id and text exactly one is kept. A
    missing id is smaller than any other. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    body = text_or_empty(text)
    rows = written(docs.select(
        F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(body, 256)).alias("digest"), F.octet_length(body).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")), "digests")
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int"))
    leaves = _merge(rows.select("run", "digest", "n_bytes", F.struct("doc_id", "row").alias("winner"),
                                F.lit(1).cast("long").alias("copies")), keep == "smallest")
    merged, left = leaves, runs
    while left > 1:
        merged = _merge(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), keep == "smallest")
        left = -(-left // fan_in)
    # Winners return along the runs, so that copies of one text are looked up in many tasks.
    decided = leaves.select("run", "digest", "n_bytes").join(
        merged.select("digest", "n_bytes", "winner", "copies"), ["digest", "n_bytes"])
    return rows.join(decided, ["run", "digest", "n_bytes"]).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
