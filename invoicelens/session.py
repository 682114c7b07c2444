"""Session helpers: a tuned SparkSession and the shared scratch folder for materialised layers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Members of a dimension that every executor can hold: about 200 MB with keys and a short text.
BROADCAST_ROWS = 2_000_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "invoicelens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and materialised tables.

    Read from the session (``spark.checkpoint.dir``). Only a local-mode session without
    the setting gets a folder of its own, so tests and single-machine runs work; a
    cluster session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="invoicelens-checkpoint-")
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/invoicelens/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Let ``key`` be ``value`` in this session for the actions inside the ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet (overwrite, so a rerun after a stop gives the same table) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(members: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``members``, a written table to join lines with, to be broadcast if it has ``most`` rows or fewer.

    Spark's own limit is a size of some MB. A dimension that outgrows it would have all lines
    moved and sorted, although it still fits into memory many times.
    """
    return F.broadcast(members) if members.count() <= most else members


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster runs at once.

    A large input already arrives in many splits and is returned unchanged (no
    shuffle); a small one held in a few file blocks would otherwise keep all but a
    few cores idle during the per-row typing that follows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
