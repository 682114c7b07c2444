"""Shared pieces of the corpus operators: work folders, sizes and packed row groups."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise, new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then read files that every executor sees, whatever executors are lost.
    """
    return materialise(df, f"{new_work_dir(df.sparkSession, label)}/data")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL and for text of white space only.

    Each word shrinks to one letter with the white space after it, and the letters are counted.
    """
    space = r"\x20\x09-\x0D"
    words = F.regexp_replace(F.ltrim(text, F.lit(" \t\n\x0b\f\r")), f"[^{space}]++[{space}]*+", "w")
    return F.coalesce(F.octet_length(words), F.lit(0)).cast("long")


def groups_for(df: DataFrame, column: str, bytes_per_group: int) -> int:
    """How many groups of about ``bytes_per_group`` bytes of ``column`` the table fills."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / bytes_per_group))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + count), one range after the other."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return shift + np.arange(total, dtype=np.int64)
