"""Tables stored in one folder per invoice month, so that a change rewrites only the months it touches.

Folders are never changed once written. A table is the list of its months' folders, which may lie
in several runs' output; a new version of it is a new list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import setting

MONTH = "invoice_month"
UNDATED = "none"
# Files that a task writes at a time. If its rows fall into more months, it sorts the rest of them.
OPEN_MONTHS = 24


def month_of_line() -> Column:
    """The month a line is stored under; lines without a readable time have their own."""
    return F.coalesce(F.date_format("invoice_datetime", "yyyy-MM"), F.lit(UNDATED))


def months_in(lines: DataFrame) -> list[str]:
    """The months that ``lines`` fall into: at most those of the calendar."""
    return [row[0] for row in lines.select(month_of_line()).distinct().collect()]


@dataclass
class MonthlyTable:
    schema: T.StructType
    folders: dict[str, str]

    def read(self, spark: SparkSession, months: list[str] | None = None) -> DataFrame:
        """All rows, or those of some months."""
        folders = [folder for month, folder in sorted(self.folders.items()) if months is None or month in months]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def with_months(self, months: list[str], written: MonthlyTable) -> MonthlyTable:
        """This table with ``months`` taken from ``written``; a month without rows there is gone."""
        kept = {month: folder for month, folder in self.folders.items() if month not in months}
        return MonthlyTable(self.schema, kept | written.folders)


def write_months(rows: DataFrame, path: str) -> MonthlyTable:
    """Write ``rows`` to a folder per month under ``path`` (overwrite, so a rerun after a stop gives the same table).

    A task keeps a file open for each of its months, so rows needn't be sorted by month first.
    """
    with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS)):
        rows.withColumn(MONTH, month_of_line()).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    written = rows.sparkSession.read.schema(f"{MONTH} string").parquet(path).distinct().collect()
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in rows.schema])
    return MonthlyTable(schema, {row[0]: f"{path}/{MONTH}={row[0]}" for row in written})
