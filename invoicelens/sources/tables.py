"""Reading the staging table and its side tables from a folder of Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import spread_scan

BUSINESS_COLUMNS = [
    "invoice_no_raw", "stock_code_raw", "description_raw", "quantity_raw",
    "invoice_date_raw", "unit_price_raw", "customer_id_raw", "country_raw",
]

STAGING_SCHEMA = T.StructType(
    [T.StructField("raw_row_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_line", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

TABLE_NAMES = ("retail_lines", "load_manifest", "customer_lookups", "code_watchlist",
               "country_aliases", "code_categories")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet dataset ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging table (one row per loaded extract line), columns in declared order."""
    return spread_scan(read_table(spark, base_dir, "retail_lines").select(*STAGING_COLUMNS))


@dataclass
class SourceTables:
    """The inputs of the model: staging lines plus the small rule tables."""

    retail_lines: DataFrame
    code_categories: DataFrame
    country_aliases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "SourceTables":
        return cls(
            retail_lines=read_staging(spark, base_dir),
            code_categories=read_table(spark, base_dir, "code_categories"),
            country_aliases=read_table(spark, base_dir, "country_aliases"),
        )
