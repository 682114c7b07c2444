"""Publishing the analysis results as Parquet tables for reporting tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import customers, sales
from .model import StarModel

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def analysis_tables(model: StarModel) -> dict[str, Callable[[], DataFrame]]:
    """Every published analysis table, each built from the shared model when written."""
    def monthly() -> DataFrame:
        return sales.monthly_trend(model.fact_items(), model.dim_date)

    def products() -> DataFrame:
        return sales.product_performance(model.merchandise_fact(), model.dim_item)

    def countries() -> DataFrame:
        return sales.country_performance(model.merchandise_fact(), model.dim_country)

    return {
        "sales_kpis": lambda: sales.sales_kpis(model.fact_items()),
        "monthly_trend": monthly,
        "product_performance": products,
        "product_cancellation_exposure": lambda: sales.product_cancellation_exposure(products()),
        "order_value_stats": lambda: sales.order_value_stats(model.merchandise_fact()),
        "country_performance": countries,
        "market_split": lambda: sales.market_split(countries()),
        "customer_rfm": model.customer_rfm,
        "segment_summary": lambda: customers.segment_summary(model.customer_rfm()),
        "order_summary": model.order_summary,
    }


def publish_analysis_tables(spark: SparkSession, model: StarModel, out_dir: str) -> DataFrame:
    """Write every analysis table under ``out_dir`` (overwriting) and report rows written per table.

    Each table is written by its own distributed job; the report is one row per table
    (its name, path and row count read back from the written files).
    """
    written = []
    for name, build in analysis_tables(model).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        build().write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        written.append((name, path, rows))
    return spark.createDataFrame(written, PUBLISHED_SCHEMA).orderBy(F.col("table_name"))
