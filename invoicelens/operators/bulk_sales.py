"""Sales of unusually large quantity, judged against the other sales of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import ratio
from .cancellations import standard_sales

# A quantity is unusual if it lies this many interquartile ranges above the third quartile.
FENCE = 3


def quantity_limits(sales: DataFrame) -> DataFrame:
    """Per product the quantity above which a sale is unusual, and the value of all its sales.

    Sales are counted per quantity first, so the quartiles of a product that holds a large share
    of all lines are taken from its distinct quantities.
    """
    counted = sales.groupBy("stock_code", "quantity").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_value").alias("value"))
    quartiles = F.percentile("quantity", F.array(F.lit(0.25), F.lit(0.75)), F.col("lines"))
    first, third = F.col("quartiles")[0], F.col("quartiles")[1]
    return (counted.groupBy("stock_code").agg(quartiles.alias("quartiles"), F.sum("value").alias("product_value"))
            .select("stock_code", (third + FENCE * (third - first)).alias("quantity_limit"), "product_value"))


def bulk_sale_review(merch_fact: DataFrame, d_customer: DataFrame, origins: DataFrame) -> DataFrame:
    """Every sale above its product's quantity limit: its share of the product's sales and what was cancelled.

    ``origins`` is the result of ``cancellation_origins``. Each cancellation is traced by itself, so
    the cancelled units of a sale can exceed its quantity.
    """
    sales = standard_sales(merch_fact)
    bulk = sales.join(quantity_limits(sales), "stock_code").where("quantity > quantity_limit")
    cancelled = (origins.where("origin_row_id is not null").groupBy(F.col("origin_row_id").alias("source_row_id"))
                 .agg(F.sum("cancelled_units").alias("cancelled_units")))
    customers = d_customer.select("customer_key", "customer_id")
    return bulk.join(cancelled, "source_row_id", "left").join(customers, "customer_key").select(
        "source_row_id", "invoice_no", "invoice_datetime", "customer_id", "stock_code", "quantity", "line_value",
        "quantity_limit",
        ratio(F.col("line_value"), F.col("product_value").cast("decimal(38,4)"), pct=True).alias("product_sales_share_pct"),
        F.coalesce("cancelled_units", F.lit(0)).cast("bigint").alias("cancelled_units"))
