"""Which merchandise products are bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import is_standard


def products_bought_together(merch_fact: DataFrame) -> DataFrame:
    """Every two products found in one order: how often, and how much more often than chance.

    An order is an invoice with paid standard lines; a product counts once per order. Pairs
    are formed order by order and counted before they are shuffled.
    """
    baskets = (merch_fact.where(is_standard() & (F.col("line_value") > 0) & F.col("invoice_no").isNotNull())
               .select("invoice_no", "stock_code").distinct())
    orders = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("invoice_no").alias("all_orders"))
    pairs = (baskets.withColumnRenamed("stock_code", "stock_code_a")
             .join(baskets.withColumnRenamed("stock_code", "stock_code_b"), "invoice_no")
             .where("stock_code_a < stock_code_b")
             .groupBy("stock_code_a", "stock_code_b").agg(F.count(F.lit(1)).alias("orders_together")))
    together = F.col("orders_together").cast("double")
    return (pairs.join(orders.toDF("stock_code_a", "orders_a"), "stock_code_a")
            .join(orders.toDF("stock_code_b", "orders_b"), "stock_code_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("stock_code_a", "stock_code_b", "orders_together", "orders_a", "orders_b",
                    (together / F.col("orders_a")).alias("confidence_a_to_b"),
                    (together / F.col("orders_b")).alias("confidence_b_to_a"),
                    (together * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
