"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .customers import MONEY, identified_rows, net_value, order_date, segment_expr, with_scores

NO_SEGMENT = "(none)"


def month_number(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day)


def monthly_activity(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Per identified customer and month: last order date, orders first seen in that month, and net value."""
    month = month_number(F.to_date("invoice_datetime")).alias("month")
    parts = identified_rows(merch_fact, d_customer).groupBy("customer_key", "invoice_no", month).agg(
        F.max(order_date()).alias("last_order_date"), F.sum(net_value()).alias("net"))
    # An order whose lines fall into two months counts from the first of them.
    invoice = Window.partitionBy("customer_key", "invoice_no")
    ordered = F.when(F.col("last_order_date").isNotNull() & F.col("invoice_no").isNotNull(), F.col("month"))
    return (parts.withColumn("starts", F.min(ordered).over(invoice))
            .groupBy("customer_key", "month").agg(
                F.max("last_order_date").alias("last_order_date"),
                F.count_if(F.col("starts") == F.col("month")).alias("orders"), F.sum("net").alias("net")))


def month_end_customers(merch_fact: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """Customers with an order so far, at the end of every month of the calendar.

    The lines are read and aggregated once. Running totals over a customer's active months give
    their state, which holds until the next active month.
    """
    # One row: the last month of the calendar.
    end = F.broadcast(d_date.agg(month_number(F.max("full_date")).alias("final_month")))
    months = Window.partitionBy("customer_key").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    states = monthly_activity(merch_fact, d_customer).crossJoin(end).select(
        "customer_key", "month",
        F.max("last_order_date").over(so_far).alias("last_order_date"),
        F.sum("orders").over(so_far).alias("frequency_orders"),
        F.sum("net").over(so_far).cast(MONEY).alias("monetary_net_value"),
        F.coalesce(F.lead("month").over(months) - 1, F.col("final_month")).alias("until"))
    return (states.where("frequency_orders > 0").withColumn("month", F.explode(F.sequence("month", "until")))
            .drop("until"))


def segment_migration(month_ends: DataFrame, d_date: DataFrame) -> DataFrame:
    """Customers and net value per month, segment and segment of the month before.

    ``month_ends`` is the written result of ``month_end_customers``. Customers are ranked among
    those of the same month end. The first month of a customer has the previous segment
    ``(none)``; customers who stay in their segment are included.
    """
    labels = d_date.select("year_month_label", month_number(F.col("full_date")).alias("month")).distinct()
    segment = segment_expr(*[F.col(f"{name}_score") for name in ("recency", "frequency", "monetary")],
                           F.col("frequency_orders"))
    scored = with_scores(month_ends, ["month"]).withColumn("customer_segment", segment)
    before = F.lag("customer_segment").over(Window.partitionBy("customer_key").orderBy("month"))
    moves = scored.withColumn("previous_segment", F.coalesce(before, F.lit(NO_SEGMENT)))
    return (moves.groupBy("month", "previous_segment", "customer_segment").agg(
                F.count(F.lit(1)).alias("customers"), F.sum("monetary_net_value").cast(MONEY).alias("net_value"))
            .join(labels, "month")
            .select("year_month_label", "previous_segment", "customer_segment", "customers", "net_value"))
