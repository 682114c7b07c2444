"""How long customers keep ordering: retention per first-order month, and customers whose pause is unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import ratio
from .customers import MONEY, identified_rows, net_value, order_date, reference_date
from .sales import month_label, period_coverage


def cohort_retention(merch_fact: DataFrame, history: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """Customers won in each month: how many order in every later month, and their net value there.

    ``history`` is the result of ``customers.customer_history``. Each cohort has a row for every
    month from its first to the last of the calendar, also where none of its customers ordered.
    """
    first_month = F.trunc("first_order_date", "month").alias("cohort")
    members = history.select("customer_key", first_month)
    activity = (identified_rows(merch_fact, d_customer)
                .groupBy("customer_key", F.trunc("invoice_datetime", "month").alias("month"))
                .agg(F.count(order_date()).alias("order_rows"), F.sum(net_value()).alias("net")))
    active = (activity.join(members, "customer_key").where("month >= cohort").groupBy("cohort", "month")
              .agg(F.count_if(F.col("order_rows") > 0).alias("active"), F.sum("net").cast(MONEY).alias("net")))
    last_day = F.date_sub(F.lit(reference_date(d_date)).cast("date"), 1)
    months = F.explode(F.sequence("cohort", F.trunc(last_day, "month"), F.expr("interval 1 month")))
    grid = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers")).withColumn("month", months)
    rows = grid.join(active, ["cohort", "month"], "left").withColumn("year_month_label", month_label("month"))
    active_customers = F.coalesce("active", F.lit(0))
    return rows.join(period_coverage(d_date).drop("days_in_data"), "year_month_label").select(
        month_label("cohort").alias("cohort_month"), "year_month_label",
        F.months_between("month", "cohort").cast("int").alias("months_since_first"), "cohort_customers",
        active_customers.alias("active_customers"),
        ratio(active_customers.cast("decimal(20,0)"), F.col("cohort_customers"), pct=True).alias("retention_pct"),
        F.coalesce("net", F.lit(0)).cast(MONEY).alias("net_value"), "period_coverage")


def order_gaps(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Per identified customer: days with an order, and the median and longest gap between two of them."""
    days = (identified_rows(merch_fact, d_customer).select("customer_key", order_date().alias("day"))
            .where("day is not null").distinct())
    # A customer has at most one row for each day of the calendar here.
    before = F.lag("day").over(Window.partitionBy("customer_key").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff("day", before))
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"), F.percentile("gap", F.lit(0.5)).alias("usual_gap_days"),
        F.max("gap").alias("longest_gap_days"))


def slowing_customers(rfm: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each customer's present pause against their own rhythm.

    A customer is overdue if they never paused so long before. Those who ordered on a single day
    have no rhythm yet: their gaps, ratio and mark are NULL.
    """
    return rfm.join(gaps, "customer_key").select(
        "customer_id", "customer_segment", "monetary_net_value", "recency_days", "order_days", "usual_gap_days",
        "longest_gap_days", (F.col("recency_days") / F.col("usual_gap_days")).alias("overdue_ratio"),
        (F.col("recency_days") > F.col("longest_gap_days")).cast("int").alias("is_overdue"))
