"""Why net merchandise sales changed from one month to the next, product by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import is_cancel_status, is_standard, ratio
from .customers import MONEY
from .sales import month_label, period_coverage


def product_months(merch_fact: DataFrame) -> DataFrame:
    """Gross sales, paid units and cancellation impact per product and month."""
    value, paid = F.col("line_value"), is_standard() & (F.col("unit_price") > 0)
    return (merch_fact.where(is_standard() | is_cancel_status())
            .groupBy(F.trunc("invoice_datetime", "month").alias("month"), "stock_code").agg(
                F.sum(F.when(is_standard(), value)).alias("gross"), F.sum(F.when(paid, F.col("quantity"))).alias("units"),
                F.sum(F.when(is_cancel_status(), value)).alias("impact")))


def sales_change_drivers(merch_fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Each product's part in the change between two complete months that follow each other.

    Products sold in both months split their change into units (at the earlier average price) and
    price. For products that start or stop, all of it is a change of range. Every month's figures
    are set against those of the next month by grouping, so the months aren't joined.
    """
    measures = ["gross", "units", "impact"]
    now = F.struct("month", *[F.col(m) for m in measures], *[F.lit(None).alias(f"earlier_{m}") for m in measures])
    later = F.struct(F.add_months("month", 1).alias("month"), *[F.lit(None).alias(m) for m in measures],
                     *[F.col(m).alias(f"earlier_{m}") for m in measures])
    pairs = (product_months(merch_fact).select("stock_code", F.explode(F.array(now, later)).alias("side"))
             .select("stock_code", "side.*").groupBy("month", "stock_code").agg(
                 *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint" if name.endswith("units") else MONEY).alias(name)
                   for m in measures for name in (m, f"earlier_{m}")]))
    complete = period_coverage(d_date).where("period_coverage = 'Complete'").select(
        F.to_date(F.concat("year_month_label", F.lit("-01"))).alias("month"))
    following = complete.select(F.add_months("month", 1).alias("month"))
    both = (F.col("units") > 0) & (F.col("earlier_units") > 0)
    more_units = (F.col("units") - F.col("earlier_units")).cast("decimal(20,0)")
    volume = F.when(both, ratio(more_units * F.col("earlier_gross"), F.col("earlier_units"))).otherwise(0)
    change = F.col("gross") - F.col("earlier_gross")
    effects = (pairs.join(complete, "month", "left_semi").join(following, "month", "left_semi")
               .withColumn("volume_effect", volume.cast(MONEY))
               .withColumn("price_effect", F.when(both, change - F.col("volume_effect")).otherwise(0).cast(MONEY))
               .withColumn("range_effect", F.when(both, 0).otherwise(change).cast(MONEY))
               .withColumn("cancellation_effect", (F.col("impact") - F.col("earlier_impact")).cast(MONEY)))
    return effects.select(
        month_label("month").alias("year_month_label"), "stock_code", "volume_effect", "price_effect", "range_effect",
        "cancellation_effect", (change + F.col("cancellation_effect")).cast(MONEY).alias("net_change"))
