"""Tracing cancelled merchandise lines to the sale they reverse.

The search is an as-of match: sales and cancellations of one customer and product are put in
time order, and each cancellation takes the latest sale before it. A sale of the same quantity
is looked for first. For the rest, "more was sold" is turned into equalities: a quantity is
larger than another exactly if, at the first binary digit where they differ, it has the 1. So
sales are listed under each of their 1 digits, cancellations under each of their 0 digits, and
only rows that agree on the digits above meet. No cancellation is compared with every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import is_cancel_status, is_standard
from ..session import materialise

BUYER = ["customer_key", "item_key"]
MOMENT = "invoice_datetime"
# Sales compare in this order: the latest goes first, then the greatest row id.
SALE = [MOMENT, "source_row_id", "invoice_no", "units"]


def standard_sales(merch_fact: DataFrame) -> DataFrame:
    """Paid standard merchandise lines."""
    return merch_fact.where(is_standard() & (F.col("line_value") > 0))


def latest_before(asked: DataFrame, sales: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` with the latest sale of the same ``keys`` up to its time, or NULL.

    Sales of one minute shrink to the one with the greatest row id before they are shuffled, so
    that a key holds at most one sale for each minute of the calendar.
    """
    sold = sales.groupBy(*keys, MOMENT).agg(F.max(F.struct(*SALE)).alias("sale"))
    both = (sold.withColumn("is_asked", F.lit(0))
            .unionByName(asked.withColumn("is_asked", F.lit(1)), allowMissingColumns=True))
    so_far = Window.partitionBy(*keys).orderBy(MOMENT, "is_asked").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far))
            .where("is_asked = 1").drop("is_asked"))


def by_digit(rows: DataFrame, digit: int) -> DataFrame:
    """Each row once for every binary digit of its units that equals ``digit``, with the digits above it."""
    places = F.expr(f"filter(sequence(0, 31), place -> shiftright(units, place) % 2 = {digit})")
    return rows.withColumn("place", F.explode(places)).withColumn("above", F.expr("shiftright(units, place + 1)"))


def traced_units(cancelled: DataFrame, sales: DataFrame, work: str) -> DataFrame:
    """The original sale of each distinct customer, product, quantity and time in ``cancelled``."""
    request = [*BUYER, "units", MOMENT]
    asked = cancelled.select(*request).distinct()
    equal = materialise(latest_before(asked, sales, [*BUYER, "units"]), f"{work}/equal_quantity")
    left = equal.where("sale is null").drop("sale")
    others = sales.join(left.select(*BUYER).distinct(), BUYER, "left_semi")
    larger = (latest_before(by_digit(left, 0), by_digit(others, 1), [*BUYER, "place", "above"])
              .groupBy(*request).agg(F.max("sale").alias("sale")))
    return equal.where("sale is not null").select(*request, "sale").unionByName(larger)


def cancellation_origins(merch_fact: DataFrame, d_customer: DataFrame, work: str) -> DataFrame:
    """Every cancelled merchandise line with the sale it most likely reverses.

    The sale has the same identified customer and product, isn't later and holds at least the
    cancelled units. An equal quantity goes first, then the latest time, then the greatest row
    id. ``match_type`` is FULL, PARTIAL (more was sold) or NONE. Lines without a customer, and
    lines that cancel nothing, have no origin. Intermediate tables are written to ``work``.
    """
    known = d_customer.where("is_identified = 1").select("customer_key", "customer_id")
    lines = merch_fact.where(is_cancel_status()).withColumn("units", -F.col("quantity").cast("bigint"))
    traceable = F.coalesce(F.col("units") > 0, F.lit(False))
    # One row: the member that stands for lines without a customer.
    nobody = F.broadcast(d_customer.where("is_identified = 0").select("customer_key"))
    named = lines.join(nobody, "customer_key", "left_anti").join(known, "customer_key")
    unnamed = lines.join(nobody, "customer_key", "left_semi").withColumn("customer_id", F.lit(None).cast("bigint"))
    sales = (standard_sales(merch_fact).where(F.col("quantity") > 0).join(nobody, "customer_key", "left_anti")
             .select(*BUYER, MOMENT, "source_row_id", "invoice_no", F.col("quantity").cast("bigint").alias("units")))
    origins = traced_units(named.where(traceable), sales, work)
    found = named.join(origins, [*BUYER, "units", MOMENT], "left")
    rows = found.unionByName(unnamed, allowMissingColumns=True)
    sale = F.col("sale")
    return rows.select(
        F.col("source_row_id").alias("cancellation_row_id"), "invoice_no", "customer_id", "stock_code",
        F.col("units").alias("cancelled_units"), F.col("line_value").alias("cancelled_value"),
        F.when(sale.isNull(), F.lit("NONE")).when(sale["units"] == F.col("units"), F.lit("FULL"))
        .otherwise(F.lit("PARTIAL")).alias("match_type"),
        sale["source_row_id"].alias("origin_row_id"), sale["invoice_no"].alias("origin_invoice_no"),
        sale["units"].alias("origin_units"),
        F.datediff(F.to_date(MOMENT), F.to_date(sale[MOMENT])).alias("days_to_cancellation"))
