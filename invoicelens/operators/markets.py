"""How far the sales of each country rest on few customers and large orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import is_standard, ratio
from ..functions.ranking import cumulative_before
from .customers import MONEY

COUNTRY = ["country_name", "market_type"]


def median_order_values(orders: DataFrame) -> DataFrame:
    """Exact median of ``sales`` per country (the mean of the two middle values for an even number).

    Positions are counted over the distinct values in range partitions, so the country with most
    orders is spread over many tasks.
    """
    counts = orders.groupBy(*COUNTRY, "sales").agg(F.count(F.lit(1)).alias("n"))
    placed = cumulative_before(counts, [*COUNTRY, "sales"], "n", "before")
    # One row per country.
    totals = F.broadcast(placed.groupBy(*COUNTRY).agg(F.min("before").alias("start"), F.sum("n").alias("total")))
    first = F.col("before") - F.col("start")

    def holds(position):
        return (first < position) & (first + F.col("n") >= position)
    middle = holds(F.expr("(total + 1) div 2")) | holds(F.expr("total div 2 + 1"))
    return placed.join(totals, COUNTRY).where(middle).groupBy(*COUNTRY).agg(
        F.round(F.avg("sales"), 2).cast("decimal(38,2)").alias("median_order_value"))


def customers_for_half(buyers: DataFrame) -> DataFrame:
    """Per country the smallest number of customers who make at least half of all ``sales`` in ``buyers``."""
    # Sales have four decimals, so these are whole numbers.
    units = buyers.withColumn("units", (F.col("sales") * 10000).cast("bigint"))
    placed = cumulative_before(units, [*COUNTRY, F.col("sales").desc(), "customer_key"], "units", "before")
    # One row per country.
    totals = F.broadcast(placed.groupBy(*COUNTRY).agg(F.min("before").alias("start"), F.sum("units").alias("total")))
    short_of_half = (F.col("before") - F.col("start")) * 2 < F.col("total")
    return placed.join(totals, COUNTRY).groupBy(*COUNTRY).agg(F.count_if(short_of_half).alias("customers_for_half"))


def market_concentration(merch_fact: DataFrame, d_customer: DataFrame, d_country: DataFrame) -> DataFrame:
    """Orders, median order value and the weight of the largest customers for every country with paid orders."""
    market = F.when(F.col("is_domestic") == 1, "Domestic").otherwise("International").alias("market_type")
    rows = (merch_fact.where(is_standard() & (F.col("line_value") > 0))
            .join(d_country.select("country_key", "country_name", market), "country_key"))
    orders = rows.groupBy(*COUNTRY, "invoice_no").agg(F.sum("line_value").cast(MONEY).alias("sales"))
    buyers = (rows.groupBy(*COUNTRY, "customer_key").agg(F.sum("line_value").cast(MONEY).alias("sales"))
              .join(d_customer.select("customer_key", "is_identified"), "customer_key"))
    identified = F.when(F.col("is_identified") == 1, F.col("sales"))
    shares = buyers.groupBy(*COUNTRY).agg(
        F.count(identified).alias("customers"), F.sum("sales").cast(MONEY).alias("all_sales"),
        F.coalesce(F.sum(identified), F.lit(0)).cast(MONEY).alias("identified_sales"),
        F.max(identified).alias("largest"))
    return (orders.groupBy(*COUNTRY).agg(F.count("invoice_no").alias("orders"))
            .join(median_order_values(orders), COUNTRY).join(shares, COUNTRY)
            .join(customers_for_half(buyers.where("is_identified = 1")), COUNTRY, "left")
            .select(*COUNTRY, "orders", "median_order_value", "customers",
                    ratio(F.col("all_sales") - F.col("identified_sales"), F.col("all_sales"), pct=True)
                    .alias("unidentified_share_pct"),
                    ratio(F.col("largest"), F.col("identified_sales"), pct=True).alias("largest_customer_share_pct"),
                    "customers_for_half"))
