"""Merchandise sales measures: headline KPIs, months, products, countries and order values.

Measures share one definition (see ``functions.measures``): gross sales are standard
merchandise lines, cancellation impact the (negative) cancelled merchandise lines, net
their sum, and a completed order an invoice with a positive standard merchandise line.
Distinct invoice counts are computed from a first aggregation at invoice grain, which
shrinks the data before the second shuffle and needs no Expand of the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import is_cancel_status, is_standard, ratio
from ..functions.ranking import cumulative_before

MONEY = "decimal(38,4)"


def invoice_grain(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, invoice): the sums every merchandise measure is built from.

    Other rows count as nothing, but keep their invoice and month in the result.
    """
    merchandise = F.col("is_merchandise") == 1
    std = is_standard() & merchandise
    cancel = is_cancel_status() & merchandise
    lv = F.col("line_value")
    return rows.groupBy(*keys, "invoice_no").agg(
        F.sum(F.when(std, lv).otherwise(F.lit(0))).alias("_gross"),
        F.sum(F.when(cancel, lv).otherwise(F.lit(0))).alias("_impact"),
        F.sum(F.when(std & (F.col("unit_price") > 0), F.col("quantity")).otherwise(F.lit(0))).alias("_paid"),
        F.sum(F.when(std & (F.col("unit_price") == 0), F.col("quantity")).otherwise(F.lit(0))).alias("_zero"),
        F.sum(F.when(cancel, F.abs(F.col("quantity"))).otherwise(F.lit(0))).alias("_cancelled_units"),
        F.max((std & (lv > 0)).cast("int")).alias("_completed"),
        F.max(cancel.cast("int")).alias("_cancel_doc"),
    )


def _measures(grain: DataFrame, keys: list[str]) -> DataFrame:
    g = grain.groupBy(*keys) if keys else grain.groupBy()
    return g.agg(
        F.sum("_gross").cast(MONEY).alias("gross"),
        F.sum("_impact").cast(MONEY).alias("impact"),
        F.sum("_paid").cast("bigint").alias("paid_units"),
        F.sum("_zero").cast("bigint").alias("zero_units"),
        F.sum("_cancelled_units").cast("bigint").alias("cancelled_units"),
        F.count_if((F.col("_completed") == 1) & F.col("invoice_no").isNotNull()).alias("orders"),
        F.count_if((F.col("_cancel_doc") == 1) & F.col("invoice_no").isNotNull()).alias("cancel_docs"),
    ).withColumn("net", (F.col("gross") + F.col("impact")).cast(MONEY))


def headline_measures(invoices: DataFrame, keys: list[str]) -> DataFrame:
    """The headline KPIs per key, from rows as ``invoice_grain`` returns them."""
    return _measures(invoices, keys).select(
        *keys,
        F.col("gross").alias("gross_merchandise_sales"),
        F.col("impact").alias("merchandise_cancellation_impact"),
        F.col("net").alias("net_merchandise_sales"),
        F.col("paid_units").alias("paid_units_sold"),
        F.col("zero_units").alias("zero_price_units"),
        F.col("orders").alias("completed_orders"),
        ratio(F.col("gross"), F.col("orders")).alias("average_order_value"),
        ratio(F.abs(F.col("impact")), F.col("gross"), pct=True).alias("cancellation_value_rate_pct"),
        ratio(F.col("net"), F.col("gross"), pct=True).alias("net_sales_retention_pct"),
        ratio(F.col("paid_units").cast("decimal(20,0)"), F.col("orders")).alias("avg_paid_units_per_order"),
    )


def sales_kpis(fact_items: DataFrame) -> DataFrame:
    """One row of headline merchandise KPIs: 0 without merchandise, NULL for an empty fact."""
    return headline_measures(invoice_grain(fact_items, []), [])


def period_coverage(d_date: DataFrame) -> DataFrame:
    """Each month of the calendar: days present, and Complete when its first and last day are present."""
    return (d_date.groupBy("year_month_label")
            .agg(F.count(F.lit(1)).alias("days_in_data"), F.min("full_date").alias("_lo"),
                 F.max("full_date").alias("_hi"))
            .select("year_month_label", "days_in_data",
                    F.when((F.col("_lo") == F.trunc("_lo", "month")) & (F.col("_hi") == F.last_day("_hi")),
                           F.lit("Complete")).otherwise(F.lit("Partial")).alias("period_coverage"))
            .orderBy("year_month_label"))


def month_label(ts: str = "invoice_datetime") -> F.Column:
    """The calendar month of an invoice time, as the date dimension labels it."""
    return F.date_format(ts, "yyyy-MM")


def monthly_measures(fact_items: DataFrame) -> DataFrame:
    rows = fact_items.withColumn("year_month_label", month_label())
    m = _measures(invoice_grain(rows, ["year_month_label"]), ["year_month_label"])
    return m.select(
        "year_month_label",
        F.col("gross").alias("gross_merchandise_sales"),
        F.col("impact").alias("merchandise_cancellation_impact"),
        F.col("net").alias("net_merchandise_sales"),
        F.col("orders").alias("completed_orders"),
        ratio(F.col("gross"), F.col("orders")).alias("average_order_value"),
        ratio(F.abs(F.col("impact")), F.col("gross"), pct=True).alias("cancellation_value_rate_pct"),
    )


def monthly_trend(fact_items: DataFrame, d_date: DataFrame) -> DataFrame:
    """Merchandise measures per calendar month with fact rows, labelled Partial or Complete."""
    coverage = F.broadcast(period_coverage(d_date).select("year_month_label", "period_coverage"))
    return (monthly_measures(fact_items).join(coverage, "year_month_label", "left")
            .orderBy("year_month_label"))


def complete_month_ranking(monthly: DataFrame) -> DataFrame:
    """Complete months ranked by net sales and by cancellation rate (one row per month: tiny window)."""
    done = monthly.filter(F.col("period_coverage") == "Complete")
    return done.select(
        "year_month_label", "net_merchandise_sales", "cancellation_value_rate_pct",
        F.rank().over(Window.orderBy(F.col("net_merchandise_sales").desc())).cast("int").alias("net_sales_rank"),
        F.rank().over(Window.orderBy(F.col("cancellation_value_rate_pct").desc_nulls_last()))
        .cast("int").alias("cancellation_rate_rank"),
    ).orderBy("year_month_label")


PRODUCT_COLUMNS = ["stock_code", "item_description", "gross_merchandise_sales", "cancellation_impact",
                   "net_merchandise_sales", "paid_units_sold", "cancelled_units", "completed_orders",
                   "cancellation_documents", "cancellation_value_rate_pct"]


def product_performance(merch_fact: DataFrame, d_item: DataFrame) -> DataFrame:
    """Sales, units and cancellations of every merchandise product with fact rows."""
    m = _measures(invoice_grain(merch_fact, ["item_key"]), ["item_key"])
    items = d_item.select("item_key", "stock_code", "item_description")
    return m.join(items, "item_key").select(
        "stock_code", "item_description",
        F.col("gross").alias("gross_merchandise_sales"),
        F.col("impact").alias("cancellation_impact"),
        F.col("net").alias("net_merchandise_sales"),
        F.col("paid_units").alias("paid_units_sold"),
        "cancelled_units",
        F.col("orders").alias("completed_orders"),
        F.col("cancel_docs").alias("cancellation_documents"),
        ratio(F.abs(F.col("impact")), F.col("gross"), pct=True).alias("cancellation_value_rate_pct"),
    )


def product_cancellation_exposure(products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest cancellation impact (a top-k report)."""
    return (products.filter(F.col("cancellation_impact") < 0)
            .orderBy(F.abs(F.col("cancellation_impact")).desc(), F.col("stock_code").asc())
            .limit(n))


def product_lines(fact: DataFrame, d_item: DataFrame, d_customer: DataFrame, d_country: DataFrame,
                  exposure: DataFrame, top: int = 2) -> DataFrame:
    """Every fact line of the ``top`` products with the largest cancellation exposure."""
    codes = exposure.orderBy(F.abs(F.col("cancellation_impact")).desc(), F.col("stock_code").asc()) \
        .limit(top).select("stock_code")
    items = d_item.join(F.broadcast(codes), "stock_code", "left_semi").select(
        "item_key", "stock_code", "item_description")
    lines = fact.join(F.broadcast(items), "item_key")
    customers = d_customer.select("customer_key", "customer_label")
    countries = d_country.select("country_key", "country_name")
    out = (lines.join(customers, "customer_key", "left").join(countries, "country_key", "left"))
    return out.select("source_row_id", "stock_code", "item_description", "invoice_no", "invoice_datetime",
                      "transaction_status", "quantity", "unit_price", "line_value", "customer_label",
                      "country_name") \
        .orderBy(F.col("stock_code"), F.abs(F.col("line_value")).desc(), F.col("source_row_id"))


def paid_order_values(merch_fact: DataFrame) -> DataFrame:
    """Value of each paid standard order: Σ positive standard merchandise line values per invoice."""
    rows = merch_fact.filter(is_standard() & (F.col("line_value") > 0))
    return rows.groupBy("invoice_no").agg(F.sum("line_value").cast(MONEY).alias("order_value"))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One-row exact median of ``col`` (mean of the two middle values for an even count).

    Works on the histogram of distinct values and picks the middle positions with
    distributed running counts, so no task ever holds all values.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    n = hist.agg(F.sum("_cnt")).first()[0] or 0
    before = cumulative_before(hist, [F.col(col).asc()], "_cnt", "_before")

    def holds(k: int):
        return (F.col("_before") < F.lit(k)) & (F.col("_before") + F.col("_cnt") >= F.lit(k))

    # Positions (n + 1) div 2 and n div 2 + 1: the same position for an odd count.
    picked = before.filter(holds((n + 1) // 2) | holds(n // 2 + 1))
    return picked.agg(F.avg(col).alias("median"))


def order_value_stats(merch_fact: DataFrame) -> DataFrame:
    orders = paid_order_values(merch_fact)
    med = exact_median(orders, "order_value")
    # One pass over the order values plus the one-row median, combined by a single aggregation.
    value_type, median_type = orders.schema["order_value"].dataType, med.schema["median"].dataType
    rows = (orders.select(F.lit(True).alias("_order"), "order_value", F.lit(None).cast(median_type).alias("median"))
            .unionByName(med.select(F.lit(False).alias("_order"), F.lit(None).cast(value_type).alias("order_value"),
                                    "median")))
    return rows.agg(
        F.count_if("_order").alias("standard_sales_orders"),
        ratio(F.sum("order_value"), F.count("order_value")).alias("mean_order_value"),
        F.round(F.max("median"), 2).cast("decimal(38,2)").alias("median_order_value"),
        F.min("order_value").cast(MONEY).alias("minimum_order_value"),
        F.max("order_value").cast(MONEY).alias("maximum_order_value"))


def country_performance(merch_fact: DataFrame, d_country: DataFrame) -> DataFrame:
    """Merchandise measures per display country with market type and share of net sales."""
    countries = d_country.select("country_key", "country_name", "is_domestic")
    rows = merch_fact.join(countries, "country_key")
    keys = ["country_name", "is_domestic"]
    m = _measures(invoice_grain(rows, keys), keys)
    # One row per country: the share-of-total window runs over a bounded table.
    total = F.sum("net").over(Window.partitionBy())
    return m.select(
        "country_name",
        F.when(F.col("is_domestic") == 1, F.lit("Domestic")).otherwise(F.lit("International")).alias("market_type"),
        F.col("gross").alias("gross_merchandise_sales"),
        F.col("impact").alias("cancellation_impact"),
        F.col("net").alias("net_merchandise_sales"),
        F.col("paid_units").alias("paid_units_sold"),
        F.col("orders").alias("standard_sales_orders"),
        ratio(F.col("gross"), F.col("orders")).alias("average_order_value"),
        ratio(F.abs(F.col("impact")), F.col("gross"), pct=True).alias("cancellation_value_rate_pct"),
        ratio(F.col("net"), total, pct=True).alias("net_sales_share_pct"),
    ).orderBy(F.col("net_merchandise_sales").desc(), F.col("country_name"))


def market_split(countries: DataFrame) -> DataFrame:
    m = countries.groupBy("market_type").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("gross_merchandise_sales").cast(MONEY).alias("gross_merchandise_sales"),
        F.sum("net_merchandise_sales").cast(MONEY).alias("net_merchandise_sales"),
        F.sum("standard_sales_orders").cast("bigint").alias("standard_sales_orders"))
    total = F.sum("net_merchandise_sales").over(Window.partitionBy())
    return m.withColumn("net_sales_share_pct", ratio(F.col("net_merchandise_sales"), total, pct=True)) \
        .orderBy("market_type")


def zero_price_unit_share(merch_fact: DataFrame) -> DataFrame:
    rows = merch_fact.filter(is_standard() & (F.col("quantity") > 0))
    agg = rows.agg(
        F.coalesce(F.sum(F.when(F.col("unit_price") == 0, F.col("quantity")).otherwise(F.lit(0))),
                   F.lit(0)).cast("bigint").alias("zero_price_units"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("positive_units"))
    return agg.withColumn("zero_price_unit_share_pct",
                          ratio(F.col("zero_price_units").cast("decimal(20,0)"), F.col("positive_units"), pct=True))


def active_products(merch_fact: DataFrame) -> DataFrame:
    return merch_fact.agg(F.count_distinct("item_key").alias("active_products"))
