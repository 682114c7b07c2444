"""Merchandise measures for every combination of month, country and customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import headline_measures, invoice_grain

ALL = "(all)"
UNSEGMENTED = "Unsegmented"
DIMENSIONS = ["year_month_label", "country_name", "customer_segment"]


def sales_cube(fact_items: DataFrame, d_date: DataFrame, d_country: DataFrame, rfm: DataFrame) -> DataFrame:
    """KPIs of single cells, of all totals over one or two dimensions, and of everything.

    Each dimension holds a value or ``(all)``. Fact rows shrink to one row per cell and
    invoice first, and only those are repeated for the eight kinds of totals, so an invoice
    that spans several cells counts once in their total.
    """
    rows = (fact_items.join(d_date.select("date_key", "year_month_label"), "date_key")
            .join(d_country.select("country_key", "country_name"), "country_key")
            .join(rfm.select("customer_key", "customer_segment"), "customer_key", "left")
            .withColumn("customer_segment", F.coalesce("customer_segment", F.lit(UNSEGMENTED))))
    cells = invoice_grain(rows, DIMENSIONS)
    for name in DIMENSIONS:
        cells = cells.withColumn(name, F.explode(F.array(F.col(name), F.lit(ALL))))
    sums = [c for c in cells.columns if c not in (*DIMENSIONS, "invoice_no", "_completed", "_cancel_doc")]
    invoices = cells.groupBy(*DIMENSIONS, "invoice_no").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in ("_completed", "_cancel_doc")])
    return headline_measures(invoices, DIMENSIONS).select(
        *DIMENSIONS, "gross_merchandise_sales", "merchandise_cancellation_impact", "net_merchandise_sales",
        "paid_units_sold", "completed_orders", "average_order_value", "cancellation_value_rate_pct")
