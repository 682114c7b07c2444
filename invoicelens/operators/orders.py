"""Document-level analysis: the order summary, its checks and order timing patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import is_cancel_status, is_standard
from ..functions.rules import ADJUSTMENT, CANCELLATION, DISCOUNT, GIFT_VOUCHER, MERCHANDISE, SHIPPING, STANDARD
from ..session import lookup

MONEY = "decimal(38,4)"
DOCUMENT_KEYS = ["invoice_no", "date_key", "customer_key", "country_key", "transaction_status"]

SUMMARY_COLUMNS = [
    "invoice_no", "invoice_datetime", "invoice_hour", "date_key", "customer_key", "customer_id",
    "customer_label", "is_identified", "country_key", "country_name", "is_domestic", "document_status",
    "line_count", "distinct_items", "gross_merchandise_sales", "merchandise_cancellation_impact",
    "net_merchandise_value", "paid_units", "zero_price_units", "shipping_value", "discount_value",
    "gift_voucher_value", "operational_adjustment_value", "total_document_value",
]


def order_summary(fact_items: DataFrame, d_customer: DataFrame, d_country: DataFrame) -> DataFrame:
    """One row per document (invoice, day, customer, country, status) with its line counts and values.

    The lines of a document are brought together once, then combined per item and per document.
    """
    lines = fact_items.select(*DOCUMENT_KEYS, "item_key", "transaction_category", "invoice_datetime", "unit_price",
                              "quantity", "line_value").repartition(*DOCUMENT_KEYS)
    per_item = lines.groupBy(*DOCUMENT_KEYS, "item_key", "transaction_category").agg(
        F.min("invoice_datetime").alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(F.col("unit_price") > 0, F.col("quantity")).otherwise(F.lit(0))).alias("_paid"),
        F.sum(F.when(F.col("unit_price") == 0, F.col("quantity")).otherwise(F.lit(0))).alias("_zero"),
        F.sum("line_value").alias("_value"),
    )
    cat = F.col("transaction_category")
    merch = cat == MERCHANDISE
    std = is_standard()

    def s(cond, value="_value"):
        return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))

    docs = per_item.groupBy(*DOCUMENT_KEYS).agg(
        F.min("_first").alias("invoice_datetime"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_items"),
        s(merch & std).cast(MONEY).alias("gross_merchandise_sales"),
        s(merch & is_cancel_status()).cast(MONEY).alias("merchandise_cancellation_impact"),
        s(merch).cast(MONEY).alias("net_merchandise_value"),
        s(merch & std, "_paid").cast("bigint").alias("paid_units"),
        s(merch & std, "_zero").cast("bigint").alias("zero_price_units"),
        s(cat == SHIPPING).cast(MONEY).alias("shipping_value"),
        s(cat == DISCOUNT).cast(MONEY).alias("discount_value"),
        s(cat == GIFT_VOUCHER).cast(MONEY).alias("gift_voucher_value"),
        s(~merch & ~cat.isin(SHIPPING, DISCOUNT, GIFT_VOUCHER)).cast(MONEY).alias("operational_adjustment_value"),
        F.sum("_value").cast(MONEY).alias("total_document_value"),
    )
    customers = lookup(d_customer.select("customer_key", "customer_id", "customer_label", "is_identified"))
    countries = lookup(d_country.select("country_key", "country_name", "is_domestic"))
    return (docs.join(customers, "customer_key", "left").join(countries, "country_key", "left")
            .withColumn("invoice_hour", F.hour("invoice_datetime").cast("int"))
            .withColumnRenamed("transaction_status", "document_status")
            .select(*SUMMARY_COLUMNS))


def validate_order_summary(summary: DataFrame) -> DataFrame:
    status = F.col("document_status")
    return summary.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.sum("gross_merchandise_sales").cast(MONEY).alias("gross_merchandise_sales"),
        F.sum("merchandise_cancellation_impact").cast(MONEY).alias("cancellation_impact"),
        F.sum("net_merchandise_value").cast(MONEY).alias("net_merchandise_sales"),
        F.sum("total_document_value").cast(MONEY).alias("reconciled_source_value"),
        F.count_distinct(F.when((status == STANDARD) & (F.col("gross_merchandise_sales") > 0),
                                F.col("invoice_no"))).alias("standard_sales_orders"),
        F.count_distinct(F.when(status == CANCELLATION, F.col("invoice_no"))).alias("cancellation_documents"),
        F.count_distinct(F.when(status == ADJUSTMENT, F.col("invoice_no"))).alias("inventory_adjustment_documents"),
    )


def inconsistent_invoices(fact: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on time, day, customer, country or status.

    The fact is first reduced to its distinct (invoice, time, day, customer, country,
    status) combinations with a line count, then counted per invoice.
    """
    combos = fact.groupBy("invoice_no", "invoice_datetime", "date_key", "customer_key", "country_key",
                          "transaction_status").agg(F.count(F.lit(1)).alias("_lines"))
    per_invoice = combos.groupBy("invoice_no").agg(
        F.sum("_lines").cast("bigint").alias("transaction_lines"),
        F.count_distinct("invoice_datetime").alias("distinct_datetimes"),
        F.count_distinct("date_key").alias("distinct_dates"),
        F.count_distinct("customer_key").alias("distinct_customers"),
        F.count_distinct("country_key").alias("distinct_countries"),
        F.count_distinct("transaction_status").alias("distinct_statuses"),
        F.min("invoice_datetime").alias("first_recorded_at"),
        F.max("invoice_datetime").alias("last_recorded_at"))
    many = None
    for c in ("distinct_datetimes", "distinct_dates", "distinct_customers", "distinct_countries",
              "distinct_statuses"):
        cond = F.col(c) > 1
        many = cond if many is None else (many | cond)
    return per_invoice.filter(many).orderBy(F.col("transaction_lines").desc(), F.col("invoice_no"))


def standard_orders(summary: DataFrame) -> DataFrame:
    """Documents that are paid standard orders (standard status with positive merchandise sales)."""
    return summary.filter((F.col("document_status") == STANDARD) & (F.col("gross_merchandise_sales") > 0))


def orders_by_hour(summary: DataFrame) -> DataFrame:
    return (standard_orders(summary).groupBy("invoice_hour")
            .agg(F.count_distinct("invoice_no").alias("orders")).orderBy("invoice_hour"))


def orders_by_weekday_hour(summary: DataFrame, d_date: DataFrame) -> DataFrame:
    """Weekday × hour grid of order counts; ``is_busiest`` marks the top cell(s) (≤ 168 cells)."""
    days = d_date.select("date_key", "day_of_week_number", "day_name")
    grid = (standard_orders(summary).join(days, "date_key")
            .groupBy("day_of_week_number", "day_name", "invoice_hour")
            .agg(F.count_distinct("invoice_no").alias("orders")))
    top = F.max("orders").over(Window.partitionBy())
    return grid.withColumn("is_busiest", (F.col("orders") == top).cast("int")) \
        .orderBy("day_of_week_number", "invoice_hour")


def orders_by_segment_hour(summary: DataFrame, d_date: DataFrame, rfm: DataFrame) -> DataFrame:
    days = d_date.select("date_key", "day_of_week_number")
    segments = rfm.select("customer_key", "customer_segment")
    rows = (standard_orders(summary).join(days, "date_key").join(segments, "customer_key", "left")
            .withColumn("customer_segment", F.coalesce("customer_segment", F.lit("Unsegmented"))))
    return (rows.groupBy("customer_segment", "day_of_week_number", "invoice_hour")
            .agg(F.count_distinct("invoice_no").alias("orders"),
                 F.sum("gross_merchandise_sales").cast(MONEY).alias("order_value"))
            .orderBy("customer_segment", "day_of_week_number", "invoice_hour"))


def weekday_names(spark) -> DataFrame:
    """The seven weekdays, Monday = 1, with their English names."""
    monday = F.to_date(F.lit("2024-01-01"))
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_of_week_number"),
        F.date_format(F.date_add(monday, (F.col("id") - 1).cast("int")), "EEEE").alias("day_name"))


def _documents_by_weekday(rows: DataFrame, day, invoice, name: str) -> DataFrame:
    return (rows.select((F.weekday(day) + 1).cast("int").alias("day_of_week_number"), invoice.alias("_inv"))
            .filter(F.col("day_of_week_number").isNotNull())
            .groupBy("day_of_week_number").agg(F.count_distinct("_inv").alias(name)))


def weekday_coverage(typed_staging: DataFrame, clean: DataFrame, fact: DataFrame,
                     d_date: DataFrame) -> DataFrame:
    """Documents per weekday in staging, clean and fact layers; weekdays without documents show 0."""
    spark = clean.sparkSession
    stg = _documents_by_weekday(typed_staging, F.to_date("invoice_datetime"), F.col("invoice_no"),
                                "staging_documents")
    cln = _documents_by_weekday(clean.filter(F.col("is_primary_record") == 1), F.to_date("invoice_datetime"),
                                F.col("invoice_no"), "clean_documents")
    days = d_date.select("date_key", "full_date")
    fct = _documents_by_weekday(fact.join(days, "date_key"), F.col("full_date"), F.col("invoice_no"),
                                "fact_documents")
    out = weekday_names(spark)
    for part, name in ((stg, "staging_documents"), (cln, "clean_documents"), (fct, "fact_documents")):
        out = out.join(part, "day_of_week_number", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return out.select("day_of_week_number", "day_name",
                      *[F.col(c).cast("bigint").alias(c) for c in ("staging_documents", "clean_documents",
                                                                   "fact_documents")]) \
        .orderBy("day_of_week_number")
