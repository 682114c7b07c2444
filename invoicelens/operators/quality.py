"""Audits of the staging table: profiles, anomalies, free lines, copies, codes and type checks.

All audits read the staging table once (those of copies twice), type its values the same way
as the clean layer and aggregate; none of them changes or removes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import category_expr, category_rules
from ..functions.text import fold, is_blank
from ..functions.typing import PRICE_PATTERN, QUANTITY_PATTERN, cancellation_flag, typed_lines, valid_datetime_text
from .cleaning import DUPLICATE_KEYS, repeated_hashes, watch_codes, with_copy_mark, with_duplicate_keys

MONEY = "decimal(38,4)"


def audit_lines(staging: DataFrame) -> DataFrame:
    """Typed staging rows plus the cancellation flag, as the audits read them."""
    return typed_lines(staging).withColumn("is_cancellation", cancellation_flag(F.col("invoice_no")))


def _value_sums(lv=None) -> list:
    lv = F.col("line_value") if lv is None else lv
    return [F.sum(F.when(lv > 0, lv).otherwise(F.lit(0))).cast(MONEY).alias("total_positive_value"),
            F.sum(F.when(lv < 0, lv).otherwise(F.lit(0))).cast(MONEY).alias("total_negative_value"),
            F.sum(lv).cast(MONEY).alias("total_net_value")]


def staging_load_summary(staging: DataFrame) -> DataFrame:
    return staging.agg(
        F.count(F.lit(1)).alias("imported_rows"),
        F.count_distinct(F.upper(F.trim("invoice_no_raw"))).alias("distinct_invoices"),
        F.count_if(is_blank("customer_id_raw")).alias("missing_customer_ids"))


def staging_profile(staging: DataFrame) -> DataFrame:
    t = audit_lines(staging)
    return t.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.count_distinct("customer_id").alias("identified_customers"),
        F.count_distinct(fold("country")).alias("distinct_countries"),
        F.min("invoice_datetime").alias("first_invoice_at"),
        F.max("invoice_datetime").alias("last_invoice_at"),
        F.count_if(F.col("description").isNull()).alias("missing_descriptions"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"))


def anomaly_profile(staging: DataFrame) -> DataFrame:
    t = audit_lines(staging)
    q, p, c = F.col("quantity"), F.col("unit_price"), F.col("is_cancellation") == 1
    return t.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c).alias("cancellation_rows"),
        F.count_if(q < 0).alias("negative_quantity_rows"),
        F.count_if(q == 0).alias("zero_quantity_rows"),
        F.count_if(p < 0).alias("negative_price_rows"),
        F.count_if(p == 0).alias("zero_price_rows"),
        F.count_if((q < 0) & c).alias("negative_quantity_cancellation_rows"),
        F.count_if((q < 0) & ~c).alias("negative_quantity_non_cancellation_rows"))


def _write_offs(staging: DataFrame) -> DataFrame:
    """Negative-quantity lines outside cancellations (stock write-offs)."""
    return audit_lines(staging).filter((F.col("quantity") < 0) & (F.col("is_cancellation") == 0))


def _by_code_description(rows: DataFrame, *aggs) -> DataFrame:
    """Group by stock code and description (case and accents ignored; blank and NULL together)."""
    return rows.groupBy("stock_code", fold("description").alias("_k")).agg(
        F.min("description").alias("description"), *aggs)


def negative_noncancel_products(staging: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` code/description groups with most write-off lines (a top-k report)."""
    g = _by_code_description(
        _write_offs(staging),
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"))
    return (g.orderBy(F.col("total_rows").desc(), F.col("stock_code").asc_nulls_first(),
                      F.col("_k").asc_nulls_first()).limit(n)
            .select("total_rows", "stock_code", "description", "total_quantity", "distinct_invoices",
                    "missing_customer_ids"))


def negative_noncancel_summary(staging: DataFrame) -> DataFrame:
    p = F.col("unit_price")
    return _write_offs(staging).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.count_if(F.col("description").isNull()).alias("missing_descriptions"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"),
        F.count_if(p == 0).alias("zero_price_rows"),
        F.count_if(p.isNotNull() & (p != 0)).alias("non_zero_price_rows"))


def zero_price_types(staging: DataFrame) -> DataFrame:
    q = F.col("quantity")
    kind = (F.when(F.col("is_cancellation") == 1, F.lit("Cancellation"))
            .when(q < 0, F.lit("Negative Non-Cancellation"))
            .when(q > 0, F.lit("Positive Quantity"))
            .otherwise(F.lit("Zero Quantity")))
    return (audit_lines(staging).filter(F.col("unit_price") == 0).withColumn("zero_price_type", kind)
            .groupBy("zero_price_type").agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_distinct("invoice_no").alias("distinct_invoices"),
                F.count_distinct("stock_code").alias("distinct_products"),
                F.count_if(F.col("description").isNull()).alias("missing_descriptions"),
                F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"),
                F.sum("quantity").alias("total_quantity"))
            .orderBy("zero_price_type"))


def _free_lines_to_known(t: DataFrame) -> DataFrame:
    return t.filter((F.col("unit_price") == 0) & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())


def zero_price_identified_products(staging: DataFrame) -> DataFrame:
    g = _by_code_description(
        _free_lines_to_known(audit_lines(staging)),
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_distinct("customer_id").alias("distinct_customers"))
    return (g.orderBy(F.col("total_rows").desc(), F.col("total_quantity").desc(), F.col("stock_code"),
                      F.col("_k").asc_nulls_first())
            .select("total_rows", "stock_code", "description", "total_quantity", "distinct_invoices",
                    "distinct_customers"))


def zero_price_invoice_context(staging: DataFrame) -> DataFrame:
    """All lines of invoices that hold a free line to a known customer, summed per invoice."""
    t = audit_lines(staging).withColumn("_inv", F.upper(F.col("invoice_no")))
    targets = _free_lines_to_known(t).select("_inv").distinct()
    rows = t.join(targets, "_inv", "left_semi")
    return (rows.groupBy(F.col("_inv").alias("invoice_no")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("unit_price") > 0).alias("positive_price_lines"),
        F.count_if(F.col("unit_price") == 0).alias("zero_price_lines"),
        F.sum("line_value").cast(MONEY).alias("invoice_value"))
        .orderBy("invoice_no"))


def duplicate_groups(staging: DataFrame) -> DataFrame:
    """Groups of staging lines equal on the eight business columns that hold more than one row.

    Lines are counted by a hash first, so that only those which may repeat are grouped by their text.
    """
    t = with_duplicate_keys(audit_lines(staging))
    hashed = t.withColumn("copy_hash", F.xxhash64(*DUPLICATE_KEYS))
    return (with_copy_mark(hashed, repeated_hashes(t)).where("may_repeat").groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def duplicate_summary(staging: DataFrame) -> DataFrame:
    return duplicate_groups(staging).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("excess_duplicate_rows"))


def duplicate_materiality(staging: DataFrame) -> DataFrame:
    g = duplicate_groups(staging).withColumn("_excess", F.col("rows") - 1) \
        .withColumn("_value", F.col("_excess") * F.col("quantity") * F.col("unit_price")) \
        .withColumn("_line", F.col("quantity") * F.col("unit_price"))
    v = F.col("_value")
    return g.agg(
        F.coalesce(F.sum("_excess"), F.lit(0)).cast("bigint").alias("excess_duplicate_rows"),
        F.coalesce(F.sum(F.col("_excess") * F.col("quantity")), F.lit(0)).cast("bigint")
        .alias("potential_excess_quantity"),
        F.coalesce(F.sum(v), F.lit(0)).cast(MONEY).alias("potential_excess_net_value"),
        F.coalesce(F.sum(F.when(F.col("_line") > 0, v)), F.lit(0)).cast(MONEY).alias("potential_excess_positive_value"),
        F.coalesce(F.sum(F.when(F.col("_line") < 0, v)), F.lit(0)).cast(MONEY).alias("potential_excess_negative_value"))


def staging_value_baseline(staging: DataFrame) -> DataFrame:
    t = audit_lines(staging)
    lv = F.col("line_value")
    return t.agg(F.sum(F.when(lv.isNotNull(), F.col("quantity"))).cast("bigint").alias("total_net_quantity"),
                 *_value_sums(lv)).select("total_net_quantity", "total_positive_value", "total_negative_value",
                                          "total_net_value")


def negative_price_rows(staging: DataFrame) -> DataFrame:
    t = typed_lines(staging)
    return t.filter(F.col("unit_price") < 0).select(
        F.col("source_row_id").alias("raw_row_id"), "invoice_no", "stock_code", "description", "quantity",
        "unit_price", "line_value", "customer_id", "country").orderBy("raw_row_id")


def watched_code_entries(staging: DataFrame, code_watchlist: DataFrame) -> DataFrame:
    """Every staging line of each watched stock code, in time order."""
    t = typed_lines(staging).join(F.broadcast(watch_codes(code_watchlist)), "stock_code", "left_semi")
    return t.select(F.col("source_row_id").alias("raw_row_id"), "stock_code", "invoice_no", "description",
                    "quantity", "invoice_datetime", "unit_price", "line_value", "customer_id", "country") \
        .orderBy("stock_code", F.col("invoice_datetime").asc_nulls_first(), "raw_row_id")


def nonmerch_code_profile(staging: DataFrame) -> DataFrame:
    """Candidate non-merchandise codes: letters only, gift vouchers (``gift_`` prefix) or C2."""
    code = F.trim("stock_code_raw")
    candidate = (code.rlike("^[A-Za-z ]+$") | F.lower(code).startswith("gift_") | (F.upper(code) == "C2"))
    rows = audit_lines(staging.filter(candidate))
    g = _by_code_description(
        rows,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.sum("quantity").alias("total_quantity"),
        *_value_sums(),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"))
    return g.orderBy(F.col("total_rows").desc(), "stock_code", F.col("_k").asc_nulls_first()).select(
        "stock_code", "description", "total_rows", "distinct_invoices", "total_quantity", "total_positive_value",
        "total_negative_value", "total_net_value", "missing_customer_ids")


def category_profile(staging: DataFrame, code_categories: DataFrame) -> DataFrame:
    rules = category_rules(code_categories)
    t = typed_lines(staging).withColumn("transaction_category", category_expr(F.col("stock_code"), rules))
    return (t.groupBy("transaction_category").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.sum("quantity").alias("total_quantity"),
        *_value_sums()).orderBy(F.col("total_rows").desc(), "transaction_category"))


def type_conversion_checks(staging: DataFrame) -> DataFrame:
    q, p = F.trim("quantity_raw"), F.trim("unit_price_raw")
    return staging.agg(
        F.count_if(is_blank("invoice_no_raw")).alias("blank_invoice_numbers"),
        F.count_if(is_blank("stock_code_raw")).alias("blank_stock_codes"),
        F.count_if(is_blank("country_raw")).alias("blank_countries"),
        F.count_if(~q.rlike(QUANTITY_PATTERN)).alias("invalid_quantity_values"),
        F.count_if(~p.rlike(PRICE_PATTERN)).alias("invalid_unit_price_values"),
        F.count_if(~valid_datetime_text("invoice_date_raw")).alias("invalid_invoice_dates"))
