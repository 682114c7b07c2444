"""The line-grain fact table, its validation and the star-schema constraint report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import positions_by_id
from ..functions.text import fold
from ..session import lookup
from .cleaning import primary

FACT_COLUMNS = [
    "transaction_key", "source_row_id", "invoice_no", "invoice_datetime", "invoice_hour", "date_key",
    "item_key", "customer_key", "country_key", "quantity", "unit_price", "line_value",
    "transaction_status", "quantity_movement", "is_cancellation",
]


def keyed_lines(clean: DataFrame, d_item: DataFrame, d_customer: DataFrame, d_country: DataFrame,
                d_date: DataFrame) -> DataFrame:
    """Primary clean rows with their four member keys; rows without a member are left out.

    The calendar key is computed from the date itself (the calendar covers every day
    between the first and last primary date), rows without a customer take the
    unidentified member without a join and the other dimensions are
    broadcast while they fit (see ``lookup``). The hot "no customer" key never enters a shuffle.
    """
    rows = primary(clean).filter(F.col("invoice_datetime").isNotNull())
    lo, hi = d_date.agg(F.min("full_date"), F.max("full_date")).first()
    rows = rows.filter(F.to_date("invoice_datetime").between(F.lit(lo), F.lit(hi)))
    items = lookup(d_item.select("stock_code", "item_key"))
    countries = lookup(d_country.select(fold("source_country").alias("_k"), "country_key"))
    customers = lookup(d_customer.filter(F.col("customer_id").isNotNull()).select("customer_id", "customer_key"))
    unknown_key = d_customer.filter(F.col("customer_id").isNull()).agg(F.min("customer_key")).first()[0]

    rows = rows.join(items, "stock_code", "inner")
    rows = rows.withColumn("_k", fold("country")).join(countries, "_k", "inner")
    known = rows.filter(F.col("customer_id").isNotNull()).join(customers, "customer_id", "inner")
    unknown = rows.filter(F.col("customer_id").isNull()).withColumn(
        "customer_key", F.lit(unknown_key).cast("bigint"))
    if unknown_key is None:
        unknown = unknown.filter(F.lit(False))
    both = known.unionByName(unknown.select(*known.columns))
    return both.select(
        "source_row_id", "invoice_no", "invoice_datetime",
        F.hour("invoice_datetime").cast("int").alias("invoice_hour"),
        F.date_format("invoice_datetime", "yyyyMMdd").cast("int").alias("date_key"),
        "item_key", "customer_key", "country_key",
        F.col("quantity").try_cast("int").alias("quantity"),
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,4)").alias("line_value"),
        "transaction_status", "quantity_movement", "is_cancellation")


def fact_transactions(clean: DataFrame, d_item: DataFrame, d_customer: DataFrame,
                      d_country: DataFrame, d_date: DataFrame) -> DataFrame:
    """Line-grain fact; transaction_key numbers the rows 1, 2, … in source_row_id order."""
    return number_lines(keyed_lines(clean, d_item, d_customer, d_country, d_date))


def excluded_lines(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Primary clean rows that the fact leaves out: source_row_id, line_value and the reason."""
    reason = (F.when(F.col("invoice_datetime").isNull(), F.lit("no invoice time"))
              .when(F.col("stock_code").isNull(), F.lit("no stock code"))
              .when(F.col("country").isNull(), F.lit("no country"))
              .otherwise(F.lit("no dimension member")))
    return (primary(clean).join(fact.select("source_row_id"), "source_row_id", "left_anti")
            .select("source_row_id", "line_value", reason.alias("reason")))


def number_lines(keyed: DataFrame, after: int = 0) -> DataFrame:
    """Keyed lines with the keys after ``after`` in source_row_id order, in fact column order."""
    numbered = positions_by_id(keyed, "source_row_id", "transaction_key")
    return numbered.withColumn("transaction_key", F.col("transaction_key") + F.lit(after)).select(*FACT_COLUMNS)


def coverage_check(clean: DataFrame, fact: DataFrame, excluded: DataFrame) -> DataFrame:
    """Whether fact and exclusions together hold each primary clean row once, and all its value."""
    def side(df: DataFrame, is_clean: int) -> DataFrame:
        return df.select("source_row_id", F.lit(is_clean).alias("_clean"), F.lit(1 - is_clean).alias("_kept"),
                         F.coalesce(F.col("line_value").cast("decimal(38,4)") * F.lit(2 * is_clean - 1),
                                    F.lit(0)).alias("_value"))
    rows = side(primary(clean), 1).unionByName(side(fact, 0)).unionByName(side(excluded, 0))
    each = rows.groupBy("source_row_id").agg(F.sum("_clean").alias("_clean"), F.sum("_kept").alias("_kept"),
                                             F.sum("_value").alias("_value"))
    return each.agg(F.count_if((F.col("_clean") != 1) | (F.col("_kept") != 1)).alias("misplaced_rows"),
                    F.coalesce(F.sum("_value"), F.lit(0)).alias("unexplained_value"))


def validate_fact(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("source_row_id").alias("distinct_source_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.min("invoice_datetime").alias("first_invoice_at"),
        F.max("invoice_datetime").alias("last_invoice_at"),
        F.sum("line_value").cast("decimal(38,4)").alias("fact_source_value"))


def _unique(df: DataFrame, table: str, col, name: str | None = None) -> DataFrame:
    """Rows beyond the first per non-NULL value."""
    c = F.col(col) if isinstance(col, str) else col
    label = name or col
    counts = df.filter(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(f"{table}.{label}.unique").alias("constraint_name"), "violations")


def _single_pass(df: DataFrame, table: str, not_null: list[str], flags: list[str]) -> DataFrame:
    """All not-null and 0/1 checks of one table in one scan, returned as one row per check."""
    aggs, names = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_c{len(names)}"))
        names.append(f"{table}.{c}.not_null")
    for c in flags:
        aggs.append(F.count_if(F.col(c).isNull() | ~F.col(c).isin(0, 1)).alias(f"_c{len(names)}"))
        names.append(f"{table}.{c}.flag")
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (constraint_name, violations)")


def _foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_table: str) -> DataFrame:
    missing = fact.select(key).join(lookup(dim.select(key)), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(f"fact_transactions.{key}.foreign_key").alias("constraint_name"), "violations")


def check_constraints(d_item: DataFrame, d_customer: DataFrame, d_country: DataFrame,
                      d_date: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per declared constraint of the star schema with its number of violating rows."""
    parts = [
        _unique(d_item, "dim_item", "item_key"),
        _unique(d_item, "dim_item", "stock_code"),
        _single_pass(d_item, "dim_item", ["item_key", "stock_code"], ["is_merchandise"]),
        _unique(d_customer, "dim_customer", "customer_key"),
        _unique(d_customer, "dim_customer", "customer_id"),
        _single_pass(d_customer, "dim_customer", ["customer_key"], ["is_identified"]),
        _unique(d_country, "dim_country", "country_key"),
        _unique(d_country, "dim_country", fold("source_country"), "source_country"),
        _single_pass(d_country, "dim_country", ["country_key", "source_country"], ["is_domestic"]),
        _unique(d_date, "dim_date", "date_key"),
        _unique(d_date, "dim_date", "full_date"),
        _single_pass(d_date, "dim_date", ["date_key", "full_date"], ["is_weekend"]),
        _unique(fact, "fact_transactions", "transaction_key"),
        _unique(fact, "fact_transactions", "source_row_id"),
        _single_pass(fact, "fact_transactions", FACT_COLUMNS, ["is_cancellation"]),
        _foreign_key(fact, d_date, "date_key", "dim_date"),
        _foreign_key(fact, d_item, "item_key", "dim_item"),
        _foreign_key(fact, d_customer, "customer_key", "dim_customer"),
        _foreign_key(fact, d_country, "country_key", "dim_country"),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "constraint_name", F.col("violations").cast("bigint").alias("violations"))
