"""Dimensions of the star schema (item, customer, country, calendar) and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import assign_positions
from ..functions.text import fold
from .cleaning import item_coverage, primary

UNIDENTIFIED_LABEL = "Unidentified Customer"


def dim_item(clean: DataFrame) -> DataFrame:
    """One member per stock code, keyed 1, 2, … in binary stock_code order."""
    items = assign_positions(item_coverage(clean), [F.col("stock_code").asc()], "item_key")
    return items.select("item_key", "stock_code", "item_description", "transaction_category",
                        "is_merchandise")


def dim_customer(clean: DataFrame) -> DataFrame:
    """Key 1 is the unidentified customer; then one member per customer id in id order."""
    spark = clean.sparkSession
    ids = primary(clean).filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    members = assign_positions(ids, [F.col("customer_id").asc()], "_pos").select(
        (F.col("_pos") + 1).alias("customer_key"), "customer_id",
        F.concat(F.lit("Customer "), F.col("customer_id").cast("string")).alias("customer_label"),
        F.lit(1).alias("is_identified"))
    schema = T.StructType([
        T.StructField("customer_key", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("customer_label", T.StringType()), T.StructField("is_identified", T.IntegerType())])
    unknown = spark.createDataFrame([(1, None, UNIDENTIFIED_LABEL, 0)], schema)
    return unknown.unionByName(members)


def country_lookup(country_aliases: DataFrame) -> DataFrame:
    """Alias table keyed by the case- and accent-insensitive source spelling."""
    return (country_aliases.groupBy(fold(F.trim("source_country")).alias("_k"))
            .agg(F.min_by("country_name", "source_country").alias("_alias_name"),
                 F.min_by("is_domestic", "source_country").alias("_alias_domestic")))


def country_spellings(clean: DataFrame) -> DataFrame:
    """The least spelling of each source country (case and accents ignored): _k, source_country.

    Different texts are moved first; otherwise all lines would be sorted to find the least.
    """
    texts = primary(clean).filter(F.col("country").isNotNull()).select("country").distinct().repartition("country")
    return texts.groupBy(fold("country").alias("_k")).agg(F.min("country").alias("source_country"))


def dim_country(clean: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """One member per source country spelling (case and accents ignored), keyed in that order."""
    named = country_spellings(clean).join(F.broadcast(country_lookup(country_aliases)), "_k", "left")
    keyed = assign_positions(named, [F.col("_k").asc()], "country_key")
    return keyed.select(
        "country_key", "source_country",
        F.coalesce("_alias_name", "source_country").alias("country_name"),
        F.coalesce(F.col("_alias_domestic"), F.lit(0)).cast("int").alias("is_domestic"))


def date_attributes(day: F.Column) -> list:
    month = F.month(day)
    return [
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(day).cast("string")).alias("quarter_label"),
        month.alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "MMM").alias("month_short"),
        F.date_format(day, "yyyy-MM").alias("year_month_label"),
        (F.year(day) * 100 + month).cast("int").alias("year_month_sort"),
        F.dayofmonth(day).alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) + 1).cast("int").alias("day_of_week_number"),
        F.weekofyear(day).alias("week_of_year"),
        (F.weekday(day) >= 5).cast("int").alias("is_weekend"),
    ]


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day from the first to the last invoice date of primary rows, gaps included.

    The span comes from one global min/max; the days are generated with ``sequence``,
    so the calendar is as long as the span, whatever the data volume.
    """
    span = primary(clean).agg(F.min(F.to_date("invoice_datetime")).alias("lo"),
                              F.max(F.to_date("invoice_datetime")).alias("hi"))
    return calendar(span)


def calendar(span: DataFrame) -> DataFrame:
    """Every day from ``lo`` to ``hi`` of a one-row span table, with the calendar attributes."""
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d"))
    return days.select(*date_attributes(F.col("d")))


def validate_dim_item(d_item: DataFrame) -> DataFrame:
    desc = F.col("item_description")
    return d_item.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_distinct("stock_code").alias("distinct_stock_codes"),
        F.count_if(F.col("is_merchandise") == 1).alias("merchandise_items"),
        F.count_if(F.col("is_merchandise") == 0).alias("non_merchandise_items"),
        F.count_if(desc.startswith("Unknown Product [")).alias("unknown_product_descriptions"),
        F.count_if(desc.isNull() | (F.trim(desc) == "")).alias("missing_item_descriptions"))


def validate_dim_customer(d_customer: DataFrame) -> DataFrame:
    return d_customer.agg(
        F.count(F.lit(1)).alias("total_customer_members"),
        F.count_distinct("customer_id").alias("identified_customers"),
        F.count_if(F.col("is_identified") == 1).alias("identified_customer_members"),
        F.count_if(F.col("is_identified") == 0).alias("unidentified_customer_members"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"))


def validate_dim_country(d_country: DataFrame) -> DataFrame:
    return d_country.agg(
        F.count(F.lit(1)).alias("total_countries"),
        F.count_distinct(fold("source_country")).alias("distinct_source_countries"),
        F.count_if(F.col("is_domestic") == 1).alias("domestic_country_members"),
        F.count_if(F.col("is_domestic") == 0).alias("international_country_members"))


def validate_dim_date(d_date: DataFrame) -> DataFrame:
    return d_date.agg(
        F.count(F.lit(1)).alias("total_dates"),
        F.count_distinct("full_date").alias("distinct_dates"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    ).withColumn("expected_dates", (F.datediff("last_date", "first_date") + 1).cast("int"))


def _orphan_counts(joined: DataFrame, member_col: str, value: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("joined_rows"),
            F.count_distinct("source_row_id").alias("distinct_source_rows")]
    if value:
        aggs.append(F.sum("line_value").cast("decimal(38,4)").alias("joined_source_value"))
    aggs.append(F.count_if(F.col(member_col).isNull()).alias("orphan_transaction_rows"))
    return joined.agg(*aggs)


def item_orphans(clean: DataFrame, d_item: DataFrame) -> DataFrame:
    rows = primary(clean).select("source_row_id", "stock_code", "line_value")
    members = d_item.select("stock_code", "item_key")
    return _orphan_counts(rows.join(members, "stock_code", "left"), "item_key", value=True)


def customer_orphans(clean: DataFrame, d_customer: DataFrame) -> DataFrame:
    rows = primary(clean).select("source_row_id", "customer_id")
    members = d_customer.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = rows.join(members, rows["customer_id"].eqNullSafe(members["_cid"]), "left")
    return _orphan_counts(joined, "customer_key")


def country_orphans(clean: DataFrame, d_country: DataFrame) -> DataFrame:
    rows = primary(clean).select("source_row_id", fold("country").alias("_k"))
    members = d_country.select(fold("source_country").alias("_k"), "country_key")
    return _orphan_counts(rows.join(members, "_k", "left"), "country_key")


def date_orphans(clean: DataFrame, d_date: DataFrame) -> DataFrame:
    rows = primary(clean).select("source_row_id", F.to_date("invoice_datetime").alias("full_date"))
    members = d_date.select("full_date", "date_key")
    return _orphan_counts(rows.join(members, "full_date", "left"), "date_key")
