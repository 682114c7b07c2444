"""Customer analysis: recency, frequency and monetary metrics, RFM scores and segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import is_cancel_status, is_standard, ratio
from ..functions.ranking import band_limits, band_of

MONEY = "decimal(38,4)"

METRIC_COLUMNS = ["customer_key", "customer_id", "customer_label", "first_order_date", "last_order_date",
                  "recency_days", "frequency_orders", "monetary_net_value"]
SCORE_COLUMNS = ["customer_key", "customer_id", "customer_label", "recency_days", "frequency_orders",
                 "monetary_net_value", "recency_score", "frequency_score", "monetary_score", "rfm_code"]


def reference_date(d_date: DataFrame):
    """The day after the last calendar day, the 'today' of recency (a date, or None for an empty calendar)."""
    return d_date.agg(F.date_add(F.max("full_date"), 1)).first()[0]


def identified_rows(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Fact rows of identified customers: the unidentified member, one hot key, goes before any shuffle."""
    unknown = d_customer.filter(F.col("is_identified") == 0).select("customer_key")
    return merch_fact.join(F.broadcast(unknown), "customer_key", "left_anti")


def order_date() -> Column:
    """The day of a paid standard line, NULL for other lines."""
    return F.when(is_standard() & (F.col("line_value") > 0), F.to_date("invoice_datetime"))


def net_value() -> Column:
    return F.when(is_standard() | is_cancel_status(), F.col("line_value")).otherwise(F.lit(0))


def customer_history(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """First and last order date, orders and net value of each identified customer with an order.

    Only new lines of a customer change their row, so it can be stored and refreshed. Lines are
    aggregated per (customer, invoice) first.
    """
    per_invoice = identified_rows(merch_fact, d_customer).groupBy("customer_key", "invoice_no").agg(
        F.min(order_date()).alias("_first"), F.max(order_date()).alias("_last"), F.sum(net_value()).alias("_net"))
    return per_invoice.groupBy("customer_key").agg(
        F.min("_first").alias("first_order_date"), F.max("_last").alias("last_order_date"),
        F.count_if(F.col("_last").isNotNull() & F.col("invoice_no").isNotNull()).alias("frequency_orders"),
        F.sum("_net").cast(MONEY).alias("monetary_net_value")).filter(F.col("frequency_orders") > 0)


def customer_metrics(history: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """The order history with each customer's id and label, and the days since their last order."""
    members = d_customer.filter(F.col("is_identified") == 1).select("customer_key", "customer_id", "customer_label")
    today = F.lit(reference_date(d_date)).cast("date")
    return (history.join(members, "customer_key")
            .withColumn("recency_days", F.datediff(today, "last_order_date").cast("int"))
            .select(*METRIC_COLUMNS))


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def with_scores(customers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Customers with recency, frequency and monetary scores 1–5, among all or within each ``by`` group.

    Scores are bands of the exact percent rank (ties share a score). Their limits are a few
    numbers, so scoring needs no sort of all customers. ``customers`` is read twice: pass a
    written table.
    """
    values = {"_recency": F.unix_date("last_order_date"), "_frequency": F.col("frequency_orders"),
              "_monetary": F.col("monetary_net_value")}
    limits = F.broadcast(band_limits(customers, by or [], values))
    # Without groups the limits are one row.
    joined = customers.join(limits, by) if by else customers.crossJoin(limits)
    scores = [band_of(value, F.col(name)).alias(f"{name[1:]}_score") for name, value in values.items()]
    return joined.select(*customers.columns, *scores)


def score_customers(metrics: DataFrame) -> DataFrame:
    """Customer metrics plus recency, frequency and monetary scores 1–5 and the RFM code."""
    return with_scores(metrics).withColumn(
        "rfm_code", rfm_code(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1–5 from exact percent-rank bands (ties share a score)."""
    return score_customers(metrics).select(*SCORE_COLUMNS)


def segment_expr(r: Column, f: Column, m: Column, orders: Column) -> Column:
    """Customer segment; the first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
            .when((r <= 2) & ((f >= 4) | (m >= 4)), F.lit("At Risk"))
            .when((r >= 3) & (f >= 4), F.lit("Loyal Customers"))
            .when((r >= 4) & (orders == 1), F.lit("New Customers"))
            .when((r >= 3) & f.between(2, 3), F.lit("Potential Loyalists"))
            .when((r <= 2) & (f <= 2) & (m <= 3), F.lit("Hibernating"))
            .otherwise(F.lit("Regular Customers")))


def customer_rfm(metrics: DataFrame) -> DataFrame:
    """The RFM view: metrics, scores, code and segment per customer."""
    scores = score_customers(metrics)
    seg = segment_expr(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"),
                       F.col("frequency_orders"))
    return scores.select(*METRIC_COLUMNS, "recency_score", "frequency_score", "monetary_score", "rfm_code",
                         seg.alias("customer_segment"))


def validate_rfm(rfm: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rfm_customers"),
            F.count_distinct("customer_key").alias("distinct_customer_keys"),
            F.count_distinct("customer_id").alias("distinct_customer_ids"),
            F.count_distinct("customer_segment").alias("customer_segments")]
    for s in ("recency", "frequency", "monetary"):
        aggs += [F.min(f"{s}_score").alias(f"min_{s}_score"), F.max(f"{s}_score").alias(f"max_{s}_score")]
    aggs.append(F.sum("monetary_net_value").cast(MONEY).alias("rfm_net_value"))
    return rfm.agg(*aggs)


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers and net value per segment with their shares (one row per segment: tiny window)."""
    seg = rfm.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("monetary_net_value").cast(MONEY).alias("net_value"))
    everyone = Window.partitionBy()
    return seg.select(
        "customer_segment", "customers",
        ratio(F.col("customers").cast("decimal(20,0)"), F.sum("customers").over(everyone), pct=True)
        .alias("customer_share_pct"),
        "net_value",
        ratio(F.col("net_value"), F.sum("net_value").over(everyone), pct=True).alias("value_share_pct"),
    ).orderBy(F.col("net_value").desc(), F.col("customer_segment"))


def rfm_customer_value(rfm: DataFrame) -> DataFrame:
    return rfm.agg(F.count(F.lit(1)).alias("rfm_customers"),
                   F.sum("monetary_net_value").cast(MONEY).alias("rfm_net_value"))


def requested_ids(customer_lookups: DataFrame) -> DataFrame:
    """Look-up requests with the requested id: the trimmed text as an integer when it is all digits."""
    t = F.trim("customer_id_raw")
    return customer_lookups.select("lookup_id", F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint")).alias("customer_id"))


def customer_profile(customer_lookups: DataFrame, d_customer: DataFrame, rfm: DataFrame,
                     order_summary: DataFrame) -> DataFrame:
    """One answer per look-up request: membership, RFM row and order totals of the requested customer."""
    req = requested_ids(customer_lookups)
    wanted = req.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    members = (d_customer.filter(F.col("is_identified") == 1).join(wanted, "customer_id", "left_semi")
               .select("customer_id", F.lit(1).alias("found")))
    profile = rfm.join(wanted, "customer_id", "left_semi").select(
        "customer_id", "customer_segment", "rfm_code", "frequency_orders", "monetary_net_value")
    docs = (order_summary.filter(F.col("customer_id").isNotNull()).join(wanted, "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("documents"),
                                        F.sum("total_document_value").cast(MONEY).alias("total_document_value")))
    out = reduce(lambda a, b: a.join(b, "customer_id", "left"), [req, members, profile, docs])
    return out.select("lookup_id", "customer_id", F.coalesce("found", F.lit(0)).cast("int").alias("found"),
                      "customer_segment", "rfm_code", "frequency_orders", "monetary_net_value",
                      F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                      "total_document_value")
