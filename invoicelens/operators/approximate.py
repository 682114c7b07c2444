"""Approximate versions of the heavier analyses, for dashboards over very large tables.

Each one replaces an exact step that needs a shuffle of every distinct value, a global
sort or a running count with a mergeable sketch that Spark aggregates partially on
every task: HyperLogLog++ for distinct counts, the Greenwald–Khanna quantile sketch of
``percentile_approx`` for order-value quantiles and RFM band edges. The error bounds
are set well inside what a report can tolerate (see each function).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import is_standard
from .customers import METRIC_COLUMNS, rfm_code
from .sales import MONEY, month_label, paid_order_values

# Relative standard deviation of the HyperLogLog++ distinct counts (1%; a 5% error is
# five standard deviations away).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The probabilities reported for order values: quartiles and two tail percentiles.
ORDER_VALUE_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Percent-rank edges between the five RFM score bands.
BAND_EDGES = [0.2, 0.4, 0.6, 0.8]


def approx_monthly_customers(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Per month of paid standard merchandise lines: ≈ distinct identified customers and orders.

    One aggregation with two HyperLogLog++ sketches per month; the sketches are merged
    after a shuffle of one small sketch per task and month, never of the lines.
    """
    unknown = d_customer.filter(F.col("is_identified") == 0).agg(F.min("customer_key")).first()[0]
    rows = merch_fact.filter(is_standard() & (F.col("line_value") > 0))
    customer = F.col("customer_key") if unknown is None else F.when(
        F.col("customer_key") != F.lit(unknown), F.col("customer_key"))
    return (rows.groupBy(month_label().alias("year_month_label"))
            .agg(F.approx_count_distinct(customer, DISTINCT_RSD).cast("bigint").alias("active_customers"),
                 F.approx_count_distinct("invoice_no", DISTINCT_RSD).cast("bigint").alias("orders"))
            .orderBy("year_month_label"))


def approx_order_value_quantiles(merch_fact: DataFrame,
                                 probabilities: list[float] = ORDER_VALUE_PROBABILITIES) -> DataFrame:
    """One row per probability with an order value of about that rank (rank error ≤ N / 10 000)."""
    orders = paid_order_values(merch_fact)
    quantiles = orders.agg(F.percentile_approx("order_value", probabilities, QUANTILE_ACCURACY).alias("_q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (quantiles.select(F.arrays_zip(probs.alias("probability"), F.col("_q").alias("order_value")).alias("_z"))
            .select(F.explode("_z").alias("_r"))
            .select(F.col("_r.probability").alias("probability"),
                    F.col("_r.order_value").cast(MONEY).alias("order_value"))
            .orderBy("probability"))


def approx_top_products(merch_fact: DataFrame, d_item: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most paid units (standard lines at a positive price).

    Units are summed per product straight from the lines: each task reduces its lines
    to one partial sum per product before the shuffle, so the shuffle carries at most
    one row per product and task, and the top ``n`` is taken per partition before the
    final merge (no global sort). The sums are exact, which is cheaper here than a
    frequency sketch because the number of products is small against the lines.
    """
    paid = merch_fact.filter(is_standard() & (F.col("unit_price") > 0))
    units = paid.groupBy("item_key").agg(F.sum("quantity").cast("bigint").alias("paid_units_sold"))
    items = d_item.select("item_key", "stock_code")
    top = units.join(items, "item_key").select("stock_code", "paid_units_sold")
    return top.orderBy(F.col("paid_units_sold").desc(), F.col("stock_code").asc()).limit(n)


def _band_thresholds(metrics: DataFrame, n: int) -> dict[str, list]:
    """Approximate band-edge values of each RFM metric, from one pass of three quantile sketches.

    With exact percent rank pr = (rows strictly before) / (N − 1), a row reaches band
    k + 1 when at least m_k = ⌈e_k (N − 1)⌉ rows come strictly before it, i.e. when its
    value passes the m_k-th value in rank order. That value is read from the sketch at
    the matching probability, so a row can only land in a neighbouring band when its
    rank lies within the sketch's rank error of the edge.
    """
    import math

    ranks = [max(1, math.ceil(e * (n - 1))) for e in BAND_EDGES]
    asc = [min(1.0, (m - 0.5) / n) for m in ranks]               # m-th smallest value
    desc = [min(1.0, (n - m + 0.5) / n) for m in ranks]          # m-th largest value
    row = metrics.agg(
        F.percentile_approx("recency_days", desc, QUANTILE_ACCURACY).alias("recency_days"),
        F.percentile_approx("frequency_orders", asc, QUANTILE_ACCURACY).alias("frequency_orders"),
        F.percentile_approx("monetary_net_value", asc, QUANTILE_ACCURACY).alias("monetary_net_value"),
    ).first()
    return {k: list(row[k]) for k in ("recency_days", "frequency_orders", "monetary_net_value")}


def _score(value: str, thresholds: list, higher_is_better: bool, n: int):
    """1 + the number of band edges the value passes (score 1 for a single customer)."""
    if n <= 1:
        return F.lit(1)
    col = F.col(value)
    passed = [(col > F.lit(t)) if higher_is_better else (col < F.lit(t)) for t in thresholds]
    return (F.lit(1) + sum(p.cast("int") for p in passed)).cast("int")


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """RFM scores 1–5 from approximate percent-rank bands: one sketch pass, then a map.

    The exact scores need a sorted running count per metric; here three quantile
    sketches give the band edges and every customer is scored by comparing with them,
    so only customers whose rank sits within 1/10 000 of a band edge can differ by one.
    """
    n = metrics.count()
    cuts = _band_thresholds(metrics, n) if n > 1 else {}
    r = _score("recency_days", cuts.get("recency_days", []), False, n)
    f = _score("frequency_orders", cuts.get("frequency_orders", []), True, n)
    m = _score("monetary_net_value", cuts.get("monetary_net_value", []), True, n)
    scored = metrics.select(*METRIC_COLUMNS, r.alias("recency_score"), f.alias("frequency_score"),
                            m.alias("monetary_score"))
    return scored.select(
        "customer_id", "recency_days", "frequency_orders", "monetary_net_value",
        "recency_score", "frequency_score", "monetary_score",
        rfm_code(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")).alias("rfm_code"))
