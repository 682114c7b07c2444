"""The approximate analyses against exact ones: every error stays within its stated bound."""

import bisect
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from invoicelens.functions.measures import is_standard
from invoicelens.operators.sales import month_label, paid_order_values
from invoicelens.plans import jobs
from invoicelens.plans.model import model_for


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_monthly_customers(spark, base):
    model = model_for(spark, base)
    known = {r[0] for r in model.dim_customer.where("is_identified = 1").select("customer_key").collect()}
    customers, orders = defaultdict(set), defaultdict(set)
    rows = model.merchandise_fact().where(is_standard() & (F.col("line_value") > 0))
    for month, customer, invoice in rows.select(month_label(), "customer_key", "invoice_no").distinct().collect():
        orders[month].add(invoice)
        customers[month] |= {customer} & known
    got = {r.year_month_label: r for r in jobs.approx_monthly_customers(spark, base).collect()}
    assert sorted(got) == sorted(orders)
    for month, row in got.items():
        assert abs(row.active_customers - len(customers[month])) <= 0.05 * len(customers[month])
        assert abs(row.orders - len(orders[month])) <= 0.05 * len(orders[month])


def test_order_value_quantiles(spark, base):
    values = sorted(r.order_value for r in paid_order_values(model_for(spark, base).merchandise_fact()).collect())
    got = jobs.approx_order_value_quantiles(spark, base).collect()
    assert [r.probability for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for row in got:
        first, last = bisect.bisect_left(values, row.order_value) + 1, bisect.bisect_right(values, row.order_value)
        wanted = row.probability * len(values)
        assert first <= last and max(first - wanted, wanted - last, 0) <= 0.01 * len(values)


def test_top_products(spark, base):
    exact = {r.stock_code: r.paid_units_sold for r in jobs.product_performance(spark, base).collect()}
    got = jobs.approx_top_products(spark, base).collect()
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20 and [r.paid_units_sold for r in got] == sorted((r.paid_units_sold for r in got), reverse=True)
    for row in got:
        assert abs(row.paid_units_sold - exact[row.stock_code]) <= 0.01 * exact[row.stock_code]
        assert exact[row.stock_code] >= 0.98 * twentieth


def test_rfm_scores(spark, base):
    exact = {r.customer_id: r for r in jobs.rfm_scores(spark, base).collect()}
    got = {r.customer_id: r for r in jobs.approx_rfm_scores(spark, base).collect()}
    assert got.keys() == exact.keys()
    measures = {"recency": ("recency_days", -1), "frequency": ("frequency_orders", 1), "monetary": ("monetary_net_value", 1)}
    for name, (column, sign) in measures.items():
        counts, before, rank = Counter(sign * r[column] for r in exact.values()), 0, {}
        for value in sorted(counts):
            rank[value] = before / (len(exact) - 1)
            before += counts[value]
        for customer, row in got.items():
            off = abs(row[f"{name}_score"] - exact[customer][f"{name}_score"])
            near_edge = min(abs(rank[sign * row[column]] - edge) for edge in (0.2, 0.4, 0.6, 0.8)) <= 0.01
            assert off == 0 or (off == 1 and near_edge)
    assert all(r.rfm_code == f"{r.recency_score}{r.frequency_score}{r.monetary_score}" for r in got.values())
