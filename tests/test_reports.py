"""Broken extract lines, the sales cube and products bought together, against plain Python."""

import itertools
import random

from invoicelens.plans import jobs


def judged(line):
    """quoting, field_count or None, one character at a time."""
    fields, at = 0, 0
    while True:
        fields += 1
        if line[at:at + 1] == '"':
            at += 1
            while True:
                end = line.find('"', at)
                if end < 0:
                    return "quoting"
                at = end + 1
                if line[at:at + 1] != '"':
                    break
                at += 1
            if at < len(line) and line[at] != ";":
                return "quoting"
        else:
            end = line.find(";", at)
            at = len(line) if end < 0 else end
        if at >= len(line):
            return None if fields == 8 else "field_count"
        at += 1


def test_cube_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cube = {tuple(r)[:3]: r for r in jobs.sales_cube(spark, folder).collect()}
    kpis = jobs.sales_kpis(spark, folder).first()
    total = cube["(all)", "(all)", "(all)"]
    assert all(total[c] == kpis[c] for c in cube["(all)", "(all)", "(all)"].asDict() if c in kpis.asDict())
    for month in jobs.monthly_trend(spark, folder).collect():
        row = cube[month.year_month_label, "(all)", "(all)"]
        assert (row.net_merchandise_sales, row.completed_orders) == (month.net_merchandise_sales, month.completed_orders)


def test_pairs_of_products(spark, data_root):
    folder = f"{data_root}/sf0.001"
    items = jobs.dim_item(spark, folder).where("is_merchandise = 1")
    lines = jobs.fact_transactions(spark, folder).where(
        "transaction_status = 'Standard Transaction' and line_value > 0").join(items, "item_key")
    orders, counts = {}, {}
    for r in lines.select("invoice_no", "stock_code").collect():
        orders.setdefault(r.invoice_no, set()).add(r.stock_code)
    for codes in orders.values():
        for pair in itertools.combinations(sorted(codes), 2):
            counts[pair] = counts.get(pair, 0) + 1
    got = jobs.products_bought_together(spark, folder).collect()
    assert {(r.stock_code_a, r.stock_code_b): r.orders_together for r in got} == counts
    one = got[0]
    assert one.lift == one.orders_together * len(orders) / (one.orders_a * one.orders_b)


def test_errors_are_counted_per_file(spark, data_root):
    folder = f"{data_root}/sf0.001"
    files = {}
    for line in spark.read.parquet(f"{folder}/extract_lines.parquet").collect():
        counts = files.setdefault(line.source_file, [0, 0, 0, None])
        if line.source_line == 1:
            continue
        error = judged(line.line_text)
        counts[0] += 1
        counts[1] += error == "field_count"
        counts[2] += error == "quoting"
        if error:
            counts[3] = min(filter(None, (counts[3], line.source_line)))
    got = {r[0]: list(r[1:]) for r in jobs.extract_file_errors(spark, folder).collect()}
    assert got == files and any(counts[3] for counts in files.values())
