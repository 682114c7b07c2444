"""Product recommendations on small made-up purchases and against the most bought products."""

import random

from pyspark.sql import functions as F

from invoicelens.operators.recommendations import next_products, purchases, shared_buyers
from invoicelens.plans.model import model_for


def recommended(spark, bought):
    rows = next_products(spark.createDataFrame(sorted(bought), "customer_id long, stock_code string")).collect()
    lists = {}
    for row in sorted(rows):
        lists.setdefault(row.customer_id, []).append(row)
    return lists


def test_lists_are_full_and_stay_in_the_assortment(spark):
    rng = random.Random(3)
    # Two groups of customers without a common product, and a third with three products only.
    bought = {(c, f"{'AB'[c % 2]}{int(25 * rng.random() ** 2):02}") for c in range(60) for _ in range(rng.randint(1, 30))}
    bought |= {(100, "C1"), (100, "C2"), (101, "C2"), (101, "C3")}
    products = {p for _, p in bought}
    lists = recommended(spark, bought)
    assert set(lists) == {c for c, _ in bought}
    for customer, rows in lists.items():
        own = {p for c, p in bought if c == customer}
        names = [r.stock_code for r in rows]
        assert [r.recommendation_rank for r in rows] == list(range(1, 11)) and len(set(names)) == 10
        assert not own & set(names)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        group = min(own)[0]
        left = {p for p in products - own if p[0] == group}
        assert {n[0] for n in names[:len(left)]} <= {group}
    assert lists[100][0].stock_code == "C3" and lists[101][0].stock_code == "C1"
    assert lists == recommended(spark, bought)


def test_shared_buyers_are_counted_without_making_each_pair(spark):
    rng = random.Random(5)
    bought = sorted({(c, 1 + int(12 * rng.random() ** 2)) for c in range(40) for _ in range(rng.randint(1, 12))})
    expected = {}
    for c, a in bought:
        for d, b in bought:
            if c == d and a != b:
                expected[a, b] = expected.get((a, b), 0) + 1
    rows = spark.createDataFrame(bought, "customer_id long, number long")
    for dense in (12, 5, 1):
        assert {(r.number, r.other): r.shared for r in shared_buyers(rows, 12, dense).collect()} == expected
    plan = shared_buyers(rows, 12)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_few_or_no_products(spark):
    lists = recommended(spark, {(1, "A"), (1, "B"), (2, "B"), (3, "Z")})
    assert {c: [r.stock_code for r in rows] for c, rows in lists.items()} == {1: ["Z"], 2: ["A", "Z"], 3: ["B", "A"]}
    assert recommended(spark, {(1, "A"), (2, "A")}) == {}
    assert recommended(spark, set()) == {}


def test_finds_as_many_later_purchases_as_bestsellers(spark, data_root):
    model = model_for(spark, f"{data_root}/sf0.01")
    fact = model.merchandise_fact()
    last = model.dim_date.agg(F.max("full_date")).first()[0]
    early = F.to_date("invoice_datetime") <= F.date_sub(F.lit(last), 30)
    before, after = ({tuple(r) for r in purchases(fact.where(part), model.dim_customer).collect()} for part in (early, ~early))
    lists = recommended(spark, before)
    own, buyers, later = {}, {}, {}
    for customer, product in before:
        own.setdefault(customer, set()).add(product)
        buyers[product] = buyers.get(product, 0) + 1
    for customer, product in after - before:
        later.setdefault(customer, set()).add(product)
    bestsellers = sorted(buyers, key=lambda p: (-buyers[p], p))
    returning = [c for c in later if c in own]
    hits = sum(bool(later[c] & {r.stock_code for r in lists[c]}) for c in returning)
    plain = sum(bool(later[c] & set([p for p in bestsellers if p not in own[c]][:10])) for c in returning)
    assert returning and hits >= 0.9 * plain
