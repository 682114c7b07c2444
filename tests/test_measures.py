"""Ratios and merchandise measures on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_rules import staging

from invoicelens.functions.measures import ratio
from invoicelens.functions.text import fold
from invoicelens.operators.quality import staging_value_baseline
from invoicelens.operators.sales import order_value_stats, monthly_trend, sales_kpis

FACT = ("invoice_no string, invoice_datetime timestamp_ntz, transaction_status string, quantity int, "
        "unit_price decimal(12,4), line_value decimal(18,4), is_merchandise int")


def fact_rows(spark, rows):
    return spark.createDataFrame(
        [(no, dt.datetime(2011, month, 3, 9, 0), status, q, Decimal(p), q * Decimal(p), merch)
         for no, month, status, q, p, merch in rows], FACT)


@pytest.mark.parametrize("num, den, expected", [
    ("12344999.9600", "1000000", "12.34"), ("4.9996", "1000", "0.00"), ("-4.9996", "1000", "0.00"),
    ("5.0000", "1000", "0.01"), ("-5.0000", "1000", "-0.01"), ("1.0000", "3", "0.33"), ("2.0000", "3", "0.67"),
    ("1.0000", "0", None)])
def test_ratio_rounds_once(spark, num, den, expected):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(38,4), d decimal(38,4)")
    got = df.select(ratio(F.col("n"), F.col("d")).alias("a"), ratio(F.col("n"), F.col("d").cast("bigint")).alias("b")).first()
    assert list(got) == [expected and Decimal(expected)] * 2


def test_kpis_by_hand(spark):
    rows = [("1", 1, "Standard Transaction", 10, "2.50", 1), ("1", 1, "Standard Transaction", 2, "0", 1),
            ("2", 1, "Standard Transaction", 3, "5.00", 1), ("C3", 1, "Cancellation", -4, "2.50", 1),
            ("2", 1, "Standard Transaction", 1, "18.00", 0)]
    got = sales_kpis(fact_rows(spark, rows)).first()
    assert list(map(str, got)) == ["40.0000", "-10.0000", "30.0000", "13", "2", "2", "20.00", "25.00", "75.00", "6.50"]
    stats = order_value_stats(fact_rows(spark, rows).where("is_merchandise = 1")).first()
    assert list(map(str, stats)) == ["2", "20.00", "20.00", "15.0000", "25.0000"]


def test_a_fact_without_merchandise_is_not_empty(spark):
    postage = fact_rows(spark, [("1", 2, "Standard Transaction", 1, "18.00", 0)])
    days = spark.createDataFrame([(dt.date(2011, 2, 3), "2011-02")], "full_date date, year_month_label string")
    kpis = sales_kpis(postage).first()
    assert kpis["gross_merchandise_sales"] == 0 and kpis["completed_orders"] == 0 and kpis["average_order_value"] is None
    month = monthly_trend(postage, days).collect()
    assert [(r["year_month_label"], r["net_merchandise_sales"]) for r in month] == [("2011-02", 0)]
    assert sales_kpis(postage.limit(0)).first()["gross_merchandise_sales"] is None


def test_comparison_ignores_case_and_accents(spark):
    pairs = [("Ț", "t"), ("É", "é"), ("Ångström", "ANGSTROM"), ("Łódź", "lodz")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.where(fold("a") == fold("b")).count() == len(pairs)
    assert df.where(fold("a") == F.lit("x")).count() == 0


def test_staging_value_baseline_by_hand(spark):
    lines = staging(spark, [{"quantity_raw": "4", "unit_price_raw": "2.50"}, {"quantity_raw": "-3", "unit_price_raw": "1.00"},
                            {"quantity_raw": "2", "unit_price_raw": "x"}, {"quantity_raw": "1", "unit_price_raw": "0"}])
    got = staging_value_baseline(lines).first().asDict()
    assert sorted(map(float, got.values())) == [-3.0, 2.0, 7.0, 10.0]
