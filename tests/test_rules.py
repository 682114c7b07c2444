"""Unit tests of the line rules on small rows built here (including malformed ones)."""

from decimal import Decimal

from pyspark.sql import functions as F

from invoicelens.operators.cleaning import clean_transactions
from invoicelens.sources.tables import STAGING_SCHEMA

RULES = [("POST", "exact", "Shipping", 1), ("DOT", "exact", "Shipping", 2), ("C2", "exact", "Shipping", 3),
         ("D", "exact", "Discount", 4), ("M", "exact", "Manual Adjustment", 5),
         ("BANK CHARGES", "exact", "Bank Charge", 6), ("AMAZONFEE", "exact", "Platform Fee", 7),
         ("CRUK", "exact", "Commission", 8), ("B", "exact", "Accounting Adjustment", 9),
         ("S", "exact", "Sample", 10), ("GIFT_%", "like", "Gift Voucher", 11)]


def rules_df(spark):
    return spark.createDataFrame(RULES, "code_pattern string, match_kind string, transaction_category string, "
                                        "rule_order int")


def staging(spark, rows):
    """rows: dicts of business fields; the rest is filled in."""
    import datetime as dt
    full = []
    for i, r in enumerate(rows, start=1):
        base = {"invoice_no_raw": "536365", "stock_code_raw": "85123A", "description_raw": "WHITE HEART",
                "quantity_raw": "6", "invoice_date_raw": "1.12.2010 8:26", "unit_price_raw": "2.55",
                "customer_id_raw": "17850", "country_raw": "United Kingdom"}
        base.update(r)
        full.append((i, base["invoice_no_raw"], base["stock_code_raw"], base["description_raw"],
                     base["quantity_raw"], base["invoice_date_raw"], base["unit_price_raw"],
                     base["customer_id_raw"], base["country_raw"], "f.csv", i + 1, dt.datetime(2011, 1, 1)))
    return spark.createDataFrame(full, STAGING_SCHEMA)


def by_id(df):
    return {r["source_row_id"]: r for r in df.collect()}


def test_typing_of_malformed_values(spark):
    rows = [{"quantity_raw": " 12 "}, {"quantity_raw": "12abc"}, {"quantity_raw": ""}, {"quantity_raw": "-3"},
            {"unit_price_raw": "2,55"}, {"unit_price_raw": " 2.5 "}, {"invoice_date_raw": "09.12.2011 12:50"},
            {"invoice_date_raw": "x"}, {"invoice_date_raw": "31.02.2011 10:00"}, {"customer_id_raw": "  "},
            {"quantity_raw": "12.0"}]
    out = by_id(clean_transactions(staging(spark, rows), rules_df(spark)))
    assert out[1]["quantity"] == 12
    assert out[2]["quantity"] is None and out[3]["quantity"] is None and out[11]["quantity"] is None
    assert out[4]["quantity"] == -3
    assert out[5]["unit_price"] is None
    assert out[6]["unit_price"] == Decimal("2.5000")
    assert str(out[7]["invoice_datetime"]) == "2011-12-09 12:50:00"
    assert out[8]["invoice_datetime"] is None and out[9]["invoice_datetime"] is None
    assert out[10]["customer_id"] is None and out[10]["has_customer"] == 0
    assert out[1]["line_value"] == Decimal("12") * Decimal("2.55")


def test_status_and_movement(spark):
    rows = [{"invoice_no_raw": "C1", "quantity_raw": "-1"}, {"invoice_no_raw": "1", "quantity_raw": "-1"},
            {"invoice_no_raw": "1", "quantity_raw": "0"}, {"invoice_no_raw": "1", "quantity_raw": "5"},
            {"invoice_no_raw": " c2 ", "quantity_raw": "-2"}]
    out = by_id(clean_transactions(staging(spark, rows), rules_df(spark)))
    assert [out[i]["transaction_status"] for i in range(1, 6)] == [
        "Cancellation", "Inventory Adjustment", "Standard Transaction", "Standard Transaction", "Cancellation"]
    assert [out[i]["quantity_movement"] for i in range(1, 5)] == ["Negative", "Negative", "Zero", "Positive"]
    assert out[5]["is_cancellation"] == 1 and out[5]["invoice_no"] == "c2"


def test_categories(spark):
    codes = ["post", " DOT ", "c2", "d", "M", "bank charges", "AMAZONFEE", "cruk", "b", "s",
             "GIFT", "GIFTX", "gift_0001_20", "85123A"]
    out = by_id(clean_transactions(staging(spark, [{"stock_code_raw": c} for c in codes]), rules_df(spark)))
    cats = [out[i]["transaction_category"] for i in range(1, len(codes) + 1)]
    assert cats == ["Shipping", "Shipping", "Shipping", "Discount", "Manual Adjustment", "Bank Charge",
                    "Platform Fee", "Commission", "Accounting Adjustment", "Sample", "Merchandise",
                    "Gift Voucher", "Gift Voucher", "Merchandise"]


def test_duplicates_flagged_not_dropped(spark):
    rows = [{}, {}, {"description_raw": "white heart"}, {"quantity_raw": "7"},
            {"customer_id_raw": "", "invoice_no_raw": "9"}, {"customer_id_raw": " ", "invoice_no_raw": "9"},
            {"description_raw": "WHÍTE HEART", "country_raw": "united kingdom "}]
    out = by_id(clean_transactions(staging(spark, rows), rules_df(spark)))
    assert len(out) == 7
    assert [out[i]["duplicate_rank"] for i in (1, 2, 3, 7)] == [1, 2, 3, 4]
    assert out[4]["duplicate_rank"] == 1
    assert [out[5]["duplicate_rank"], out[6]["duplicate_rank"]] == [1, 2]
    assert out[2]["is_duplicate_candidate"] == 1 and out[1]["is_primary_record"] == 1


def test_large_duplicate_group_is_ranked_exactly(spark):
    # One group of copies holds most rows, as a skewed delivery would have; it is cut
    # across several range partitions.
    rows = [{} for _ in range(300)] + [{"quantity_raw": str(i)} for i in range(1, 50)]
    out = clean_transactions(staging(spark, rows), rules_df(spark))
    ranks = sorted(r["duplicate_rank"] for r in out.filter(F.col("quantity") == 6).collect())
    assert ranks == list(range(1, 302))
    assert out.count() == 349
    others = out.filter(F.col("quantity") != 6).select("duplicate_rank").distinct().collect()
    assert [r[0] for r in others] == [1]
