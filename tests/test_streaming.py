import datetime as dt
import os
import tempfile

import pytest

from invoicelens.operators.cleaning import CLEAN_COLUMNS, clean_transactions
from invoicelens.plans.model import build_model
from invoicelens.operators.sales import monthly_measures
from invoicelens.sources.tables import STAGING_SCHEMA, SourceTables, read_table
from invoicelens.streaming import lines as streams
from invoicelens.streaming import orders

T0 = dt.datetime(2011, 1, 4, 1, 0)


def _row(i, inv, code, desc, qty, date, price, cust, country):
    return (i, inv, code, desc, qty, date, price, cust, country, f"feed_{(i - 1) // 4}.csv", i + 1, T0)


# Made-up lines for the test: copies inside one arrival and across arrivals (one differing
# only in case and spacing), a late line of an earlier month, NULL and blank fields, and
# a cancellation.
ROWS = [
    _row(1, "536365", "85123A", "WHITE HANGING", "6", "12.01.2010 08:26", "2.55", "17850", "United Kingdom"),
    _row(2, "536365", "85123A", "WHITE HANGING", "6", "12.01.2010 08:26", "2.55", "17850", "United Kingdom"),
    _row(3, "536366", "22633", None, "6", "12.01.2010 08:28", "1.85", None, "France"),
    _row(4, "C536379", "22633", "HAND WARMER", "-1", "12.01.2010 09:41", "1.85", "14527", "France"),
    _row(5, "536365", "85123A", " white hanging ", "6", "12.01.2010 08:26", "2.55", "17850", "united kingdom"),
    _row(6, "536366", "22633", None, "6", "12.01.2010 08:28", "1.85", None, "France"),
    _row(7, "540001", "POST", "POSTAGE", "1", "01.05.2011 10:00", "18.00", "12583", "France"),
    _row(8, "540002", "22960", "JAM SET", "3", "01.05.2011 10:05", "4.25", "", "EIRE"),
    _row(9, "536399", "22960", "JAM SET", "2", "12.03.2010 11:00", "4.25", "13047", "EIRE"),
    _row(10, "540003", "22961", "JAM JAR", "bad", "01.06.2011 10:00", "1.00", "13047", None),
    _row(11, "540002", "22960", "JAM SET", "3", "01.05.2011 10:05", "4.25", "", "EIRE"),
    _row(12, "540004", "22962", "JAM POT", "4", "01.07.2011 12:00", "0.85", "13047", "EIRE"),
]


@pytest.fixture(scope="module")
def rules(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    return read_table(spark, base, "code_categories"), read_table(spark, base, "country_aliases")


def _arrive(spark, folder, rows, name):
    spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name + ".parquet"))


def _run(spark, arrivals, work, code_categories):
    query = streams.start_clean_lines(streams.read_line_stream(spark, arrivals), code_categories,
                                      f"{work}/clean", f"{work}/ckpt", monthly=f"{work}/monthly",
                                      available_now=True)
    query.awaitTermination()


def test_stream_restart_emits_each_line_once(spark, rules):
    code_categories, country_aliases = rules
    work = tempfile.mkdtemp(prefix="stream-test-")
    arrivals = os.path.join(work, "arrivals")
    os.makedirs(arrivals)
    _arrive(spark, arrivals, ROWS[:4], "a")
    _run(spark, arrivals, work, code_categories)
    _arrive(spark, arrivals, ROWS[4:8], "b")
    _arrive(spark, arrivals, ROWS[8:], "c")
    # A new run from the same checkpoint resumes after the first file.
    _run(spark, arrivals, work, code_categories)

    staging = spark.createDataFrame(ROWS, STAGING_SCHEMA)
    expected = clean_transactions(staging, code_categories, os.path.join(work, "batch")).filter(
        "is_primary_record = 1").select(*CLEAN_COLUMNS)
    got = streams.read_emitted(spark, f"{work}/clean")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(r["source_row_id"] for r in got.collect()) == [1, 3, 4, 7, 8, 9, 10, 12]

    model = build_model(spark, SourceTables(staging, code_categories, country_aliases), os.path.join(work, "m"))
    ref = monthly_measures(model.merchandise_fact())
    monthly = streams.read_monthly(spark, f"{work}/monthly")
    assert sorted(monthly.collect()) == sorted(ref.select(*monthly.columns).collect())
    assert [r["year_month_label"] for r in monthly.collect()] == ["2010-01", "2010-03", "2011-05", "2011-07"]


def test_replayed_batch_changes_nothing(spark, rules):
    code_categories, _ = rules
    work = tempfile.mkdtemp(prefix="stream-replay-")
    writer = streams.LineBatchWriter(f"{work}/clean", f"{work}/monthly")
    first = streams.clean_line_stream(spark.createDataFrame(ROWS[:6], STAGING_SCHEMA), code_categories)
    second = streams.clean_line_stream(spark.createDataFrame(ROWS[6:], STAGING_SCHEMA), code_categories)
    writer(first, 0)
    writer(second, 1)
    once = sorted(streams.read_emitted(spark, f"{work}/clean").collect())
    months_once = sorted(streams.read_monthly(spark, f"{work}/monthly").collect())
    writer(second, 1)
    assert sorted(streams.read_emitted(spark, f"{work}/clean").collect()) == once
    assert sorted(streams.read_monthly(spark, f"{work}/monthly").collect()) == months_once


@pytest.mark.parametrize("cuts", [[12], [5, 12], [1, 3, 4, 9, 12]])
def test_order_timing_doesnt_depend_on_batches(spark, rules, cuts):
    code_categories, _ = rules
    # Made-up lines: 540002 comes twice, and an earlier minute of it arrives late and moves it to hour 9.
    rows = [r[:5] + (r[5].replace("01.05.2011", "05.01.2011"),) + r[6:] for r in ROWS[:9] + ROWS[10:]]
    rows.append(_row(13, "540002", "POST", "POSTAGE", "1", "05.01.2011 9:59", "2.00", None, "eire"))
    work = tempfile.mkdtemp(prefix="timing-test-")
    os.makedirs(f"{work}/arrivals")
    start = 0
    for n, end in enumerate(cuts):
        _arrive(spark, f"{work}/arrivals", rows[start:end], f"part{n}")
        start = end
        # Each part is read by a query of its own that goes on from the checkpoint.
        orders.start_order_timing(streams.read_line_stream(spark, f"{work}/arrivals"), code_categories,
                                  f"{work}/grid", f"{work}/checkpoint").awaitTermination()
    # What came before lies in tables by month, not in a state that holds every line and invoice.
    assert not os.path.exists(f"{work}/checkpoint/state")
    got = [tuple(r) for r in orders.read_order_timing(spark, f"{work}/grid").collect()]
    # 12.01.2010 was a Tuesday, 12.03.2010 a Friday, 05.01.2011 a Wednesday.
    assert got == [(2, "Tuesday", 8, 2, 1), (3, "Wednesday", 9, 1, 0), (5, "Friday", 11, 1, 0), (5, "Friday", 12, 1, 0)]
