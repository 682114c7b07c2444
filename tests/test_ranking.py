"""The distributed rank helpers against Spark's window functions (brute force on built rows)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from test_rules import rules_df, staging

from invoicelens.functions.ranking import assign_positions, band_limits, band_of, positions_by_id, rank_within_groups
from invoicelens.operators import cleaning, orders, quality
from invoicelens.operators.cleaning import DUPLICATE_KEYS, classified_lines, rank_copies, with_duplicate_keys
from invoicelens.operators.sales import exact_median


def test_bands_match_percent_ranks_of_a_window(spark):
    rnd = random.Random(7)
    rows = [(i, i % 3 if i else 9, rnd.choice([1, 2, 2, 3, 10, 10, 10]), rnd.randint(-40, 40)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int, a int, b int")  # group 9 has one row
    for groups in ([], ["g"]):
        limits = band_limits(df, groups, {"la": F.col("a"), "lb": -F.col("b")})
        assert limits.count() == (4 if groups else 1)
        joined = df.join(limits, groups) if groups else df.crossJoin(limits)
        want = [F.least(F.lit(5), F.floor(F.percent_rank().over(Window.partitionBy(*groups).orderBy(c)) * 5) + 1)
                for c in (F.col("a"), F.col("b").desc())]
        got = joined.select("id", band_of(F.col("a"), F.col("la")), band_of(-F.col("b"), F.col("lb"))).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, df.select("id", *want).collect()))


def test_bands_of_an_empty_table(spark):
    assert band_limits(spark.createDataFrame([], "a int"), [], {"a": F.col("a")}).collect()[0]["a"] == [None] * 4


def test_positions_by_id_move_no_row(spark):
    rnd = random.Random(5)
    ids = sorted(rnd.sample(range(-3_000, 9_000), 4_000) + [-6_401, -6_400, 20_479, 20_480])
    rows = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    placed = positions_by_id(rows, "id", "p")
    assert {r["id"]: r["p"] for r in placed.collect()} == {i: n for n, i in enumerate(ids, start=1)}
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition") == 1  # that of the rows themselves


def test_positions_by_ids_that_repeat_are_missing_or_lie_far_apart(spark):
    for ids in ([5, 3, 3, 9], [4, None, 2], [1, 5_000, 10_000, 1 << 62]):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        placed = positions_by_id(rows, "id", "p", max_blocks=3).orderBy("p").collect()
        assert [tuple(r) for r in placed] == list(zip(sorted(ids, key=lambda i: (i is not None, i)), range(1, len(ids) + 1)))


def test_positions_and_group_ranks(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 int")
    pos = {r["id"]: r["p"] for r in assign_positions(df, [F.col("id").desc()], "p").collect()}
    assert pos == {i: 400 - i for i in range(400)}
    mine = {r["id"]: r["r"] for r in rank_within_groups(df, ["k1", "k2"], "id", "r").collect()}
    ref = {r["id"]: r["r"] for r in df.select(
        "id", F.row_number().over(Window.partitionBy("k1", "k2").orderBy("id")).alias("r")).collect()}
    assert mine == ref


def test_exact_median(spark):
    for values in ([5.0], [1.0, 2.0], [3.0, 1.0, 2.0, 2.0, 10.0], [4.0, 1.0, 1.0, 9.0]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        s = sorted(values)
        n = len(s)
        expected = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        assert exact_median(df, "v").collect()[0]["median"] == expected


def test_lines_move_once_when_copies_are_ranked(spark):
    rnd = random.Random(5)
    rows = [{"invoice_no_raw": rnd.choice(["1", "2", None]), "description_raw": rnd.choice(["Cafe", "CAF\u00c9", None]),
             "invoice_date_raw": rnd.choice(["1.12.2010 8:26", "x"])} for _ in range(200)]
    lines = with_duplicate_keys(classified_lines(staging(spark, rows), rules_df(spark))).localCheckpoint()
    rank = F.row_number().over(Window.partitionBy(*DUPLICATE_KEYS).orderBy("source_row_id"))
    want = sorted(map(tuple, lines.select("source_row_id", rank).collect()))
    for large in (20, 1_000):  # groups cut into several ranges, or none
        ranked = rank_copies(lines, large)
        assert sorted(map(tuple, ranked.select("source_row_id", "duplicate_rank").collect())) == want
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_only_lines_that_may_repeat_are_moved(spark, monkeypatch):
    rows = [{"quantity_raw": str(i % 180)} for i in range(200)]
    lines = with_duplicate_keys(classified_lines(staging(spark, rows), rules_df(spark))).localCheckpoint()
    hashed = lines.withColumn("copy_hash", F.xxhash64(*DUPLICATE_KEYS))
    hashes = cleaning.repeated_hashes(lines)
    moved = {r.quantity for r in cleaning.with_copy_mark(hashed, hashes).where("may_repeat").collect()}
    assert set(range(20)) <= moved and len(moved) < 30
    monkeypatch.setattr(cleaning, "LISTED", 5)  # more repeated lines than the filter may name
    ranks = {r.source_row_id: r.duplicate_rank for r in rank_copies(lines).collect()}
    assert ranks == {i: 1 if i <= 180 else 2 for i in range(1, 201)}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_copies_are_counted_by_hash_before_their_text_moves(spark):
    found = quality.duplicate_groups(staging(spark, [{}, {}, {"quantity_raw": "7"}]))
    assert "hashpartitioning(copy_hash" in plan_of(found)
    assert [(r.quantity, r.rows) for r in found.collect()] == [(6, 2)]


def test_lines_of_a_document_move_once(spark):
    same = ["0 as date_key", "1L as customer_key", "1L as country_key", "'Standard Transaction' as transaction_status"]
    lines = spark.range(6).selectExpr(
        "'536365' as invoice_no", *same, "id % 2 as item_key", "if(id % 2 = 0, 'Merchandise', 'Shipping') as transaction_category",
        "timestamp_ntz'2010-12-01 08:26:00' as invoice_datetime", "cast(if(id < 2, 0, 3) as decimal(12,4)) as unit_price",
        "2 as quantity", "cast(if(id < 2, 0, 6) as decimal(18,4)) as line_value").localCheckpoint()
    customers = spark.sql("select 1L as customer_key, 12345L as customer_id, 'Customer 12345' as customer_label, 1 as is_identified")
    countries = spark.sql("select 1L as country_key, 'France' as country_name, 0 as is_domestic")
    summary = orders.order_summary(lines, customers, countries)
    assert plan_of(summary).count("hashpartitioning(invoice_no") == 1
    row = summary.collect()[0]
    assert (row.line_count, row.distinct_items, row.paid_units, row.zero_price_units) == (6, 2, 4, 2)
    assert (row.gross_merchandise_sales, row.shipping_value, row.total_document_value) == (12, 12, 24)
