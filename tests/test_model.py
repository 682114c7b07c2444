"""The whole-model job on small tables made up here: what it accepts, excludes and reports."""

import pytest
from test_rules import rules_df, staging

from invoicelens.operators import fact
from invoicelens.plans import jobs, model
from invoicelens.session import setting


def write_tables(spark, folder, rows):
    staging(spark, rows).write.mode("append").parquet(f"{folder}/retail_lines.parquet")
    rules_df(spark).write.mode("ignore").parquet(f"{folder}/code_categories.parquet")
    spark.createDataFrame([("EIRE", "Ireland", 0), ("United Kingdom", "United Kingdom", 1)],
                          "source_country string, country_name string, is_domestic int"
                          ).write.mode("ignore").parquet(f"{folder}/country_aliases.parquet")


def test_excluded_and_unreadable_lines_are_reported(spark, tmp_path):
    rows = [{}, {"quantity_raw": "3000000000"}, {"quantity_raw": "x"}, {"invoice_date_raw": "31.02.2011 9:00"},
            {"stock_code_raw": "POST", "unit_price_raw": "18"}]
    write_tables(spark, tmp_path, rows)
    lines = jobs.build_star_schema(spark, str(tmp_path), f"{tmp_path}/model")
    assert sorted((r.source_row_id, r.quantity) for r in lines.collect()) == [(1, 6), (2, None), (3, None), (5, 6)]

    def table(name):
        return spark.read.parquet(f"{tmp_path}/model/{name}")
    excluded = {r.source_row_id: r.reason for r in table("exclusions").collect()}
    assert excluded == {4: "no invoice time"}
    counts = {r.constraint_name: r.violations for r in table("constraint_report").collect()}
    assert counts["fact_transactions.quantity.not_null"] == 2 and counts["fact_transactions.source_row_id.unique"] == 0
    assert table("reconciliation").first()["reconciliation_status"] == "FAIL"

    built = model.open_model(spark, f"{tmp_path}/model")
    built.fact = built.fact.union(built.fact.where("source_row_id = 1"))
    built.path = f"{tmp_path}/broken"
    with pytest.raises(model.ModelCheckFailed, match="source_row_id.unique"):
        model.verify_model(built)


def test_lines_stay_in_place_when_dimensions_outgrow_the_broadcast_size(spark, tmp_path):
    write_tables(spark, tmp_path, [{}, {"invoice_no_raw": "536999"}])
    built = model.model_for(spark, str(tmp_path))
    # No table is small enough for Spark to broadcast it unasked.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        keyed = fact.keyed_lines(built.clean, built.dim_item, built.dim_customer, built.dim_country, built.dim_date)
        assert keyed.count() == 2
        for lines in (keyed, built.fact_items()):
            plan = lines._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_new_lines_reach_model_and_published_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [{}])
    assert jobs.validate_fact(spark, str(tmp_path)).first()["fact_rows"] == 1
    staging(spark, [{}, {"invoice_no_raw": "536999"}]).where("raw_row_id = 2").write.mode("append").parquet(
        f"{tmp_path}/retail_lines.parquet")
    assert jobs.validate_fact(spark, str(tmp_path)).first()["fact_rows"] == 2
    written = {r.table_name: r for r in jobs.publish_analysis_tables(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert written["order_summary"].rows_written == 2
    assert spark.read.parquet(written["sales_kpis"].path).first()["completed_orders"] == 2
    quarantined = jobs.invalid_staging_rows(spark, str(tmp_path), f"{tmp_path}/quarantine")
    assert quarantined.count() == 0 == spark.read.parquet(f"{tmp_path}/quarantine").count()
