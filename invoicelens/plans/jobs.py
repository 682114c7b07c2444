"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds Parquet datasets named ``retail_lines``, ``code_categories``,
``country_aliases``, ``code_watchlist``, ``customer_lookups`` and ``load_manifest``.
Jobs over the star schema share one materialised model per Spark application
(see ``plans.model.model_for``); staging audits read the staging table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (approximate, baskets, bulk_sales, changes, cleaning, cube, customers, dimensions, fact, markets,
                         orders, quality, recommendations, reconcile, retention, sales, segments)
from ..session import materialise, new_work_dir
from ..sources import line_errors
from ..sources import staging as staging_ops
from ..sources.tables import SourceTables, read_staging, read_table
from . import arrivals
from . import model as model_plans
from . import publish, redelivery
from .model import StarModel, model_for


def _stg(spark: SparkSession, base: str) -> DataFrame:
    return read_staging(spark, base)


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "code_categories")


def _m(spark: SparkSession, base: str) -> StarModel:
    return model_for(spark, base)


# Staging load and maintenance

def staging_load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct invoices and lines without a customer id in the staging table."""
    return quality.staging_load_summary(_stg(spark, base))


def resolve_extract_reloads(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the staging rows of the latest load of each extract file as a table of their own.

    The table in ``out_dir`` (a fresh folder by default) is replaced as a whole, so a run
    after a stop holds no file twice.
    """
    target = out_dir or f"{new_work_dir(spark, 'resolved')}/retail_lines"
    return materialise(staging_ops.resolve_extract_reloads(_stg(spark, base)), target)


def manifest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each extract file checked against its delivery manifest."""
    return staging_ops.manifest_reconciliation(_stg(spark, base), read_table(spark, base, "load_manifest"))


def extract_file_errors(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the good lines of arrived files, write the others to a table, and count both per file."""
    target = out_dir or new_work_dir(spark, "arrived")
    lines = read_table(spark, base, "extract_lines")
    checked = line_errors.checked_lines(lines)
    materialise(line_errors.good_lines(checked), f"{target}/staging")
    materialise(line_errors.rejected_lines(checked), f"{target}/rejected_lines")
    return line_errors.extract_file_errors(lines)


# Staging audits

def staging_profile(spark, base):
    return quality.staging_profile(_stg(spark, base))


def anomaly_profile(spark, base):
    return quality.anomaly_profile(_stg(spark, base))


def negative_noncancel_products(spark, base):
    return quality.negative_noncancel_products(_stg(spark, base))


def negative_noncancel_summary(spark, base):
    return quality.negative_noncancel_summary(_stg(spark, base))


def zero_price_types(spark, base):
    return quality.zero_price_types(_stg(spark, base))


def zero_price_identified_products(spark, base):
    return quality.zero_price_identified_products(_stg(spark, base))


def zero_price_invoice_context(spark, base):
    return quality.zero_price_invoice_context(_stg(spark, base))


def duplicate_summary(spark, base):
    return quality.duplicate_summary(_stg(spark, base))


def duplicate_materiality(spark, base):
    return quality.duplicate_materiality(_stg(spark, base))


def staging_value_baseline(spark, base):
    return quality.staging_value_baseline(_stg(spark, base))


def negative_price_rows(spark, base):
    return quality.negative_price_rows(_stg(spark, base))


def watched_code_entries(spark, base):
    return quality.watched_code_entries(_stg(spark, base), read_table(spark, base, "code_watchlist"))


def nonmerch_code_profile(spark, base):
    return quality.nonmerch_code_profile(_stg(spark, base))


def category_profile(spark, base):
    return quality.category_profile(_stg(spark, base), _rules(spark, base))


def type_conversion_checks(spark, base):
    return quality.type_conversion_checks(_stg(spark, base))


def invalid_staging_rows(spark, base, out_dir: str | None = None):
    """Write the quarantine table; the rows stay in staging and in the clean layer as well."""
    target = out_dir or f"{new_work_dir(spark, 'quarantine')}/invalid_staging_rows"
    return materialise(cleaning.invalid_staging_rows(_stg(spark, base)), target)


# Clean layer

def clean_transactions(spark, base):
    return _m(spark, base).clean


def clean_summary(spark, base):
    return cleaning.clean_summary(_m(spark, base).clean)


def clean_baseline(spark, base):
    return cleaning.clean_baseline(_m(spark, base).clean)


def inconsistent_descriptions(spark, base):
    return cleaning.inconsistent_descriptions(_m(spark, base).clean)


def description_variants(spark, base):
    return cleaning.description_variants(_m(spark, base).clean, read_table(spark, base, "code_watchlist"))


def canonical_descriptions(spark, base):
    return cleaning.canonical_descriptions(_m(spark, base).clean)


def item_coverage(spark, base):
    return cleaning.item_coverage(_m(spark, base).clean)


def zero_price_rows_by_treatment(spark, base):
    return cleaning.zero_price_rows_by_treatment(_m(spark, base).clean)


# Star schema

def build_star_schema(spark, base, out_dir: str | None = None):
    """The verified whole-model job; returns the written fact table.

    Writes under ``out_dir`` (a fresh folder under the checkpoint root by default) and
    lets later jobs of the same application reuse the verified model.
    """
    target = out_dir or new_work_dir(spark, "star")
    built = model_plans.build_star_schema(spark, SourceTables.load(spark, base), target)
    model_plans.remember_model(spark, base, built)
    return built.fact


def load_arrived_files(spark, base, out_dir: str | None = None):
    """Take arrived extract files into staging and star schema; what became of each file's lines."""
    target = out_dir or new_work_dir(spark, "arrived-files")
    arrivals.load_arrived_files(spark, _m(spark, base), SourceTables.load(spark, base),
                                read_table(spark, base, "extract_lines"), target)
    return spark.read.parquet(f"{target}/arrived_files")


def replace_redelivered_files(spark, base, out_dir: str | None = None):
    """The fact after every file delivered again has taken the place of its earlier load."""
    target = out_dir or new_work_dir(spark, "redelivered")
    return redelivery.replay_deliveries(spark, SourceTables.load(spark, base), target).fact.drop("transaction_key")


def dim_item(spark, base):
    return _m(spark, base).dim_item


def validate_dim_item(spark, base):
    return dimensions.validate_dim_item(_m(spark, base).dim_item)


def item_orphans(spark, base):
    m = _m(spark, base)
    return dimensions.item_orphans(m.clean, m.dim_item)


def dim_customer(spark, base):
    return _m(spark, base).dim_customer


def validate_dim_customer(spark, base):
    return dimensions.validate_dim_customer(_m(spark, base).dim_customer)


def customer_orphans(spark, base):
    m = _m(spark, base)
    return dimensions.customer_orphans(m.clean, m.dim_customer)


def dim_country(spark, base):
    return _m(spark, base).dim_country


def validate_dim_country(spark, base):
    return dimensions.validate_dim_country(_m(spark, base).dim_country)


def country_orphans(spark, base):
    m = _m(spark, base)
    return dimensions.country_orphans(m.clean, m.dim_country)


def dim_date(spark, base):
    return _m(spark, base).dim_date


def validate_dim_date(spark, base):
    return dimensions.validate_dim_date(_m(spark, base).dim_date)


def date_orphans(spark, base):
    m = _m(spark, base)
    return dimensions.date_orphans(m.clean, m.dim_date)


def fact_transactions(spark, base):
    return _m(spark, base).fact


def validate_fact(spark, base):
    return fact.validate_fact(_m(spark, base).fact)


def check_constraints(spark, base):
    m = _m(spark, base)
    return fact.check_constraints(m.dim_item, m.dim_customer, m.dim_country, m.dim_date, m.fact)


# Sales analysis

def sales_kpis(spark, base):
    return sales.sales_kpis(_m(spark, base).fact_items())


def monthly_trend(spark, base):
    m = _m(spark, base)
    return sales.monthly_trend(m.fact_items(), m.dim_date)


def period_coverage(spark, base):
    return sales.period_coverage(_m(spark, base).dim_date)


def complete_month_ranking(spark, base):
    return sales.complete_month_ranking(monthly_trend(spark, base))


def product_performance(spark, base):
    m = _m(spark, base)
    return sales.product_performance(m.merchandise_fact(), m.dim_item)


def product_cancellation_exposure(spark, base):
    return sales.product_cancellation_exposure(product_performance(spark, base))


def product_lines(spark, base):
    m = _m(spark, base)
    return sales.product_lines(m.fact, m.dim_item, m.dim_customer, m.dim_country,
                               product_cancellation_exposure(spark, base))


def order_value_stats(spark, base):
    return sales.order_value_stats(_m(spark, base).merchandise_fact())


def country_performance(spark, base):
    m = _m(spark, base)
    return sales.country_performance(m.merchandise_fact(), m.dim_country)


def market_split(spark, base):
    return sales.market_split(country_performance(spark, base))


def sales_cube(spark, base, out_dir: str | None = None):
    """Write the merchandise KPIs by month, country and segment, with all totals."""
    m = _m(spark, base)
    target = out_dir or f"{new_work_dir(spark, 'cube')}/sales_cube"
    return materialise(cube.sales_cube(m.fact_items(), m.dim_date, m.dim_country, m.customer_rfm()), target)


def products_bought_together(spark, base):
    return baskets.products_bought_together(_m(spark, base).merchandise_fact())


def cancellation_origins(spark, base):
    """Each cancelled merchandise line with the sale it most likely reverses."""
    return _m(spark, base).cancellation_origins()


def bulk_sale_review(spark, base):
    """Sales of unusually large quantity, with what was cancelled later."""
    m = _m(spark, base)
    return bulk_sales.bulk_sale_review(m.merchandise_fact(), m.dim_customer, m.cancellation_origins())


def market_concentration(spark, base):
    """How far each country's sales rest on few customers and large orders."""
    m = _m(spark, base)
    return markets.market_concentration(m.merchandise_fact(), m.dim_customer, m.dim_country)


def sales_change_drivers(spark, base):
    """Each product's part in the change of net sales between complete months."""
    m = _m(spark, base)
    return changes.sales_change_drivers(m.merchandise_fact(), m.dim_date)


def zero_price_unit_share(spark, base):
    return sales.zero_price_unit_share(_m(spark, base).merchandise_fact())


def active_products(spark, base):
    return sales.active_products(_m(spark, base).merchandise_fact())


def publish_analysis_tables(spark, base, out_dir: str | None = None):
    """Build the model anew and write every analysis table from it; one row per table written."""
    target = out_dir or new_work_dir(spark, "published")
    model = model_plans.build_model(spark, SourceTables.load(spark, base))
    return publish.publish_analysis_tables(spark, model_plans.remember_model(spark, base, model), target)


# Approximate analyses

def approx_monthly_customers(spark, base):
    m = _m(spark, base)
    return approximate.approx_monthly_customers(m.merchandise_fact(), m.dim_customer)


def approx_order_value_quantiles(spark, base):
    return approximate.approx_order_value_quantiles(_m(spark, base).merchandise_fact())


def approx_top_products(spark, base):
    m = _m(spark, base)
    return approximate.approx_top_products(m.merchandise_fact(), m.dim_item)


def approx_rfm_scores(spark, base):
    return approximate.approx_rfm_scores(customer_metrics(spark, base))


# Customers

def customer_metrics(spark, base):
    return _m(spark, base).customer_metrics()


def rfm_scores(spark, base):
    return customers.rfm_scores(customer_metrics(spark, base))


def customer_rfm(spark, base):
    return _m(spark, base).customer_rfm()


def validate_rfm(spark, base):
    return customers.validate_rfm(customer_rfm(spark, base))


def segment_summary(spark, base):
    return customers.segment_summary(customer_rfm(spark, base))


def segment_migration(spark, base):
    """Moves of customers between segments, month by month."""
    m = _m(spark, base)
    return segments.segment_migration(m.month_end_customers(), m.dim_date)


def cohort_retention(spark, base):
    """Orders and net value of the customers won in each month, month by month."""
    m = _m(spark, base)
    return retention.cohort_retention(m.merchandise_fact(), m.customer_history(), m.dim_customer, m.dim_date)


def slowing_customers(spark, base):
    """Each customer's present pause compared with their own ordering rhythm."""
    m = _m(spark, base)
    return retention.slowing_customers(m.customer_rfm(), retention.order_gaps(m.merchandise_fact(), m.dim_customer))


def product_recommendations(spark, base):
    """The ten products that each customer is likeliest to buy next, among those they never bought."""
    m = _m(spark, base)
    return recommendations.next_products(recommendations.purchases(m.merchandise_fact(), m.dim_customer))


def rfm_customer_value(spark, base):
    return customers.rfm_customer_value(customer_rfm(spark, base))


def customer_profile(spark, base):
    m = _m(spark, base)
    return customers.customer_profile(read_table(spark, base, "customer_lookups"), m.dim_customer,
                                      customer_rfm(spark, base), order_summary(spark, base))


# Orders

def order_summary(spark, base):
    return _m(spark, base).order_summary()


def validate_order_summary(spark, base):
    return orders.validate_order_summary(order_summary(spark, base))


def inconsistent_invoices(spark, base):
    return orders.inconsistent_invoices(_m(spark, base).fact)


def orders_by_hour(spark, base):
    return orders.orders_by_hour(order_summary(spark, base))


def orders_by_weekday_hour(spark, base):
    return orders.orders_by_weekday_hour(order_summary(spark, base), _m(spark, base).dim_date)


def orders_by_segment_hour(spark, base):
    return orders.orders_by_segment_hour(order_summary(spark, base), _m(spark, base).dim_date,
                                         customer_rfm(spark, base))


def weekday_coverage(spark, base):
    m = _m(spark, base)
    # The written clean layer holds every staging row with the same typed invoice number
    # and time as the staging audits, so the staging count scans it instead of re-parsing text.
    return orders.weekday_coverage(m.clean, m.clean, m.fact, m.dim_date)


# Reconciliation

def reconcile_clean_fact(spark, base):
    m = _m(spark, base)
    return reconcile.reconcile_clean_fact(m.clean, m.fact)


def reconcile_order_summary(spark, base):
    return reconcile.reconcile_order_summary(_m(spark, base).fact, order_summary(spark, base))


def reconcile_layers(spark, base):
    m = _m(spark, base)
    return reconcile.reconcile_layers(_stg(spark, base), m.clean, m.fact)
