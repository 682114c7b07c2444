"""Building and materialising the model: clean layer, dimensions and fact.

Each layer is written once per run as Parquet under the shared checkpoint folder and
read back, so every downstream job scans compact columnar files instead of recomputing
the duplicate ranking and the dimension builds. Clean layer and fact are stored by month
(see ``plans.months``); the table ``contents`` of a model's folder, written last, lists their
folders. ``publish_version`` then makes the model the one that readers get.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cancellations, cleaning, customers, dimensions, fact, orders, reconcile, segments
from ..session import lookup, materialise, new_work_dir
from ..sources.tables import SourceTables
from .months import MonthlyTable, write_months

CONTENTS_SCHEMA = "table_name string, table_schema string, folders map<string, string>"


@dataclass
class StarModel:
    clean: DataFrame
    dim_item: DataFrame
    dim_customer: DataFrame
    dim_country: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    path: str
    clean_months: MonthlyTable
    fact_months: MonthlyTable
    derived: dict = field(default_factory=dict)

    @property
    def primary(self) -> DataFrame:
        return cleaning.primary(self.clean)

    def fact_items(self) -> DataFrame:
        """Fact rows with the item attributes (the item dimension is broadcast while it fits)."""
        items = self.dim_item.select("item_key", "stock_code", "item_description", "transaction_category",
                                     "is_merchandise")
        return self.fact.join(lookup(items), "item_key")

    def merchandise_fact(self) -> DataFrame:
        return self.fact_items().filter(F.col("is_merchandise") == 1)

    def _derived(self, name: str, build) -> DataFrame:
        """A table derived from the model, written next to it on first use and reused after."""
        return self.derived[name] if name in self.derived else self.store(name, build())

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` next to the model as its derived table ``name``."""
        self.derived[name] = materialise(table, f"{self.path}/{name}")
        return self.derived[name]

    def order_summary(self) -> DataFrame:
        """The document-level order summary (written once per model)."""
        return self._derived("order_summary", lambda: orders.order_summary(
            self.fact_items(), self.dim_customer, self.dim_country))

    def customer_history(self) -> DataFrame:
        """Order dates, order count and net value per customer (written once per model)."""
        return self._derived("customer_history", lambda: customers.customer_history(
            self.merchandise_fact(), self.dim_customer))

    def customer_metrics(self) -> DataFrame:
        """The stored order history with each customer's label and recency."""
        return customers.customer_metrics(self.customer_history(), self.dim_customer, self.dim_date)

    def customer_rfm(self) -> DataFrame:
        """The RFM view of identified customers (written once per model)."""
        return self._derived("customer_rfm", lambda: customers.customer_rfm(self.customer_metrics()))

    def cancellation_origins(self) -> DataFrame:
        """The sale behind each cancelled merchandise line (written once per model)."""
        return self._derived("cancellation_origins", lambda: cancellations.cancellation_origins(
            self.merchandise_fact(), self.dim_customer, f"{self.path}/work/origins"))

    def month_end_customers(self) -> DataFrame:
        """Every customer as they stood at the end of each month (written once per model)."""
        return self._derived("month_end_customers", lambda: segments.month_end_customers(
            self.merchandise_fact(), self.dim_customer, self.dim_date))


def build_model(spark: SparkSession, sources: SourceTables, out_dir: str | None = None) -> StarModel:
    """Staging → clean → four dimensions → fact, each written to ``out_dir`` (a fresh folder by default)."""
    base = out_dir or new_work_dir(spark, "model")
    clean_months = write_months(cleaning.clean_transactions(sources.retail_lines, sources.code_categories,
                                                            f"{base}/work"), f"{base}/clean_transactions")
    clean = clean_months.read(spark)
    d_item = materialise(dimensions.dim_item(clean), f"{base}/dim_item")
    d_customer = materialise(dimensions.dim_customer(clean), f"{base}/dim_customer")
    d_country = materialise(dimensions.dim_country(clean, sources.country_aliases), f"{base}/dim_country")
    d_date = materialise(dimensions.dim_date(clean), f"{base}/dim_date")
    lines = fact.fact_transactions(clean, d_item, d_customer, d_country, d_date)
    return finish_model(spark, base, clean_months, write_months(lines, f"{base}/fact_transactions"))


def finish_model(spark: SparkSession, path: str, clean_months: MonthlyTable, fact_months: MonthlyTable) -> StarModel:
    """List the month folders of a model whose dimensions lie in ``path``, which completes it, and open it."""
    tables = {"clean_transactions": clean_months, "fact_transactions": fact_months}
    rows = [(name, table.schema.json(), table.folders) for name, table in tables.items()]
    spark.createDataFrame(rows, CONTENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/contents")
    return open_model(spark, path)


def open_model(spark: SparkSession, path: str) -> StarModel:
    """Open a complete model: one written by ``build_model`` or merged from another."""
    tables = {row.table_name: MonthlyTable(T.StructType.fromJson(json.loads(row.table_schema)), row.folders)
              for row in spark.read.schema(CONTENTS_SCHEMA).parquet(f"{path}/contents").collect()}
    clean, lines = tables["clean_transactions"], tables["fact_transactions"]
    dims = [spark.read.parquet(f"{path}/{name}") for name in ("dim_item", "dim_customer", "dim_country", "dim_date")]
    return StarModel(clean.read(spark), *dims, lines.read(spark), path, clean, lines)


def publish_version(spark: SparkSession, model: StarModel, root: str) -> None:
    """Make ``model`` the current one of ``root``: a single row is added, so readers see the old or the new model.

    One job at a time may publish to a root.
    """
    row = spark.createDataFrame([(time.time_ns(), model.path)], "version bigint, path string")
    row.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def current_model(spark: SparkSession, root: str) -> StarModel:
    """The model published last to ``root``."""
    versions = spark.read.parquet(f"{root}/versions")
    return open_model(spark, versions.agg(F.max_by("path", "version")).first()[0])


_MODELS: dict[tuple[str, str], tuple[frozenset[str], StarModel]] = {}


def _input_files(spark: SparkSession, base_dir: str) -> frozenset[str]:
    """The files the model is built from; tables written anew have new ones.

    Only names are listed: with a schema given, no file is opened.
    """
    names = ("retail_lines", "code_categories", "country_aliases")
    tables = [spark.read.schema("listed string").parquet(f"{base_dir.rstrip('/')}/{name}.parquet") for name in names]
    return frozenset(file for table in tables for file in table.inputFiles())


def model_for(spark: SparkSession, base_dir: str) -> StarModel:
    """The model of the tables in ``base_dir``, built once per Spark application and set of input files."""
    files, model = _MODELS.get((spark.sparkContext.applicationId, base_dir.rstrip("/")), (None, None))
    if files != _input_files(spark, base_dir):
        model = remember_model(spark, base_dir, build_model(spark, SourceTables.load(spark, base_dir)))
    return model


def remember_model(spark: SparkSession, base_dir: str, model: StarModel) -> StarModel:
    """Let later jobs of this application use ``model`` until the tables in ``base_dir`` change."""
    _MODELS[spark.sparkContext.applicationId, base_dir.rstrip("/")] = _input_files(spark, base_dir), model
    return model


class ModelCheckFailed(RuntimeError):
    """The star schema breaks a key, or doesn't account for every clean row."""


def verify_model(model: StarModel) -> None:
    """Check the written model and report what was found next to it.

    Writes three tables: exclusions (primary clean rows that the fact leaves out, with the
    reason), constraint_report and reconciliation. Raises if a unique or foreign key is
    violated, if a primary clean row is in neither or both of fact and exclusions, or if
    their values differ from the clean layer's by more than 0.01. Other violations, such as
    quantities that can't be read, are only counted.
    """
    excluded = materialise(fact.excluded_lines(model.clean, model.fact), f"{model.path}/exclusions")
    report = materialise(fact.check_constraints(model.dim_item, model.dim_customer, model.dim_country,
                                                model.dim_date, model.fact), f"{model.path}/constraint_report")
    materialise(reconcile.reconcile_clean_fact(model.clean, model.fact), f"{model.path}/reconciliation")
    broken = report.filter((F.col("violations") > 0) & F.col("constraint_name").rlike(r"\.(unique|foreign_key)$"))
    problems = [f"{r['constraint_name']}: {r['violations']} violating rows" for r in broken.collect()]
    covered = fact.coverage_check(model.clean, model.fact, excluded).first()
    if covered["misplaced_rows"]:
        problems.append(f"{covered['misplaced_rows']} rows in neither or both of fact and exclusions")
    if abs(covered["unexplained_value"]) > reconcile.TOLERANCE:
        problems.append(f"a value difference of {covered['unexplained_value']} that the exclusions don't explain")
    if problems:
        raise ModelCheckFailed("star schema checks failed: " + "; ".join(problems))


def build_star_schema(spark: SparkSession, sources: SourceTables, out_dir: str) -> StarModel:
    """The whole model job: write the clean layer, four dimensions and the fact, then verify.

    Every table is written with overwrite into ``out_dir``, so a rerun after a stop
    replaces partial output and yields the same tables. See ``verify_model`` for what
    makes the run fail.
    """
    model = build_model(spark, sources, out_dir)
    verify_model(model)
    return model
