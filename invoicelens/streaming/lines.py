"""Structured Streaming over arriving extract lines: clean lines once, monthly sales kept current.

Lines arrive as a file stream of staging rows. Each micro-batch is typed and classified
with the same column expressions as the batch clean layer, then handled by
``foreachBatch``:

* lines of the batch are ranked among their copies, together with the lines that earlier
  batches emitted in the same invoice months: emitted lines go first, then the smallest row
  id. Only the first copy of a line that wasn't emitted yet is new. Lines whose hash occurs
  once aren't moved for this;
* the new lines are written to ``<sink>/batch_id=<n>/invoice_month=<m>/``. A batch that is
  replayed after a failure overwrites its own folder and ignores it when looking for
  earlier copies, so a restart from the streaming checkpoint emits no line twice;
* optionally, the monthly merchandise measures of the touched months are recomputed from
  the emitted lines and written with dynamic partition overwrite, so the monthly table is
  current after every batch and a replay gives the same values.

A line is emitted on first arrival, so the emitted copy is the one with the smallest row
id when lines arrive in row-id order (the order extracts are loaded in).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.rules import MERCHANDISE
from ..operators.cleaning import CLEAN_COLUMNS, classified_lines, ranked_lines, with_duplicate_keys
from ..operators.sales import month_label, monthly_measures
from ..plans.months import OPEN_MONTHS
from ..session import new_work_dir, setting
from ..sources.tables import STAGING_SCHEMA

MONTH = "invoice_month"
BATCH = "batch_id"

CLEAN_SCHEMA = T.StructType([
    T.StructField("source_row_id", T.LongType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("invoice_datetime", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(12, 4)), T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()), T.StructField("line_value", T.DecimalType(33, 4)),
    T.StructField("is_cancellation", T.IntegerType()), T.StructField("has_customer", T.IntegerType()),
    T.StructField("quantity_movement", T.StringType()), T.StructField("transaction_status", T.StringType()),
    T.StructField("transaction_category", T.StringType()),
])
EMITTED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField(BATCH, T.LongType()),
                                                     T.StructField(MONTH, T.StringType())])
MONTHLY_COLUMNS = ["year_month_label", "gross_merchandise_sales", "merchandise_cancellation_impact",
                   "net_merchandise_sales", "completed_orders", "average_order_value",
                   "cancellation_value_rate_pct"]
MONTHLY_SCHEMA = T.StructType([
    T.StructField("gross_merchandise_sales", T.DecimalType(38, 4)),
    T.StructField("merchandise_cancellation_impact", T.DecimalType(38, 4)),
    T.StructField("net_merchandise_sales", T.DecimalType(38, 4)),
    T.StructField("completed_orders", T.LongType()),
    T.StructField("average_order_value", T.DecimalType(38, 2)),
    T.StructField("cancellation_value_rate_pct", T.DecimalType(38, 2)),
    T.StructField("year_month_label", T.StringType()),
])


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Staging rows arriving as Parquet files in ``folder``, oldest file first."""
    return (spark.readStream.schema(STAGING_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(folder))


def read_or_none(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_emitted(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted clean lines (clean-layer columns), empty before the first batch."""
    emitted = read_or_none(spark, EMITTED_SCHEMA, sink)
    if emitted is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return emitted.select(*CLEAN_COLUMNS)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The monthly merchandise table kept by the stream, one row per month."""
    monthly = read_or_none(spark, MONTHLY_SCHEMA, path)
    if monthly is None:
        monthly = spark.createDataFrame([], MONTHLY_SCHEMA)
    return monthly.select(*MONTHLY_COLUMNS).orderBy("year_month_label")


def _month_filter(months: list) -> F.Column:
    known = [m for m in months if m is not None]
    cond = F.col(MONTH).isin(known) if known else F.lit(False)
    if len(known) < len(months):
        cond = cond | F.col(MONTH).isNull()
    return cond


def monthly_rows(lines: DataFrame) -> DataFrame:
    """Emitted lines as fact rows: a stock code, a country and an invoice time are required."""
    return (lines.filter(F.col("stock_code").isNotNull() & F.col("country").isNotNull() & F.col("invoice_datetime").isNotNull())
            .select("invoice_no", "invoice_datetime", "transaction_status",
                    (F.col("transaction_category") == MERCHANDISE).cast("int").alias("is_merchandise"),
                    F.col("quantity").try_cast("int").alias("quantity"), "unit_price",
                    (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,4)").alias("line_value")))


class LineBatchWriter:
    """The ``foreachBatch`` function of the clean-line stream (see the module docstring)."""

    def __init__(self, sink: str, monthly: str | None = None):
        self.sink = sink.rstrip("/")
        self.monthly = monthly.rstrip("/") if monthly else None
        self.work = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Read several times: kept for the life of this batch only.
        lines = batch.persist()
        try:
            self._write(batch.sparkSession, lines, batch_id)
        finally:
            lines.unpersist()

    def _write(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> None:
        # Names of partitions to read. Years have four digits, so the calendar bounds their number.
        months = [r[0] for r in lines.select(MONTH).distinct().collect()]
        both = lines.withColumn("arrived", F.lit(True))
        earlier = read_or_none(spark, EMITTED_SCHEMA, self.sink)
        if earlier is not None and months:
            seen = earlier.filter((F.col(BATCH) < batch_id) & _month_filter(months)).select(*CLEAN_COLUMNS, MONTH)
            both = both.unionByName(with_duplicate_keys(seen).withColumn("arrived", F.lit(False)))
        self.work = self.work or new_work_dir(spark, "line-batches")
        ranked = ranked_lines(both.withColumn("turn", F.struct("arrived", "source_row_id")), "turn", self.work)
        new = ranked.where("arrived and duplicate_rank = 1").select(*CLEAN_COLUMNS, MONTH)
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS)):
            new.write.mode("overwrite").partitionBy(MONTH).parquet(f"{self.sink}/{BATCH}={batch_id}")
        if self.monthly and months:
            emitted = spark.read.schema(EMITTED_SCHEMA).parquet(self.sink).filter(_month_filter(months))
            self.refresh(emitted, batch_id)

    def refresh(self, emitted: DataFrame, batch_id: int) -> None:
        """Bring what is kept by month up to date: ``emitted`` holds all lines of the months that the batch touched."""
        measures = monthly_measures(monthly_rows(emitted))
        (measures.select(*[f.name for f in MONTHLY_SCHEMA.fields]).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("year_month_label").parquet(self.monthly))


def clean_line_stream(lines: DataFrame, code_categories: DataFrame) -> DataFrame:
    """Typed and classified lines of a staging stream, with their invoice month."""
    return with_duplicate_keys(classified_lines(lines, code_categories)).withColumn(
        MONTH, month_label())


def start_clean_lines(lines: DataFrame, code_categories: DataFrame, sink: str, checkpoint: str,
                      monthly: str | None = None, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that appends each distinct line once to ``sink`` (and keeps ``monthly``)."""
    writer = (clean_line_stream(lines, code_categories).writeStream
              .foreachBatch(LineBatchWriter(sink, monthly))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# DuckDB SQL stating what the streams hold once every line has arrived, over the clean
# layer (``clean``), merchandise fact (``mf``) and calendar (``d_date``) of the shared
# star-schema statements: the primary clean lines, and the monthly merchandise measures.
STREAMED_CLEAN_LINES_SQL = """
SELECT source_row_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id,
       country, line_value, CASE WHEN is_cancel THEN 1 ELSE 0 END AS is_cancellation,
       CASE WHEN customer_id IS NOT NULL THEN 1 ELSE 0 END AS has_customer, quantity_movement, transaction_status,
       transaction_category
FROM clean
WHERE duplicate_rank = 1
"""

STREAMED_MONTHLY_SALES_SQL = """
SELECT year_month_label, gross AS gross_merchandise_sales, impact AS merchandise_cancellation_impact,
       gross + impact AS net_merchandise_sales, orders AS completed_orders,
       round(gross / nullif(orders, 0), 2) AS average_order_value,
       round(abs(impact) * 100 / nullif(gross, 0), 2) AS cancellation_value_rate_pct
FROM (
    SELECT d.year_month_label,
           sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
           sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) AS impact,
           count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0
                               THEN invoice_no END) AS orders
    FROM mf JOIN d_date d USING (date_key) GROUP BY 1) m
"""
