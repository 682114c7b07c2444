"""Structured Streaming of order timing: orders per weekday and hour, current after every batch.

The lines that can count for an order are written once each, by month, as ``LineBatchWriter`` does: a
line that repeats an earlier one changes nothing, whenever it arrives. All lines of an order document
share a day, so the documents of the months that a batch touches are put together anew from them.
The grid follows from the documents, which are few next to the lines.

Folders of a batch are named by its id. A batch that is replayed after a failure writes the same
lines, documents and grid again, so a restart counts no order twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.rules import MERCHANDISE, STANDARD
from ..functions.text import fold
from ..operators.orders import weekday_names
from .lines import BATCH, MONTH, LineBatchWriter, clean_line_stream, read_or_none

CELL = ["day_of_week_number", "invoice_hour"]
GRID = f"day_of_week_number int, invoice_hour int, orders long, {BATCH} long"
DOCUMENTS = f"invoice_no string, day_of_week_number int, invoice_hour int, is_order boolean, {MONTH} string"


def order_lines(lines: DataFrame, code_categories: DataFrame) -> DataFrame:
    """Standard lines of a staging stream that count for an order document."""
    return clean_line_stream(lines, code_categories).where(
        (F.col("transaction_status") == STANDARD) & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
        & F.col("country").isNotNull() & F.col("invoice_datetime").isNotNull())


def order_documents(lines: DataFrame) -> DataFrame:
    """Weekday and earliest hour of each document, and whether it is an order: one with merchandise sales."""
    day = F.to_date("invoice_datetime")
    value = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,4)")
    documents = lines.groupBy("invoice_no", MONTH, day.alias("_day"), "customer_id", fold("country").alias("_k_country")).agg(
        F.min("invoice_datetime").alias("_first"),
        F.sum(F.when(F.col("transaction_category") == MERCHANDISE, value)).alias("_sales"))
    return documents.select("invoice_no", (F.weekday("_day") + 1).cast("int").alias("day_of_week_number"),
                            F.hour("_first").cast("int").alias("invoice_hour"),
                            F.coalesce(F.col("_sales") > 0, F.lit(False)).alias("is_order"), MONTH)


class OrderTimingWriter(LineBatchWriter):
    """The ``foreachBatch`` function of the order stream: lines, documents by month and one grid for each batch."""

    def __init__(self, grid: str):
        super().__init__(f"{grid}/lines", f"{grid}/documents")
        self.grids = f"{grid}/grids"

    def refresh(self, emitted: DataFrame, batch_id: int) -> None:
        # Documents that aren't orders are written too, so that each touched month is replaced.
        (order_documents(emitted).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(MONTH).parquet(self.monthly))
        documents = emitted.sparkSession.read.schema(DOCUMENTS).parquet(self.monthly)
        # Cells without orders stay, so that no grid is empty.
        orders = documents.groupBy(*CELL).agg(F.count_distinct(F.when(F.col("is_order"), F.col("invoice_no"))).alias("orders"))
        orders.coalesce(1).write.mode("overwrite").parquet(f"{self.grids}/{BATCH}={batch_id}")  # 168 rows at most


def latest_grid(spark: SparkSession, grid: str) -> DataFrame:
    """The grid written last: orders per weekday and hour."""
    grids = read_or_none(spark, GRID, f"{grid}/grids")
    if grids is None:
        return spark.createDataFrame([], GRID).drop(BATCH)
    last = grids.agg(F.max(BATCH)).first()[0]
    return grids.where(F.col(BATCH) == F.lit(last)).drop(BATCH)


def start_order_timing(lines: DataFrame, code_categories: DataFrame, grid: str, checkpoint: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the grid in the folder ``grid``; by default it ends once all lines are read."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (order_lines(lines, code_categories).writeStream.foreachBatch(OrderTimingWriter(grid))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_order_timing(spark: SparkSession, grid: str) -> DataFrame:
    """Orders per weekday and hour as of the last batch; ``is_busiest`` marks the top cells."""
    top = F.max("orders").over(Window.partitionBy())
    return (latest_grid(spark, grid).where("orders > 0").join(weekday_names(spark), "day_of_week_number")
            .select("day_of_week_number", "day_name", "invoice_hour", "orders",
                    (F.col("orders") == top).cast("int").alias("is_busiest"))
            .orderBy(*CELL))
