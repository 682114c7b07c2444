"""What each customer is likely to buy next, from what customers with the same products bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import is_standard
from ..functions.ranking import assign_positions
from ..session import materialise, new_work_dir
from .customers import identified_rows

# Companions of a product that count when customers are scored.
COMPANIONS = 100
# Added to a product's buyers, so that a product few people bought says little about others.
DOUBT = 10
# Scores are summed in whole units, so that the order of the sum can't change a result.
UNIT = 1_000_000_000
# Products with most buyers whose pairs are counted as a matrix: 128 MB for each task.
DENSE = 4_096
# Customers multiplied at a time, and purchases from which another task shares the work.
BASKETS = 1_024
PURCHASES = 200_000


def purchases(merch_fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Each product that an identified customer paid for, once: customer_id, stock_code."""
    paid = identified_rows(merch_fact, d_customer).where(is_standard() & (F.col("line_value") > 0))
    bought = paid.groupBy("customer_key", "stock_code").agg(F.max(F.col("invoice_no").isNotNull()).alias("_invoiced"))
    invoiced = bought.where("_invoiced").select("customer_key").distinct()
    return (bought.join(invoiced, "customer_key", "left_semi")
            .join(d_customer.select("customer_key", "customer_id"), "customer_key").select("customer_id", "stock_code"))


def pair_counts(baskets: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every two of the products 1 to ``size`` that share baskets, and how many: the lower number first.

    Each batch lists baskets in its column ``numbers``. Their products are counted as a matrix of
    ``size`` rows and columns, whatever the number of baskets.
    """
    shared = np.zeros((size, size), np.int64)
    for batch in baskets:
        for start in range(0, batch.num_rows, BASKETS):
            lists = batch.column("numbers").slice(start, BASKETS)
            held = np.zeros((len(lists), size), np.float32)
            held[np.repeat(np.arange(len(lists)), lists.value_lengths()), lists.flatten().to_numpy() - 1] = 1
            shared += (held.T @ held).astype(np.int64)
    for product in range(size - 1):
        counts = shared[product, product + 1:]
        others = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), product + 1)), pa.array(others + product + 2),
                                          pa.array(counts[others])], ["number", "other", "shared"])


def shared_buyers(bought: DataFrame, n_products: int, dense: int = DENSE) -> DataFrame:
    """Every two products with a common buyer, in both directions, and how many buyers they share.

    ``bought`` holds customer_id and the product's number, 1 for the product with most buyers. Pairs
    of the first ``dense`` products are counted as matrices, since these have most of the pairs. Pairs
    with a product beyond them are joined.
    """
    size = min(n_products, dense)
    tasks = min(bought.sparkSession.sparkContext.defaultParallelism, 1 + bought.count() // PURCHASES)
    baskets = (bought.where(F.col("number") <= size).repartition(tasks, "customer_id")
               .groupBy("customer_id").agg(F.collect_list("number").alias("numbers")).select("numbers"))
    pairs = baskets.mapInArrow(lambda batches: pair_counts(batches, size), "number long, other long, shared long")
    if n_products > dense:
        rare = bought.where(F.col("number") > dense).withColumnRenamed("number", "other")
        pairs = pairs.unionByName(bought.join(rare, "customer_id").where("number < other")
                                  .select("number", "other", F.lit(1).cast("long").alias("shared")))
    pairs = pairs.groupBy("number", "other").agg(F.sum("shared").alias("shared"))
    return pairs.select(F.explode(F.array(F.struct("number", "other", "shared"),
                                          F.struct(F.col("other").alias("number"), F.col("number").alias("other"), "shared")))
                        .alias("pair")).select("pair.*")


def assortments(bought: DataFrame, products: DataFrame, work: str) -> DataFrame:
    """The products with the column ``assortment``: the same for two products that a chain of common buyers joins.

    Each product takes the smallest code that its buyers bought, then the code which that one has
    taken, until nothing changes.
    """
    labels = products.withColumn("assortment", F.col("stock_code"))
    step, changed = 0, True
    while changed:
        seen = bought.join(labels.select("stock_code", "assortment"), "stock_code")
        least = seen.groupBy("customer_id").agg(F.min("assortment").alias("near"))
        nearest = bought.join(least, "customer_id").groupBy("stock_code").agg(F.min("near").alias("near"))
        further = labels.select(F.col("stock_code").alias("near"), F.col("assortment").alias("far"))
        taken = F.least("near", "far")
        moved = (labels.join(nearest, "stock_code").join(further, "near")
                 .select(*products.columns, taken.alias("assortment"), (taken != F.col("assortment")).alias("moved")))
        moved = materialise(moved, f"{work}/assortments-{step}")
        changed = not moved.where("moved").isEmpty()
        labels, step = moved.drop("moved"), step + 1
    return labels


def likely_products(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Products a customer hasn't bought that buyers of their products have: customer_id, number, units.

    A product's companions are those that most of its buyers bought as well. A customer's score for
    a companion is the mean of these shares over all that they bought. The purchases of a customer are
    brought together first, so the many companions of their products aren't moved.
    """
    share = (F.col("shared") * F.lit(UNIT) / (F.col("buyers") + DOUBT)).cast("long")
    best = Window.partitionBy("number").orderBy(F.col("shared").desc(), "other_code")
    codes = products.select(F.col("number").alias("other"), F.col("stock_code").alias("other_code"))
    companions = (shared_buyers(bought, products.count()).join(codes, "other").withColumn("place", F.row_number().over(best))
                  .where(F.col("place") <= COMPANIONS).join(products, "number")
                  .select("number", "other", share.alias("units"), F.lit(False).alias("own")))
    # A product is listed with its companions, which marks it as bought.
    itself = products.select("number", F.col("number").alias("other"), F.lit(0).cast("long").alias("units"), F.lit(True).alias("own"))
    lists = companions.unionByName(itself).groupBy("number").agg(F.collect_list(F.struct("other", "units", "own")).alias("listed"))
    parts = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (bought.repartition(parts, "customer_id").join(F.broadcast(lists), "number")
            .select("customer_id", F.explode("listed").alias("listed"))
            .groupBy("customer_id", F.col("listed.other").alias("number"))
            .agg(F.sum("listed.units").alias("units"), F.max("listed.own").alias("own")).where("not own").drop("own"))


def popular_products(short: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Most bought products for each customer of ``short``: first of their own assortment (tier 1), then of all (tier 2).

    The lists reach as far as the customer's own purchases plus ``count``, so enough new products are
    among them if there are any.
    """
    tiers = F.explode(F.array(F.struct(F.lit(1).alias("tier"), "assortment"),
                              F.struct(F.lit(2).alias("tier"), F.lit("").alias("assortment"))))
    listed = products.select("stock_code", "buyers", tiers.alias("list")).select("stock_code", "buyers", "list.*")
    placed = assign_positions(listed, ["tier", "assortment", F.col("buyers").desc(), "stock_code"], "position")
    ends = placed.groupBy("tier", "assortment").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    reach = F.least("last", F.col("first") + F.col("n_bought") + count - 1)
    wanted = (short.select("customer_id", "n_bought", tiers.alias("list")).select("customer_id", "n_bought", "list.*")
              .join(ends, ["tier", "assortment"]).select("customer_id", F.explode(F.sequence("first", reach)).alias("position")))
    return wanted.join(placed, "position").select("customer_id", "stock_code", "tier", "buyers")


def next_products(bought: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` products that each customer is likeliest to buy next, among those they never bought.

    ``bought`` holds each product of a customer once (customer_id, stock_code). Where companions of
    their products don't fill the list, the most bought products follow with score 0: those of the
    customer's assortment first, then all others. A list is shorter only if no more products exist.
    Equal scores go by number of buyers, then by code.
    """
    work = new_work_dir(bought.sparkSession, "recommendations")
    bought = materialise(bought, f"{work}/bought")
    counted = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    products = assortments(bought, assign_positions(counted, [F.col("buyers").desc(), "stock_code"], "number"), work)
    numbered = materialise(bought.join(products, "stock_code").select("customer_id", "number"), f"{work}/numbered")
    customers = (bought.join(products, "stock_code").groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("n_bought"), F.min("assortment").alias("assortment")))

    order = [F.col("tier"), F.col("units").desc(), F.col("buyers").desc(), F.col("stock_code")]
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))
    # Numbers follow buyers and code, so they settle equal scores.
    likeliest = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("units").desc(), "number"))
    likely = (likely_products(numbered, products).withColumn("place", likeliest).where(F.col("place") <= count)
              .join(products, "number").select("customer_id", "stock_code", "units", "buyers", F.lit(0).alias("tier")))
    likely = materialise(likely, f"{work}/likely")

    full = likely.groupBy("customer_id").count().where(F.col("count") == count)
    short = customers.join(full, "customer_id", "left_anti")
    more = (popular_products(short, products, count).join(bought, ["customer_id", "stock_code"], "left_anti")
            .groupBy("customer_id", "stock_code").agg(F.min("tier").alias("tier"), F.first("buyers").alias("buyers"))
            .join(likely, ["customer_id", "stock_code"], "left_anti").withColumn("units", F.lit(0).cast("long")))
    return (likely.unionByName(more).withColumn("recommendation_rank", place).where(F.col("recommendation_rank") <= count)
            .join(customers, "customer_id")
            .select("customer_id", "recommendation_rank", "stock_code",
                    (F.col("units") / F.lit(float(UNIT)) / F.col("n_bought")).alias("score")))
