"""Exact global ranks and positions without gathering data into one task.

A plain ``row_number()``/``percent_rank()`` over an unpartitioned window moves every
row into one partition. The helpers here range-partition the data on the sort key
instead, number rows inside each partition, and add per-partition offsets computed
from a table with one row per partition. Hot keys are split across partitions by the
range partitioner, because the order columns include a unique tie-break.

Partition ids are written, with a reliable ``checkpoint()`` or as a table, before offsets are
derived from them, so a recomputed task can never see a different partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialise, new_work_dir

# Ids are noted as bits in blocks of this many 64-bit words (a power of 2). The blocks are broadcast: up to
# MAX_BLOCKS of them, which stand for half a billion ids that follow each other.
WORDS = 16
MAX_BLOCKS = 500_000


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def cumulative_before(df: DataFrame, order: list, weight: str | None, out: str) -> DataFrame:
    """Add ``out`` = Σ weight (or row count) of all rows strictly before each row in ``order``.

    ``order`` must define a total order (include a unique column). The result is exact
    and the work is spread over ``spark.sql.shuffle.partitions`` range partitions.
    """
    cols = _sort_cols(order)
    w_val = F.col(weight) if weight else F.lit(1)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(_num_partitions(df), *cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_w", w_val.cast("bigint")))
    local_w = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local_w), F.lit(0)))
    local = local.checkpoint(eager=True)
    # One row per range partition: a bounded table, safe to order globally and broadcast.
    totals = local.groupBy("_pid").agg(F.sum("_w").alias("_t"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_w", "_local", "_off"))


def assign_positions(df: DataFrame, order: list, out: str) -> DataFrame:
    """Dense 1-based position of each row in the total order ``order`` (surrogate keys).

    Rows move once, into sorted range partitions. A row's place in its partition comes from
    ``monotonically_increasing_id``, which holds the partition in its upper bits and the row's
    number in the lower 33. The placed rows are written as a compressed table, of which the
    offsets read one column.
    """
    cols = _sort_cols(order)
    placed = (df.repartitionByRange(_num_partitions(df), *cols).sortWithinPartitions(*cols)
              .withColumn("_row", F.monotonically_increasing_id()))
    placed = (materialise(placed, f"{new_work_dir(df.sparkSession, 'positions')}/placed")
              .withColumn("_pid", F.shiftright("_row", 33)))
    # One row per range partition.
    offsets = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    number = F.col("_off") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(offsets), "_pid").withColumn(out, number.cast("bigint")).drop("_pid", "_row", "_off")


def positions_by_id(df: DataFrame, key: str, out: str, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Dense 1-based position of each row in the order of its whole number ``key``; ``df`` is read twice.

    Gives the same as ``assign_positions`` without moving a row: the ids that occur are noted as bits,
    and a row counts those up to its own. If ids repeat, are missing or lie far apart, rows are sorted.
    """
    number, word, bit = F.col(key), F.shiftright(key, 6).bitwiseAND(WORDS - 1), F.col(key).bitwiseAND(63).cast("int")
    block = F.shiftright(key, 6 + WORDS.bit_length() - 1)
    names = [f"_word{i}" for i in range(WORDS)]
    noted = [F.coalesce(F.bit_or(F.when(word == i, F.expr("shiftleft(1L, _bit)"))), F.lit(0).cast("bigint")).alias(name)
             for i, name in enumerate(names)]
    blocks = materialise(df.select(key, block.alias("_block"), bit.alias("_bit")).groupBy("_block").agg(
        F.count(F.lit(1)).alias("_rows"), *noted), f"{new_work_dir(df.sparkSession, 'positions')}/blocks")
    unclear = F.col("_block").isNull() | (sum(F.bit_count(name) for name in names) != F.col("_rows"))
    found = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.count_if(unclear).alias("unclear")).first()
    if found.unclear or found.blocks > max_blocks:
        return assign_positions(df, [number.asc()], out)
    before = [F.col("_before")]
    for name in names[:-1]:
        before.append(before[-1] + F.bit_count(name))
    counted = cumulative_before(blocks, ["_block"], "_rows", "_before").select(
        "_block", F.array(*names).alias("_words"), F.array(*before).alias("_before"))
    # Shifted to the left, a word keeps the bits up to the row's own.
    place = F.col("_before")[word] + F.bit_count(F.call_function("shiftleft", F.col("_words")[word], F.lit(63) - bit))
    return (df.withColumn("_block", block).join(F.broadcast(counted), "_block")
            .withColumn(out, place.cast("bigint")).drop("_block", "_words", "_before"))


def rank_within_groups(df: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
    """1-based ``row_number`` of each row inside its key group, ordered by the unique ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(keys).orderBy(order))`` (NULL keys
    compare equal), but a group holding a large share of all rows is cut into many range
    partitions instead of being sorted by one task.
    """
    checkpoint_root(df.sparkSession)
    sort_cols = [F.col(k) for k in keys] + [F.col(order)]
    ranged = df.repartitionByRange(_num_partitions(df), *sort_cols).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(order)))
    local = local.checkpoint(eager=True)
    # One row per (partition, group): a hot group has at most one row per partition.
    counts = local.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(
            Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cond = [local["_pid"] == offsets["_pid"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond, "inner").select(
        local["*"], (offsets["_off"] + local["_local"]).cast("int").alias(out))
    return joined.drop("_pid", "_local")


def band_limits(df: DataFrame, groups: list[str], values: dict[str, Column], bands: int = 5) -> DataFrame:
    """Where the percent-rank bands of each value begin: one row for each group.

    The exact ``percent_rank()`` of a value within its group (ties share a rank, 0 in a group of
    one) is cut into ``bands`` equal bands. Each entry of ``values`` becomes a column that lists
    the smallest value of band 2, 3, ... and above. All values are ranked together on their
    counts, in range partitions, so no group is gathered in one task. Groups should be few, like
    the months of a calendar: their totals are broadcast.
    """
    names = list(values)
    entries = F.array(*[F.struct(F.lit(i).alias("_measure"), values[name].cast("decimal(38,4)").alias("_value"))
                        for i, name in enumerate(names)])
    key = [*groups, "_measure"]
    counts = (df.select(*groups, F.explode(entries).alias("_e")).select(*groups, "_e.*")
              .groupBy(*key, "_value").agg(F.count(F.lit(1)).alias("_cnt")))
    before = cumulative_before(counts, [*key, "_value"], "_cnt", "_before")
    totals = before.groupBy(*key).agg(F.min("_before").alias("_start"), F.sum("_cnt").alias("_n"))
    rank = F.when(F.col("_n") > 1, (F.col("_before") - F.col("_start")).cast("double") / (F.col("_n") - 1)).otherwise(0.0)
    scored = before.join(F.broadcast(totals), key).withColumn("_band", band_score(rank, bands))

    def start(measure: int, band: int) -> Column:
        return F.min(F.when((F.col("_measure") == measure) & (F.col("_band") >= band), F.col("_value")))
    return scored.groupBy(*groups).agg(
        *[F.array(*[start(i, band) for band in range(2, bands + 1)]).alias(name) for i, name in enumerate(names)])


def band_of(value: Column, limits: Column) -> Column:
    """Band 1, 2, ... of a value by the limits that ``band_limits`` found."""
    return (F.size(F.filter(limits, lambda limit: limit <= value)) + 1).cast("int")


def band_score(pr: Column, bands: int = 5) -> Column:
    """Score 1..bands from a percent rank: min(bands, floor(pr * bands) + 1)."""
    return F.least(F.lit(bands), F.floor(pr * F.lit(float(bands))) + F.lit(1)).cast("int")
