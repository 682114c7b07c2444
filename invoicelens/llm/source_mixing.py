"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs come first: as often as its documents fit
the budget, all are taken. The rest is filled by a weighted sample: every document draws an
exponential key scaled by its quality weight, keys are sorted within the source, and the
prefix of documents that fits the rest is taken once more. Where the next document is too
long, it is skipped, and the order goes on with those that still fit until none does.

The sort is spread: keys fall into cells, sums per cell give each cell its offset, and only
documents of one cell are ordered by one task. What is decided is one last key per source,
so documents need not be joined by their ids to learn how often they are taken.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_or_empty, word_count, written

CELLS = 4096
SHARES = 64
SOURCE_WEIGHTS = (5, 2, 1)


def letter_share(text: Column) -> Column:
    """Share of characters that aren't ASCII punctuation, squared: junk draws later keys."""
    n = F.length(text)
    return F.when(n > 0, F.pow(F.length(F.regexp_replace(text, r"\p{Punct}+", "")) / n, F.lit(2.0))).otherwise(0.0)


def _draw(text: Column, doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key with rate ``weight``, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11)
    return -F.log((bits + 0.5) / F.lit(2.0 ** 53)) / F.greatest(weight, F.lit(0.01))


def _cell(key: Column) -> Column:
    """Cells split the keys in their own order."""
    return F.floor((1 - F.exp(-key)) * CELLS)


def source_targets(sizes: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """Budget of each source. ``sizes`` has one row per source: source_key, source_size.

    Sources in code-point order, a missing one last, weigh 5, 2, 1 and so on again. They
    share ``total_share`` times all words by weight, no source more than ``most_epochs``
    times its size; what such a source can't take is shared again among the others.
    """
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    # These windows order one row per source.
    ranked = sizes.withColumn("weight", F.get(weights, F.pmod(
        F.row_number().over(Window.orderBy("source_key")) - 1, F.lit(len(SOURCE_WEIGHTS)))))
    ranked = ranked.withColumn("cap", F.col("source_size") * most_epochs)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    ranked = (ranked.withColumn("budget", F.sum("source_size").over(everything) * total_share)
              .withColumn("caps", F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("open", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("full", F.col("cap") / F.col("weight") * F.col("open") + F.coalesce("caps", F.lit(0.0))
                          <= F.col("budget")))
    level = ((F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return ranked.select("source_key", "source_size",
                         F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _fill(table: pa.Table) -> pa.Table:
    """Keys of the documents of one source that fill its gap, taken in key order if they fit."""
    table = table.sort_by("key")
    gap, keys = table["gap"][0].as_py(), []
    for key, size in zip(table["key"].to_pylist(), table["size"].to_pylist()):
        if size <= gap:
            keys.append(key)
            gap -= size
    return pa.table({"source_key": table["source_key"].slice(0, 1), "filler_keys": pa.array([keys], pa.list_(pa.float64()))})


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                quality: Column | None = None, total_share: float = 1.5, most_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns the rows of ``docs`` with one more column ``mix``, a struct of size (words),
    source_size, target (both of the source) and copies; a column of that name is replaced.
    ``quality`` weighs documents within their source; by default it is the share of
    characters that aren't punctuation. Each source's taken words stay below its target by
    less than the smallest document that isn't taken again.

    NULL text has no words. Documents without a source form one source. Rows that repeat
    id and text share their fate. An empty table gives no rows.
    """
    body = text_or_empty(text)
    weight = letter_share(body) if quality is None else F.coalesce(quality, F.lit(0.0))
    # A missing source sorts after all others and is equal to itself.
    # The rows travel as one column, so that their names can't clash with those used here.
    marked = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).isNull().alias("missing"), F.coalesce(F.col(source), F.lit("")).alias("name")).alias("source_key"),
        F.struct(word_count(F.col(text)).alias("size"), _draw(body, F.col(doc_id), weight, seed).alias("key")).alias("mix"))
    drawn = written(marked.select("source_key", F.col("mix.size").alias("size"), F.col("mix.key").alias("key")),
                    "mix-keys").withColumn("cell", _cell(F.col("key")))
    cells = drawn.groupBy("source_key", "cell").agg(F.sum("size").alias("in_cell"))
    offsets = cells.withColumn("before", F.sum("in_cell").over(Window.partitionBy("source_key").orderBy("cell"))
                               - F.col("in_cell"))
    sizes = cells.groupBy("source_key").agg(F.sum("in_cell").alias("source_size"))
    plan = source_targets(sizes, total_share, most_epochs)
    plan = (plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                            .otherwise(0))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    # Only the cell in which a source's rest runs out has to be ordered.
    edge = (offsets.join(plan.select("source_key", "rest"), "source_key")
            .where("before <= rest and rest > 0").groupBy("source_key", "rest")
            .agg(F.max(F.struct("cell", "before")).alias("at"))
            .select("source_key", "rest", "at.cell", "at.before"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source_key", "cell").orderBy("key"))
    last = (drawn.join(edge, ["source_key", "cell"]).withColumn("reached", reached)
            .groupBy("source_key", "cell", "before", "rest")
            .agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.struct("key", "reached"))).alias("last"))
            .select("source_key", "cell", F.col("last.key").alias("last_key"),
                    (F.col("rest") - F.coalesce("last.reached", "before")).alias("gap")))
    taken = (_cell(F.col("key")) < F.col("cell")) | (F.col("key") <= F.coalesce("last_key", F.lit(-1.0)))
    # The next document is too large for what is left; others fill it. Of equally large ones the first are
    # taken, so no more of a size than fit together can be among them. Shares narrow down large sources first;
    # they are dealt out anew, since the join may have put a whole source in one task.
    filler = (drawn.drop("cell").join(last, "source_key").where(~taken & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
              .withColumn("share", F.pmod(F.xxhash64("key"), F.lit(SHARES))).repartition("source_key", "share")
              .groupBy("source_key", "share", "gap", "key").agg(F.sum("size").alias("size")))
    for group in (["source_key", "size", "share"], ["source_key", "size"]):
        nth = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        filler = filler.withColumn("nth", nth).where(F.col("nth") * F.col("size") <= F.col("gap"))
    filler = (filler.select("source_key", "gap", "key", "size").groupBy("source_key")
              .applyInArrow(_fill, "source_key struct<missing:boolean,name:string>, filler_keys array<double>"))
    plan = written(plan.join(last, "source_key", "left").join(filler, "source_key", "left")
                   .select("source_key", "source_size", "target", "epochs", "cell", "last_key", "filler_keys"), "mix-plan")
    key = F.col("mix.key")
    again = (_cell(key) < F.col("cell")) | (key <= F.col("last_key")) | F.array_contains("filler_keys", key)
    copies = F.col("epochs") + F.coalesce(again, F.lit(False)).cast("long")
    return (marked.join(plan, "source_key")
            .withColumn("mix", F.struct("mix.size", "source_size", "target", copies.alias("copies")))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "mix"], "mix"))
