"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table projects every vector on a few random directions and cuts each into cells of equal
width; the cells of a vector name its bucket. A neighbour of a query may lie across a cell
edge, so the query visits further buckets in the order of their estimated chance to hold a
neighbour, until the chances of those visited add up to the wanted share. Candidates of all
tables are ranked by exact distance. Larger tables get smaller buckets, as long as a bounded
number of them makes up that share; a query that would need more is compared with all rows.

Buckets lie on shelves, named by their first cells, and long shelves are cut into parts of
bounded size. A query is sent once to each part that holds buckets it visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

TABLES = 4
SAMPLE = 2000
SHELF_CELLS = 3
PART_ROWS = 20_000
MOST_BUCKETS = 4096
MOST_CELLS = 31  # two bits each in a bucket's code
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Hashing:
    """Directions, offsets and cell widths of all tables, and the reach of a neighbour."""

    directions: np.ndarray  # tables x projections x dimensions
    offsets: np.ndarray
    widths: np.ndarray
    reach: float
    wanted: float

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.directions[table].T + self.offsets[table]) / self.widths[table]

    @staticmethod
    def codes(cells: np.ndarray) -> np.ndarray:
        """Cells as one number, two bits each; outer cells hold all that lies beyond."""
        shifts = 2 * np.arange(cells.shape[-1])[::-1]
        return ((np.clip(cells, -2, 1) + 2).astype(np.int64) << shifts).sum(axis=-1)

    def visits(self, vector: np.ndarray, table: int) -> np.ndarray:
        """Codes of the buckets to visit, likeliest first; none if too few of them can be listed."""
        place = self.places(vector[None], table)[0]
        # How far apart a query and a neighbour at that reach lie on each direction, in cells.
        length = np.linalg.norm(self.directions[table], axis=1) / math.sqrt(len(vector))
        spread = self.reach * length / self.widths[table]
        edges = np.array([-np.inf, -1.0, 0.0, 1.0, np.inf])
        below = np.array([[0.5 * (1 + math.erf((e - p) / s / math.sqrt(2))) for e in edges]
                          for p, s in zip(place, spread)])
        chance, code = np.ones(1), np.zeros(1, dtype=np.int64)
        for cell_chances in np.diff(below, axis=1):
            chance = (chance[:, None] * cell_chances).reshape(-1)
            code = (code[:, None] * 4 + np.arange(4)).reshape(-1)
            if len(chance) > MOST_BUCKETS:
                best = np.argpartition(-chance, MOST_BUCKETS)[:MOST_BUCKETS]
                chance, code = chance[best], code[best]
        order = np.argsort(-chance, kind="stable")
        count = np.searchsorted(np.cumsum(chance[order]), self.wanted) + 1
        return code[order[:count]] if count <= len(order) else code[:0]

    def first_cells(self, projections: int) -> Hashing:
        """The same tables with fewer cells for each vector, hence larger buckets."""
        return replace(self, directions=self.directions[:, :projections], offsets=self.offsets[:, :projections],
                       widths=self.widths[:, :projections])

    def reaches(self, vectors: np.ndarray) -> bool:
        """Whether all but a hundredth of the vectors get the buckets that they have to visit."""
        tables = len(self.directions)
        return sum(len(self.visits(v, i % tables)) == 0 for i, v in enumerate(vectors)) <= len(vectors) // 100


def fit_hashing(sample: np.ndarray, rows: int, recall: float, tables: int = TABLES, seed: int = 11) -> Hashing:
    """Choose directions at random, widths from the spread of a sample, more cells for more rows."""
    rng = np.random.default_rng(seed)
    projections = int(np.clip(math.log2(max(rows, 8) / 4), 1, MOST_CELLS))
    directions = rng.standard_normal((tables, projections, sample.shape[1]))
    spots = np.einsum("nd,tpd->tpn", sample, directions)
    widths = np.maximum(2.8 * spots.std(axis=2), 1e-12)
    offsets = rng.uniform(-0.5, 0.5, widths.shape) * widths - spots.mean(axis=2)
    near = []
    for query in sample[:100]:
        distance = np.sort(np.sqrt(((sample - query) ** 2).sum(axis=1)))
        near.append(distance[min(10, len(distance) - 1)])
    # Each table finds a neighbour on its own chance; together they reach the recall.
    hashing = Hashing(directions, offsets, widths, max(float(np.median(near)), 1e-12), 1 - (1 - recall) ** (1 / tables))
    while projections > 1 and not hashing.reaches(sample[:100]):
        projections -= 1
        hashing = hashing.first_cells(projections)
    return hashing


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _shelve(hashing: Hashing, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("vector"))
            for t in range(len(hashing.directions)):
                code = hashing.codes(np.floor(hashing.places(vectors, t)))
                yield pa.record_batch({"shelf": pa.array((code >> bits) * TABLES + t), "code": pa.array(code),
                                       "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})
    return run


def _plan_visits(hashing: Hashing, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("vector"))
            for i, vector in enumerate(vectors):
                shelves, visited = [], []
                for t in range(len(hashing.directions)):
                    codes = np.sort(hashing.visits(vector, t))
                    if not len(codes):
                        # Without results the query is compared with all rows later.
                        shelves, visited = [], []
                        break
                    names, first = np.unique(codes >> bits, return_index=True)
                    shelves.extend(names * TABLES + t)
                    visited.extend(np.split(codes, first[1:]))
                same = pa.array(np.full(len(shelves), i))
                yield pa.record_batch({"shelf": pa.array(shelves, pa.int64()),
                                       "codes": pa.array(visited, pa.list_(pa.int64())),
                                       "vec_id": batch.column("vec_id").take(same),
                                       "vector": batch.column("vector").take(same)})
    return run


def _rank(k: int):
    def run(key: tuple[pa.Scalar, ...], queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k nearest rows of one part for each query, among the buckets it visits."""
        found = ([], [], [])
        if queries.num_rows and rows.num_rows:
            rows, queries = rows.sort_by("code").combine_chunks(), queries.combine_chunks()
            code, ids = rows["code"].to_numpy(), rows["vec_id"].to_numpy()
            vectors = _vectors(rows["vector"].chunk(0)).astype(np.float64)
            for query_id, query, visits in zip(queries["vec_id"].to_numpy(), _vectors(queries["vector"].chunk(0)),
                                               queries["codes"]):
                if visits.is_valid:
                    visited = visits.values.to_numpy()
                    at = np.minimum(np.searchsorted(visited, code), len(visited) - 1)
                    near = np.flatnonzero(visited[at] == code)
                else:
                    near = np.arange(len(ids))
                score = np.sqrt(((vectors[near] - query.astype(np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found[0].append(np.full(len(best), query_id))
                found[1].append(ids[near][best])
                found[2].append(score[best])
        none = [np.zeros(0)]
        return pa.table({"query_id": pa.array(np.concatenate(found[0] or none).astype(np.int64)),
                         "vec_id": pa.array(np.concatenate(found[1] or none).astype(np.int64)),
                         "score": pa.array(np.concatenate(found[2] or none))})
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.92,
                    vec_id: str = "vec_id", embedding: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other rows of every row that meets ``is_query``, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the exact distance, in double
    precision), nearest first, equal distances by smaller vec_id. About ``recall`` of the
    true neighbours are found. A query whose buckets hold fewer than k others is compared
    with all rows, so it lacks neighbours only if the table has too few.

    The hashing is fitted on ``sample`` rows, chosen by a hash of the id; all rows are
    indexed. Rows take no part if id or vector is missing, if the vector is zero, holds a
    missing or non-finite component, or has another length than most of the sample. Ids
    should be unique; rows that repeat one count as one for each vector.
    """
    usable = (F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                                     & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = (vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"), "is_query").where(usable))
    fitted = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    if not fitted:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(r.vector) for r in fitted]
    length = max(sorted(set(lengths)), key=lengths.count)
    rows = written(rows.where(F.size("vector") == length).dropDuplicates(["vec_id", "vector"]), "vectors")
    # Of equal vectors only the first k + 1 ids can be among any query's k nearest.
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    # Equal queries are searched once, under a number of their own. One row more than wanted is
    # found, as each query then leaves itself out.
    asking = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    queries = written(asking.select("vector").distinct().withColumn("vec_id", F.monotonically_increasing_id()), "queries")

    known = np.array([r.vector for r in fitted if len(r.vector) == length], dtype=np.float64)
    hashing = fit_hashing(known, rows.count(), recall)
    bits = 2 * max(0, hashing.widths.shape[1] - SHELF_CELLS)
    kind = rows.schema["vector"].dataType.simpleString()
    shelved = written(stored.mapInArrow(_shelve(hashing, bits), f"shelf long, code long, vec_id long, vector {kind}"),
                      "shelves")
    parts = written(shelved.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")), "shelf-parts")
    shelved = shelved.join(parts, "shelf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def search(asked: DataFrame) -> DataFrame:
        sent = asked.join(parts, "shelf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        return _top(sent.select("shelf", "part", "codes", "vec_id", "vector").groupBy("shelf", "part").cogroup(
            shelved.groupBy("shelf", "part")).applyInArrow(_rank(k + 1), FOUND), k + 1)

    # Few rows with much work each: a fixed number of tasks, which Spark doesn't merge by size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = queries.repartition(tasks, "vec_id").mapInArrow(
        _plan_visits(hashing, bits), f"shelf long, codes array<long>, vec_id long, vector {kind}")
    found = written(search(visits), "neighbours")
    full = found.where(F.col("rank") == k + 1).select(F.col("query_id").alias("vec_id"))
    # Every vector lies on one shelf of the first table.
    everywhere = parts.where(F.col("shelf") % TABLES == 0).select("shelf")
    short = (queries.join(full, "vec_id", "left_anti").crossJoin(everywhere)
             .withColumn("codes", F.lit(None).cast("array<long>")))
    found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(search(short))
    found = found.select(F.col("query_id").alias("searched"), "vec_id", "score")
    members = asking.join(queries.withColumnRenamed("vec_id", "searched"), "vector").select("searched", "query_id")
    return _top(members.join(found, "searched").where("vec_id != query_id").select("query_id", "vec_id", "score"), k)
