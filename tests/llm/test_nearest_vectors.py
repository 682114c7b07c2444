"""Nearest vectors against a search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from invoicelens.llm.nearest_vectors import fit_hashing, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def direct(vectors, queries, k):
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids], dtype=np.float32).astype(np.float64)
    out = {}
    for q in queries:
        distance = np.sqrt(((matrix - matrix[ids.index(q)]) ** 2).sum(axis=1))
        out[q] = [(i, d) for d, i in sorted(zip(distance, ids)) if i != q][:k]
    return out


def test_finds_most_neighbours_with_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.standard_normal(24).tolist() for i in range(3000)}
    vectors |= {5000 + i: vectors[7] for i in range(40)} | {9900: [100.0] * 24}
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    got = nearest_vectors(docs, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    queries = [i for i in vectors if i % 100 == 0]
    expected, hits = direct(vectors, queries, 10), 0
    for q in queries:
        rows = [r for r in got if r.query_id == q]
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        known = dict(direct({i: vectors[i] for i in [q, *(r.vec_id for r in rows)]}, [q], 10)[q])
        assert all(abs(known[r.vec_id] - r.score) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & {i for i, _ in expected[q]})
    assert hits >= 0.9 * 10 * len(queries)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 3.0], 1), (3, None, 1), (4, [0.0, 0.0], 1),
            (5, [nan, 1.0], 1), (6, [inf, 1.0], 1), (7, [None, 1.0], 1), (8, [1.0], 1), (None, [1.0, 1.0], 1), (100, [], 1)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_equal_queries_and_repeated_ids(spark):
    rng = np.random.default_rng(8)
    common = [1.0, 2.0, 3.0]
    rows = [(i, common, 0) for i in range(60)] + [(i, rng.standard_normal(3).tolist(), 0) for i in range(60, 90)]
    rows += [(3, [50.0, 50.0, 50.0], 0)] * 2  # an id with two vectors, one of them twice
    got = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 60).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(60):
        assert got[q] == [(i, 0.0) for i in range(12) if i != q][:10]


def test_visited_buckets_reach_the_wanted_share_in_tables_of_any_size():
    rng = np.random.default_rng(5)
    sample = rng.standard_normal((500, 32))
    for rows in (5, 10_000, 1_000_000, 10**10):
        hashing = fit_hashing(sample, rows, 0.92)
        missing = [v for v in sample[:100] if not len(hashing.visits(v, 0))]
        assert len(missing) <= 4
