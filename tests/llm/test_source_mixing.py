"""Source mixing: budgets against a direct water filling, and how well samples meet them."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from invoicelens.llm.common import word_count
from invoicelens.llm.source_mixing import mix_sources


def direct_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, budget = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in target]
        level = (budget - sum(target.values())) / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if weight[s] * level >= 2 * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in rest}
        target |= {s: 2.0 * sizes[s] for s in over}


def test_mix(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("word" for _ in range(rng.randint(0, 60))), rng.choice(["a", "a", "a", "b", "É", "z", None]))
            for i in range(3000)] + [(9000, None, "a"), (9001, "", "only empty"), (9002, "x y\x0bz ", "tiny")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    got = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    words = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == words[r.doc_id] and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    expected = direct_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6
    assert all(0 <= expected[s] - taken[s] + 1e-6 < 4 for s in sizes)
    again = mix_sources(docs.repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_better_documents_come_first(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a b c', '! ! c') as text", "'s' as source")
    taken = (mix_sources(docs, total_share=0.3).groupBy((F.col("doc_id") % 2).alias("junk"))
             .agg(F.sum("mix.copies")).collect())
    taken = dict(map(tuple, taken))
    assert taken[0] > 2 * taken[1] > 0


def test_empty_table_and_counts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
    texts = spark.createDataFrame([(None,), ("",), (" \t",), (" a  b\n",), ("a b",)], "t string")
    assert [r[0] for r in texts.select(word_count(F.col("t"))).collect()] == [0, 0, 0, 2, 1]


def test_extra_columns_come_back_unchanged(spark):
    names = ["target", "cell", "source_key", "source_size", "epochs", "last_key", "filler_keys", "row", "key", "share"]
    docs = spark.range(50).selectExpr("id as doc_id", "'a b c' as text", "'s' as source", *[f"id + {i} as {n}" for i, n in enumerate(names)])
    got = mix_sources(docs)
    assert got.columns == [*docs.columns, "mix"]
    assert sorted(got.drop("mix").collect()) == sorted(docs.collect())


def test_long_document_leaves_no_gap(spark):
    sizes = [1000] + [20 + i % 7 for i in range(87)]
    rows = [(100 * n + i, "word " * size, f"s{n:02}") for n in range(12) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, total_share=0.6).select("source", "mix.*").collect()
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        gap = mine[0].target - sum(r.size * r.copies for r in mine)
        fewest = min(r.copies for r in mine)
        assert 0 <= gap + 1e-6 and all(r.size > gap for r in mine if r.copies == fewest), source
