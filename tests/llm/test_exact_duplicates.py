"""Exact-duplicate groups against plain grouping of small made-up rows."""

import hashlib
from collections import defaultdict

import pytest

from invoicelens.llm.exact_duplicates import exact_duplicates


@pytest.mark.parametrize("keep,runs,fan_in", [("smallest", 256, 16), ("largest", 9, 2), ("largest", 1, 2)])
def test_equals_grouping(spark, keep, runs, fan_in):
    rows = [(i, f"text {i % 7}") for i in range(60)] + [(100, None), (101, ""), (102, " "), (103, "Text 1"), (104, "é" * 9000)]
    groups = defaultdict(list)
    for d, t in rows:
        groups[t or ""].append(d)
    pick = min if keep == "smallest" else max
    expected = sorted((d, pick(groups[t or ""]), len(groups[t or ""]), d == pick(groups[t or ""]),
                       hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    assert sorted(map(tuple, exact_duplicates(docs, keep=keep, runs=runs, fan_in=fan_in).collect())) == expected


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    got = exact_duplicates(docs, keep="largest").collect()
    assert sorted((r.text_sha256[:4], r.kept) for r in got).count(("ca97", True)) == 1
    assert sum(r.kept for r in got) == 3 and {r.group_size for r in got if r.keep_id == 1} == {3}
    assert exact_duplicates(docs.limit(0)).count() == 0
