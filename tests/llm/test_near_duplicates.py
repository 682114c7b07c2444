"""Near-duplicate groups against all pairs of small made-up documents."""

import random
import re

import pytest

from invoicelens.llm.components import connected_components
from invoicelens.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent):
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((d, len(sets[d]), find(d), find(d) == d) for d in sets)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgÉ") for _ in range(rng.randint(1, 8))) for _ in range(500)]
    vocabulary.append("long" * 40)
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, base = [], text(220)
    for i in range(150):  # copies with few to many changes: some are alike only to each other
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    for i in range(60):
        short = text(rng.randint(1, 12))
        rows += [(1000 + 2 * i, " ".join(short)), (1001 + 2 * i, "\t".join(short).upper() + "\x0b")]
    rows += [(2000 + i, " ".join(text(rng.randint(0, 90)))) for i in range(60)]
    return rows + [(3000, None), (3001, ""), (3002, " \n"), (3003, "a b c"), (3004, "a b c")]


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_all_pairs(spark, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    got = near_duplicate_groups(docs, percent=percent).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, percent)


def test_odd_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(5, "a b"), (5, "c d"), (None, "a b"), (4, "a b")], "doc_id long, text string")
    got = sorted(near_duplicate_groups(twice).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(4, 4, True), (5, 4, False), (5, 4, False), (None, None, True)]


def test_an_id_with_and_without_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(7, text), (7, None), (8, text + " end"), (9, ""), (6, text + " other")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {6: 6, 7: 6, 8: 6, 9: 9}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("(id * 7919) % 10007 as a", "((id + 1) * 7919) % 10007 as b")
    got = connected_components(links)
    assert got.count() == 300 and [r[0] for r in got.select("component").distinct().collect()] == [0]
