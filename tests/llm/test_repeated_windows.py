"""Repeated-window removal against a direct search over small texts."""

import random

import pytest

from invoicelens.llm.repeated_windows import remove_repeated_windows


def brute_force(rows, depth):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, (r[1] or "").encode())):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - depth + 1):
            window = data[i:i + depth]
            if window in seen:
                covered[i:i + depth] = [True] * depth
            seen.add(window)
        out.append((doc_id, len(data), sum(covered),
                    sum(c and (i == 0 or not covered[i - 1]) for i, c in enumerate(covered)),
                    bytes(b for b, c in zip(data, covered) if not c)))
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghé ") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = text(60), text(25)
    rows = [(i, text(rng.randint(1, 120))) for i in range(40)]
    rows += [(100 + i, text(rng.randint(0, 30)) + passage[i:] + text(10)) for i in range(12)]
    rows += [(200 + i, text(9) + "\n" + line + "\n" + text(9) + line) for i in range(12)]
    rows += [(300, "ab" * 400), (301, "Der " * 300), (302, "x" * 99), (303, "x" * 100), (304, "x" * 101)]
    rows += [(400, rows[3][1]), (401, rows[3][1]), (2, rows[3][1]), (500, None), (501, ""), (None, passage)]
    return rows + [(600, text(4000) + passage + text(50)), (601, text(3000) + rows[50][1])]


@pytest.mark.parametrize("block_bytes,bucket_bytes", [(8 << 20, 64 << 20), (4000, 5000)])
def test_equals_direct_search(spark, block_bytes, bucket_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, body string")
    got = remove_repeated_windows(docs, block_bytes=block_bytes, bucket_bytes=bucket_bytes).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept)) for r in got]
    key = lambda r: (str(r[0]), r[4])
    assert sorted(got, key=key) == sorted(brute_force(rows, 100), key=key)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
