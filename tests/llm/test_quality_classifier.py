"""The quality classifier: exact marginals, accuracy on held-out documents, odd rows."""

import itertools
import math
import random

import numpy as np

from invoicelens.llm.quality_classifier import fit_line_field, marginals, quality_scores


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    counts, follow = np.array([3, 1, 4]), rng.standard_normal((2, 2))
    evidence = rng.standard_normal(8)
    good, pairs = marginals(evidence, counts, follow)
    at, expected, both = 0, [], np.zeros((2, 2))
    for n in counts:
        total, ones, seen = 0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            score = sum(evidence[at + i] * y for i, y in enumerate(labels))
            weight = math.exp(score + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            ones += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                seen[a, b] += weight
        expected.extend(ones / total)
        both += seen / total
        at += n
    assert np.allclose(good, expected) and np.allclose(pairs, both)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)  # made-up prose and made-up junk

    def text(good):
        word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
        line = lambda: " ".join(word() for _ in range(rng.randint(3, 20)))
        lines = [line() + "." for _ in range(rng.randint(1, 12))]
        return "\n".join(lines if good else [x.upper().replace(" ", "!! ") if rng.random() < 0.8 else x for x in lines])
    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] + (None,) for r in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(d, q) for d, _, q in rows if d < 400] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    field = fit_line_field(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, field).collect()}
    right = sum((scores[d] >= 0.5) == bool(q) for d, _, q in rows if d >= 400)
    assert len(scores) == 600 and right >= 190
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "\n\n"), (2, "a " * 400000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_scores(odd, field).collect())
    assert quality_scores(odd.limit(0), field).count() == 0
    for one_label, expected in ((labels.where("quality = 1"), 1), (labels.where("quality = 0"), 0), (labels.limit(0), 1)):
        same = quality_scores(docs.limit(5), fit_line_field(docs, one_label)).collect()
        assert all(abs(r.score - expected) < 1e-9 for r in same)
