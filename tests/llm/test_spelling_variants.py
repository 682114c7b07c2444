"""Spelling variants against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

from invoicelens.llm.spelling_variants import level_depths, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def expected(texts, least=7):
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= least)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", "12 short words", "Ünïcode÷×ÿ ÜNïCODE÷×ÿ ünïcode÷×ÿ"]
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 10))) for _ in range(60)] + ["x" * 30 + "ab" * 15]
    for n, word in enumerate(base):
        variants = [word] * (2 if n % 3 else 2000)
        for _ in range(8):
            i, kind = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:i] + rng.choice("abcdÉ") * (kind > 0) + word[i + (kind < 2):]
            variants += [changed] * rng.choice([1, 2, 2, 30])
        texts += [" ".join(variants), "-".join(v.upper() if v.isascii() else v for v in variants[-3:])]
    return texts + ["aaaaaaa " * 2 + "aaaaaaaa " * 30 + "aaaaaaaaa " * 400]


def test_equals_comparison_of_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    got = sorted(map(tuple, spelling_variants(docs).collect()))
    want = expected(texts)
    assert got == want and len({r[2] for r in want if r[1] and r[2] != r[1]}) > 0


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("a b",), (None,)], "text string")).count() == 0


def test_levels_of_long_words():
    assert level_depths(27) == list(range(29)) and len(level_depths(1_000_000)) < 300
