"""Edit-aware token counts against encoding the edited text anew."""

import random

from invoicelens.llm.token_counts import CountTree, _counter, apply_edits, count_trees, read_ranks


def test_counts_follow_any_edit():
    rng, count = random.Random(1), _counter(read_ranks())
    parts = ["word", " ", " ", " ", "é", "  ", "\n", "12", "it's", "!", "s", "'", "<|endoftext|>"]
    make = lambda n: "".join(rng.choice(parts) for _ in range(n))
    for length in (0, 1, 50, 3000, 9000):
        text = make(length)
        tree = CountTree.of(count, text)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
        for _ in range(60):
            start = rng.randint(0, len(text) + 3)
            end = start + rng.choice([0, 0, 1, 5, 700])
            new = make(rng.choice([0, 1, 1, 4, 1500]))
            expected = text[:start] + new + text[end:]
            before = tree.encoded
            text = tree.edit(text, start, end, new)
            assert text == expected and (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
            assert length < 9000 or tree.encoded - before < len(text)


def test_tables(spark):
    docs = spark.createDataFrame(
        [(1, "two words " * 400, [(4, 9, "plain text"), (0, 0, "x")]), (2, None, None), (3, "", [(5, 9, "new")]), (4, "a b", [])],
        "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    ranks = read_ranks()
    got = {r.doc_id: r for r in apply_edits(count_trees(docs, ranks), ranks).collect()}
    count = _counter(ranks)
    assert got[1].text.startswith("xtwo plain text two") and got[1].n_encoded < 3000
    assert all(r.n_tokens == count(r.text) for r in got.values()) and got[2].n_tokens == 0 and got[3].text == "new"
    assert count_trees(docs.limit(0), ranks).count() == 0
