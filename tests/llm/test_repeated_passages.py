"""Repeated passages against a direct search over made-up documents."""

import random
import re

import numpy as np

from invoicelens.llm.repeated_passages import remove_repeated_passages
from invoicelens.llm.shingles import word_hashes


def sentence_list(text):
    """(first byte, end byte, words) of each sentence, cut after 17 words."""
    out, words = [], []
    data = text.encode()
    for m in re.finditer(rb"[^\x20\x09-\x0D]+", data):
        words.append(m)
        rest = data[m.end():]
        line_end = b"\n" in rest[:len(rest) - len(rest.lstrip(b" \t\n\x0b\x0c\r"))]
        if len(words) == 17 or m[0][-1:] in b".!?" or line_end:
            out.append((words[0].start(), m.end(), [w[0].lower() for w in words]))
            words = []
    return out + ([(words[0].start(), words[-1].end(), [w[0].lower() for w in words])] if words else [])


def stretches(text):
    """(first byte, end byte, words) of 26 words each, with the smallest word hash at either end."""
    data = text.encode()
    found = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    hashes = word_hashes(np.frombuffer(data, dtype=np.uint8))[0].tolist()
    for i in range(len(found) - 25):
        if min(hashes[i:i + 26]) in (hashes[i], hashes[i + 25]):
            yield found[i].start(), found[i + 25].end(), tuple(w[0].lower() for w in found[i:i + 26])


def direct(rows):
    seen, out = {}, []
    for doc_id, text in sorted(rows):
        covered = bytearray(len((text or "").encode()))
        parts = sentence_list(text or "")
        runs = set()
        for i in range(len(parts)):
            sizes = {j: sum(len(p[2]) for p in parts[i:j]) for j in range(i + 3, min(len(parts), i + 12) + 1)}
            runs |= {(i, j) for j in sizes if sizes[j] >= 12 and (
                j == i + 3 or sizes[j - 1] < 12 or sizes[j] - len(parts[i][2]) < 12)}
        for i, j in sorted(runs):
            key = tuple(w for p in parts[i:j] for w in p[2])
            if key in seen:
                covered[parts[i][0]:parts[j - 1][1]] = b"x" * (parts[j - 1][1] - parts[i][0])
            seen[key] = True
        for first, end, key in stretches(text or ""):
            if key in seen:
                covered[first:end] = b"x" * (end - first)
            seen[key] = True
        out.append((doc_id, covered))
    return out


def test_equals_direct_search(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(words) + (rng.choice([".", ".", "!", ".\n", "\n"]) if rng.random() < 0.12 else "") for _ in range(n))
    passages = [text(60) + "." for _ in range(4)]
    rows = [(i, text(rng.randint(0, 80)) + ".\n" + (passages[i % 4] if i % 3 == 0 else "") + "\n" + text(30)) for i in range(80)]
    rows += [(200, passages[0] + " " + passages[0].upper().replace("É", "é")), (201, rows[5][1]), (202, "one. two. three."), (203, "one. two. three."),
             (204, ""), (205, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    texts = dict(rows)
    for doc_id, covered in direct(rows):
        mine, data = bytearray(len(covered)), (texts[doc_id] or "").encode()
        for s in got[doc_id].removed:
            mine[s["first"]:s["end"]] = b"x" * (s["end"] - s["first"])
        wrong = [data[i:i + 1] for i in range(len(data)) if mine[i] != covered[i]]
        assert not b"".join(wrong).strip(), doc_id  # only white space between sentences may differ
        assert got[doc_id].text.encode() == bytes(b for b, c in zip(data, mine) if not c)
    assert len(got[201].text) < 3 and got[203].text == "one. two. three."
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_in_mid_sentence(spark):
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(12)) for _ in range(n)]
    source = words(3000)
    rows, passages = [(0, " ".join(source))], {}
    for i in range(1, 200):
        at = rng.randrange(len(source) - 51)
        passages[i] = source[at:at + 51]
        rows.append((i, " ".join(words(rng.randint(0, 40)) + passages[i] + words(rng.randint(0, 40)))))
    rows.append((500, "la " * 5000))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[0].text == rows[0][1]
    for i, passage in passages.items():
        left = set(got[i].text.split())
        assert sum(w in left for w in passage) <= 25, i
        assert set(rows[i][1].split()) - set(passage) <= left, i
    assert len(got[500].removed) == 1 and len(got[500].text.split()) <= 26


def test_lists_of_short_lines(spark):
    lines = [f"item{i} {i}" if i % 3 else f"item{i}" for i in range(40)]
    rows = [(1, "\n".join(["first", *lines, "one more"])), (2, "\n".join(["second", *lines, "the end"])),
            (3, "\n".join(["third", *lines[:9], "other"])), (4, "\n".join(["fourth", *lines[:5], "other"]))]
    got = {r.doc_id: r.text.split("\n") for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1].split("\n")
    assert [x for x in got[2] if x] == ["second", "the end"]
    assert [x for x in got[3] if x] == ["third", "other"]
    assert got[4] == rows[3][1].split("\n")
