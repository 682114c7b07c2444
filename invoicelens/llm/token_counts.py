"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree. Its leaves are stretches of text that end where the
tokenizer always splits (a space between two letters), and every node holds the characters
and tokens below it. An edit is found by descending on characters. Only the leaves that it
touches, with the character on either side as context, are encoded again; the sums above
them are updated, and all other leaves keep their counts.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from .shingles import text_slices

# How the ranks' tokenizer splits a text before it encodes the parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALWAYS_SPLIT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
LEAF = 512

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"
_TREE_ARROW = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


@functools.cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def leaves(text: str, most: int | None = None) -> list[str]:
    """Cut a text at places that always split, each about LEAF characters on, into ``most`` parts at most."""
    parts, at = [], 0
    while most is None or len(parts) < most - 1:
        cut = ALWAYS_SPLIT.search(text, at + LEAF)
        if not cut:
            break
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


class CountTree:
    """Characters and tokens of a text; node 1 is the root, the children of n are 2n and 2n + 1."""

    def __init__(self, count, chars: list[int], tokens: list[int]):
        self.count, self.chars, self.tokens = count, chars, tokens
        self.encoded = 0

    @classmethod
    def of(cls, count, text: str) -> CountTree:
        parts = leaves(text)
        size = 1 << (len(parts) - 1).bit_length()
        tree = cls(count, [0] * (2 * size), [0] * (2 * size))
        for i, part in enumerate(parts):
            tree.chars[size + i], tree.tokens[size + i] = len(part), tree._count(part)
        for node in range(size - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts; the last used leaf beyond the end."""
        node, start, place = 1, 0, min(place, self.chars[1] - 1)
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str) -> str:
        """Replace text[start:end] by ``new``, follow it in the tree and return the new text."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        changed = text[:start] + new + text[end:]
        if not text:
            self.chars, self.tokens = (t := CountTree.of(self._count, changed)).chars, t.tokens
            return changed
        # The cut before a leaf depends on the characters at its sides.
        first, first_start = self._leaf_at(max(0, start - 2))
        last, last_start = self._leaf_at(end + 1)
        stop = last_start + self.chars[last] + len(changed) - len(text)
        parts = leaves(changed[first_start:stop], last - first + 1)
        for i, node in enumerate(range(first, last + 1)):
            part = parts[i] if i < len(parts) else ""
            self.chars[node], self.tokens[node] = len(part), self._count(part)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)
        return changed


def _counter(ranks: bytes):
    encoding = _encoding(ranks)
    return lambda text: len(encoding.encode_ordinary(text))


def count_trees(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add n_tokens and tree, the text's segment tree, to the columns of ``docs``.

    NULL text counts as empty and has no tokens. Columns of those names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_tokens", "tree")]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks)
        for batch in batches:
            for first, texts in text_slices(batch, text):
                trees = [CountTree.of(count, t.decode("utf-8", "replace")) for t in texts]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([t.tokens[1] for t in trees], pa.int64()),
                     pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE_ARROW)],
                    [*columns, "n_tokens", "tree"])
    return docs.select(*columns).mapInArrow(run, f"{kinds}, n_tokens long, tree {TREE}")


def apply_edits(docs: DataFrame, ranks: bytes, text: str = "text", edits: str = "edits") -> DataFrame:
    """Follow edits in documents that ``count_trees`` has counted.

    ``edits`` holds, in the order to apply, the characters [start, end) to replace and the
    new text; places beyond the text mean its end, a missing list or text means nothing.
    Returns the columns of ``docs`` without the edits, with text, n_tokens and tree brought
    up to date, and n_encoded, the number of characters that had to be encoded again.
    """
    columns = [c for c in docs.columns if c not in (edits, "n_encoded")]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks)
        for batch in batches:
            for first, texts in text_slices(batch, text):
                part, changed, trees = batch.slice(first, len(texts)), [], []
                for old, stored, todo in zip(texts, part.column("tree").to_pylist(), part.column(edits).to_pylist()):
                    tree, new = CountTree(count, stored["chars"], stored["tokens"]), old.decode("utf-8", "replace")
                    for e in todo or ():
                        new = tree.edit(new, e["start"] or 0, e["end"] or 0, e["text"] or "")
                    changed.append(new)
                    trees.append(tree)
                fresh = {text: pa.array(changed, pa.string()), "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64()),
                         "tree": pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE_ARROW)}
                yield pa.RecordBatch.from_arrays(
                    [*(fresh.get(c, part.column(c)) for c in columns), pa.array([t.encoded for t in trees], pa.int64())],
                    [*columns, "n_encoded"])
    return docs.mapInArrow(run, f"{kinds}, n_encoded long")
