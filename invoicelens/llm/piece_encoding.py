"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A text of usual length is encoded whole. A giant one is cut into chunks at fixed places,
which may lie inside a piece. The state at such a place is the piece over it. A chunk is a
matrix from the states at its start to those at its end: 0 where a valid chain of pieces
connects them, minus infinity elsewhere. Max-plus products of neighbouring matrices are
associative; their tree gives the states of the one chain through the whole text, and each
chunk then traces its own part of it.

A chain is the model's encoding exactly if the model, given any two neighbours of the chain
as a text, leaves them apart. Where no piece can reach across (before a space), all states
meet, so that only the ends of a chunk need chains and the library encodes the rest.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written
from .shingles import text_slices

SPACE = "▁"
CHUNK = 1 << 15
GIANT_BYTES = 1 << 16
ENCODED = "doc_id long, tokens array<int>"


class Pieces:
    """A byte-pair SentencePiece model: pieces, whole-text encoding and valid neighbours."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        self.ids = {self.library.id_to_piece(i): i for i in range(count)
                    if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in range(count) if self.library.is_byte(i)}
        self.longest = max(map(len, self.ids))
        if self.library.encode("\n")[1:] != [self.bytes.get(10)]:
            raise ValueError("the model must encode a line end as a byte")
        # Before a space no piece goes on, unless the vocabulary has pieces with inner spaces.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.cut = None if inner else re.compile(f"(?<=[^{SPACE}]){SPACE}")
        self.neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> list[int]:
        """Encoding of a stretch, spaces written as in pieces, as it stands inside a text."""
        # A line end never joins a piece, so what follows it is encoded without a leading space.
        return self.library.encode("\n" + text.replace(SPACE, " "))[2:] if text else []

    def token(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def fits(self, left: str, right: str) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            known = self.encode(left + right) == self.token(left) + self.token(right)
            self.neighbours[left, right] = known
        return known

    def over(self, text: str, place: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that hold the character before ``place``: the states there."""
        return [(s, e) for s in range(max(0, place - self.longest), place)
                for e in range(place, min(len(text), s + self.longest) + 1)
                if text[s:e] in self.ids or (e - s == 1)]

    def chains(self, text: str, begins: list[tuple[int, int] | int], goal: int):
        """Valid chains from each begin to the pieces that reach ``goal``.

        A begin is a piece, or a place where every piece may start. Returns for each
        reached piece the set of begins as bits, and the piece before each piece.
        """
        ends: dict[int, dict[int | None, int]] = {}
        before: dict[tuple[int, int], tuple[int | None, int]] = {}
        reached = {}
        for bit, begin in enumerate(begins):
            start, end = (None, begin) if isinstance(begin, int) else begin
            if end >= goal and start is not None:
                reached[start, end] = 1 << bit
            else:
                ends.setdefault(end, {})[start] = 1 << bit
        for at in range(min(ends, default=goal), goal):
            for end in range(at + 1, min(len(text), at + self.longest) + 1) if at in ends else ():
                piece = text[at:end]
                if piece not in self.ids and end > at + 1:
                    continue
                bits = 0
                for start, own in ends[at].items():
                    if start is None or self.fits(text[start:at], piece):
                        bits |= own
                        before[at, end] = (start, at)
                if bits and end >= goal:
                    reached[at, end] = reached.get((at, end), 0) | bits
                elif bits:
                    ends.setdefault(end, {})[at] = bits
        return reached, before

    def cuts(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """First and last place in a chunk where all states meet."""
        if not self.cut:
            return None
        first = self.cut.search(text, start + self.longest, end)
        if not first:
            return None
        last = text.rfind(SPACE, first.start(), end)
        while last > first.start() and text[last - 1] == SPACE:
            last -= 1
        return first.start(), max(last, first.start())

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Max-plus matrix of the chunk text[start:end]; what lies around it is context."""
        begins = self.over(text, start) if start else [0]
        exits = self.over(text, end)
        matrix = np.full((len(begins), len(exits)), -np.inf)
        cuts = self.cuts(text, start, end)
        if cuts:
            alive = 0
            for bits in self.chains(text, begins, cuts[0])[0].values():
                alive |= bits
            found = {piece: alive for piece in self.chains(text, [cuts[1]], end)[0]}
        else:
            found = self.chains(text, begins, end)[0]
        for column, piece in enumerate(exits):
            for row in range(len(begins)):
                if found.get(piece, 0) >> row & 1:
                    matrix[row, column] = 0.0
        return matrix

    def trace(self, text: str, start: int, end: int, entry: int, exit_: int) -> list[int]:
        """Tokens of a chunk between its known states: from after the first to the last."""
        begin = self.over(text, start)[entry] if start else 0
        last = self.over(text, end)[exit_]
        cuts = self.cuts(text, start, end)
        if begin == last:  # one piece lies over the whole chunk
            return []

        def walk(begin, piece, before):
            tokens = []
            while piece != begin and piece[0] is not None:
                tokens.append(self.token(text[slice(*piece)]))
                piece = before[piece]
            return [t for part in reversed(tokens) for t in part]
        if not cuts:
            return walk(begin, last, self.chains(text, [begin], end)[1])
        reached, before = self.chains(text, [begin], cuts[0])
        head = walk(begin, next(iter(reached)), before)
        return head + self.encode(text[slice(*cuts)]) + walk(None, last, self.chains(text, [cuts[1]], end)[1])


@functools.cache
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """States before, between and after the matrices on the best way through all of them."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([max_plus(*last[i:i + 2]) if i + 1 < len(last) else last[i] for i in range(0, len(last), 2)])
    top = levels[-1][0]
    states = list(map(int, np.unravel_index(np.argmax(top), top.shape)))
    for level in reversed(levels[:-1]):
        finer = [states[0]]
        for i, (entry, exit_) in enumerate(zip(states, states[1:])):
            if 2 * i + 1 < len(level):
                finer.append(int(np.argmax(level[2 * i][entry] + level[2 * i + 1][:, exit_])))
            finer.append(exit_)
        states = finer
    return states


def _encode_whole(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model).library
        for batch in batches:
            for first, texts in text_slices(batch, "body"):
                tokens = library.encode([t.decode("utf-8", "replace") for t in texts], num_threads=1)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(texts)),
                                       "tokens": pa.array(tokens, pa.list_(pa.int32()))})
    return run


def _chunks(size: int, context: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, body in zip(*(batch.column(c) for c in ("row", "doc_id", "body"))):
                text = SPACE + body.as_py().decode("utf-8", "replace").replace(" ", SPACE)
                for number, start in enumerate(range(0, len(text), size)):
                    before = min(start, context)
                    yield pa.record_batch({
                        "row": pa.array([row.as_py()]), "doc_id": pa.array([doc_id.as_py()], pa.int64()),
                        "chunk": pa.array([number]), "start": pa.array([before]),
                        "end": pa.array([before + min(size, len(text) - start)]),
                        "part": pa.array([text[start - before:start + size + context]])})
    return run


def _transfers(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            found = [pieces.transfer(*(batch.column(c)[i].as_py() for c in ("part", "start", "end")))
                     for i in range(batch.num_rows)]
            yield pa.record_batch({"row": batch.column("row"), "chunk": batch.column("chunk"),
                                   "entries": pa.array([m.shape[0] for m in found], pa.int64()),
                                   "exits": pa.array([m.shape[1] for m in found], pa.int64()),
                                   "open": pa.array([np.packbits(m == 0).tobytes() for m in found], pa.binary())})
    return run


def _scan(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    matrices = []
    for row in sorted(table.to_pylist(), key=lambda r: r["chunk"]):
        shape = row["entries"], row["exits"]
        open_ = np.unpackbits(np.frombuffer(row["open"], dtype=np.uint8), count=shape[0] * shape[1])
        matrices.append(np.where(open_.reshape(shape), 0.0, -np.inf))
    states, n = best_states(matrices), len(matrices)
    return pa.table({"row": pa.array([key[0].as_py()] * n, pa.int64()), "chunk": pa.array(range(n), pa.int64()),
                     "entry": pa.array(states[:-1], pa.int64()), "exit": pa.array(states[1:], pa.int64())})


def _traces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            tokens = [pieces.trace(*(batch.column(c)[i].as_py() for c in ("part", "start", "end", "entry", "exit")))
                      for i in range(batch.num_rows)]
            yield pa.record_batch({"row": batch.column("row"), "doc_id": batch.column("doc_id"),
                                   "chunk": batch.column("chunk"), "tokens": pa.array(tokens, pa.list_(pa.int32()))})
    return run


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", doc_id: str = "doc_id",
                 giant_bytes: int = GIANT_BYTES, chunk: int = CHUNK) -> DataFrame:
    """Tokens of each text, the same as the model gives for the whole text: (doc_id, tokens).

    One row per input row. NULL text counts as empty and has no tokens. Texts of more than
    ``giant_bytes`` bytes are encoded in chunks of ``chunk`` characters. Other columns are
    ignored.
    """
    context = _pieces(model).longest
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    giant = F.octet_length("body") > giant_bytes
    usual = texts.where(~giant).mapInArrow(_encode_whole(model), ENCODED)
    chunks = written(texts.where(giant).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _chunks(chunk, context), "row long, doc_id long, chunk long, start long, end long, part string"), "chunks")
    transfers = chunks.repartition("row", "chunk").mapInArrow(
        _transfers(model), "row long, chunk long, entries long, exits long, open binary")
    states = transfers.groupBy("row").applyInArrow(_scan, "row long, chunk long, entry long, exit long")
    parts = chunks.join(states, ["row", "chunk"]).mapInArrow(
        _traces(model), "row long, doc_id long, chunk long, tokens array<int>")
    # Each group is one document's own tokens.
    whole = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                     F.array_sort(F.collect_list(F.struct("chunk", "tokens"))).alias("parts"))
    return usual.union(whole.select("doc_id", F.flatten("parts.tokens").alias("tokens")))


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of token lists: adds text to the columns of ``encoded``, replacing one of that name.

    Restores what was encoded, but for U+2581, which the model reads as a space. NULL tokens
    give an empty text.
    """
    columns = [c for c in encoded.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model).library
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [library.decode(t or []) for t in part.column("tokens").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))
    return encoded.select(*columns).mapInArrow(run, f"{kinds}, text string")
