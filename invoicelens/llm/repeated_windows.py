"""Removal of byte strings that occurred before, found by grouping windows by hashes.

Every position of every text starts a window of ``depth`` bytes. Windows are grouped by two
hashes, and leave the search as soon as one sets them apart, so that what shares a group
after the second is exactly the repeated windows:

1. The first hash of a window is that of the 32-byte gram with the smallest hash inside it.
   Equal windows hold the same gram at the same place. Neighbouring windows share their
   gram, so a run of about 35 windows travels as one record with a hash over the run.
2. A run whose gram occurs nowhere else is settled: its windows are unique. A run equal to
   an earlier one is settled too: all its windows occurred before.
3. Only windows of the remaining runs, those with a known gram in new surroundings, are
   grouped by the second one, the hash of the whole window.

Texts stay in blocks of bounded size. A block sends each distinct run or window once,
however often it occurs inside, so a line that fills a third of the corpus reaches a
sorting task once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import groups_for, mix64, ranges

GRAM = 32
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20
WINDOW_BUCKETS = 5  # Windows weigh up to five times as much as runs.
SLICE = 1 << 18
PLACE_BITS = np.uint64(20)
STEP = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))

MESSAGE = "dest long, block long, payload binary"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * STEP
    out += right
    out ^= out >> np.uint64(29)
    return out


def _window_digits(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``data``: place of its gram, and hash of the whole window; plus all gram hashes."""
    n = len(data) - depth + 1
    hashes, size = BYTE_CODES[data], 1
    grams = None
    while size * 2 <= depth:
        hashes = _join(hashes[:-size], hashes[size:])
        size *= 2
        if size == GRAM:
            grams = hashes
    windows = _join(hashes[:n], hashes[depth - size:depth - size + n])
    # Smallest gram of each window, the leftmost among equals: the place fills the low bits.
    least = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, span = depth - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    return (least & np.uint64((1 << 20) - 1)).astype(np.int64), windows, grams


def _slices(bounds: np.ndarray, depth: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut the documents of a block into stretches of about SLICE bytes.

    Yields first byte, end, and the mask of window starts that lie inside one document.
    A long document is cut into stretches that overlap by ``depth`` - 1 bytes.
    """
    first, total = 0, int(bounds[-1])
    while total - first >= depth:
        end = min(total, first + SLICE)
        inside = bounds[(bounds > first) & (bounds < end)]
        valid = np.ones(max(0, end - first - depth + 1), dtype=bool)
        for b in inside - first:
            valid[max(0, b - depth + 1):b] = False
        yield first, end, valid
        if end == total:
            return
        first = end - depth + 1


class _Block:
    """The texts of one block, one after the other in order of document and text."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        bodies = table["body"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], bodies[i]))
        self.rows = order
        self.ids = ids[order]
        self.null = table["doc_id"].is_null().to_numpy(zero_copy_only=False)[order]
        self.data = np.frombuffer(b"".join([bodies[i] for i in order]), dtype=np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(bodies[i]) for i in order]))).astype(np.int64)

    def id_at(self, starts: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.bounds, starts, side="right") - 1]


def _runs(block: _Block, depth: int, keep_windows: bool):
    """Runs of windows that share their gram: gram, run hash, start, length; and all window hashes."""
    grams, sums, starts, counts = [], [], [], []
    kept = np.zeros(len(block.data) if keep_windows else 0, dtype=np.uint64)
    for first, end, valid in _slices(block.bounds, depth):
        place, windows, gram = _window_digits(block.data[first:end], depth)
        if keep_windows:
            kept[first:first + len(windows)] = windows
        at = np.flatnonzero(valid)
        if not len(at):
            continue
        place = place[at]
        new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1))))
        grams.append(gram[place[new]])
        sums.append(np.add.reduceat(mix64(windows[at]), new))
        starts.append(at[new] + first)
        counts.append(np.diff(np.append(new, len(at))))
    if not grams:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, kept
    return np.concatenate(grams), np.concatenate(sums), np.concatenate(starts), np.concatenate(counts), kept


def _distinct_runs(grams, sums, starts, buckets: int):
    """Order runs by bucket, gram, hash and start; flag the first of each distinct run."""
    dest = grams % np.uint64(buckets)
    order = np.lexsort((starts, sums, grams, dest))
    g, s = grams[order], sums[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1])
    return order, first, dest[order][first].astype(np.int64)


def _planes(*columns: np.ndarray) -> bytes:
    """Columns as bytes, equal bytes of neighbouring values together: leading zeros then pack away."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns)


def _columns(payload: bytes, *kinds) -> list[np.ndarray]:
    n, at, out = len(payload) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for kind in kinds:
        width = np.dtype(kind).itemsize
        part = np.frombuffer(payload, dtype=np.uint8, count=n * width, offset=at).reshape(width, n)
        out.append(np.ascontiguousarray(part.T).view(kind).reshape(n))
        at += n * width
    return out


def _messages(dest: np.ndarray, block: int, columns: list[np.ndarray]) -> list[tuple[int, int, bytes]]:
    """One message per destination; ``dest`` is in ascending order."""
    cuts = np.flatnonzero(np.concatenate(([True], dest[1:] != dest[:-1]))) if len(dest) else []
    ends = np.append(cuts[1:], len(dest)) if len(dest) else []
    return [(int(dest[a]), block, _planes(*(c[a:b] for c in columns))) for a, b in zip(cuts, ends)]


def _as_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    dest, block, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"dest": pa.array(dest, pa.int64()), "block": pa.array(block, pa.int64()),
                     "payload": pa.array(payload, pa.binary())})


def _send_runs(depth: int, buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = _Block(table)
        grams, sums, starts, _, _ = _runs(block, depth, keep_windows=False)
        order, first, dest = _distinct_runs(grams, sums, starts, buckets)
        chosen = order[first]
        return _as_table(_messages(dest, key[0].as_py(),
                                   [grams[chosen], sums[chosen], block.id_at(starts[chosen])]))
    return send


def _sort_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Answer each message with two bits per run: occurred earlier; gram known in other surroundings."""
    parts = [_columns(p, np.uint64, np.uint64, np.int64) for p in table["payload"].to_pylist()]
    lengths = [len(p[0]) for p in parts]
    grams, sums, ids = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((ids, sums, grams))
    g, s = grams[order], sums[order]
    new_gram = np.concatenate(([True], g[1:] != g[:-1]))
    new_run = new_gram | np.concatenate(([True], s[1:] != s[:-1]))
    group = np.cumsum(new_gram) - 1
    several = np.bincount(group, weights=new_run)[group] > 1
    earlier, open_ = np.zeros(len(g), dtype=bool), np.zeros(len(g), dtype=bool)
    earlier[order] = ~new_run
    open_[order] = new_run & several
    rows, at = [], 0
    for block, n in zip(table["block"].to_pylist(), lengths):
        bits = np.concatenate((earlier[at:at + n], open_[at:at + n]))
        rows.append((key[0].as_py(), block, np.packbits(bits).tobytes()))
        at += n
    return _as_table(rows)


def _send_windows(depth: int, buckets: int, window_buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _as_table([])
        number, block = key[0].as_py(), _Block(table)
        grams, sums, starts, counts, windows = _runs(block, depth, keep_windows=True)
        order, first, dest = _distinct_runs(grams, sums, starts, buckets)
        earlier, open_ = np.zeros(len(dest), dtype=bool), np.zeros(len(dest), dtype=bool)
        for bucket, payload in zip(answers["dest"].to_pylist(), answers["payload"].to_pylist()):
            a, b = np.searchsorted(dest, [bucket, bucket + 1])
            bits = np.unpackbits(np.frombuffer(payload, dtype=np.uint8), count=2 * (b - a)).astype(bool)
            earlier[a:b], open_[a:b] = bits[:b - a], bits[b - a:]
        # Later copies of a run inside the block occurred before as well.
        covered = order[~first | earlier[np.cumsum(first) - 1]]
        unsure = order[first][open_]
        at = ranges(starts[unsure], counts[unsure])
        gram = np.repeat(grams[unsure] >> np.uint64(48), counts[unsure]).astype(np.uint16)
        hashes = windows[at]
        del windows
        by_hash = np.lexsort((at, gram, hashes, hashes % np.uint64(window_buckets)))
        at, gram, hashes = at[by_hash], gram[by_hash], hashes[by_hash]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (gram[1:] != gram[:-1])
        known_starts = np.concatenate((starts[covered], at[~new])).astype(np.uint32)
        known_counts = np.concatenate((counts[covered], np.ones((~new).sum(), dtype=np.int64))).astype(np.uint32)
        at, gram, hashes = at[new], gram[new], hashes[new]
        rows = _messages((hashes % np.uint64(window_buckets)).astype(np.int64), number,
                         [hashes, gram, at.astype(np.uint32), block.id_at(at)])
        # What is settled goes on to the last step unread, under a destination of its own.
        return _as_table([*rows, (-1 - number, number, _planes(known_starts, known_counts))])
    return send


def _sort_windows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    if key[0].as_py() < 0:
        return table.select(["dest", "block", "payload"])
    parts = [_columns(p, np.uint64, np.uint16, np.uint32, np.int64) for p in table["payload"].to_pylist()]
    source = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    hashes, gram, at, ids = (np.concatenate(c) for c in zip(*parts))
    del parts
    order = np.lexsort((ids, gram, hashes))
    h, x = hashes[order], gram[order]
    later = order[1:][(h[1:] == h[:-1]) & (x[1:] == x[:-1])]
    later = np.sort(later)
    cuts = np.searchsorted(source[later], np.arange(table.num_rows + 1))
    rows = []
    for i, block in enumerate(table["block"].to_pylist()):
        found = at[later[cuts[i]:cuts[i + 1]]]
        if len(found):
            rows.append((-1, block, _planes(found, np.ones(len(found), dtype=np.uint32))))
    return _as_table(rows)


def _cut(depth: int):
    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(table)
        edges = np.zeros(len(block.data) + 1, dtype=np.int32)
        for payload in found["payload"].to_pylist():
            starts, counts = _columns(payload, np.uint32, np.uint32)
            np.add.at(edges, starts.astype(np.int64), 1)
            np.add.at(edges, starts.astype(np.int64) + counts + depth - 1, -1)
        removed = np.cumsum(edges[:-1]) > 0
        kept, spans = [], []
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            mask = removed[a:b]
            turns = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
            spans.append([{"start": int(s), "length": int(e - s)} for s, e in zip(turns[::2], turns[1::2])])
            kept.append(block.data[a:b][~mask].tobytes())
        return pa.table({
            "doc_id": pa.array(block.ids, pa.int64(), mask=block.null),
            "n_bytes": pa.array(np.diff(block.bounds), pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        })
    return cut


def remove_repeated_windows(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", depth: int = 100,
                            block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove each byte covered by a ``depth``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same document.
    Returns one row per input row: doc_id, n_bytes, removed (array of maximal runs, start
    and length in bytes) and kept (the remaining bytes, joined; they may cut a character).

    NULL text counts as empty. A NULL id sorts last. Rows that repeat an id are taken in
    the order of their texts. Other columns are ignored, and an empty table gives no rows.
    """
    if depth < GRAM:
        raise ValueError(f"depth must be at least {GRAM}")
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("body"))
    blocks = groups_for(texts, "body", block_bytes)
    buckets = max(1, blocks * block_bytes // bucket_bytes)
    # One exchange of the texts by block serves all three passes over them.
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    by_block = texts.groupBy("block")
    runs = by_block.applyInArrow(_send_runs(depth, buckets), MESSAGE)
    known = runs.groupBy("dest").applyInArrow(_sort_runs, MESSAGE)
    windows = by_block.cogroup(known.groupBy("block")).applyInArrow(
        _send_windows(depth, buckets, WINDOW_BUCKETS * buckets), MESSAGE)
    found = windows.groupBy("dest").applyInArrow(_sort_windows, MESSAGE)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        _cut(depth), "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
