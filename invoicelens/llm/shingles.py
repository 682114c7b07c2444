"""Word shingles of texts as sorted sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .common import mix64

PIECE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.int64)
LOWER[65:91] += 32
# A code for each byte at each of 64 places in a word.
PLACE_CODES = mix64(np.arange(1, 64 * 256 + 1, dtype=np.uint64))


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``, A-Z taken as a-z."""
    space = IS_SPACE[data]
    inside = np.flatnonzero(~space)
    if not len(inside):
        return np.zeros(0, dtype=np.uint64), inside
    new = np.flatnonzero(np.concatenate(([True], inside[1:] != inside[:-1] + 1)))
    place = np.arange(len(inside)) - np.repeat(new, np.diff(np.append(new, len(inside))))
    codes = PLACE_CODES[((place & 63) << 8) | LOWER[data[inside]]]
    if place.max() > 63:
        codes *= ((place >> 6) * 2 + 1).astype(np.uint64)
    return mix64(np.add.reduceat(codes, new)), inside[new]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_piece_hashes``, in pieces of bounded size that end at white space."""
    hashes, starts, first = [], [], 0
    while first < len(data):
        end = min(len(data), first + PIECE)
        if end < len(data):
            spaces = np.flatnonzero(IS_SPACE[data[first:end]])
            while not len(spaces) and end < len(data):  # one word fills the piece
                end = min(len(data), end + PIECE)
                spaces = np.flatnonzero(IS_SPACE[data[first:end]])
            if end < len(data):
                end = first + int(spaces[-1]) + 1
        found, at = _piece_hashes(data[first:end])
        hashes.append(found)
        starts.append(at + first)
        first = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their hashes in ascending order, and each text's share.

    Returns (hashes, bounds): text i holds hashes[bounds[i]:bounds[i + 1]]. A text with
    fewer words than a shingle has one shingle, all its words; without words it has none.
    """
    # A space after each text keeps the words of neighbours apart.
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    hashes, starts = word_hashes(data)
    owner = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    rolled = hashes.copy()
    reach = np.append(hashes, np.zeros(words, dtype=np.uint64))
    left = np.cumsum(counts)[owner] - np.arange(len(hashes))  # words from here to the text's end
    for k in range(1, words):
        rolled = np.where(left > k, mix64(rolled * STEP + reach[k:k + len(hashes)]), rolled)
    begins = (left >= words) | ((counts[owner] < words) & (left == counts[owner]))
    rolled, owner = rolled[begins], owner[begins]
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), dtype=bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))))
    return rolled[new], bounds


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch in slices of about ``limit`` bytes, each with the row it starts at."""
    values, first, held, size = batch.column(column), 0, [], 0
    for i in range(len(values)):
        text = values[i].as_buffer()
        held.append(text.to_pybytes() if text is not None else b"")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
