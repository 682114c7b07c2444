"""Removal of passages that other documents had before, by sliding spans of sentences.

Every run of three consecutive sentences, or of as many more as it takes to reach 12 words,
is hashed and looked up among the runs of all documents. A sentence goes if any run over it occurred earlier. Sentences end at a full
stop, question or exclamation mark or line end, and after 17 words at the latest.

A passage may start in mid-sentence, and its sentences may be long, so that runs don't fit
it. Stretches of 26 words are therefore looked up as well: those whose first or last word
has the smallest hash of all 26. Which ones these are doesn't depend on the words around
them, and any 50 words in a row hold at least one: of 25 stretches that start one word
apart, the one that starts or ends at the smallest of their common words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mix64, written
from .shingles import text_slices, word_hashes

SENTENCES = 3
MOST_WORDS = 17
LEAST_WORDS = 12
STRETCH = 26
IS_END = np.zeros(256, dtype=bool)
IS_END[list(b".!?")] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _stretches(hashes: np.ndarray) -> np.ndarray:
    """First word of each stretch whose smallest word hash is at either end."""
    n = len(hashes) - STRETCH + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    least, span = hashes, 1
    while span * 2 <= STRETCH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[STRETCH - span:])
    return np.flatnonzero((hashes[:n] == least) | (hashes[STRETCH - 1:] == least))


def _sentence_spans(begins: np.ndarray, ends: np.ndarray, sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest run from each sentence on, and of the shortest up to each sentence."""
    n = len(begins)
    each = np.arange(n)
    after = np.maximum(each + sentences - 1, np.searchsorted(ends, begins + least_words))
    before = np.minimum(each - sentences + 1, np.searchsorted(begins, ends - least_words, side="right") - 1)
    head, tail = np.concatenate((each, before)), np.concatenate((after, each))
    good = (head >= 0) & (tail < n)
    both = np.unique(head[good] * n + tail[good])
    return begins[both // n], ends[both % n]


def _span_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words of each span: their sum times powers of a base, divided by the power at its start."""
    powers = np.cumprod(np.full(len(hashes), BASE, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(hashes), INVERSE, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)))
    return mix64((sums[ends] - sums[begins]) * inverse[begins])


def sentence_runs(texts: list[bytes], sentences: int, most_words: int, least_words: int):
    """Runs of sentences and stretches of each text: text number, hash, first and end byte, words ignored for case."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    hashes, starts = word_hashes(data)
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes):
        return none, none.astype(np.uint64), none, none
    space = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
    last = np.flatnonzero(~space & np.append(space[1:], True))  # last byte of each word
    lines = np.cumsum(data == 10)
    stop = IS_END[data[last]]
    stop[:-1] |= lines[starts[1:]] != lines[last[:-1]]
    stop[-1] = True
    begins = np.concatenate(([0], np.flatnonzero(stop)[:-1] + 1))
    place = np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))
    begins = np.flatnonzero(place % most_words == 0)
    ends = np.append(begins[1:], len(hashes))
    begins, ends = _sentence_spans(begins, ends, sentences, least_words)
    at = _stretches(hashes)
    begins, ends = np.concatenate((begins, at)), np.concatenate((ends, at + STRETCH))
    first, end = starts[begins], last[ends - 1] + 1
    owner = np.searchsorted(bounds, first, side="right") - 1
    good = end <= bounds[owner + 1]
    owner = owner[good]
    return owner, _span_hashes(hashes, begins[good], ends[good]), first[good] - bounds[owner], end[good] - bounds[owner]


def _joined(owner: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each text, overlapping ones as one."""
    order = np.lexsort((first, owner))
    owner, first, end = owner[order], first[order], end[order]
    reach = np.maximum.accumulate((owner << 32) + end)
    new = np.flatnonzero(np.append(True, (owner[1:] << 32) + first[1:] > reach[:-1])[:len(owner)])
    return owner[new], first[new], reach[np.append(new[1:], len(owner))[:len(new)] - 1] & 0xFFFFFFFF


def _runs(sentences: int, most_words: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch, "body"):
                owner, hashes, first, end = sentence_runs(texts, sentences, most_words, least_words)
                order = np.lexsort((first, hashes, owner))
                again = np.zeros(len(owner), dtype=bool)
                again[order[1:]] = ((hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]]))
                # What repeats inside its document needs no search, only its place.
                known = _joined(owner[again], first[again], end[again])
                hashes = np.concatenate((hashes[~again], np.zeros(len(known[0]), dtype=np.uint64)))
                owner, first, end = (np.concatenate((x[~again], y)) for x, y in zip((owner, first, end), known))
                again = np.arange(len(owner)) >= len(owner) - len(known[0])
                yield pa.record_batch({"run": pa.array(hashes.view(np.int64)),
                                       "doc_id": batch.column("doc_id").take(pa.array(owner + at)),
                                       "span": pa.array((first << 32) + end - first),
                                       "again": pa.array(again)})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for body, found in zip(batch.column("body"), batch.column("found")):
            text, parts, spans, at = body.as_py(), [], [], 0
            for place in sorted(found.as_py() or ()):
                first = place >> 32
                end = first + (place & 0xFFFFFFFF)
                if spans and first <= spans[-1]["end"] + 1:  # the space between sentences goes too
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"first": first, "end": end})
            for span in spans:
                parts.append(text[at:span["first"]])
                at = span["end"]
            kept.append((b"".join([*parts, text[at:]])).decode("utf-8", "replace"))
            removed.append(spans)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
                               "removed": pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))})


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sentences: int = SENTENCES,
                             most_words: int = MOST_WORDS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove sentences under any run of sentences, and stretches of words, that occurred earlier.

    Earlier means in a document with a smaller id, or further left in the same one. Runs go
    on until they have ``least_words`` words, so shorter stock phrases stay. Of a passage of over
    50 words at most 24 stay at either end, wherever it starts. Letter case and
    white space don't matter. Returns one row per input row: doc_id, text (what is left) and
    removed (byte ranges of the UTF-8 text that went).

    NULL text counts as empty. Rows without an id lose only what they repeat themselves,
    and so do rows that share an id among each other. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    # A span is one number, its first byte and its length in 32 bits each: runs are many, and each is moved twice.
    runs = written(texts.mapInArrow(_runs(sentences, most_words, least_words),
                                    "run long, doc_id long, span long, again boolean"), "sentence-runs")
    known = (runs.where("not again").groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
             .where("owner < last").select("run", "owner"))
    found = (runs.where("not again").join(known, "run").where("doc_id > owner").select("doc_id", "span")
             .union(runs.where("again").select("doc_id", "span")))
    found = found.groupBy("doc_id").agg(F.collect_list("span").alias("found"))
    return (texts.join(found, "doc_id", "left").select("doc_id", "body", "found")
            .mapInArrow(_cut, "doc_id long, text string, removed array<struct<first:int,end:int>>"))
