"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are measures of the line and of its
neighbours (symbols, capitals, digits, repeated words and lines), and how often good and
bad lines follow each other. Forward and backward passes give each line's probability of
being good; their mean, weighted by line length, is calibrated to the document's score.

The model is fitted on a bounded sample of labelled documents, whose lines all take the
document's label. Scoring reads whole texts in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import text_slices, word_hashes

SAMPLE_PER_CLASS = 2000
CHAIN = 64
NEWLINE = 10


def _byte_set(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.float32)
    table[list(characters.encode())] = 1
    return table


SYMBOLS = _byte_set("!\"#$%&()*+/:;<=>?@[\\]^_`{|}~")
STOPS = _byte_set(".,'-")
CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _byte_set("0123456789")


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines of the texts, their lengths in bytes, and lines per text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, side="right")
    length = (ends - starts).astype(np.float64)
    size = np.maximum(length, 1)
    shares = [np.add.reduceat(table[data], starts) / size for table in (SYMBOLS, STOPS, CAPITALS, DIGITS)]

    words, at = word_hashes(data)
    line = np.searchsorted(ends, at)
    n_words = np.bincount(line, minlength=len(ends))
    order = np.lexsort((words, line))
    repeated = (words[order][1:] == words[order][:-1]) & (line[order][1:] == line[order][:-1])
    again = np.bincount(line[order][1:][repeated], minlength=len(ends))
    stuttered = np.bincount(line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])], minlength=len(ends))
    some = np.maximum(n_words, 1)

    whole = np.zeros(len(ends), dtype=np.uint64)
    np.add.at(whole, line, words)
    order = np.lexsort((whole, owner))
    same = (whole[order][1:] == whole[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    copied = np.zeros(len(ends))
    copied[order[1:][same]] = 1
    copied[order[:-1][same]] = 1

    own = np.stack([*shares, again / some, stuttered / some, copied,
                    np.log1p(length) / 8, np.minimum(length / some, 40) / 10], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = owner[1:] == owner[:-1]
    before[1:][joined] = own[:-1][joined]
    after[:-1][joined] = own[1:][joined]
    return np.concatenate([own, before, after], axis=1), size, np.bincount(owner, minlength=len(texts))


@dataclass
class LineField:
    """A fitted field: feature scaling, weights, transition weights and calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    follow: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """What speaks for a good line, as log odds, before its neighbours' labels count."""
        scaled = np.clip((features - self.mean) / self.spread, -4, 4)
        return np.clip(scaled @ self.weights[1:] + self.weights[0], -30, 30)


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains from longest to shortest, their first lines, and how many reach each position."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
    return order, first, active


def marginals(evidence: np.ndarray, counts: np.ndarray, follow: np.ndarray):
    """Probability that each line is good, and expected numbers of each label pair."""
    _, first, active = _chains(counts)
    step, node = np.exp(follow), np.stack([np.exp(-evidence / 2), np.exp(evidence / 2)], axis=1)
    forward, backward = np.empty_like(node), np.ones_like(node)
    message = np.ones((len(first), 2))
    for t, n in enumerate(active):
        message = message[:n] * node[first[:n] + t]
        message /= message.sum(axis=1, keepdims=True)
        forward[first[:n] + t] = message
        message = message @ step
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        message = backward[at] * node[at]
        joint = forward[at - 1][:, :, None] * step * message[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        message = message @ step.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _climb(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for each weight."""
    x, drift, scale = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, rounds + 1):
        g = gradient(x)
        drift, scale = 0.9 * drift + 0.1 * g, 0.99 * scale + 0.01 * g * g
        x += rate * (drift / (1 - 0.9 ** t)) / (np.sqrt(scale / (1 - 0.99 ** t)) + 1e-8)
    return x


def _document_means(probability: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(owner, probability * sizes, len(counts)) / np.bincount(owner, sizes, len(counts))


def _fit(features, sizes, counts, labels, shares) -> LineField:
    """Weights by maximum likelihood; ``shares`` weighs the two classes as the corpus has them."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    field = LineField(mean, spread, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    scaled = np.concatenate([np.ones((len(features), 1)), np.clip((features - mean) / spread, -4, 4)], axis=1)
    line_labels = np.repeat(labels, counts).astype(float)
    # Long documents count as several chains.
    pieces = np.concatenate([np.diff(np.append(np.arange(0, c, CHAIN), c)) for c in counts])
    piece_labels = np.repeat(labels, -(-counts // CHAIN))
    seen = np.diag([(pieces - 1)[piece_labels == k].sum() for k in (0, 1)]).astype(float)
    n = scaled.shape[1]

    def gradient(x):
        good, pairs = marginals(np.clip(scaled @ x[:n], -30, 30), pieces, x[n:].reshape(2, 2))
        push = np.concatenate([scaled.T @ (line_labels - good), (seen - pairs).reshape(-1)])
        return push / len(features) - 1e-3 * x
    x = _climb(gradient, np.zeros(n + 4), rounds=150, rate=0.05)
    field.weights, field.follow = x[:n], x[n:].reshape(2, 2)

    good, _ = marginals(field.evidence(features), counts, field.follow)
    means, weight = _document_means(good, sizes, counts), np.where(labels == 1, shares[1], shares[0])

    def calibrate(x):
        gap = weight * (labels - 1 / (1 + np.exp(-(x[0] * (means - 0.5) + x[1]))))
        return np.array([gap @ (means - 0.5), gap.sum()]) / weight.sum() - 1e-4 * x
    field.slope, field.offset = map(float, _climb(calibrate, np.array([4.0, 0.0]), rounds=400, rate=0.05))
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   label: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> LineField:
    """Fit the field on at most ``sample_per_class`` documents of each label, 0 and 1.

    ``labels`` holds doc_id and the label column; rows without either are left out, and the
    smaller label counts where a document has both. The sample is chosen by a hash of the
    id, so it is the same in every run. Only line measures of the sample reach the driver.
    Without labelled documents of both classes there is nothing to learn: all documents
    then score alike, 0 if the only label is 0 and 1 otherwise.
    """
    named = (labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label")))
    totals = dict(map(tuple, named.groupBy("label").count().collect()))
    chosen = [named.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample_per_class) for k in (0, 1)]
    # The sample's size is bounded by the parameter, so it may go to every task.
    sample = F.broadcast(chosen[0].union(chosen[1]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "body"):
                features, sizes, counts = line_features(texts)
                cuts = np.cumsum(counts)[:-1]
                packed = [np.column_stack([s, f]).astype(np.float32).tobytes()
                          for s, f in zip(np.split(sizes, cuts), np.split(features, cuts))]
                yield pa.record_batch({"id": batch.column("id").slice(first, len(texts)),
                                       "label": batch.column("label").slice(first, len(texts)),
                                       "lines": pa.array(packed, pa.binary())})
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body")
    rows = (docs.select(F.col(doc_id).alias("id"), body).join(sample, "id").select("id", "label", "body")
            .mapInArrow(measure, "id long, label int, lines binary").collect())
    rows.sort(key=lambda r: (r.id, bytes(r.lines)))
    targets = np.array([r.label for r in rows])
    width = 1 + line_features([b""])[0].shape[1]
    if len(set(targets)) < 2:
        same = np.zeros(width - 1)
        return LineField(same, same + 1, np.zeros(width), np.zeros((2, 2)), 0.0, -50.0 if 0 in targets else 50.0)
    lines = [np.frombuffer(r.lines, dtype=np.float32).reshape(-1, width) for r in rows]
    stacked = np.concatenate(lines).astype(np.float64)
    shares = [totals[k] / max(1, (targets == k).sum()) for k in (0, 1)]
    return _fit(stacked[:, 1:], stacked[:, 0], np.array([len(x) for x in lines]), targets, shares)


def quality_scores(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add ``score`` to the columns of ``docs``: 0 to 1, higher for likelier good documents.

    NULL text counts as empty; an empty text is one empty line. A column of that name is
    replaced; other columns only pass through.
    """
    columns = [c for c in docs.columns if c != "score"]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, text):
                features, sizes, counts = line_features(texts)
                good, _ = marginals(field.evidence(features), counts, field.follow)
                means = _document_means(good, sizes, counts)
                scores = pa.array(1 / (1 + np.exp(-(field.slope * (means - 0.5) + field.offset))))
                yield batch.slice(first, len(texts)).append_column("score", scores)
    return docs.select(*columns).mapInArrow(score, f"{kinds}, score double")
