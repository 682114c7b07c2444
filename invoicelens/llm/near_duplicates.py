"""Near-duplicate groups by one-permutation hashing, confirmed on full shingle sets.

1. One pass over the texts hashes each shingle once. The top byte of a hash names one of
   256 bins and the smallest hash of a bin is its value; an empty bin takes the value of
   the first filled bin in an order of its own (optimal densification).
2. Documents with equal shingle sets are one class, represented by its smallest id.
3. Bands of six bins form the buckets. In each bucket every member is paired with one
   centre only, so a bucket of n members gives n - 1 pairs. A document meets the smallest
   of its centres first, and the others only if that leaves them in different components.
   Pairs whose 256 bins agree enough are confirmed on the full sets.
4. A star may miss a link between two members that are both unlike the centre. Buckets
   that still hold several components are therefore searched again: members of different
   components with similar bins meet in one task, which compares their full sets and
   returns links only. Buckets beyond a size are cut into tiles, so a task holds a bounded
   number of members and none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mix64, ranges, written
from .components import connected_components
from .shingles import shingle_sets, text_slices

BINS = 256
BAND_ROWS = 6
BANDS = 30
TILE = 4000
TILE_SHINGLES = 4_000_000
CENTRE_SHARE = 500
# Filled bins are tried in this order, one order for each empty bin.
ORDERS = np.argsort(mix64(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)

FINGERPRINTS = ("doc_id long, n_shingles long, set_high long, set_low long, bins binary, bands array<long>")


def _bin_values(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Value of each of the 256 bins for each text that has shingles."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    slot = owner * BINS + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1]))) if len(slot) else []
    values, filled = np.zeros(n * BINS, dtype=np.uint64), np.zeros(n * BINS, dtype=bool)
    values[slot[first]], filled[slot[first]] = hashes[first], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, BINS))
    for turn in range(BINS):
        if not len(empty):
            break
        source = empty // BINS * BINS + ORDERS[empty % BINS, turn]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values.reshape(n, BINS)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "body"):
                hashes, bounds = shingle_sets(texts, words)
                values, sizes = _bin_values(hashes, bounds), np.diff(bounds)
                total = np.concatenate(([0], np.cumsum(mix64(hashes))))
                other = np.concatenate(([0], np.cumsum(mix64(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))))
                bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
                for k in range(BANDS):
                    bands[:, k] = k + 1
                    for value in values[:, k * BAND_ROWS:(k + 1) * BAND_ROWS].T:
                        bands[:, k] = mix64(bands[:, k] * np.uint64(31) + value)
                sketch = (mix64(values) & np.uint64(255)).astype(np.uint8)
                filled = np.where(sizes > 0, BANDS, 0)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(texts)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_high": pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                    "set_low": pa.array((other[bounds[1:]] - other[bounds[:-1]]).view(np.int64)),
                    "bins": pa.array([row.tobytes() for row in sketch], pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(filled))), pa.int32()),
                        pa.array(bands[sizes > 0].reshape(-1).view(np.int64)))})
    return run


def _agreeing(pairs: DataFrame, prints: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) of which at least ``least`` bins agree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BINS)
                    for c in ("bins_a", "bins_b"))
            near = pa.array((x == y).sum(axis=1) >= least)
            yield batch.select(["a", "b"]).filter(near)
    side = prints.select("doc_id", "bins")
    return (pairs.join(side.toDF("a", "bins_a"), "a").join(side.toDF("b", "bins_b"), "b")
            .select("a", "b", "bins_a", "bins_b").mapInArrow(run, "a long, b long"))


def _common(own: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of each text's shingles are in the set ``own``."""
    if not len(own):
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    hits = np.concatenate(([0], np.cumsum(own[at] == hashes)))
    return hits[bounds[1:]] - hits[bounds[:-1]]


def _confirm(words: int, percent: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Members whose set is similar enough to that of the centre, the row without a member id."""
        ids = table["a"].to_numpy()
        centre = int(np.flatnonzero(ids == key[0].as_py())[0])
        own, _ = shingle_sets([table["body"][centre].as_py()], words)
        linked = []
        for batch in table.to_batches():
            for first, texts in text_slices(batch, "body"):
                hashes, bounds = shingle_sets(texts, words)
                both = _common(own, hashes, bounds)
                linked.append((both > 0) & (100 * both >= percent * (np.diff(bounds) + len(own) - both)))
        found = ids[np.concatenate(linked) & (ids != ids[centre])]
        return pa.table({"a": pa.array(found, pa.int64()), "b": pa.array(np.full(len(found), ids[centre]), pa.int64())})
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.

    A centre meets its members in groups of a few hundred, its text sent once to each.
    """
    groups = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / CENTRE_SHARE).alias("shares"))
    members = pairs.join(groups, "b").select("b", F.pmod(F.xxhash64("a"), F.col("shares")).alias("share"), "a")
    centres = members.select("b", "share", F.col("b").alias("a")).distinct()
    sides = members.union(centres).join(texts.select(F.col("doc_id").alias("a"), "body"), "a")
    return sides.select("b", "share", "a", "body").groupBy("b", "share").applyInArrow(
        _confirm(words, percent), "a long, b long")


def _across(least: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Documents of one tile with those of other components whose bins agree often enough."""
        ids, component, part = (table[c].to_numpy() for c in ("doc_id", "component", "part"))
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), dtype=np.uint8).reshape(-1, BINS)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        band = np.argmax(bands[0] == key[0].as_py())
        _, group, sizes = np.unique(component, return_inverse=True, return_counts=True)
        # Of two components one isn't the largest, so its members need not search.
        search = group != np.argmax(sizes)
        partners, met = {}, np.zeros(len(ids), dtype=bool)
        for i in np.flatnonzero(search):
            rest = (component != component[i]) & (~search | (ids > ids[i]))
            if key[1] != key[2]:
                rest &= part != part[i]
            rest = np.flatnonzero(rest)
            near = rest[(bins[rest] == bins[i]).sum(axis=1) >= least]
            # A pair that shares several buckets counts in the first one.
            near = near[np.argmax(bands[near] == bands[i], axis=1) == band] if len(near) else near
            if len(near):
                partners[i] = ids[near]
                met[near] = met[i] = True
        at = np.flatnonzero(met)
        cell = table["cell"][0].as_py()
        return pa.table({"cell": pa.array(np.full(len(at), cell), pa.int64()), "doc_id": pa.array(ids[at], pa.int64()),
                         "partners": pa.array([partners.get(i) for i in at], pa.list_(pa.int64()))})
    return run


def _confirm_cell(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links between documents of one cell and their partners in it."""
        hashes, sizes = [], []
        for batch in table.to_batches():
            for _, texts in text_slices(batch, "body"):
                found, bounds = shingle_sets(texts, words)
                hashes.append(found)
                sizes.append(np.diff(bounds))
        hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
        starts = np.cumsum(sizes) - sizes
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        a, b = [], []
        for i, partners in enumerate(table["partners"]):
            if not partners.is_valid:
                continue
            own = hashes[starts[i]:starts[i] + sizes[i]]
            others = order[np.searchsorted(ids, partners.values.to_numpy(), sorter=order)]
            for some in np.split(others, range(CENTRE_SHARE, len(others), CENTRE_SHARE)):
                both = _common(own, hashes[ranges(starts[some], sizes[some])], np.concatenate(([0], np.cumsum(sizes[some]))))
                linked = some[(both > 0) & (100 * both >= percent * (sizes[some] + len(own) - both))]
                a.append(ids[linked])
                b.append(np.full(len(linked), ids[i]))
        a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (a, b))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets with the component that the links put them in."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Two documents are linked when their sets of distinct ``words``-word shingles share at
    least ``percent`` hundredths of their union. Words are runs of anything but ASCII white
    space, with A-Z taken as a-z; a text of fewer words is one shingle. Returns one row per
    input row: doc_id, n_shingles, component_id (smallest id reachable over links) and kept
    (it is that smallest one).

    NULL and blank texts have no shingles and no links. Ids should be unique and not NULL:
    rows that repeat an id are taken as one document each and share its component; a row
    without an id forms no group and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    prints = written(texts.mapInArrow(_fingerprints(words), FINGERPRINTS), "fingerprints")
    # Six standard deviations below the threshold, for the chance of equal bytes and borrowed bins.
    share = percent / 100
    least = int(BINS * (share - 6 * (share * (1 - share) / BINS) ** 0.5))

    named = prints.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_high", "set_low", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = (named.join(classes, ["set_high", "set_low", "n_shingles"])
              .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    copies = written(copies, "equal-sets")
    heads = named.join(copies.where("a = b").select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    heads = heads.dropDuplicates(["doc_id"])

    members = heads.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles")
    buckets = (members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"),
                                             F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("volume"))
               .where("centre < last").drop("last"))
    shared = written(members.drop("n_shingles").join(buckets, "bucket"), "shared-buckets")
    # Only these documents can be linked. Their texts are picked out once; the ids are written first,
    # so that Spark knows how few they are and needn't move the other texts.
    ids = written(shared.select("doc_id").distinct(), "candidates")
    candidates = written(texts.join(ids, "doc_id", "left_semi"), "candidate-texts")
    pair = [F.col("doc_id").alias("a"), F.col("centre").alias("b")]
    # Most members of a group share the smallest centre, so one pair each joins them.
    nearest = shared.where("doc_id <> centre").groupBy("doc_id").agg(F.min("centre").alias("centre")).select(*pair)
    links = written(_confirmed(_agreeing(nearest, heads, least), candidates, words, percent), "links")
    labelled = _labelled(shared, links)
    centres = labelled.where("doc_id = centre").select("bucket", F.col("component").alias("of_centre"))
    stars = labelled.join(centres, "bucket").where("component <> of_centre").select(*pair).distinct()
    links = links.union(written(_confirmed(_agreeing(stars, heads, least), candidates, words, percent), "further-links"))

    labelled = _labelled(shared, links)
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    tiles = F.ceil(F.greatest(F.col("size") / TILE, F.col("volume") / TILE_SHINGLES)).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "bucket"), tiles).cast("int")
    open_ = (labelled.join(mixed.select("bucket"), "bucket").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .select("bucket", "low", "high", F.xxhash64("bucket", "low", "high").alias("cell"), "part", "doc_id", "component")
             .join(heads.select("doc_id", "bins", "bands"), "doc_id"))
    met = open_.groupBy("bucket", "low", "high").applyInArrow(_across(least), "cell long, doc_id long, partners array<long>")
    more = (met.join(candidates, "doc_id").groupBy("cell")
            .applyInArrow(_confirm_cell(words, percent), "a long, b long"))

    groups = connected_components(links.union(more).union(copies))
    component = F.coalesce(F.col("component"), F.col("doc_id"))
    return (prints.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
