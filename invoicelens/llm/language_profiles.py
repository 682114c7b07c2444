"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector by
multiplying the letters' vectors, each permuted by its place. A language's prototype bundles (sums)
the vectors of all runs in its documents, and so does a document's vector. The language whose
prototype has the largest cosine with the document is the answer.

Since a cosine's dot product distributes over the bundle, the product of each possible run with
the prototypes is taken once. A document then adds up the products of its runs, which gives the
same ranking as building its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import text_slices

# Letter classes: 0 is anything but a letter, a to z have their own, other letters share the rest.
CLASSES = 64
RUNS = CLASSES ** 3
DIMENSIONS = 4096
PIECE = 1 << 20
HELD_LANGUAGES = 32
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of each code point, upper case taken as lower case."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    for point in range(len(classes)):
        if chr(point).isalpha():
            letter = ord(chr(point).lower()[0])
            classes[point] = letter - 96 if 97 <= letter <= 122 else 27 + letter % (CLASSES - 27)
    return classes


def pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of bounded size, with the number of each text; long ones are cut at a space if they can be."""
    owners, held, size = [], [], 0
    for i, text in enumerate(texts):
        first = 0
        while first < len(text):
            end = min(len(text), first + PIECE)
            if end < len(text):
                end = text.rfind(b" ", first, end) + 1 or end
                while end < len(text) and text[end] & 0xC0 == 0x80:  # not within a letter
                    end += 1
            owners.append(i)
            held.append(text[first:end])
            size += end - first
            first = end
            if size >= PIECE:
                yield owners, held
                owners, held, size = [], [], 0
    if held:
        yield owners, held


def letter_runs(owners: list[int], held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of three letters within words, and the number of the text each comes from.

    A place before and after the letters of a word belongs to it, so that its ends count as well.
    """
    data = b" " + b" ".join([*held, b""])
    letter_starts = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
    ends = letter_starts[np.cumsum([len(piece) + 1 for piece in held])]
    points = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    code = letter_classes()[points].astype(np.int32)
    middle = np.flatnonzero(code)
    runs = (code[middle - 1] * CLASSES + code[middle]) * CLASSES + code[middle + 1]
    return runs, np.asarray(owners)[np.searchsorted(ends, middle, side="right")]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in each language, within one task."""
    counts: dict[str, np.ndarray] = {}

    def entries() -> Iterator[pa.RecordBatch]:
        for language, count in counts.items():
            runs = np.flatnonzero(count)
            yield pa.record_batch({"language": pa.array([language] * len(runs), pa.string()),
                                   "run": pa.array(runs, pa.int32()), "n": pa.array(count[runs], pa.int64())})
        counts.clear()
    for batch in batches:
        for first, texts in text_slices(batch, "text"):
            names, number = np.unique(batch.column("language").slice(first, len(texts)).to_pylist(), return_inverse=True)
            for owners, held in pieces(texts):
                runs, of = letter_runs(owners, held)
                for k, name in enumerate(names.tolist()):
                    counts.setdefault(name, np.zeros(RUNS, dtype=np.int64))
                    counts[name] += np.bincount(runs[number[of] == k], minlength=RUNS)
            if len(counts) > HELD_LANGUAGES:
                yield from entries()
    yield from entries()


@dataclass
class LanguageProfiles:
    """Languages and, for every run of letters, its vector's product with each unit prototype."""
    languages: list[str]
    products: np.ndarray

    def similarities(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of each text with each prototype, up to the length of the text's vector; and its number of runs."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        for owners, held in pieces(texts):
            runs, of = letter_runs(owners, held)
            n += np.bincount(of, minlength=len(texts))
            for k, products in enumerate(self.products):
                total[:, k] += np.bincount(of, weights=products[runs], minlength=len(texts))
        return total, n


def profiles_from(counts: dict[str, np.ndarray], dimensions: int = DIMENSIONS, seed: int = 7) -> LanguageProfiles:
    """Bundle the bound vectors of each language's runs, and multiply every run with the bundles."""
    letters = np.random.default_rng(seed).choice(np.float32([-1, 1]), (CLASSES, dimensions))
    first, second, third = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters
    languages, prototypes = sorted(counts), []
    for language in languages:
        share = (counts[language] / counts[language].sum()).astype(np.float32).reshape(CLASSES, CLASSES, CLASSES)
        bundle = np.zeros(dimensions, dtype=np.float32)
        for letter in range(CLASSES):
            bundle += first[letter] * (second * (share[letter] @ third)).sum(axis=0)
        prototypes.append(bundle / np.linalg.norm(bundle))
    # What all languages have in common tells nothing about them.
    centred = np.array(prototypes) - np.mean(prototypes, axis=0) if len(languages) > 1 else np.array(prototypes)
    centred = centred.reshape(len(languages), dimensions)
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    products = [np.concatenate([((first[letter] * prototype * second) @ third.T).reshape(-1) for letter in range(CLASSES)])
                for prototype in centred]
    return LanguageProfiles(languages, np.array(products, dtype=np.float32).reshape(len(languages), RUNS) / dimensions ** 0.5)


def fit_language_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Learn a prototype of each language from all documents that name theirs.

    Documents without text or language are left out. Runs are counted in the tasks; the driver
    gets one row per language and run, of which there are 262,144 at most. The result doesn't
    depend on the order of the documents.
    """
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(language).alias("language")).dropna()
    found = (rows.mapInArrow(_counted, "language string, run int, n long")
             .groupBy("language", "run").agg(F.sum("n").alias("n")).toArrow())
    counts = {}
    for name in found["language"].unique().to_pylist():
        chosen = found.filter(pa.compute.equal(found["language"], name))
        counts[name] = np.bincount(chosen["run"].to_numpy(), weights=chosen["n"].to_numpy(), minlength=RUNS)
    return profiles_from(counts)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns of ``docs``.

    ``score`` is the best language's part, 0 to 1, in all positive cosines. A text that is NULL or
    has no letter gets the language ``und`` and the score 0, and so does every text if no language
    was learnt. Equal cosines go to the first language by name. Columns of these names are
    replaced; others only pass through.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, texts in text_slices(batch, text):
                cosines, runs = profiles.similarities(texts)
                cosines = np.column_stack([cosines, np.zeros(len(texts))])
                best = np.where(runs > 0, np.argmax(cosines[:, :-1], axis=1), -1) if profiles.languages else np.full(len(texts), -1)
                positive = np.maximum(cosines, 0)
                score = np.take_along_axis(positive, best[:, None] % len(names), axis=1)[:, 0] / np.maximum(positive.sum(axis=1), 1e-300)
                yield (batch.slice(first, len(texts)).append_column("lang_pred", pa.array(names[best], pa.string()))
                       .append_column("score", pa.array(score)))
    return docs.select(*columns).mapInArrow(identify, f"{kinds}, lang_pred string, score double")
