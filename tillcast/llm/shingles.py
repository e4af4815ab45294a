"""Texts as sets of word shingles: fingerprints, whole sets, and exact comparisons.

A shingle is a run of so many words, split at white space and A to Z lower-cased.  A shorter
text has one shingle, its whole sequence; a text without words has none.  Shingles, and whole
sets, are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.words import WHITE_SPACE, chunks, mix, split_words

# Sets that a task remembers, so that it sends exact copies on only once.
REMEMBERED = 1 << 20
SKETCH_BITS = 512


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = split_words(texts, WHITE_SPACE)
    n = len(found.hashes)
    rolled = np.zeros(n, np.uint64)
    place = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(min(words, n)):
        rolled[: n - k] += found.hashes[k:] * place[k]
    rolled = mix(rolled)
    out = []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end - begin >= words:
            out.append(_distinct(rolled[begin : end - words + 1]))
        elif end > begin:
            out.append(np.array([_digest(found.hashes[begin:end])], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values of an array that is not empty.  For short arrays ``np.unique`` takes several times as long."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little")


def _named(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([_digest(s) for s in sets], np.uint64).view(np.int64)


def name_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, set) of every document (id, text): the size of its shingle set and a hash that names the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), sizes, pa.array(_named(sets))], ["id", "n", "set"])

    return docs.mapInArrow(run, "id long, n long, set long")


def each_set(
    docs: DataFrame, words: int, describe: Callable[[np.ndarray, list[np.ndarray]], pa.RecordBatch], schema: str
) -> DataFrame:
    """The rows that ``describe`` makes of the names and shingles of sets that are not empty.

    A task passes on each set once, however many copies it meets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), words) if len(s)]
                names, fresh = _named(sets), []
                for i, name in enumerate(names.tolist()):
                    if name not in seen:
                        seen.add(name)
                        fresh.append(i)
                if fresh:
                    yield describe(names[fresh], [sets[i] for i in fresh])
                if len(seen) > REMEMBERED:
                    seen.clear()

    return docs.mapInArrow(run, schema)


def load_sets(docs: DataFrame, named: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the sets named in ``wanted`` (id), from one document each.

    Sets that only documents without an id have are not found.
    """
    first = named.groupBy("set").agg(F.min("id").alias("doc")).join(wanted, F.col("set") == wanted["id"], "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                # Another text under the same id has another name.
                named = _named(sets)
                right = np.flatnonzero(named == part.column("set").to_numpy())
                sets = [np.zeros(0, np.uint64), *(sets[i] for i in right)]
                offsets = pa.array(np.cumsum([len(s) for s in sets]), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(named[right]), pa.ListArray.from_arrays(offsets, values)], ["id", "shingles"]
                )

    texts = docs.join(first, docs["id"] == first["doc"]).select("set", "text")
    return texts.mapInArrow(run, "id long, shingles array<long>")


def with_shingles(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the shingles of both, ``of_a`` and ``of_b``."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(second, "b").join(first, "a")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with ``linked``: whether their sets share ``percent`` of their union."""
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return with_shingles(pairs, sets).select(*pairs.columns, (both * 100 >= union * percent).alias("linked"))


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, rare): of each set's rarest shingles, one more than a partner might lack, those not unique.

    Linked sets share at least one of them.  ``rare`` holds each shingle ``e`` with ``at``, the count of rarer ones.
    """
    each = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("e"))
    held = each.groupBy("e").agg(F.count("*").alias("held")).where("held > 1")
    ordered = each.join(held, "e", "left").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("held", F.lit(1)).alias("held"), "e"))).alias("all")
    )
    first = F.slice("all", F.lit(1), (F.floor(F.col("n") * (100 - percent) / 100) + 1).cast("int"))
    placed = F.transform(first, lambda x, i: F.struct(x["held"].alias("held"), x["e"].alias("e"), i.alias("at")))
    return ordered.select("id", "n", F.filter(placed, lambda x: x["held"] > 1).alias("rare"))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles fall on them.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    held = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets, each a struct of ``n`` and parity ``sketch``, can share ``percent`` of their union.

    No linked pair is ruled out.  The sketches tell most others apart as long as sets differ in
    fewer shingles than a sketch has bits.
    """
    differ = sum((F.bit_count(a["sketch"][k].bitwiseXOR(b["sketch"][k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return F.greatest(differ, F.abs(a["n"] - b["n"])) * (100 + percent) <= (a["n"] + b["n"]) * (100 - percent)


def label_documents(named: DataFrame, components: DataFrame) -> DataFrame:
    """(id, n, component) of every document: the smallest id among all documents of its sets' component.

    ``components`` (id, component) holds the sets that are linked to others.
    """
    first = named.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    of = first.join(components, F.col("set") == components["id"], "left")
    of = of.select("set", "first", F.coalesce("component", "set").alias("family"))
    least = of.groupBy("family").agg(F.min("first").alias("component"))
    of = of.join(least, "family").select("set", "component")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return named.join(of, "set", "left").select("id", "n", component.alias("component"))
