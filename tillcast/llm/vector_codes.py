"""Compression of vectors into short codes: k-means over parts of the vectors, by balls.

Each vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in its codebook.  The codebooks are fitted by k-means over all vectors.  A round's exact
search is narrowed by triangle inequalities around the entry a part belonged to before, the
centre of its ball:

* Only entries within twice the ball's radius of its centre are neighbours.
* A part nearer to the centre than half the way to the nearest neighbour is in the ball's
  stable core and stays without a comparison.
* The other parts lie in rings around the centre; a part is compared with just those
  neighbours that are within twice its own distance of the centre.

All numbers are whole (components times ``SCALE``, rounded down), so results don't depend on
the order in which Spark adds them up.  Each round stores the vectors with their new codes and
sums them per entry; only the codebooks reach the driver.

Defined cases: vectors that are null, hold null or non-finite components, or differ in length
from the vector with the smallest key are left out; components are clipped to what 24 bits hold
after scaling; ties go to the lower entry; an entry that no part chose stays as it is; vectors
without a key are coded but come last as first entries; with fewer vectors than entries the codebook
is shorter; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import Stored, store
from tillcast.session import ship_with_functions

SCALE = 1024
LIMIT = 1 << 24
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Every so manyth entry is a first guess; comparisons made at once.
GUESSES, AT_ONCE = 16, 1 << 18


@dataclass
class Codes:
    """Coded vectors (key, label, code, error), and the codebooks as (part, entry, place) numbers."""

    vectors: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.square(x - y).sum(axis=-1)


def first_guess(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest of a few entries: a centre to begin with, whose ball holds the point."""
    few = np.arange(0, len(entries), GUESSES)
    return few[np.argmin(np.stack([squared(points, entries[k]) for k in few]), axis=0)]


def nearest_entries(points: np.ndarray, entries: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, ``centre`` being an entry near it."""
    own = squared(points, entries[centre])
    code, error = centre.copy(), own.copy()
    by = np.argsort(centre, kind="stable")
    balls = np.flatnonzero(np.append(True, np.diff(centre[by]) != 0)) if len(by) else []
    for members in np.split(by, balls[1:]) if len(by) else []:
        ball = entries[centre[members[0]]]
        # An entry can be as near as the centre only if a quarter of its squared distance is within the point's.
        away = -(-squared(entries, ball) // 4)
        neighbours = np.flatnonzero(away <= own[members].max())
        neighbours = neighbours[np.argsort(away[neighbours], kind="stable")]
        reach = np.searchsorted(away[neighbours], own[members], side="right")
        if len(neighbours) < 2:
            continue
        moving = reach > np.searchsorted(away[neighbours], 0, side="right")
        # Entries equal to the centre tie with it, so they are compared in any case.
        moving |= np.count_nonzero(away[neighbours] == 0) > 1
        members, reach = members[moving], reach[moving]
        ends = np.cumsum(reach)
        begin = 0
        while begin < len(members):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] - reach[begin] + AT_ONCE, side="right")))
            ring, rows = reach[begin:end], members[begin:end]
            starts = np.cumsum(ring) - ring
            candidate = neighbours[np.arange(ring.sum()) - np.repeat(starts, ring)]
            apart = squared(points[np.repeat(rows, ring)], entries[candidate])
            error[rows] = np.minimum.reduceat(apart, starts)
            tied = np.where(apart == np.repeat(error[rows], ring), candidate, len(entries))
            code[rows] = np.minimum.reduceat(tied, starts)
            begin = end
    return code, error


def _whole(vectors: DataFrame, key: str, vector: str, label: str | None) -> DataFrame:
    """(key, label, numbers) of the usable vectors, components scaled and rounded down."""
    numbers = F.transform(vectors[vector].cast("array<double>"), lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))))
    usable = F.forall(vectors[vector].cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(F.coalesce(usable, F.lit(False)))
    return kept.select(
        vectors[key].cast("long").alias("key"), (vectors[label] if label else F.lit(None).cast("int")).alias("label"), numbers.alias("numbers")
    )


def _assigned(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The vectors with the nearest entries ``codes``, from those of the round before, and the summed ``error``."""
    sent = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        parts, width = len(books), books.shape[2]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = batch.column("numbers").flatten().to_numpy().reshape(-1, parts, width)
            before = batch.column("codes")
            known = None if before.null_count else before.flatten().to_numpy().reshape(-1, parts)
            codes, error = np.zeros((len(points), parts), np.int64), np.zeros(len(points), np.int64)
            for p, entries in enumerate(books):
                centre = first_guess(points[:, p], entries) if known is None else known[:, p].astype(np.int64)
                codes[:, p], apart = nearest_entries(points[:, p], entries, centre)
                error += apart
            offsets = pa.array(np.arange(len(points) + 1) * parts, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int16()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), batch.column("numbers"), lists, pa.array(error)],
                ["key", "label", "numbers", "codes", "error"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"key long, label {label}, numbers array<long>, codes array<smallint>, error long")


def _moved(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, _, width = codebooks.shape
    each = coded.select("numbers", F.posexplode("codes").alias("part", "entry"))
    number = lambda i: F.element_at("numbers", F.col("part") * width + i + 1)
    sums = each.groupBy("part", "entry").agg(F.count("*"), *[F.sum(number(i)) for i in range(width)])
    moved = codebooks.copy()
    for part, entry, count, *total in sums.collect():
        moved[part, entry] = [t // count for t in total]
    return moved


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str | None = None,
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> Codes:
    """Fit the codebooks over all vectors and code every vector: one entry per part, and its squared error."""
    ship_with_functions()
    whole = _whole(vectors, key, vector, label)
    first = [r["numbers"] for r in whole.orderBy(F.asc_nulls_last("key"), "numbers").limit(entries).collect()]
    width = len(first[0]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = [row for row in first if len(row) == width]
    codebooks = np.array(first, np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    current = whole.where(F.size("numbers") == width).withColumn("codes", F.lit(None).cast("array<smallint>"))
    table: Stored | None = None
    for turn in range(rounds + 1):
        before, table = table, store(_assigned(current, codebooks), "coded-vectors")
        current = table.frame.drop("error")
        if before:
            before.drop()
        if turn < rounds:
            codebooks = _moved(table.frame, codebooks)
    return Codes(table.frame.select("key", "label", F.col("codes").alias("code"), "error"), codebooks)


def code_report(spark, tables_dir: str) -> DataFrame:
    """Every embedding's code in hex, its error, and the error of all embeddings with its label."""
    found = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), label="label")
    total = found.vectors.groupBy("label").agg(F.sum("error").alias("label_error"))
    total = total.select(F.col("label").alias("of"), "label_error")
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return found.vectors.join(total, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )
