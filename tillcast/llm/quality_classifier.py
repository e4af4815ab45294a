"""Text quality from a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over
each chunk's bytes; the strongest answer of every filter in a chunk goes into a logistic
layer, and the mean over the chunks gives the text's score.  The network is trained with
NumPy on the Spark driver from all chunks of at most ``SAMPLE`` labelled texts of each class.
Every text is scored whole, too.

Defined cases: a null or empty text is one chunk of padding; without labelled texts of both
classes every score is 0.5; a text with several labels trains under each; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.words import chunks, text_buffer
from tillcast.session import ship_with_functions

SAMPLE = 400
CHUNK, WIDTH, STRIDE, FILTERS = 256, 8, 2, 48
STEP = CHUNK - WIDTH + STRIDE
PLACES = (CHUNK - WIDTH) // STRIDE + 1
ROUNDS, BATCH, RATE = 8, 128, 0.004
AT_ONCE = 512


def _byte_codes() -> np.ndarray:
    """Fixed numbers for each byte: its kind, and a few random ones to tell letters apart."""
    codes = np.zeros((256, 12), np.float32)
    kinds = [str.isupper, str.islower, str.isdigit, str.isspace]
    for b in range(1, 256):
        flags = [k(chr(b)) for k in kinds] if b < 128 else [False] * 4
        codes[b, :6] = [*flags, b < 128 and not any(flags), b >= 128]
    codes[1:, 6:] = np.random.default_rng(3).normal(0, 0.7, (255, 6))
    return codes


CODES = _byte_codes()


@dataclass
class Network:
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def windows(self, pieces: np.ndarray) -> np.ndarray:
        coded = np.ascontiguousarray(CODES[pieces])
        a, b, c = coded.strides
        shape = (len(pieces), PLACES, WIDTH * CODES.shape[1])
        return np.lib.stride_tricks.as_strided(coded, shape, (a, b * STRIDE, c))

    def logits(self, pieces: np.ndarray) -> np.ndarray:
        out = np.empty(len(pieces), np.float32)
        for i in range(0, len(pieces), AT_ONCE):
            answers = (self.windows(pieces[i : i + AT_ONCE]) @ self.filters).max(axis=1)
            out[i : i + AT_ONCE] = np.maximum(answers + self.shift, 0) @ self.weights + self.bias
        return out


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts, padded with zeros, and how many each text has."""
    raw, offsets = text_buffer(texts)
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - CHUNK) // STEP) + 1)
    of = np.repeat(np.arange(len(size)), count)
    begin = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * STEP + offsets[:-1][of]
    padded = np.concatenate([raw, np.zeros(CHUNK, np.uint8)])
    pieces = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[begin]
    left = offsets[1:][of] - begin
    short = np.flatnonzero(left < CHUNK)
    pieces[short] *= np.arange(CHUNK) < left[short, None]
    return pieces, count


def train(pieces: np.ndarray, good: np.ndarray, texts: np.ndarray) -> Network:
    """Fit by Adam on chunks; both classes, and all texts in a class, weigh alike."""
    draw = np.random.default_rng(11)
    depth = WIDTH * CODES.shape[1]
    net = Network(draw.normal(0, depth**-0.5, (depth, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.full(FILTERS, 0.01, np.float32), 0.0)
    weight = 1.0 / np.bincount(texts)[texts]
    for side in (0, 1):
        weight[good == side] *= 0.5 * len(good) / weight[good == side].sum()
    values = [net.filters, net.shift, net.weights, np.zeros(1, np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(ROUNDS):
        order = draw.permutation(len(good))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            windows = net.windows(pieces[rows])
            answers = windows @ net.filters
            best = answers.argmax(axis=1)
            top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.shift
            live = np.maximum(top, 0)
            chance = 1 / (1 + np.exp(-(live @ net.weights + values[3][0])))
            error = ((chance - good[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.weights * (top > 0)
            seen = windows[np.arange(len(rows))[:, None], best]
            slopes = [np.einsum("nf,nfd->df", back, seen), back.sum(0), live.T @ error, error.sum(keepdims=True)]
            step += 1
            for v, g, m, s in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.bias = float(values[3][0])
    return net


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of a fixed number of labelled texts, their class, and the number of their text."""
    order = F.xxhash64("label_id")
    picked = labels.where("good = 0").orderBy(order).limit(SAMPLE).union(labels.where("good = 1").orderBy(order).limit(SAMPLE))
    met = docs.join(F.broadcast(picked), docs["id"] == picked["label_id"])
    rows = sorted(met.select("id", "good", F.coalesce("text", F.lit("")).alias("text")).collect())
    pieces, count = cut(pa.array([r["text"] for r in rows], pa.large_string()))
    good = np.repeat(np.array([r["good"] for r in rows], int), count)
    return pieces, good, np.repeat(np.arange(len(rows)), count)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every text: near 1 if it looks like the texts labelled good.

    ``labels`` has the key and ``good`` (0 or 1); rows to hold out must not be in it.
    """
    ship_with_functions()
    source = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    known = labels.select(labels[key].alias("label_id"), labels["good"].cast("int").alias("good"))
    pieces, good, texts = _sample(source, known)
    if len(set(good.tolist())) < 2:
        return source.select(F.col("id").alias(key), F.lit(0.5).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(train(pieces, good, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                pieces, count = cut(part.column("text"))
                mean = np.add.reduceat(sent.value.logits(pieces).astype(float), np.cumsum(count) - count) / count
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-mean)))], ["id", "score"])

    return source.mapInArrow(run, "id long, score double").select(F.col("id").alias(key), "score")


def held_out(key: Column) -> Column:
    """Every fifth text, by checksum of its key, is kept from training."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def classifier_report(spark, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    scored = score_quality(docs, labels.where(~held_out(F.col("doc_id")) & F.col("good").isNotNull()))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
