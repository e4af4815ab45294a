"""Ranked lexical search: the best documents for each query text, by dense matrix products.

Each task turns its documents into tiles of integer impacts, one row per term of the queries'
vocabulary, and multiplies them with tiles of term weights in float64 (BLAS).  Weights and
impacts are whole numbers, and a tile holds so few terms that no partial sum reaches 2**53, so
the products are exact in any order of addition.  A task keeps the best documents of each query,
ties by key, and Spark merges these lists.  The documents never leave their task.

The score of a document sums ``weight * impact`` over the query's distinct terms.  The weight
grows with a term's rarity; the impact with its count, less in documents longer than average.
All is integer arithmetic, with division rounding down.

Queries are a stated set: they are sent to the tasks in blocks of bounded size, with two scans
of the documents for each block, one for the statistics and one for the scores.

Defined cases: a null or empty text has no terms, neither finds nor is found; rows without a
query key are left out, rows that share one are one query; documents without a key rank after
equal ones with a key; repeated document keys rank row by row; a query that nothing matches has
no rows.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.storage import stored
from tillcast.llm.words import NOT_ALPHANUMERIC, chunks, split_words
from tillcast.session import ship_with_functions

BLOCK_BYTES = 4 << 20
# Sizes of the tiles.  A weight is below 2**16 and an impact at most 10**6, so sums over
# a tile's terms stay below 2**48.
QUERIES, TERMS, TEXTS = 256, 4096, 512
# Lists merged in one step.
MERGED = 256


@dataclass
class QueryBlock:
    """Queries as (query, term) pairs over a sorted vocabulary of term hashes."""

    keys: pa.Array
    vocabulary: np.ndarray
    query: np.ndarray
    term: np.ndarray


@dataclass
class Statistics:
    """Documents with a term, terms of all documents, and the weight of each vocabulary term."""

    documents: int
    terms: int
    weights: np.ndarray


@dataclass
class Best:
    """The best documents found so far, grouped by query, best first."""

    query: np.ndarray
    score: np.ndarray
    keyless: np.ndarray
    key: np.ndarray

    @staticmethod
    def none() -> Best:
        return Best(*(np.zeros(0, t) for t in (np.int64, np.int64, bool, np.int64)))

    def with_more(self, other: Best, limit: int) -> Best:
        columns = [np.concatenate(x) for x in zip(vars(self).values(), vars(other).values(), strict=True)]
        query, score, keyless, key = columns
        by = np.lexsort((key, keyless, -score, query))
        query = query[by]
        rank = np.arange(len(by)) - np.searchsorted(query, query)
        return Best(*(c[by[rank < limit]] for c in columns))


def query_block(keys: pa.Array, texts: list[str]) -> QueryBlock:
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    query = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = np.unique(query * max(len(vocabulary), 1) + term)
    return QueryBlock(keys, vocabulary, pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1))


def _counted(texts: pa.Array, block: QueryBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text; and as (text, term, count) the ones in the vocabulary."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    sizes, known = np.diff(words.first), len(block.vocabulary)
    if not known or not len(words.hashes):
        none = np.zeros(0, np.int64)
        return sizes, none, none, none
    at = np.minimum(np.searchsorted(block.vocabulary, words.hashes), known - 1)
    found = np.flatnonzero(block.vocabulary[at] == words.hashes)
    text = np.searchsorted(words.first, found, side="right") - 1
    pairs, times = np.unique(text * known + at[found], return_counts=True)
    return sizes, pairs // known, pairs % known, times


def _statistics(docs: DataFrame, sent: Broadcast) -> Statistics:
    """Counts over all documents (key, text) for one block's vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        held, documents, terms = np.zeros(len(block.vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                sizes, _, term, _ = _counted(part.column("text"), block)
                held += np.bincount(term, minlength=len(held))
                documents, terms = documents + int((sizes > 0).sum()), terms + int(sizes.sum())
        there = np.flatnonzero(held)
        rows = [np.append(there, [-2, -1]), np.append(held[there], [documents, terms])]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["term", "held"])

    # At most one row for each term of the block.
    found = docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held"))
    held = dict(found.collect())
    documents, terms = held.get(-2, 0), held.get(-1, 0)
    weight = lambda df: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    size = len(sent.value.vocabulary)
    return Statistics(documents, terms, np.fromiter((weight(held.get(t, 0)) for t in range(size)), np.int64, size))


def _impacts(sizes: np.ndarray, times: np.ndarray, text: np.ndarray, known: Statistics) -> np.ndarray:
    """Impact of each (text, term, count)."""
    # Python numbers don't overflow, however large the corpus is.
    length = np.array([10 + 90 * n * known.documents // known.terms if n else 0 for n in sizes.tolist()], np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * length[text])


def score_texts(texts: pa.Array, block: QueryBlock, known: Statistics) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first query, first text, scores) of every tile of queries and texts."""
    sizes, text, term, times = _counted(texts, block)
    impact = _impacts(sizes, times, text, known)
    for low in range(0, len(block.keys), QUERIES):
        inside = slice(*np.searchsorted(block.query, [low, low + QUERIES]))
        count = min(QUERIES, len(block.keys) - low)
        vocabulary, column = np.unique(block.term[inside], return_inverse=True)
        place = np.full(len(block.vocabulary) + 1, -1)
        place[vocabulary] = np.arange(len(vocabulary))
        tiles = []
        for begin in range(0, len(vocabulary), TERMS):
            mine = (column >= begin) & (column < begin + TERMS)
            weights = np.zeros((count, min(TERMS, len(vocabulary) - begin)))
            weights[block.query[inside][mine] - low, column[mine] - begin] = known.weights[block.term[inside][mine]]
            tiles.append((begin, weights))
        for first in range(0, len(sizes), TEXTS):
            rows = slice(*np.searchsorted(text, [first, first + TEXTS]))
            at, value, of = place[term[rows]], impact[rows], text[rows] - first
            scores = np.zeros((count, min(TEXTS, len(sizes) - first)), np.int64)
            for begin, weights in tiles:
                mine = (at >= begin) & (at < begin + weights.shape[1])
                dense = np.zeros((weights.shape[1], scores.shape[1]))
                dense[at[mine] - begin, of[mine]] = value[mine]
                scores += (weights @ dense).astype(np.int64)
            yield low, first, scores


def _best_of_tile(low: int, scores: np.ndarray, keyless: np.ndarray, key: np.ndarray, limit: int) -> Best:
    """All documents that can be among the first ``limit``: ties at the last place are all kept."""
    least = np.ones((len(scores), 1), np.int64)
    if scores.shape[1] > limit:
        least = np.maximum(np.partition(scores, -limit, axis=1)[:, [-limit]], 1)
    query, doc = np.nonzero(scores >= least)
    return Best(query + low, scores[query, doc], keyless[doc], key[doc])


def _lists(docs: DataFrame, block: Broadcast, known: Broadcast, limit: int, kind: str) -> DataFrame:
    """(query, key, score, list) of the best documents of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.none()
        for batch in batches:
            for part in chunks(batch, "text"):
                keys = part.column("key")
                keyless, key = keys.is_null().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy()
                for low, first, scores in score_texts(part.column("text"), block.value, known.value):
                    tile = slice(first, first + scores.shape[1])
                    best = best.with_more(_best_of_tile(low, scores, keyless[tile], key[tile], limit), limit)
        columns = [block.value.keys.take(pa.array(best.query)), pa.array(best.key, mask=best.keyless), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "key", "score"])

    return docs.mapInArrow(run, f"query {kind}, key long, score long").withColumn("list", F.spark_partition_id())


def _blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """The queries (query, text), read block by block."""
    keys, texts, size = [], [], 0
    for key, text in queries.toLocalIterator():
        if size and size + len(text) > BLOCK_BYTES:
            yield query_block(pa.array(keys), texts)
            keys, texts, size = [], [], 0
        keys.append(key)
        texts.append(text)
        size += len(text)
    if keys:
        yield query_block(pa.array(keys), texts)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    limit: int = 10,
) -> DataFrame:
    """The ``limit`` best documents of each query: query key, rank (from 1), document key, score."""
    ship_with_functions()
    source = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    asked = queries.select(queries[query_key].alias("query"), queries[query_text].alias("text")).where("query is not null")
    asked = asked.groupBy("query").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    kind = asked.schema["query"].dataType.simpleString()
    context, found = docs.sparkSession.sparkContext, None
    for block in _blocks(asked):
        sent = context.broadcast(block)
        known = context.broadcast(_statistics(source, sent))
        lists = stored(_lists(source, sent, known, limit, kind), "best-documents")
        sent.destroy()
        known.destroy()
        found = lists if found is None else found.union(lists)
    if found is None:
        found = asked.select("query", F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("score"), F.lit(0).alias("list")).where("false")

    best_first = [F.desc("score"), F.asc_nulls_last("key")]
    merged = F.row_number().over(Window.partitionBy("query", F.floor(F.col("list") / MERGED)).orderBy(*best_first))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*best_first))
    ranked = found.withColumn("rank", merged).where(F.col("rank") <= limit).withColumn("rank", rank).where(F.col("rank") <= limit)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def search_report(spark, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item in wording."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
