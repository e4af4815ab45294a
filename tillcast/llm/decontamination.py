"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the word suffixes of its shard of documents and binary-searches every
suffix of the benchmark in it.  All places where ``window`` consecutive benchmark words
occur follow from the ranges found; runs of neighbouring places are the longest verbatim
matches.  No document leaves its task, so nothing is shuffled however often a passage
recurs.  The benchmark is a stated query set: it is sent to the tasks in blocks of bounded
size, with one scan of the corpus per block.

Defined cases: a null or empty text has no words and is never contaminated; an item with
fewer words than a window, but not none, is one window; repeated items each count under
their own id, rows with the same id count once; a null item id is left out; documents are
judged row by row, also if their ids repeat or are null; an empty
benchmark leaves every document clean.  Further columns are ignored by the report and kept
by the removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import numbered, stored
from tillcast.llm.words import NOT_ALPHANUMERIC, chunks, split_words
from tillcast.session import ship_with_functions

WINDOW = 13
BLOCK_BYTES = 16 << 20

SPAN = pa.struct([("item_id", pa.string()), ("item_at", pa.int64()), ("at", pa.int64()), ("length", pa.int64())])


class BenchmarkIndex:
    """A block of benchmark items: their words as ranks in a sorted vocabulary."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self.ids = ids
        self.vocabulary, ranks = np.unique(words.hashes, return_inverse=True)
        size = np.diff(words.first)
        width = np.minimum(size, window)
        count = np.where(size > 0, size - width + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), count)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.width = width[self.item]
        self.words = np.concatenate([ranks + 1, np.zeros(window, np.int64)])
        self.start = words.first[:-1][self.item] + self.at


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all non-zero words, ordered by the ``depth`` words that follow each.

    Prefix doubling: suffixes ordered by k words are ordered by 2k words through the rank
    of the suffix k words on.  Only suffixes that still tie are sorted again.
    """
    n = len(words)
    bits = np.uint64(max(1, int(n).bit_length()))
    order = np.flatnonzero(words)
    rank = np.zeros(n + depth, dtype=np.uint64)
    rank[:n] = words
    known, todo, base = 0, order, np.zeros(len(order), np.uint64)
    place = np.arange(len(order))
    while len(todo) and known < depth:
        major = base
        minor = rank[todo + known]
        by = np.lexsort((minor, major)) if known == 0 else _sort_pairs(major, minor, bits)
        todo, major, minor = todo[by], major[by], minor[by]
        order[place] = todo
        new = np.ones(len(todo), dtype=bool)
        new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        group = np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))
        if known == 0:
            rank[:] = 0
        rank[todo] = place[group].astype(np.uint64) + np.uint64(1)
        alone = new & np.append(new[1:], True)
        todo, place = todo[~alone], place[~alone]
        base = rank[todo]
        known = max(1, known * 2)
    return order


def _sort_pairs(major: np.ndarray, minor: np.ndarray, bits: np.uint64) -> np.ndarray:
    """Order of (major, minor) pairs of numbers below 2**bits; packed into one sort if they fit."""
    row = np.arange(len(major), dtype=np.uint64)
    if 3 * int(bits) <= 64:
        packed = np.sort((major << (bits + bits)) | (minor << bits) | row)
        return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return np.lexsort((minor, major))


def find_windows(words: np.ndarray, order: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """For each benchmark window, the range of the suffix array that begins with it."""
    low, high = np.zeros(len(index.start), np.int64), np.full(len(index.start), len(order))
    padded = np.concatenate([words, np.zeros(int(index.width.max(initial=0)) + 1, words.dtype)])
    for step in range(int(index.width.max(initial=0))):
        live = np.flatnonzero((low < high) & (index.width > step))
        if len(live) == 0:
            break
        wanted = index.words[index.start[live] + step]
        bounds = []
        for inclusive in (False, True):
            a, b = low[live].copy(), high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                seen = padded[order[np.minimum(middle, len(order) - 1)] + step]
                right = open_ & ((seen <= wanted) if inclusive else (seen < wanted))
                a = np.where(right, middle + 1, a)
                b = np.where(open_ & ~right, middle, b)
            bounds.append(a)
        low[live], high[live] = bounds
    return low, high


def search(texts: pa.Array, index: BenchmarkIndex, window: int) -> tuple[np.ndarray, pa.Array]:
    """Word count of each text, and its verbatim matches with the benchmark block."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    counts = np.diff(words.first)
    none = np.zeros(0, np.int64)
    doc, item, item_at, at, length = none, none, none, none, none
    if len(index.vocabulary) and len(words.hashes):
        found = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
        known = np.where(index.vocabulary[found] == words.hashes, found + 1, 0)
        # A zero after each text ends its suffixes; words outside the benchmark end them too.
        of_word = np.repeat(np.arange(len(counts)), counts)
        line = np.zeros(len(known) + len(counts), np.int64)
        line[np.arange(len(known)) + of_word] = known
        order = suffix_array(line, window)
        low, high = find_windows(line, order, index)
        times = high - low
        query = np.repeat(np.arange(len(times)), times)
        within = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
        place = order[low[query] + within]
        begins = words.first[:-1] + np.arange(len(counts))
        doc = np.searchsorted(begins, place, side="right") - 1
        item, item_at, at = index.item[query], index.at[query], place - begins[doc]
        by = np.lexsort((at, at - item_at, item, doc))
        doc, item, item_at, at, width = doc[by], item[by], item_at[by], at[by], index.width[query][by]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (
            (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (item_at[1:] != item_at[:-1] + 1)
        )
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1 if len(first) else first
        length = at[last] + width[last] - at[first]
        doc, item, item_at, at = doc[first], item[first], item_at[first], at[first]
    names = pa.array(index.ids, pa.string()).take(pa.array(item, pa.int64()))
    spans = pa.StructArray.from_arrays([names, pa.array(item_at), pa.array(at), pa.array(length)], fields=list(SPAN))
    offsets = np.searchsorted(doc, np.arange(len(counts) + 1)).astype(np.int32)
    return counts, pa.ListArray.from_arrays(pa.array(offsets), spans)


def _blocks(benchmark: DataFrame, key: str, text: str, window: int) -> Iterator[BenchmarkIndex]:
    """The benchmark, read block by block."""
    rows = benchmark.select(benchmark[key].cast("string"), benchmark[text]).where(benchmark[key].isNotNull())
    ids, texts, size = [], [], 0
    for name, body in rows.toLocalIterator():
        if size and size + len(body or "") > BLOCK_BYTES:
            yield BenchmarkIndex(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(body or "")
        size += len(body or "")
    yield BenchmarkIndex(ids, texts, window)


def _scan(source: DataFrame, sent: Broadcast, window: int) -> DataFrame:
    """(key, row, n_words, matches) of every text (key, row, text) against one block of the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                counts, matches = search(part.column("text"), sent.value, window)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("row"), pa.array(counts, pa.int64()), matches],
                    ["key", "row", "n_words", "matches"],
                )

    key = source.schema["key"].dataType.simpleString()
    spans = "array<struct<item_id:string,item_at:long,at:long,length:long>>"
    return source.mapInArrow(run, f"key {key}, row long, n_words long, matches {spans}")


def _hit_words(spans: Column) -> Column:
    """Words covered by spans that may overlap."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["at"].alias("a"), (s["at"] + s["length"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, s: Column) -> Column:
        more = F.greatest(s["b"] - F.greatest(s["a"], state["end"]), F.lit(0).cast("long"))
        return F.struct((state["sum"] + more).alias("sum"), F.greatest(state["end"], s["b"]).alias("end"))

    return F.aggregate(ordered, zero, add, lambda state: state["sum"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    share: float = 0.05,
) -> DataFrame:
    """Per document: key, n_words, n_hit, items, matches and contaminated.

    ``matches`` are the longest verbatim runs shared with an item: item id, word offsets in
    item and document, length in words.  A document is contaminated when benchmark words
    are at least ``share`` of its words.
    """
    ship_with_functions()
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    context = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark, item_key, item_text, window)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        found = _scan(source.withColumn("row", F.lit(0).cast("long")), context.broadcast(block), window)
    else:
        rows, row = numbered(source, "key", "searched-texts")
        rows, found = rows.select("key", F.col(row).alias("row"), "text"), None
        while block is not None:
            sent = context.broadcast(block)
            part = stored(_scan(rows, sent, window), "matches")
            sent.destroy()
            found = part if found is None else found.union(part)
            block, following = following, next(blocks, None)
        found = found.groupBy("row", "key").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    hit = found.withColumn("n_hit", _hit_words(F.col("matches")))
    return hit.select(
        F.col("key").alias(key),
        "n_words",
        "n_hit",
        F.array_sort(F.array_distinct(F.col("matches.item_id"))).alias("items"),
        "matches",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    rows, row = numbered(docs, options.pop("key", "doc_id"), "numbered-documents")
    bad = find_contamination(rows, benchmark, key=row, **options).where("contaminated").select(row)
    return rows.join(stored(bad, "contaminated"), row, "left_anti").drop(row)


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, with a digest of the items found in it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "matches",
    )
