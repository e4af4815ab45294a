"""Near-duplicate texts through a forest of sorted MinHash signatures.

* Signatures.  A text's set of word shingles gets ``TREES`` labels of ``DEPTH`` MinHashes each.
  Two sets agree on a MinHash with the probability of their Jaccard similarity.
* Orders.  Each tree sorts all sets by one label, so sets that agree on its first MinHashes lie
  together.  The neighbours of a set are those with the longest prefix in common.
* Depth.  A region of the order begins at a prefix of ``SHALLOW`` MinHashes.  Where more than
  ``CROWD`` sets share it, the region is cut at longer prefixes, up to the whole label.  So
  sparse regions lose no pair, and crowded ones hold only sets that are much alike.
* Links.  For a few rounds every set is compared with the most similar of its regions' pivots.
  That joins families of copies without comparing all their pairs.  After that, regions with the
  same largest component are a family.  In families of at most ``CROWD`` sets, those outside that
  component are compared with all others of their region.  In larger ones, sets meet only where
  they differ from the family's usual set in the same shingles.  So sets around a common passage,
  or just too far from a large family, are not all compared with each other.  Sketches of the set
  and of its MinHashes rule out pairs that are far apart; the others are confirmed on whole sets.

With 32 trees a pair at the limit of 85 percent is missed once in 10**9 cases in sparse regions,
and once in 25,000 in crowded ones.  No bucket, partner or candidate is capped.

Defined cases: a text without words, null or empty, has no shingles and no links; a text
shorter than a shingle has one, its whole sequence; texts that share an id are judged one by
one; a text without an id is linked only through a copy that has one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.company import with_company
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import compare, each_set, label_documents, load_sets, may_link, name_sets, parity_sketch
from tillcast.llm.storage import store, stored
from tillcast.llm.words import mix
from tillcast.session import ship_with_functions

TREES, DEPTH, SHALLOW = 32, 8, 4
CROWD = 32
# Distances from a family's usual set are in one range if they differ by less than this share of its size.
DISTANCE_BAND = 0.01
PIVOT_ROUNDS = 2
BITS = TREES * DEPTH


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``TREES * DEPTH`` MinHashes of each set, none empty."""
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    numbers = mix(np.arange(1, BITS + 1, dtype=np.uint64))
    factors, shifts = (numbers | np.uint64(1)).astype(np.uint32), (numbers >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BITS, len(sets)), np.uint32)
    for k in range(BITS):
        out[k] = np.minimum.reduceat(shingles * factors[k] + shifts[k], starts)
    return out.T.copy()


def labels(signed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set and tree: a hash of the first MinHashes, and 16 bits of each further one."""
    trees = signed.reshape(len(signed), TREES, DEPTH).astype(np.uint64)
    prefix = np.broadcast_to(np.arange(TREES, dtype=np.uint64), trees.shape[:2])
    for k in range(SHALLOW):
        prefix = mix(prefix + trees[:, :, k] + np.uint64(1))
    further = np.zeros(trees.shape[:2], np.uint64)
    for k in range(SHALLOW, DEPTH):
        further = (further << np.uint64(16)) | (trees[:, :, k] & np.uint64(0xFFFF))
    return prefix.view(np.int64), further.view(np.int64)


def _describe(names: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
    signed = signatures(sets)
    sketch = np.packbits(((signed * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(np.uint8), axis=1).view(np.int64)
    parity = np.stack([parity_sketch(s) for s in sets])
    columns = [pa.array(names), pa.array([len(s) for s in sets], pa.int64())]
    for values in (parity, sketch, *labels(signed)):
        offsets = pa.array(np.arange(len(sets) + 1) * values.shape[1], pa.int32())
        columns.append(pa.ListArray.from_arrays(offsets, pa.array(values.ravel())))
    return pa.RecordBatch.from_arrays(columns, ["id", "n", "sketch", "minhashes", "prefixes", "further"])


def _regions(signed: DataFrame) -> DataFrame:
    """(region, id, rank) of all sets that share a prefix with others, as long as the crowd there demands.

    ``rank`` counts the neighbours of a set over all trees.  In a family of copies it is highest
    for the text that the others were made from.
    """
    both = F.explode(F.arrays_zip("prefixes", "further")).alias("t")
    rows = signed.select("id", both).select(F.col("t.prefixes").alias("part"), "id", "t.further")
    shared = store(with_company(rows).drop("crowded"), "shared-prefixes")
    crowded, found = shared.frame.withColumn("region", F.col("part")), None
    for known in range(SHALLOW + 2, DEPTH + 1, 2):
        full = crowded.groupBy("region").agg(F.count("*").alias("sets")).where(F.col("sets") > CROWD).select("region")
        fits = crowded.join(full, "region", "left_anti").select("region", "id")
        found = fits if found is None else found.union(fits)
        longer = F.xxhash64("part", F.shiftright("further", 16 * (DEPTH - known)))
        crowded = crowded.join(full, "region", "left_semi").withColumn("region", longer)
    regions = store(found.union(crowded.select("region", "id")), "forest-regions")
    shared.drop()
    sizes = regions.frame.groupBy("region").agg(F.count("*").alias("sets")).where("sets > 1")
    met = regions.frame.join(sizes, "region")
    ranked = stored(met.join(met.groupBy("id").agg(F.sum("sets").alias("rank")), "id").select("region", "id", "rank"), "ranked-regions")
    regions.drop()
    return ranked


def _apart(a: Column, b: Column) -> Column:
    """Bits in which the sketches of the MinHashes differ."""
    return sum((F.bit_count(a["minhashes"][k].bitwiseXOR(b["minhashes"][k])) for k in range(BITS // 64)), F.lit(0))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can be linked, by both sketches.

    The limit for the MinHashes is five deviations from what a pair at the least similarity has.
    """
    differ = (1 - percent / 100) / 2
    most = BITS * differ + 5 * math.sqrt(BITS * differ * (1 - differ))
    return may_link(a, b, percent) & (_apart(a, b) <= math.ceil(most))


def _sketched(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) whose sketches are close, with ``apart``, the bits in which they differ."""
    of = lambda end: sketches.select(F.col("id").alias(end), F.col("about").alias(f"about_{end}"))
    both = pairs.distinct().join(of("a"), "a").join(of("b"), "b")
    a, b = F.col("about_a"), F.col("about_b")
    return both.where(_close(a, b, percent)).select("a", "b", _apart(a, b).alias("apart"))


def _divided(regions: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows of the regions that hold several components, with each set's ``group`` and ``main``, the largest."""
    if groups is None:
        rows = regions.withColumn("group", F.col("id"))
    else:
        of = groups.select(F.col("id").alias("of"), "component")
        rows = regions.join(of, F.col("id") == F.col("of"), "left").select(*regions.columns, F.coalesce("component", "id").alias("group"))
    held = rows.groupBy("region", "group").agg(F.count("*").alias("sets"))
    main = held.groupBy("region").agg(F.max_by("group", F.struct("sets", "group")).alias("main"), F.count("*").alias("groups"))
    return rows.join(main.where("groups > 1").drop("groups"), "region")


def _met(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (a, b) of the sets in ``rows`` with those of ``others`` that are outside their region's largest component."""
    outside = others.where("group <> main").select("region", F.col("id").alias("other"), F.col("group").alias("other_group"))
    met = rows.join(outside, "region").where(F.col("group") != F.col("other_group"))
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def _by_differences(rows: DataFrame, docs: DataFrame, named: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sure links (a, b), and the regions (region, id, rank, own, reaches) in which all other linked sets meet.

    A family's usual shingles are those of more than half of its sets.  ``far`` is how much a set differs from them, beyond its
    share of what a linked pair may differ in.  If that of two sets adds up to no more than 0, both
    are linked to the family's nearest set.  If not, linked sets have differences in common, the
    more the farther they are.  At the rarest one in common, the differences from there on must be
    enough, which bounds how far a partner can be.  So sets meet in the region of a difference and
    of the farther one's distance: ``own`` marks a set at its own distance, ``reaches`` one that
    can have a partner at least as far as itself.
    """
    sets = store(load_sets(docs, named, rows.select("id").distinct(), words), "crowded-sets")
    members = rows.select(F.col("main").alias("family"), "id").distinct().join(sets.frame, "id")
    held = members.select("family", F.explode("shingles").alias("e")).groupBy("family", "e").agg(F.count("*").alias("held"))
    half = members.groupBy("family").agg((F.count("*") / 2).alias("half"))
    usual = held.join(half, "family").where("held > half").groupBy("family").agg(F.collect_list("e").alias("usual"))
    expected = F.coalesce("usual", F.array().cast("array<bigint>"))
    differences = F.concat(F.array_except("shingles", expected), F.array_except(expected, "shingles"))
    unlike = members.join(usual, "family", "left").select("family", "id", F.size("shingles").alias("n"), differences.alias("unlike"))
    far = F.size("unlike") * (100 + percent) - F.col("n") * (100 - percent)
    unlike = stored(unlike.withColumn("far", far), "differences")
    sets.drop()

    nearest = stored(unlike.groupBy("family").agg(F.min(F.struct("far", "id")).alias("first"), F.avg("n").alias("usual_n")), "nearest-sets")
    links = unlike.join(nearest, "family").where("far + first.far <= 0").select(F.col("first.id").alias("a"), F.col("id").alias("b"))

    each = unlike.select("family", "id", "far", F.explode("unlike").alias("e"))
    ordered = each.join(each.groupBy("family", "e").agg(F.count("*").alias("held")), ["family", "e"]).groupBy("family", "id", "far").agg(
        F.sort_array(F.collect_list(F.struct("held", "e"))).alias("rare")
    )
    placed = ordered.select("family", "id", "far", F.size("rare").alias("all"), F.posexplode("rare").alias("at", "r")).where("r.held > 1")
    most = (F.col("all") - F.col("at")) * 2 * (100 + percent) - F.col("far")
    placed = placed.withColumn("most", most).join(nearest, "family").where("most >= first.far")
    band = lambda distance: F.floor(distance / (F.col("usual_n") * (100 + percent) * DISTANCE_BAND))
    bands = F.explode(F.sequence(band(F.col("far")), band(F.greatest("far", "most")))).alias("band")
    found = placed.select("family", "r.e", "id", band(F.col("far")).alias("at"), (F.col("most") >= F.col("far")).alias("reaches"), bands)
    region = F.xxhash64("family", "e", "band").alias("region")
    return links, stored(found.select(region, "id", F.lit(0).alias("rank"), (F.col("band") == F.col("at")).alias("own"), "reaches"), "common-differences")


def _linked(pairs: DataFrame, docs: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their whole sets."""
    pairs = store(pairs.select("a", "b"), "close-pairs")
    ids = pairs.frame.select(F.col("a").alias("id")).union(pairs.frame.select("b")).distinct()
    sets = store(load_sets(docs, named, ids, words), "close-sets")
    links = stored(compare(pairs.frame, sets.frame, percent).where("linked").select("a", "b"), "links")
    pairs.drop()
    sets.drop()
    return links


def find_components(docs: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component) of the sets that are linked to others, by the sets' names."""
    schema = "id long, n long, sketch array<long>, minhashes array<long>, prefixes array<long>, further array<long>"
    signed = store(each_set(docs, words, _describe, schema), "signatures")
    regions = _regions(signed.frame)
    sketches = signed.frame.select("id", F.struct("n", "sketch", "minhashes").alias("about")).join(regions.select("id").distinct(), "id", "left_semi")
    sketches = stored(sketches.dropDuplicates(["id"]), "sketches")
    signed.drop()

    links, groups = None, None
    for turn in range(PIVOT_ROUNDS):
        rows = _divided(regions, groups)
        # The most central set first, then others.
        order = F.struct(F.col("rank") if turn == 0 else F.xxhash64("id", F.lit(turn)), "id")
        pivots = rows.groupBy("region").agg(F.max_by(F.struct("id", "group"), order).alias("pivot"))
        met = rows.join(pivots, "region").where(F.col("group") != F.col("pivot.group")).select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
        best = _sketched(met, sketches, percent).groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
        found = _linked(best, docs, named, words, percent)
        links = found if links is None else links.union(found)
        groups = stored(connected_components(links), "components")

    rows = stored(_divided(regions, groups), "divided-regions")
    large = stored(rows.groupBy("main").agg(F.count_distinct("id").alias("sets")).where(F.col("sets") > CROWD).select("main"), "large-families")
    sparse, crowded = rows.join(large, "main", "left_anti"), rows.join(large, "main", "left_semi")
    met = _met(sparse, sparse)
    if not large.isEmpty():
        sure, finer = _by_differences(crowded, docs, named, words, percent)
        links = stored(links.union(sure), "links")
        finer = stored(_divided(finer, connected_components(links)), "divided-regions")
        own, reaches = finer.where("own"), finer.where("reaches")
        met = met.union(_met(own, reaches)).union(_met(reaches, own))
    return connected_components(links.union(_linked(_sketched(met, sketches, percent), docs, named, words, percent)))


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its key, ``n_shingles``, ``component_id`` (the smallest key it is linked to) and ``kept``.

    Documents are linked when their shingle sets share at least ``percent`` of their union.
    """
    ship_with_functions()
    source = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    named = stored(name_sets(source, words), "shingle-sets")
    found = label_documents(named, find_components(source, named, words, percent))
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def copy_report(spark, tables_dir: str) -> DataFrame:
    """The family of copies of every document: three-word shingles, 85 percent in common."""
    return group_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=85)
