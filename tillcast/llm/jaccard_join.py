"""Exact near-duplicate join of texts under the Jaccard distance of their word shingles.

The join works in a metric space and never compares all pairs.

* Regions by size.  Sets of different size are at least ``1 - smaller / larger`` apart, itself
  a metric.  Pivots at geometric sizes cut it into Voronoi regions, and a set joins the next
  region too when the triangle inequality allows it a partner there.
* Regions by part.  Inside a size region the universe of shingles is cut into more parts than
  two linked sets can have differences, so linked sets agree on whole parts.  Sets that agree
  on a part form a region of their own.
* Pivots.  A region of two sets is one comparison.  In larger ones a pivot is compared with
  the rest; sets linked to it are in one component, and only links between different
  components matter from then on.
* Around a pivot.  Where at most ``DIRECT`` of the sets compared with a pivot are outside their
  largest component, those meet the others directly: first by parity sketches, whose distance
  never exceeds that of the sets, then, if close, as whole sets.
* Recursion.  Where more are left, a missing link involves a set outside the pivot's ball, and by
  the triangle inequality both partners differ from the pivot in common shingles: these
  differences, rarest first, form the regions of the next round, until none is left.

Parts shared by many sets, such as a common passage, are skipped by sets that have enough
other parts; the count of parts that linked sets must share makes this exact.  Comparisons
grow with the sets in a region, not with their pairs.  Exact copies are one set throughout.
Shingles are compared by 64-bit hashes.

Defined cases: a text without words, null or empty, has no shingles and no links; a text
shorter than a shingle has one, its whole sequence; texts that share an id are judged one by
one; a text without an id is linked only through a copy that has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.company import with_company
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import (
    compare,
    each_set,
    label_documents,
    load_sets,
    may_link,
    name_sets,
    parity_sketch,
    rarest_shingles,
    with_shingles,
)
from tillcast.llm.storage import numbered, store, stored
from tillcast.llm.words import mix
from tillcast.session import ship_with_functions

SIZE_STEP = 1.5
REGIONS = 64
DIRECT = 1000
SPARE = 5


def _size_regions(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Least size of each region, and its number of parts: more than the possible differences."""
    least = [1]
    while len(least) < REGIONS:
        least.append(max(least[-1] + 1, int(np.ceil(least[-1] * SIZE_STEP))))
    largest = np.array(least[1:]) - 1
    differences = 2 * largest * (100 - percent) // (100 + percent)
    return np.array(least), differences + differences // SPARE + 1


def part_keys(shingles: np.ndarray, percent: int, regions: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(size region, parts that a linked set must share, hash of each part) of one set."""
    least, parts = regions
    size = len(shingles)
    own = int(np.searchsorted(least, size, side="right")) - 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    for region in (own, own + 1):
        if region > own and size * 100 < int(least[region]) * percent:
            return
        count = int(parts[region])
        most = 2 * (int(least[region + 1]) - 1) * (100 - percent) // (100 + percent)
        differences = min(size * (100 - percent) // percent, most)
        part_of = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        edges = np.searchsorted(part_of, np.arange(count + 1, dtype=np.uint64))
        content = sums[edges[1:]] - sums[edges[:-1]]
        label = np.arange(count, dtype=np.uint64) * np.uint64(REGIONS) + np.uint64(region + 1)
        yield region, count - differences, mix(content + mix(label))


def _parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(part, id, tag) of every set: the hashes of its parts in each of its size regions."""
    sizes = _size_regions(percent)

    def describe(names: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        tags, keys, regions = [], [], [0]
        for s in sets:
            for region, need, found in part_keys(s, percent, sizes):
                tags.append(need * REGIONS + region)
                keys.append(found)
            regions.append(len(tags))
        flat = np.concatenate(keys).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(flat))
        found = pa.StructArray.from_arrays([pa.array(tags, pa.int64()), lists], ["tag", "keys"])
        return pa.RecordBatch.from_arrays(
            [pa.array(names), pa.ListArray.from_arrays(pa.array(regions, pa.int32()), found)], ["id", "regions"]
        )

    found = each_set(docs, words, describe, "id long, regions array<struct<tag:long,keys:array<long>>>")
    found = found.select("id", F.explode("regions").alias("r"))
    return found.select(F.explode("r.keys").alias("part"), "id", F.col("r.tag").alias("tag"))


def _need(tag: str) -> Column:
    return F.floor(F.col(tag) / REGIONS)


def _least_crowded(rows: DataFrame) -> DataFrame:
    """(region, id): each set's crowded parts (part, id, tag, busy), without the most crowded that it can spare.

    Linked sets share at least ``_need`` of them.  With all sets' parts in one order, a set may
    leave out one less than that from the end and still meets each partner at another part.
    """
    rows = stored(rows.select("part", "id", "tag", "busy"), "crowded-parts")
    held = rows.groupBy("part").agg(F.count("*").alias("held"))
    place = F.row_number().over(Window.partitionBy("id", "tag").orderBy("held", "part"))
    ordered = rows.join(held, "part").withColumn("place", place)
    return ordered.where(F.col("place") <= F.col("busy") - _need("tag") + 1).select(F.col("part").alias("region"), "id")


def _candidates(parts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) from regions of two sets, and (region, id, rank) rows of the larger regions.

    ``rank`` counts a set's parts that are not crowded; the least is nearest to the middle of
    its family and makes the best pivot.
    """
    filed = store(with_company(parts), "shared-parts")
    shared = filed.frame

    busy = shared.where("crowded").groupBy("id", "tag").agg(F.count("*").alias("busy"))
    stuck = busy.where(F.col("busy") >= _need("tag"))
    count = F.element_at(F.array(*map(F.lit, _size_regions(percent)[1].tolist())), (F.col("tag") % REGIONS + 1).cast("int"))
    rank = stuck.groupBy("id").agg(F.min(count - F.col("busy")).alias("rank"))
    regions = _least_crowded(shared.where("crowded").join(stuck, ["id", "tag"])).join(rank, "id")

    ends = F.struct("id", "tag")
    pairs = shared.where("not crowded").groupBy("part").agg(F.min(ends).alias("a"), F.max(ends).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    pairs = pairs.select("a.id", "a.tag", F.col("b.id").alias("b"), F.col("b.tag").alias("b_tag"), "both")
    other = busy.select(F.col("id").alias("b"), F.col("tag").alias("b_tag"), F.col("busy").alias("b_busy"))
    pairs = pairs.join(busy, ["id", "tag"], "left").join(other, ["b", "b_tag"], "left")
    most = F.col("both") + F.coalesce(F.least(F.coalesce("busy", F.lit(0)), F.coalesce("b_busy", F.lit(0))), F.lit(0))
    pairs = pairs.where(most >= F.greatest(_need("tag"), _need("b_tag")))
    found = stored(pairs.select(F.col("id").alias("a"), "b").distinct(), "pairs"), stored(regions, "regions")
    filed.drop()
    return found


def _sketched(sets: DataFrame) -> DataFrame:
    """The sets (id, shingles) with their ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            values, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            sketches = [parity_sketch(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sketches, pa.list_(pa.int64()))], ["id", "shingles", "sketch"])

    return sets.mapInArrow(run, "id long, shingles array<long>, sketch array<long>")


def _with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``group``, the component of ``key``; a set without links is its own."""
    known = groups.select(F.col("id").alias("grouped"), "component")
    return rows.join(known, F.col(key) == F.col("grouped"), "left").select(*rows.columns, F.coalesce("component", key).alias("group"))


def _next_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(region, id, rank, linked): sets that share a difference from their pivot ``a``.

    A set takes part with as many of its differences as a partner might lack, plus one.  Near
    the pivot these are the rarest; far from it, the rarest shingles of the whole set serve.  Sets that may have partners on both sides of the border take part in both.
    """
    ids = members.select("a").union(members.select("b")).distinct()
    rarest = rarest_shingles(sets.join(ids, sets["id"] == ids["a"], "left_semi"), percent)
    rarest = stored(rarest.select(F.col("id").alias("rare_id"), F.col("rare.e").alias("rare_b")), "rarest")
    apart = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    found = with_shingles(members, sets).join(rarest, F.col("b") == F.col("rare_id")).select("rare_b", "a", "b", "rank", "linked", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), apart.alias("apart"))
    n = F.size("apart")
    outside = F.floor(F.col("n_b") * (100 - percent) / percent) + 1
    inside = n - F.floor((n * (100 + percent) + (F.col("n_a") - F.col("n_b")) * (100 - percent)) / (2 * (100 + percent)))
    take = F.least(n, F.greatest(F.when(F.col("linked"), inside).otherwise(outside), F.lit(0))).cast("int")
    border = F.floor(F.col("n_a") * 3 * (100 - percent) / percent)
    none = F.array().cast("array<struct<far:boolean,e:bigint>>")
    marked = lambda values, far: F.transform(values, lambda e: F.struct(F.lit(far).alias("far"), e.alias("e")))
    close = F.when(n <= border, marked(F.col("apart"), False)).otherwise(none)
    distant = marked(F.col("rare_b"), True)
    parts = F.concat(close, F.when(n + outside > border, distant).otherwise(none))
    found = found.select("a", "b", "rank", "linked", take.cast("int").alias("take"), F.explode(parts).alias("d"))
    found = stored(found.select("a", "b", "rank", "linked", "take", "d.far", "d.e"), "differences")
    common = found.where("not far").groupBy("a", "e").agg(F.count("*").alias("held"))
    ranked = found.where("not far").join(common, ["a", "e"]).groupBy("a", "b", "rank", "linked", "take").agg(
        F.sort_array(F.collect_list(F.struct("held", "e"))).alias("rare")
    )
    rows = ranked.select("a", "b", "rank", "linked", F.explode(F.slice("rare", F.lit(1), F.col("take"))).alias("r")).where("r.held > 1")
    rows = rows.select("a", "b", "rank", "linked", F.lit(False).alias("far"), "r.e")
    rows = rows.union(found.where("far").select("a", "b", "rank", "linked", "far", "e"))
    return rows.select(F.xxhash64("a", "far", "e").alias("region"), F.col("b").alias("id"), "rank", "linked")


def _open_regions(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (region, id, rank, linked) of regions where a link may be missing, with each set's ``group``.

    Those are regions of several components in which a set is not linked to the pivot.
    ``apart`` counts a region's sets outside its largest component, which ``main`` names.
    """
    rows = _with_group(rows, groups, "id")
    held = rows.groupBy("region", "group").agg(F.count("*").alias("sets"), F.bool_and("linked").alias("done"))
    alive = held.groupBy("region").agg(
        F.max_by("group", F.struct("sets", "group")).alias("main"), (F.sum("sets") - F.max("sets")).alias("apart"), F.bool_and("done").alias("done")
    )
    return rows.join(alive.where("apart > 0 and not done").drop("done"), "region")


def find_links(docs: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the near-duplicates among different sets, by the sets' names."""
    pairs, regions = _candidates(_parts(docs, words, percent), percent)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(regions.select("id")).distinct()
    sets = stored(_sketched(load_sets(docs, named, stored(ids, "ids"), words)), "sets")
    links = stored(compare(pairs, sets, percent).where("linked").select("a", "b"), "links")
    while not regions.isEmpty():
        first = regions.groupBy("region").agg(F.min(F.struct("rank", "id"))["id"].alias("a"))
        compared = regions.join(first, "region").where("a <> id").select("a", F.col("id").alias("b"), "rank").distinct()
        compared = stored(_compared_by_sketch(compared, sets, percent), "compared")
        links, groups = _merged(links.union(compared.where("linked").select("a", "b")))

        around = compared.select(F.col("a").alias("region"), F.col("b").alias("id"), "rank", "linked")
        around = stored(_open_regions(around, groups), "around-pivots")
        met = _meetings(around.where(F.col("apart") <= DIRECT), sets, percent)
        links = stored(links.union(compare(met, sets, percent).where("linked").select("a", "b")), "links")
        wide = around.where(F.col("apart") > DIRECT).select(F.col("region").alias("a"), F.col("id").alias("b"), "rank", "linked")
        if wide.isEmpty():
            break
        regions = stored(_open_regions(_next_regions(wide, sets, percent), groups).select("region", "id", "rank"), "regions")
    return links


def _compared_by_sketch(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """As ``compare``, loading whole sets only where the sketches allow a link."""
    of = lambda end: sets.select(F.col("id").alias(end), F.struct(F.size("shingles").alias("n"), "sketch").alias(f"about_{end}"))
    known = pairs.join(of("b"), "b").join(of("a"), "a")
    known = stored(known.select(*pairs.columns, may_link(F.col("about_a"), F.col("about_b"), percent).alias("near")), "sketched-pairs")
    apart = known.where("not near").select(*pairs.columns, F.lit(False).alias("linked"))
    return compare(known.where("near").drop("near"), sets, percent).union(apart)


def _meetings(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in a region whose sketches are close enough for a link."""
    about = sets.select("id", F.struct(F.size("shingles").alias("n"), "sketch").alias("about"))
    members = regions.join(about, "id").select("region", "id", "group", "main", "about")
    outside = members.where("group <> main").drop("main")
    outside = outside.select("region", *[F.col(c).alias(f"other_{c}") for c in outside.columns if c != "region"])
    close = may_link(F.col("about"), F.col("other_about"), percent)
    met = members.join(outside, "region").where((F.col("group") != F.col("other_group")) & close)
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _merged(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One link from each set to the smallest of its component, and the components."""
    groups = connected_components(links)
    return groups.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b")), groups


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: its key, ``n_shingles`` and ``component_id``, the smallest key it is linked to.

    Documents are linked when their shingle sets share at least ``percent`` of their union.
    """
    ship_with_functions()
    source = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    named = stored(name_sets(source, words), "shingle-sets")
    found = label_documents(named, connected_components(find_links(source, named, words, percent)))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group, the one with the smallest key; columns unchanged.

    Rows are compared and kept one by one, also if keys repeat; a row without a key comes last.
    """
    rows, row = numbered(docs, key, "numbered-documents")
    found = group_near_duplicates(rows, key=row, **options).join(rows.select(row, rows[key].alias("key")), row)
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("key").isNull(), "key", row))[row].alias(row))
    return rows.join(stored(first.select(row), "kept-documents"), row, "left_semi").drop(row)


def near_duplicate_report(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, nine tenths in common."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return group_near_duplicates(docs, words=3, percent=90)
