"""Mix sources to target weights by temperature.

Each source's token share is raised to an exponent between 0 (all sources weigh alike) and
1 (natural shares) and normalised.  The exponent is bisected to meet a target entropy or a
limit on how often any document is repeated.  The weights are then realised: every source
is a stream of full permutations of its documents, cut off at its token budget, and each
block of the result takes from each stream in proportion to the weights.

Sizes are tokens, counted as one for every four bytes of UTF-8 text.  Running totals inside a
source use two levels, sums over slices of a permutation and then places inside a slice, so
a source that holds most rows is spread over many tasks.

Defined cases: a null source is a source of its own; null and empty texts count one token,
so that they keep their place; repeated rows are separate documents; an empty table gives
an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.storage import numbered, stored

BYTES_PER_TOKEN = 4
BLOCK_TOKENS = 1 << 20
SLICE_ROWS = 2000
SECTIONS = 16


@dataclass(frozen=True)
class Mixture:
    """Token weights per source: ``tokens ** exponent``, normalised by ``scale``."""

    exponent: float
    budget: float
    sources: DataFrame


def tokens(text: Column) -> Column:
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.greatest(F.ceil(size / BYTES_PER_TOKEN), F.lit(1)).cast("long")


def _bisect(shares: DataFrame, target_entropy: float | None, max_repeats: float) -> float:
    """The least exponent that meets the target; each pass over the sources halves four times."""
    low, high = 0.0, 1.0
    for _ in range(5):
        tries = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        sums = []
        for a in tries:
            power = F.pow("share", F.lit(a))
            sums += [F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share")), F.min(power / F.col("share"))]
        row = shares.agg(*sums).first()
        met = []
        for k, a in enumerate(tries):
            total, logs, most, least = row[4 * k : 4 * k + 4]
            entropy = math.log(total) - a * logs / total
            met.append(entropy <= target_entropy if target_entropy is not None else most / least <= max_repeats)
        first = next((k for k, ok in enumerate(met) if ok), SECTIONS)
        if first == 0:
            return low
        low, high = tries[first - 1], tries[first]
    return high


def plan_mixture(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    target_entropy: float | None = None,
    max_repeats: float = 2.0,
    budget: int | None = None,
) -> Mixture | None:
    """Choose the exponent and each source's token budget; None for an empty table.

    ``target_entropy`` (nats) takes precedence over ``max_repeats``, the most often that a
    document may appear per appearance of one in the least repeated source.  Without a
    ``budget`` in tokens, every document appears at least once.
    """
    sizes = docs.select(docs[source].alias("source"), tokens(docs[text]).alias("tokens"))
    sizes = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    total = sizes.agg(F.sum("tokens")).first()[0]
    if not total:
        return None
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = _bisect(shares, target_entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    scale, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    whole = float(budget) if budget else total * scale / least
    weighted = shares.withColumn("weight", power / F.lit(scale)).withColumn(
        "repeats", F.round(F.col("weight") * F.lit(whole) / F.col("tokens"), 9)
    )
    return Mixture(exponent, whole, weighted)


def place_documents(
    docs: DataFrame,
    mixture: Mixture,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per appearance: ``row`` (the document), ``epoch``, ``block`` and ``place``.

    ``place`` orders the documents inside their block; ``keep`` names the columns of ``row``,
    by default all.  Rows that share a key are drawn one by one.
    """
    keep = keep or docs.columns
    docs, number = numbered(docs, key, "documents-to-mix")
    most = mixture.sources.agg(F.max("docs")).first()[0]
    slices = 1 << max(0, math.ceil(math.log2(most / SLICE_ROWS))) if most > SLICE_ROWS else 1
    rows = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs[source].alias("source"), docs[number].alias("key"), tokens(docs[text]).alias("size"),
    )
    plan = mixture.sources.select(F.col("source").alias("of"), "repeats", "weight", F.col("tokens").alias("source_tokens"))

    def appearances(frame: DataFrame) -> DataFrame:
        met = frame.join(plan, frame["source"].eqNullSafe(plan["of"])).drop("of")
        epochs = F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int") - 1, F.lit(0)))
        shuffled = met.withColumn("epoch", F.explode(epochs)).withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        return shuffled.withColumn("slice", F.pmod("draw", F.lit(slices)))

    group = ["source", "epoch", "slice"]
    totals = appearances(rows.select("source", "key", "size")).groupBy(*group).agg(F.sum("size").alias("held"))
    before = Window.partitionBy("source", "epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(totals.select(*group, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("begin")), "slices")
    begins = begins.select(*[F.col(c).alias(f"{c}_") for c in group], "begin")
    inside = Window.partitionBy(*group).orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = appearances(rows).withColumn("upto", F.sum("size").over(inside))
    same = [placed[c].eqNullSafe(begins[f"{c}_"]) for c in group]
    placed = placed.join(begins, same[0] & same[1] & same[2])
    at = F.col("epoch") * F.col("source_tokens") + F.col("begin") + F.col("upto") - F.col("size")
    budget = F.col("repeats") * F.col("source_tokens")
    return (
        placed.withColumn("at", at)
        .where(F.col("at") < F.round(budget))
        .select(
            "row", "epoch",
            F.floor(F.col("at") / (F.col("weight") * F.lit(block_tokens))).alias("block"),
            F.xxhash64("draw", F.lit(seed)).alias("place"),
        )
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents repeated or cut to the target weights, with their columns unchanged.

    The rows come block after block, so whoever reads the result in order sees the mixture.
    """
    mixture = plan_mixture(docs, **options)
    if mixture is None:
        return docs
    names = {name: options[name] for name in ("source", "text") if name in options}
    placed = place_documents(docs, mixture, **names)
    return placed.repartitionByRange("block", "place").sortWithinPartitions("block", "place").select("row.*")


def mixing_report(spark, tables_dir: str) -> DataFrame:
    """Every appearance of every document in the mixed corpus: its block, place and epoch."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mixture = plan_mixture(docs)
    if mixture is None:
        none = F.lit(0).cast("long")
        return docs.select("doc_id", "source", F.lit(0).alias("epoch"), none.alias("block"), none.alias("place"))
    placed = place_documents(docs, mixture, keep=["doc_id", "source"])
    return placed.select("row.doc_id", "row.source", "epoch", "block", "place")
