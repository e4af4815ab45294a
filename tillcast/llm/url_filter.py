"""URL filter: a written block list first, mined association rules for the rest.

Written rules name a host, with all its subdomains, and the beginning of a path; the longest
that fits decides.  Other URLs are judged by rules mined with FP-growth from labelled pages:
combinations of URL tokens that go along with unwanted pages often enough (support) and
reliably enough (confidence).  Each mined rule is filed under its rarest token, and a URL
meets only the rules filed under its own tokens.  URLs are compared with rules once per
distinct set of tokens.

Every host label, path part and query key is a token.  Tokens found on exactly the same labelled
pages are one item while mining, and any of them stands for it in a rule: a combination of
them says no more than each alone.  So a much repeated URL cannot multiply combinations.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no
written rule and has no tokens; it is allowed.  Pages without a label do not train; without
any labelled page nothing is mined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WRITTEN_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

UNWANTED = "unwanted"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = WRITTEN_RULES) -> Column:
    """The longest fitting (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens: scheme, top and second-level domain, host labels, path parts by place, ending, query keys."""
    labels = F.split(host_of(url), r"\.")
    parts = F.filter(F.split(path_of(url), "/"), lambda p: p != "")
    keys = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "[&;]")
    number = lambda p: F.regexp_replace(p, r"[0-9]+", "0")
    named = lambda name, value: F.when(value != "", F.concat(F.lit(name + "="), value))
    single = F.array(
        named("scheme", F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1)),
        named("top", F.element_at(labels, -1)),
        named("domain", F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), F.lit(2)), ".")),
        named("ending", F.regexp_extract(path_of(url), r"\.([A-Za-z0-9]{1,5})$", 1)),
    )
    tokens = F.concat(
        single,
        F.transform(labels, lambda p: named("host", p)),
        F.transform(parts, lambda p, i: F.concat(F.lit("path"), (i + 1).cast("string"), F.lit("="), number(p))),
        F.transform(keys, lambda p: named("query", number(F.substring_index(p, "=", 1)))),
    )
    known = F.coalesce(url, F.lit("")).contains("://")
    return F.when(known, F.sort_array(F.array_distinct(F.array_compact(tokens)))).otherwise(F.array().cast("array<string>"))


def _items(pages: DataFrame, least: float) -> DataFrame:
    """(item, alternatives, held): tokens on at least ``least`` pages, those on the same pages together."""
    each = pages.select("page", F.explode("tokens").alias("token"))
    marks = [F.bit_xor(F.xxhash64("page", F.lit(n))).alias(f"mark{n}") for n in range(2)]
    held = each.groupBy("token").agg(F.count("*").alias("held"), *marks).where(F.col("held") >= least)
    same = held.groupBy("held", "mark0", "mark1").agg(F.sort_array(F.collect_list("token")).alias("alternatives"))
    return same.select(F.col("alternatives")[0].alias("item"), "alternatives", "held")


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_pages: int = 20, min_confidence: float = 0.5
) -> DataFrame:
    """(wanted, filed_under, confidence) of token combinations that announce unwanted pages.

    ``labelled`` has ``tokens`` and a boolean ``unwanted``.  A combination counts from
    ``min_support`` of the labelled pages on, and from ``min_pages`` on.  A URL fits a rule if it
    has a token of each list in ``wanted``; the rule has a row for each token of its rarest list.
    """
    total = labelled.count()
    support = min(1.0, max(min_support, min_pages / total))
    pages = stored(labelled.select(F.monotonically_increasing_id().alias("page"), "tokens", "unwanted"), "numbered-urls")
    # The allowance for rounding only lets FP-growth decide on tokens at the limit itself.
    known = stored(_items(pages, support * total - 1e-6), "url-items")
    names = known.select("item", F.explode("alternatives").alias("token"))
    items = pages.select("page", "unwanted", F.explode_outer("tokens").alias("token")).join(names, "token", "left")
    items = items.groupBy("page", "unwanted").agg(F.collect_set("item").alias("items"))
    items = items.select(F.concat("items", F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    sets = stored(model.freqItemsets, "token-sets")
    bad = sets.where(F.array_contains("items", UNWANTED) & (F.size("items") > 1)).select(
        F.sort_array(F.array_remove("items", UNWANTED)).alias("rule"), F.col("freq").alias("bad")
    )
    every = sets.where(~F.array_contains("items", UNWANTED)).select(F.sort_array("items").alias("rule"), "freq")
    rules = bad.join(every, "rule").withColumn("confidence", F.col("bad") / F.col("freq")).where(F.col("confidence") >= min_confidence)
    parts = rules.select("rule", "confidence", F.explode("rule").alias("item")).join(known, "item")
    filed = parts.groupBy("rule", "confidence").agg(
        F.collect_list("alternatives").alias("wanted"), F.min_by("alternatives", F.struct("held", "item")).alias("rarest")
    )
    return filed.select("wanted", "confidence", F.explode("rarest").alias("filed_under"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, confidence) of the distinct token sets in ``urls`` that some mined rule fits."""
    each = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    met = each.join(rules, each["token"] == rules["filed_under"])
    met = met.where(F.forall("wanted", lambda any_of: F.arrays_overlap(any_of, F.col("tokens"))))
    return met.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(
    pages: DataFrame, labels: DataFrame, written: Sequence[tuple[str, str]] = WRITTEN_RULES, **mining
) -> DataFrame:
    """Per page: page_id, host, path, written rule or null, verdict, confidence of the mined rule.

    ``labels`` has page_id and ``unwanted``.
    """
    url = pages["url"]
    judged = pages.select(
        pages["page_id"], host_of(url).alias("host"), path_of(url).alias("path"), url_tokens(url).alias("tokens")
    )
    known = labels.select(F.col("page_id").alias("labelled_id"), "unwanted")
    trained = stored(judged.join(known, F.col("page_id") == F.col("labelled_id")).select("tokens", "unwanted"), "labelled-urls")
    judged = judged.withColumn("written", written_rule(F.col("host"), F.col("path"), written))
    if trained.isEmpty():
        judged = judged.withColumn("confidence", F.lit(None).cast("double"))
    else:
        rules = stored(mine_rules(trained, **mining), "url-rules")
        met = match_rules(judged.where("written is null"), rules).withColumnRenamed("tokens", "met")
        judged = judged.join(stored(met, "matched-urls"), F.col("tokens") == F.col("met"), "left")
    mined = F.when(F.col("confidence").isNotNull(), BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "host", "path", F.col("written.rule").alias("rule"), F.coalesce("written.verdict", mined).alias("verdict"), "confidence"
    )


def url_report(spark, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL; pages labelled toxic or of low quality are unwanted."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    return judge_urls(pages, labels.select(F.col("doc_id").alias("page_id"), bad.alias("unwanted")))
