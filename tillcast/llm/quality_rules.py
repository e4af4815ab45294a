"""Rule-based quality filter: a table of thresholds compiled into one projection.

``text_measures`` turns a text column into counts (words, symbols, repeated lines, repeated
five-word windows, stop words); ``failed_rules`` compares ratios of those counts with the
threshold table.  Everything is built from SQL expressions, so a scan, the measures and the
verdict run in one stage without a shuffle.

A null or empty text has no words and fails the length rule.  Texts are measured whole.
Repeated rows are judged alike.  Other columns of the input are ignored by the report and
kept by the filter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
WINDOW = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are with as at be by this from "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine "
    "le la les de des et en un une du est pour que qui dans sur "
    "el los las y que del se por con para una su al"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure / per`` lies outside [low, high]; ``per`` may be None.

    A ratio applies only to texts with at least ``min_words`` words.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0


DEFAULT_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_windows", "n_repeat_words", "n_words", high=0.20),
    Rule("symbols", "n_symbols", "n_words", high=0.30),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.50),
    Rule("word_length", "word_chars", "n_words", low=1.5, high=25.0),
    Rule("stop_words", "n_stop_words", "n_words", low=0.005, min_words=100),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def _windows(words: Column, size: int) -> Column:
    """One hash for each run of ``size`` words; empty for shorter texts."""

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (size - 1))
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(-1, size - 1)]))
        return F.when(F.size(hashes) >= size, runs).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def _covered(windows: Column, size: int) -> Column:
    """Words lying in a window that occurs at least twice in the text.

    Texts without a repeated window, nearly all, cost one pass over the hashes.
    """

    def repeated_starts(pairs: Column) -> Column:
        def again(p: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1), F.get(pairs, i + 1)
            same = F.coalesce(before["h"] == p["h"], F.lit(False)) | F.coalesce(after["h"] == p["h"], F.lit(False))
            return same

        return F.array_sort(F.transform(F.filter(pairs, again), lambda p: p["at"]))

    def length(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(size)), F.lit(size))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        slow = _let(_let(pairs, repeated_starts), length)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(slow)

    return _let(windows, count)


def text_measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of long counts for one text column; see the module's description."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def build(words: Column) -> Column:
        n = F.size(words).cast("long")
        stops = sorted({form for w in stop_words for form in (w.lower(), w.capitalize(), w.upper())})
        return F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")
            )).alias("lines"),
            _covered(_windows(words, WINDOW), WINDOW).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
        )

    def flat(m: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")
        return F.struct(
            *[m[c].alias(c) for c in names],
            m["lines"]["all"].alias("n_lines"),
            m["lines"]["again"].alias("n_dup_lines"),
        )

    return _let(_let(_words(text), build), flat)


def failed_rules(measures: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Names of the rules that a row of measures fails, in table order."""

    def verdict(rule: Rule) -> Column:
        value = measures[rule.measure].cast("double")
        if rule.per:
            value = value / F.nullif(measures[rule.per], F.lit(0).cast("long"))
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        applies = measures["n_words"] >= rule.min_words
        return F.when(applies & F.coalesce(bad, F.lit(False)), F.lit(rule.name))

    return F.array_compact(F.array(*[verdict(r) for r in rules]))


def judge(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, every measure, and the names of the rules it fails."""
    m = docs.select(docs[key], text_measures(docs[text]).alias("m"))
    return m.select(key, "m.*", failed_rules(F.col("m"), rules).alias("failed"))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """The documents that fail no rule, with their columns unchanged."""
    failed = _let(text_measures(docs[text]), lambda m: failed_rules(m, rules))
    return docs.where(F.size(failed) == 0)


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Judge every document: counts, whether a basic rule fails, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    base = F.array_contains("failed", "too_short") | F.array_contains("failed", "repeated_windows")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.size("failed") == 0).alias("kept"), "n_lines", "n_stop_words", "failed",
    )
