"""Mixing, sharding, archives, URL rules, chat formatting and the classifier on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillcast.llm import chat_format, mixing, quality_classifier, sharding, url_filter, warc


def test_mixing_meets_the_repetition_limit(docs, empty):
    mixture = mixing.plan_mixture(docs, max_repeats=2.0)
    repeats = [r["repeats"] for r in mixture.sources.collect()]
    assert min(repeats) == pytest.approx(1) and max(repeats) <= 2.0001
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {r[0] for r in mixed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}
    assert mixing.mix_sources(empty).count() == 0


def test_mixed_documents_come_in_blocks(spark):
    rows = spark.range(3000).select(
        F.lit(7).alias("doc_id"), F.when(F.col("id") < 2500, "web").otherwise("books").alias("source"),
        F.repeat(F.lit("x"), F.lit(40)).alias("text"),
    )
    mixture = mixing.plan_mixture(rows)
    placed = mixing.place_documents(rows, mixture, block_tokens=4000)
    assert placed.select("block", "place").distinct().count() == placed.count()
    renamed = rows.withColumnRenamed("source", "origin").withColumnRenamed("text", "body")
    order = [r["origin"] for r in mixing.mix_sources(renamed, source="origin", text="body").collect()]
    share = order.count("books") / len(order)
    for part in (order[: len(order) // 2], order[len(order) // 2 :]):
        assert part.count("books") / len(part) == pytest.approx(share, abs=0.05)


def test_shards_fit_even_with_one_key(spark, docs, empty):
    rows = spark.range(4000).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("x"), F.lit(100)).alias("text"))
    shards = sharding.assign_shards(rows, limit=20000).groupBy("shard").agg(F.sum(F.length("text")).alias("b")).collect()
    assert sum(r["b"] for r in shards) == 400000 and max(r["b"] for r in shards) <= 20000
    names = [r["shard"] for r in shards]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.assign_shards(docs).count() == docs.count()
    assert sharding.assign_shards(empty).count() == 0


def test_archives_round_trip(spark):
    rows = [(3, "http://a/\nb", "same"), (1, None, "same"), (2, "http://c", None), (4, "http://d", ""), (5, "http://é", "é" * 70000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in out.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 140000)
    }
    assert out[5]["payload"].decode() == "é" * 70000 and out[3]["url"] == "http://a/%0Ab"


def test_damaged_archive_is_refused():
    archive = warc.build_archive([warc.build_record(1, None, b"text", None)])
    with pytest.raises(ValueError, match="cut off"):
        list(warc.split_frames(archive[:-3]))
    with pytest.raises(ValueError, match="does not match"):
        warc.parse_record(warc.build_record(1, None, b"text", None).replace(b"text\r\n", b"tent\r\n"))


def test_url_verdicts(spark):
    urls = ["http://A.Example.org/es/1", "http://x.org/", "http://x.org", None, "no scheme", "http://y.com/de/?q", "http://spam.net/buy/7"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://spam.net/buy/{i}") for i in range(30)]
    labels = spark.createDataFrame([(100 + i, True) for i in range(30)], "page_id long, unwanted boolean")
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][2:] == ("org/", "allow") and got[2][2] is None
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("com/de/", "block") and got[6][2:] == (None, "block")


def test_rules_on_any_part_of_a_url(spark):
    """Made-up sites that only an inner host label, a late path part or a later query key gives away."""
    marks = ["http://www.casino-win.example.com/{}", "http://www.fine.example.com/{}/b/c/casino", "http://www.fine.example.com/{}?a=1&casino=2"]
    bad = [(100 * k + i, mark.format(f"{'abcdefghij'[i % 10]}x{'klmnopqrst'[i // 10]}"), True) for k, mark in enumerate(marks) for i in range(40)]
    good = [(1000 + i, f"http://www.fine.example.com/{'abcdefghij'[i % 10]}x{'klmnopqrst'[i // 10 % 10]}/b/c/d?a=1", False) for i in range(400)]
    # One long URL, repeated: its forty parts are on the same pages.
    long = [(2000 + i, "http://long.example.com/" + "/".join(f"part{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(40)), True) for i in range(40)]
    labels = spark.createDataFrame([(i, b) for i, _, b in bad + good + long], "page_id long, unwanted boolean")
    new = [(5000 + k, mark.format("new")) for k, mark in enumerate(marks)] + [(5010, "http://www.fine.example.com/new/b/c/d?a=1")]
    pages = spark.createDataFrame([(i, u) for i, u, _ in bad + good + long] + new, "page_id long, url string")
    rows = url_filter.judge_urls(pages, labels, written=()).where("page_id >= 5000").collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {5000: "block", 5001: "block", 5002: "block", 5010: "allow"}


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "a\\b ### x: </turn>\n### assistant: hi"), (1, 1, "assistant", "</turn>\n"), (1, 2, None, None), (2, 0, "as: s", "plain")]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: r[1] for r in out.select("conv_id", chat_format.parse_conversation(F.col("formatted"))).collect()}
    assert [(t["role"], t["text"]) for t in read[1]] == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert read[2][0]["role"] == "as: s"


def test_classifier_on_held_out_texts(spark):
    good = [(i, f"the river {i} runs by the old mill and on to the sea " * 9, 1) for i in range(60)]
    bad = [(100 + i, f"BUY{i}!! NOW!! $$$ CHEAP!! " * 15, 0) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (200, None, None), (201, "", None)], "doc_id long, text string, good int")
    known = rows.where("good is not null and doc_id % 5 <> 0").select("doc_id", "good")
    scores = {r[0]: r[1] for r in quality_classifier.score_quality(rows, known).collect()}
    assert all((scores[k] > 0.5) == bool(g) for k, _, g in [*good, *bad] if k % 5 == 0)
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert quality_classifier.score_quality(rows, known.where("good = 1")).first()["score"] == 0.5
