"""Quality rules, near duplicates, decontamination and line removal against brute force."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from tests.llm.conftest import made_texts
from tillcast.llm import decontamination, jaccard_join, quality_rules


def spaced(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_quality_measures(spark, docs, empty):
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for key, text in made_texts():
        words = spaced(text)
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
        assert (rows[key]["n_words"], rows[key]["n_repeat_words"]) == (len(words), len(covered))
    twice = spark.createDataFrame([(1, "a b c d e a b c d e f\nx\nx\n\n#%")], "doc_id long, text string")
    row = quality_rules.judge(twice).first()
    assert (row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (10, 1, 2)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(empty).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, size, percent):
    sets = {}
    for key, text in made_texts():
        words = spaced((text or "").lower())
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[key] = runs or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard_join.group_near_duplicates(docs, words=size, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_of_nothing(docs, empty):
    assert jaccard_join.group_near_duplicates(empty).count() == 0
    assert jaccard_join.drop_near_duplicates(empty).columns == docs.columns


def test_contamination_equals_brute_force(spark, docs, empty):
    texts = dict(made_texts())
    items = [(1, " ".join(spaced(texts[10])[3:25])), (2, "one"), (3, None), (4, ""), (5, " ".join(spaced(texts[90])[:13])), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    for key, text in texts.items():
        words, hit, met = split(text), set(), set()
        for item, body in items:
            wanted = split(body)
            width = min(13, len(wanted))
            for i in range(len(wanted) - width + 1) if wanted and item else ():
                for j in range(len(words) - width + 1):
                    if words[j : j + width] == wanted[i : i + width]:
                        hit |= set(range(j, j + width))
                        met.add(str(item))
        assert (rows[key]["n_words"], rows[key]["n_hit"], rows[key]["items"]) == (len(words), len(hit), sorted(met))
    assert decontamination.remove_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.where("false")).where("contaminated").count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_rows_that_share_an_id_are_judged_alone(spark, monkeypatch):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (1, text("a")), (1, text("c")), (2, text("d")), (2, text("d")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", text("a")), ("y", text("e"))], "item_id string, text string")
    values = lambda df: sorted(((r["doc_id"] or 0, r["text"]) for r in df.collect()))
    clean = sorted((i or 0, t) for i, t in rows if t != text("a"))
    assert values(decontamination.remove_contaminated(docs, benchmark)) == clean
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert values(decontamination.remove_contaminated(docs, benchmark)) == clean
    assert decontamination.find_contamination(docs, benchmark).where("contaminated").count() == 2
    assert decontamination.find_contamination(docs, benchmark).count() == len(rows)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert values(kept) == [(0, text("b")), (1, text("a")), (1, text("c")), (2, text("d"))]


def test_sets_far_from_every_pivot(docs, monkeypatch):
    """With few direct comparisons, the rest is found through common differences."""
    found = lambda: {r[0]: r[2] for r in jaccard_join.group_near_duplicates(docs).collect()}
    expected = found()
    monkeypatch.setattr(jaccard_join, "DIRECT", 3)
    assert found() == expected


def test_a_passage_in_all_texts_is_no_region_of_its_own(spark):
    """Families of four sets share three parts; one more part is in every set.  Linked sets share two."""
    need = 2
    rows = [(part, i, need * jaccard_join.REGIONS + 9) for i in range(1, 201) for part in (7, *(1000 * (i // 4 + 1) + k for k in range(3)))]
    _, regions = jaccard_join._candidates(spark.createDataFrame(rows, "part long, id long, tag long"), 80)
    found = {}
    for r in regions.collect():
        found.setdefault(r["region"], set()).add(r["id"])
    assert 7 not in found
    for i in range(4, 200):
        assert any({i, i // 4 * 4} <= ids for ids in found.values())
