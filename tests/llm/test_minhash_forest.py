"""Copies found by the forest against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import made_texts
from tests.llm.test_text_operators import spaced
from tillcast.llm import jaccard_join, minhash_forest


def families(texts, size, percent):
    """Set size and smallest linked key of every text."""
    sets = {}
    for key, text in texts:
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
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


@pytest.mark.parametrize(("size", "percent", "crowd"), [(3, 85, 32), (5, 80, 2)])
def test_families_equal_brute_force(docs, monkeypatch, size, percent, crowd):
    monkeypatch.setattr(minhash_forest, "CROWD", crowd)
    found = minhash_forest.group_copies(docs, words=size, percent=percent).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == families(made_texts(), size, percent)


def test_chains_of_copies(spark):
    """Each text changes a little from the one before, so first and last have little in common."""
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(120)]
    texts = []
    for i in range(60):
        words[draw.randrange(120)] = f"x{i}"
        texts.append((60 - i, " ".join(words)))
    docs = spark.createDataFrame([*texts, (None, "alone here now")], "doc_id long, text string")
    found = minhash_forest.group_copies(docs, words=3, percent=85).collect()
    assert {r["component_id"] for r in found} == {1, None} and sum(r["kept"] for r in found) == 2


def test_texts_around_a_passage_are_not_all_compared(spark, monkeypatch):
    """Pairs of copies, each with a passage that all texts share, though too short to link them."""
    passage = " ".join(f"p{i}" for i in range(100))
    rows = [(i, " ".join([passage, *(f"w{i % 75}_{k}" for k in range(11 + i // 75))])) for i in range(150)]
    compared, sketched = [], minhash_forest._sketched

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return sketched(pairs, *rest)

    monkeypatch.setattr(minhash_forest, "_sketched", counted)
    monkeypatch.setattr(minhash_forest, "PIVOT_ROUNDS", 1)
    monkeypatch.setattr(minhash_forest, "CROWD", 4)
    found = minhash_forest.group_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 75 for i in range(150)}
    assert compared[-1] < 5 * len(rows)


def test_texts_just_too_far_from_a_family_are_not_all_compared(spark, monkeypatch):
    """Copies of a lost text with one word changed, and others with one too many to be linked."""
    draw = random.Random(5)
    rows = []
    for i in range(160):
        words = [f"w{k}" for k in range(150)]
        for n, at in enumerate(draw.sample(range(1, 50), 1 if i < 110 else 5)):
            words[3 * at] = f"x{i}_{n}"
        rows.append((i, " ".join(words)))
    compared, sketched = [], minhash_forest._sketched

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return sketched(pairs, *rest)

    monkeypatch.setattr(minhash_forest, "_sketched", counted)
    found = minhash_forest.group_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == families(rows, 3, 85)
    assert compared[-1] < 5 * len(rows)


def test_similarity_is_the_share_of_equal_minhashes():
    draw = np.random.default_rng(4)
    pool = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    for shared in (500, 900, 990):
        pairs = [draw.permutation(pool)[: 2000 - shared] for _ in range(40)]
        sets = [x for p in pairs for x in (p[:1000], p[1000 - shared :])]
        signed = minhash_forest.signatures(sets)
        assert abs((signed[::2] == signed[1::2]).mean() - shared / (2000 - shared)) < 0.02


def test_nothing_to_compare(empty):
    assert minhash_forest.group_copies(empty).count() == 0


@pytest.mark.parametrize("group", [minhash_forest.group_copies, jaccard_join.group_near_duplicates])
def test_texts_that_share_an_id_are_judged_alone(spark, group):
    text = lambda name, last: " ".join(f"{name}{i}" for i in range(60)) + last
    rows = [(1, text("a", "")), (1, text("b", "")), (2, text("a", " x")), (3, text("b", " y")), (3, text("b", " y")), (4, text("c", ""))]
    found = group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1), (4, 4)]
