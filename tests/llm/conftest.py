"""Rows made up for the tests, with nulls, empty, repeated and long texts and clashing columns."""

from __future__ import annotations

import random

import pytest


def made_texts(seed: int = 5) -> list[tuple[int, str | None]]:
    """Families of edited copies, texts around one long passage, very short texts and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    passage = draw.choices(words, k=60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "A b C"]
    for size in (30, 90):
        base = draw.choices(words, k=size)
        for _ in range(40):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 5])):
                copy[draw.randrange(size)] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + draw.choices(words, k=draw.randrange(5, 90))) for _ in range(40)]
    texts.append(" ".join(draw.choices(words, k=30000)))
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a null source and columns named like the operators' own."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in made_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, n_words int")


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
