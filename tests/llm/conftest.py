"""Small made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row bigint, n int"


@pytest.fixture(scope="session")
def rows():
    """Prose of invented words, copies, near copies, nulls, empty and very long texts, repeated and missing ids."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ré", "su", "ten"], k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n)) + ".\n" + " ".join(word() for _ in range(n // 2))
    texts = [prose(rng.randint(3, 400)) for _ in range(60)]
    texts += [texts[7]] * 30 + [texts[8].replace(" ", "  ", 1), texts[9] + " end", texts[10].upper()]
    near = texts[20].split(" ")
    texts += [" ".join([*near[:k], "changed", *near[k + 1 :]]) for k in range(1, 30, 3)]
    texts += [None, "", " \n\t ", "one", "Two words", "日本語 のテキスト。", "x" * 200_000, prose(30_000), "\x01 <|endoftext|> it's o'clock", "a\x00b"]
    found = [(i, t, ("en", "fr", None)[i % 3], f"site{i % 12}" if i % 9 else None, i, 1) for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[7], "en", "site1", None, None), (None, None, None, None, None, None), (5, "another text under a known id", "en", "site2", 0, 0)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
