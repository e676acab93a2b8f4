"""Small tables for the training-data operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tickerlens.llm import tokens
from tickerlens.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, node string, size int"


@pytest.fixture(scope="session", autouse=True)
def importable():
    """Python workers import the library from this repository."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spec() -> str:
    return tokens.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def words(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, long, repeated and nearly repeated texts."""
    long, other = words(1, 3000), words(2, 120)
    near = other.split()
    near[60] = "changed"
    return [None, "", " \n\t ", "One", "ONE", "two  words", long, other, other, " ".join(near),
            "é×ß 日本 語 12", words(3, 40) + " " + other, "x" * 5000, "don't 'tis it's\n\n y\t\tz ", "ab " * 400]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts above with a repeated row, a null id, null columns, and columns named as results are."""
    checkpoint_root(spark)
    rows = [(i, t, None if i % 3 else "aa", None if i % 4 == 0 else f"s{i % 2}", "clash", 7)
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[7], (None, odd_texts[7], "bb", "s1", None, None)], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
