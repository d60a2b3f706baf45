"""Small documents that the corpus tests share. All texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string"


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null ids, null and empty texts, a repeated row, white space only, one very long text."""
    return [(None, "no id " + prose(60, 1)), (1, None), (2, ""), (3, " \t\n"), (4, prose(70, 2)), (4, prose(70, 2)), (5, prose(40_000, 3)), (6, "é ß 漢字 😀!!")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns named like columns that the operators add or use inside."""
    extra = ["shard", "found", "quality", "toxicity", "language", "n_words", "n_removed", "fingerprint", "row", "key"]
    return spark.createDataFrame([(*r, *["x"] * len(extra)) for r in odd_rows], DOCS + "".join(f", {e} string" for e in extra))
