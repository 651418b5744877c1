"""Rows made up for these tests: texts with nulls, repeats, odd white space and clashing column names."""

from __future__ import annotations

import random
import string

import pytest

CAPITALS = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
TEXT_SCHEMA = "doc_id long, text string, n_tokens string, id int, label string"


def prose(seed: int, words: int) -> str:
    """Invented prose of a small vocabulary, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "Haus", "café", "river", "stone", "Ωmega", "walk", "blue", "under"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    return {
        1: prose(1, 60), 2: prose(1, 60).translate(CAPITALS), 3: prose(1, 60) + " end", 4: None, 5: "", 6: " \n\t ", 7: "two words", 8: "Two  words",
        9: "a  b   c \n\n d 's <|endoftext|> x<|endoftext|>", 10: "日本語のテキスト。" * 30, 11: "x" * 3000, 12: prose(2, 4000), 13: "  \x1c 　 tail  ", None: "no id",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "clash", 0, "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6], rows[6]], TEXT_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], TEXT_SCHEMA)
