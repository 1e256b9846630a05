"""Documents made up for the tests: odd texts, exact and near copies, shared passages."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    words = ("".join(rng.choice("abcdefghijklmnoprstuvwé") for _ in range(rng.randint(2, 8))) for _ in range(n))
    return "".join(w + rng.choice([" "] * 9 + [", ", ".\n"]) for w in words).strip()


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    base = [prose(rng, rng.randint(30, 400)) for _ in range(30)]
    shared = prose(rng, 80)
    out = [None, "", " ", "\n\n", "one", "two words", "four words are here", "a\n\n b  c\t\n\nd <|endoftext|> it's\n\n\n", "x " * 3000, "日本語 テキスト İstanbul ΑΣ Σ.", "!!! ### |", "long " + "y" * 50_000]
    out += base + base[:8] + [base[0]] * 20 + [edited(rng, base[0], rng.randint(1, 5)) for _ in range(25)]
    out += [edited(rng, t, n) for t in base[8:20] for n in (1, 3, 8)]
    out += [f"{prose(rng, 60)} {shared} {prose(rng, 50)}" for _ in range(6)]
    out += ["same line again and again\n" * 12 + t for t in base[20:23]]
    return out


@pytest.fixture(scope="session")
def rows(texts) -> list[tuple]:
    return [(3 * i + 1, t, None if i % 7 == 0 else "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
