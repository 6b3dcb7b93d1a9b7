"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "si",
    "tö",
    "vu",
    "zé",
    "bra",
    "sten",
    "quil",
    "dor",
    "中",
)

_BLANK_TEXTS = (None, "", " \t\n", "\n" * 150)
EDGE_CASE_TEXTS = (
    *_BLANK_TEXTS,
    "one",
    "One  TWO\nthree",
    "É é\u00a0x\u2028y \x00z 😀",
    "a" * 5000,
    "ab " * 400,
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    words = generate_words(rng, word_count)
    return (
        "".join(
            word + separators.get(i % 30, " ") for i, word in enumerate(words)
        ).rstrip(". \n")
        + "."
    )


def apply_random_edits(
    rng: random.Random, words: Sequence[str], edit_count: int
) -> list[str]:
    """Return a copy of ``words`` where each edit deletes a random word or replaces it with one or two new words."""
    words = list(words)
    for _ in range(edit_count):
        i = rng.randrange(len(words))
        words[i : i + 1] = generate_words(rng, rng.randint(0, 2))
    return words


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, with extra columns whose names may collide with an operator's own."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return with_conflicting_columns(docs, *conflicting_columns)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in names))
