"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und den von zu das mit".split(),
}
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "text_hash words count size part sort_key result_id result_hash removed label score topic bucket a.b".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with about 25% stop words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row, and an id with two texts."""
    return [
        (9001, None, None, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (
            9004,
            "Näive\u00a0café\u2003 \u2003x 😀😀 \u0085 it's <|endoftext|>  \n\n 12,5\x00",
        ),
        (9005, generate_text(9005, 60_000)),
        (9006, "y" * 20_000),
        (9007, generate_text(9007)),
        (9007, generate_text(9007)),
        (9008, generate_text(9008)),
        (9008, generate_text(9009)),
        (None, generate_text(9010)),
        (-(2**63), generate_text(9011), None, None),
        (2**63 - 1, generate_text(9012)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows and add ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, "en", "web"))) for row in rows], SCHEMA
    )
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )
