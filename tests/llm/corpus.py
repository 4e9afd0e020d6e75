"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "bel",
    "or",
    "vin",
    "da",
    "pe",
    "zu",
    "ni",
    "ast",
    "go",
    "fy",
]


def random_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words. Texts from different seeds are unlikely to share long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def shingles(text: str | None) -> set[tuple]:
    """Return the set of word 5-grams, ignoring case and punctuation."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "  Leading and   doubled  spaces ",
    " " * 40 + "indented\r\nlines\r\nlines\r\n\n\n",
    "no break and\x1cother\x85spaces",
    "END end End İstanbul ΟΔΟΣ ǅ ß café ́x",
    "漢字だけの文章です😀𝔘𝔫𝔦 \x00 �",
    "▁marked▁▁text▁ <s> </s> <unk> <|endoftext|> a<|startoftext|>b it's",
    "x" * 30_000,
    random_text(30_000, seed=1),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering typical and edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(20 + 9 * seed, seed) for seed in range(2, 30)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], random_text(70, 100)),
        (None, random_text(60, 101)),
        (None, None),
        (-(2**62) - 1, "far"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_cols: str
) -> DataFrame:
    """Create a three-partition DataFrame of IDs and texts, with optional dummy columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select("*", *[F.lit("clash").alias(name) for name in conflicting_cols])
