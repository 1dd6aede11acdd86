"""Small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.staging import create_small_df, stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["ka", "ki", "ku", "ta", "to", "na", "ni", "mo", "ra", "ri", "sa", "shi"],
    "south": [
        "el",
        "ob",
        "ez",
        "ig",
        "ul",
        "ña",
        "dre",
        "plo",
        "ve",
        "gué",
        "il",
        "ón",
    ],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "version",
        "tokens",
        "position",
        "seed",
        "fingerprint",
        "leads",
    ),
    *(
        "found",
        "score",
        "size",
        "lot",
        "pool",
        "copies",
        "pos",
        "col",
        "content",
        "spans",
    ),
    *(
        "digest",
        "license",
        "kept",
        "count",
        "host",
        "path",
        "features",
        "prediction",
        "label",
    ),
)


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


SHARED_TEXT = generate_text(1, 120)
LONG_TEXT = generate_text(2, 60_000)
FAKE_TOKEN = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffeeddcc"

EDGE_CASE_ROWS = [
    (1, None, "north", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "south", None),
    (4, "123 ### 456", "north", "books"),
    (5, SHARED_TEXT, "north", "web"),
    (5, SHARED_TEXT, "north", "web"),
    (6, SHARED_TEXT.upper(), None, "books"),
    (7, generate_text(3, 90, "south"), "south", "Web"),
    (7, generate_text(4, 90, "south"), "south", "Web"),
    (None, generate_text(5, 80), "north", None),
    (None, generate_text(6, 80, "south"), "south", "é"),
    (None, None, None, None),
    (
        -(2**63),
        f"Ñandú\u00a0😀 É\x00x\u2028y {generate_text(7, 40)} token={FAKE_TOKEN}",
        "north",
        "",
    ),
    (
        2**63 - 1,
        f"{LONG_TEXT}\n{SHARED_TEXT}\nReleased under the MIT License.",
        "north",
        "web",
    ),
    (8, "kata", "north", "books"),
]
EDGE_CASE_TEXTS = [row[1] for row in EDGE_CASE_ROWS]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a staged DataFrame of documents, padding short rows with trailing nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return stage(create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
