"""Small synthetic test corpora, with text generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "po", "ki", "la", "mo", "tu", "ni", "pa"],
    "bb": ["sch", "über", "ung", "keit", "ß", "ach", "ver", "zwi", "heit", "öf"],
    "cc": ["дра", "ви", "ще", "ко", "ль", "ны", "сто", "за", "бу", "ем"],
}

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "variant",
    "size",
    "node",
    "label",
    "lane",
    "draw",
    "cut",
    "stretches",
    "term",
    "r",
    "a.b",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, with a full stop after roughly one in eight."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.12)
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, multibyte and very long text, a duplicate row, a duplicate ID and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "123 !?"),
        (904, "雪 😀 é \x00 İstanbul " * 12),
        (905, generate_text(905, 40_000)),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 60)),
        (-5, "a" * 3000),
        (None, generate_text(909, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(
    result: DataFrame, rows: list, *replaced_columns: str
) -> None:
    """Assert that the `CONFLICTING_COLUMNS` added by `documents` are unchanged, except those the operator replaces."""
    assert len(set(result.columns)) == len(result.columns)
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    } == {"mine"}
