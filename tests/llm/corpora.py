"""Small corpora for testing the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "size",
    "count",
    "key",
    "row",
    "rank",
    "group",
    "lane",
    "document",
    "rate",
    "keep",
    "n_lines",
    "a.b",
    "_lane",
    "_part",
    "_place",
    "_document",
    "_bitmap",
    "_lines",
    "_struct",
    "_source",
    "_rates",
    "_copy",
    "_lot",
)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ta re mo li ku san pe do vi na"
) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and very long texts, a very long word, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_row = (
        first_id + 7,
        "The very same row\nstands here TWICE, to the letter",
        "aa",
        "web",
        47,
    )
    return [
        (first_id, None, "aa", "web", None),
        (first_id + 1, "", None, "web", 0),
        (first_id + 2, " \t\r\n\x0b\x0c ", "aa", None, 7),
        (first_id + 3, "12 + 34 = 46 !", None, None, 14),
        (
            first_id + 4,
            "\n".join(random_text(rng, 100) for _ in range(2200)),
            None,
            "books",
            0,
        ),
        (first_id + 5, "ta" * 3000, None, "web", 6000),
        (first_id + 6, "ÉCOLE école x \x00 ΣΑΣ é \U0001f6a2 中文", None, "web", 25),
        duplicate_row,
        duplicate_row,
        (
            first_id + 7,
            "Another text\nstands here twice, to the letter",
            "aa",
            "web",
            44,
        ),
        (None, "A text without an id\nthe very same row", None, "web", 38),
        (None, None, None, None, None),
        (-(2**63), "smallest id", None, "", 11),
        (2**63 - 1, "largest id\nA text without an id", None, "", 31),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``. Rows may omit trailing columns."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_keeps_clashing_columns(df: DataFrame) -> None:
    assert [
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CLASHING_COLUMNS))
        .distinct()
        .collect()
    ] == [CLASHING_COLUMNS]
