"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zü".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count: int, seed: object) -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "."
        for i in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


# Exceeds the chunk size used within tasks.
LONG_TEXT = generate_prose(120_000, "long")

# Nulls in every column, blank and very long texts, a duplicate row, and an ID shared by two texts.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\n", "odd"),
    (None, generate_prose(30, "no id"), "odd"),
    (9004, generate_prose(40, "twice"), "odd"),
    (9004, generate_prose(40, "twice"), "odd"),
    (9004, "𝒳 東京 ǅ İ\x00   naïve", ""),
    (9005, LONG_TEXT, "odd"),
]

# Extra columns whose names collide with the operators' internal columns or need special handling.
PASSTHROUGH_COLUMNS = (
    "_key _lane _record _slice _offset _class _findings node count a.b".split()
)


def documents(spark: SparkSession, rows: Iterable[tuple | str]) -> DataFrame:
    """Create a documents DataFrame from full rows or plain texts, using each text's index as its ID."""
    records = [
        (doc_id, row, "plain") if isinstance(row, str) else row
        for doc_id, row in enumerate(rows)
    ]
    return frame(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``PASSTHROUGH_COLUMNS`` and the given operator output columns to ``df`` to test name collisions."""
    return df.withColumns(
        dict.fromkeys([*PASSTHROUGH_COLUMNS, *output_columns], lit("given"))
    )


def assert_passthrough_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "given" for row in rows for name in PASSTHROUGH_COLUMNS
    )
