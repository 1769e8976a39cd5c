"""Builders for small test corpora. All words, IDs and sources are synthetic."""

import random
from collections.abc import Iterable, Mapping
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !?",
    "no\xa0break here\x1c and\x85there\0",
    "\n\nÉcole ÉCOLE İstanbul 日本語のテキスト 😀😀\n",
]

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "record",
    "words",
    "windows",
    "lines",
    "line",
    "firsts",
    "found",
    "group",
    "plan",
    "key",
    "checksum",
    "count",
    "size",
    "root",
    "col",
    "pos",
    "lane",
    "original",
    "dotted.name",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` of them replaced by random words."""
    positions = rng.sample(range(len(words)), num_edits)
    return [
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame, with IDs from 0 unless ``texts`` is keyed by ID."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with collision-prone names, each holding its own name as a literal."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
