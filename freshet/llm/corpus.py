"""Corpus table readers and column expressions shared by all text operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from freshet.functions.values import prevent_filter_pushdown
from freshet.operators.tables import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    """Extract the words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def seeded_uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the keys."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix the name with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, prevent_filter_pushdown(struct_col))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` as struct ``name``, matching its key columns to the given expressions.

    The join is null-safe, and the struct is null for unmatched rows. The lookup columns stay
    inside the struct, so they cannot collide with the columns of ``df``.
    """
    conditions = [value.eqNullSafe(col(name)[key]) for key, value in join_keys.items()]
    return df.join(lookup_df.select(struct("*").alias(name)), conditions, "left")


def document_key() -> dict[str, Column]:
    """Return the composite document key: the id, plus a checksum in case texts share an id."""
    return {"doc_id": col("doc_id").cast("long"), "checksum": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document_key`` columns and sanitized ``text`` ahead of an explode.

    In the same ``select`` as a generator, the checksum would be recomputed for every output row.
    """
    return docs.select(*alias_columns(document_key()), sanitized_text().alias("text"))
