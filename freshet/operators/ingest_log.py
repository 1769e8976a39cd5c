"""Derive the state of each downloaded file from the ingest log of saves and patches.

A save overwrites the file, so only the latest save and subsequent patches apply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from freshet.functions.values import null_to_false, null_to_zero
from freshet.operators.skew import with_group_aggregate
from freshet.sources.datasets import DATASET_NAMES

FILE_KEYS = ["dataset", "file_name"]


def parse_log_entries(log_df: DataFrame) -> DataFrame:
    """Parse each log record of the observation datasets as a ``save``, a ``patch`` or neither."""
    log_position = struct("logged_at", "log_no").alias("at")
    is_save = col("n_rows").isNotNull()
    return log_df.filter(col("dataset").isin(DATASET_NAMES)).select(
        *FILE_KEYS,
        when(is_save, struct(log_position, "n_rows", "n_pages", "is_complete")).alias(
            "save"
        ),
        when(
            ~is_save & (col("edge_added") != 0), struct(log_position, "edge_added")
        ).alias("patch"),
        is_save.cast("bigint").alias("saves"),
        lit(1).cast("bigint").alias("n_records"),
        col("logged_at").alias("last_logged_at"),
    )


def _entry_aggregates() -> list[Column]:
    return [
        F.max("save").alias("save"),
        F.sum("saves").alias("saves"),
        F.sum("n_records").alias("n_records"),
        F.max("last_logged_at").alias("last_logged_at"),
    ]


def _drop_overwritten_patches(entries_df: DataFrame) -> DataFrame:
    with_saved_at_df = with_group_aggregate(
        entries_df, FILE_KEYS, "saved_at", F.max("save.at")
    )
    is_overwritten = null_to_false(col("patch.at") < col("saved_at"))
    return with_saved_at_df.withColumn("patch", when(~is_overwritten, col("patch")))


def compact_entries(entries_df: DataFrame) -> DataFrame:
    """Compact ``parse_log_entries`` output to one row per file plus one per active patch.

    Compacted and new entries can be combined in any order and yield the same states as the full log.
    """
    active_df = _drop_overwritten_patches(entries_df)
    return (
        active_df.groupBy(*FILE_KEYS, "patch")
        .agg(*_entry_aggregates())
        .select(*entries_df.columns)
    )


def get_states_from_compacted(entries_df: DataFrame) -> DataFrame:
    """Return one state row per file. ``n_rows`` is null for a file with no save or patch."""
    file_totals_df = entries_df.groupBy(*FILE_KEYS).agg(
        *_entry_aggregates(), F.sum("patch.edge_added").alias("added")
    )
    is_saved = col("saves") > 0
    return file_totals_df.select(
        *FILE_KEYS,
        coalesce(col("save.n_rows") + null_to_zero("added"), "added").alias("n_rows"),
        when(is_saved, coalesce("save.n_pages", lit(1))).alias("n_pages"),
        null_to_false(~col("save.is_complete")).alias("incomplete"),
        "saves",
        "n_records",
        "last_logged_at",
    )


def get_file_states(log_df: DataFrame) -> DataFrame:
    """Return the current row count, page count and completeness of each saved or patched file."""
    states_df = get_states_from_compacted(
        _drop_overwritten_patches(parse_log_entries(log_df))
    )
    return states_df.filter("n_rows IS NOT NULL").drop("n_records", "last_logged_at")


def summarize_dataset_status(states_df: DataFrame) -> DataFrame:
    """Aggregate ``get_states_from_compacted`` output per dataset. File counts cover saved files only."""
    saved_row_count = when(col("saves") > 0, col("n_rows"))
    return states_df.groupBy("dataset").agg(
        F.sum("n_records").alias("n_records"),
        F.max("last_logged_at").alias("last_logged_at"),
        count(saved_row_count).alias("n_files"),
        null_to_zero(F.sum(saved_row_count)).alias("n_rows"),
        count_if(saved_row_count == 0).alias("empty_files"),
        count_if("incomplete").alias("incomplete_files"),
    )
