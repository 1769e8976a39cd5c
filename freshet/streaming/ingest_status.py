"""Streaming sink that maintains per-dataset file and row totals from the ingest log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from freshet.operators import ingest_log
from freshet.operators.ingest_log import FILE_KEYS
from freshet.sources.layered import LayeredTable
from freshet.sources.workspace import materialize

_LOG_POSITION_FIELD = "at: struct<logged_at: timestamp_ntz, log_no: bigint>"
_ENTRIES_SCHEMA = f"""
    dataset string, file_name string,
    save struct<{_LOG_POSITION_FIELD}, n_rows: bigint, n_pages: int, is_complete: boolean>,
    patch struct<{_LOG_POSITION_FIELD}, edge_added: int>,
    saves bigint, n_records bigint, last_logged_at timestamp_ntz, slot int
"""
_STATUS_SCHEMA = """
    dataset string, n_records bigint, last_logged_at timestamp_ntz, n_files bigint, n_rows bigint,
    empty_files bigint, incomplete_files bigint
"""
_COUNT_COLUMNS = ("n_records", "n_files", "n_rows", "empty_files", "incomplete_files")
# Entries are sorted by a hash bucket of the file key, so a lookup of a few files skips most data.
_NUM_BUCKETS = 4096


def _with_bucket(entries: DataFrame) -> DataFrame:
    return entries.withColumn("slot", pmod(F.hash(*FILE_KEYS), lit(_NUM_BUCKETS)))


def _compact_entries(entries: DataFrame) -> DataFrame:
    return _with_bucket(ingest_log.compact_entries(entries.drop("slot")))


def _compute_status(entries: DataFrame) -> DataFrame:
    return ingest_log.summarize_dataset_status(
        ingest_log.get_states_from_compacted(entries)
    )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    last_logged_at = F.max("last_logged_at").alias("last_logged_at")
    return (
        changes.groupBy("dataset").agg(*sums, last_logged_at).select(*changes.columns)
    )


class IngestStatusSink:
    """Maintains a compacted ingest log and the per-dataset status derived from it.

    Each batch looks up only the files it references and applies their deltas to the totals.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.entries = LayeredTable(
            spark, f"{root}/entries", _ENTRIES_SCHEMA, _compact_entries, order=["slot"]
        )
        self.totals = LayeredTable(
            spark, f"{root}/status", _STATUS_SCHEMA, _aggregate_changes
        )

    def __call__(self, log: DataFrame, batch_id: int) -> None:
        updates_df = _with_bucket(ingest_log.parse_log_entries(log))
        # Update the totals first: their delta is computed against the entries before this batch.
        self.totals.append(batch_id, lambda: self._change(updates_df))
        self.entries.append(batch_id, lambda: updates_df)

    def status(self) -> DataFrame:
        """Return the stored status, one row per dataset with at least one log record."""
        return self.totals.read()

    def _change(self, updates_df: DataFrame) -> DataFrame:
        buckets = ", ".join(
            str(bucket) for (bucket,) in updates_df.select("slot").distinct().collect()
        )

        def filter_affected_files(df: DataFrame) -> DataFrame:
            return df.filter(f"slot IN ({buckets or 'null'})").join(
                updates_df, FILE_KEYS, "left_semi"
            )

        existing_df = materialize(self.entries.read(filter_affected_files))
        retractions_df = _compute_status(existing_df).withColumns(
            {name: -col(name) for name in _COUNT_COLUMNS}
        )
        return _compute_status(
            _compact_entries(existing_df.unionByName(updates_df))
        ).unionByName(retractions_df)
