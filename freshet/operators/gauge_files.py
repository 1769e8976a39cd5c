"""Append-only gauge file storage. A stored file only gains its late-arriving last-hour (edge) row."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit, when

from freshet.operators.downloads import is_edge_row, split_first_downloads
from freshet.operators.ingest_log import FILE_KEYS
from freshet.sources import files
from freshet.sources.datasets import GAUGE_DATASETS, text_schema
from freshet.sources.workspace import materialize

_TEXT_COLUMNS = dict.fromkeys(
    name for dataset in GAUGE_DATASETS for name in dataset.text_columns
)
_SCHEMAS = {
    "rows": f"{text_schema(*FILE_KEYS, *_TEXT_COLUMNS)}, fetched_at timestamp_ntz",
    "log": f"{text_schema(*FILE_KEYS)}, rows_before bigint, edge_added bigint, had_edge boolean",
}


class GaugeFileStore:
    """Store of raw gauge rows and their file keys, written as a sequence of append-only steps.

    Each step's rows and log entries are written to a staging directory and committed atomically by
    a single rename. Stored rows are immutable, readers never see a partial patch, and after a
    restart the log lists exactly the committed files. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        files.make_folder(spark, f"{self.root}/steps")

    def rows(self) -> DataFrame:
        """Return all stored rows."""
        return self._read("rows")

    def states(self) -> DataFrame:
        """Return each stored file's initial and patched row counts and edge state from the log."""
        edge_added = coalesce(F.sum("edge_added"), lit(0))
        edge_state = when(bool_or("had_edge"), "had_edge").when(
            edge_added > 0, "patched"
        )
        return (
            self._read("log")
            .groupBy(*FILE_KEYS)
            .agg(
                F.sum("rows_before").alias("rows_before"),
                edge_added.alias("edge_added"),
                edge_state.otherwise("no_edge").alias("edge_state"),
            )
        )

    def load(self, downloads_df: DataFrame) -> None:
        """Append the files that are not stored yet, and log whether each has its edge row."""
        self._add_step(
            downloads_df.join(materialize(self.states()), FILE_KEYS, "left_anti"),
            lambda df: df.groupBy(*FILE_KEYS).agg(
                count("*").alias("rows_before"),
                bool_or(is_edge_row()).alias("had_edge"),
            ),
        )

    def patch(self, downloads_df: DataFrame) -> None:
        """Backfill files that have no edge row with the earliest fetched ones in ``downloads_df``."""
        earliest_df, _ = split_first_downloads(
            materialize(downloads_df.filter(is_edge_row()))
        )
        unpatched_df = materialize(self.states().filter("edge_state = 'no_edge'"))
        self._add_step(
            earliest_df.join(unpatched_df, FILE_KEYS, "left_semi"),
            lambda df: df.groupBy(*FILE_KEYS).agg(count("*").alias("edge_added")),
        )

    def _steps(self) -> list[str]:
        steps_dir = f"{self.root}/steps"
        return [
            f"{steps_dir}/{name}"
            for name in sorted(files.list_names(self.spark, steps_dir))
        ]

    def _read(self, subdir: str) -> DataFrame:
        paths = [f"{step_dir}/{subdir}" for step_dir in self._steps()]
        return self.spark.read.schema(_SCHEMAS[subdir]).parquet(*paths)

    def _add_step(
        self, rows_df: DataFrame, build_log: Callable[[DataFrame], DataFrame]
    ) -> None:
        staging_dir = f"{self.root}/pending/{uuid.uuid4().hex}"
        rows_df.write.parquet(f"{staging_dir}/rows")
        staged_df = self.spark.read.schema(rows_df.schema).parquet(
            f"{staging_dir}/rows"
        )
        build_log(staged_df).write.parquet(f"{staging_dir}/log")
        files.rename(
            self.spark, staging_dir, f"{self.root}/steps/{len(self._steps()):06d}"
        )
