"""Raw data ingestion jobs for bundles, spool files, API responses and late-arriving gauge rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit

from freshet.concurrency import run_for_each_key
from freshet.operators import (
    archiving,
    cleaning,
    downloads,
    features,
    quality,
    responses,
)
from freshet.operators.gauge_files import GaugeFileStore
from freshet.operators.ingest_log import FILE_KEYS
from freshet.operators.tables import alias_columns, union_by_name, union_with_labels
from freshet.plans.storing import store_clean_table, store_feature_mart
from freshet.plans.study import Source, Study, open_output
from freshet.sources import bundles, datasets, files
from freshet.sources.archive import Archive
from freshet.sources.datasets import Dataset
from freshet.sources.lake import LAKE_DATASETS
from freshet.sources.landing import restore_area
from freshet.sources.text_formats import write_json_lines
from freshet.sources.warehouse import Warehouse
from freshet.sources.workspace import materialize, create_scratch_folder
from freshet.streaming.deliveries import run_available_now
from freshet.streaming.spool import RawRowSink, SpoolSink, read_spool_stream

logger = logging.getLogger(__name__)

SPOOL_FILES_PER_BATCH = 10_000

_PREVIEW_ROWS = 3
_PREVIEW_DATASETS = (datasets.DAM_HOURLY, datasets.RAIN_HOURLY, datasets.WEATHER_HOURLY)


def _read_landing_files(spark: SparkSession, source: Source) -> DataFrame:
    return Study.of(spark, source).archive.table("landing_files")


def _read_api_responses(spark: SparkSession, source: Source) -> DataFrame:
    return _read_landing_files(spark, source).filter(
        col("file_path").startswith("response/")
    )


def _load_bundles(
    spark: SparkSession, source: Source, store: Warehouse, bundle_folder: str | None
) -> tuple[DataFrame, bundles.BundleStore]:
    file_times = None
    if bundle_folder is None:
        bundle_folder = create_scratch_folder(spark)
        file_times = restore_area(
            _read_landing_files(spark, source), "bundle", bundle_folder
        )
    verified = bundles.verify_bundles(spark, bundle_folder, file_times)
    bundle_store = bundles.BundleStore(spark, store.path("shelf"))
    bundle_store.take(verified, bundle_folder)
    return verified, bundle_store


def load_raw_bundles(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    bundle_folder: str | None = None,
) -> DataFrame:
    """Verify every bundle against its manifest, and copy the valid ones to ``<out>/shelf``.

    Bundles are read from ``bundle_folder``, or from the archive by default. A redelivered bundle
    replaces the stored version. If it fails verification, the stored version is removed.
    """
    verified, _ = _load_bundles(spark, source, open_output(spark, out), bundle_folder)
    return bundles.build_verification_report(verified)


def read_bundle_tables(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    bundle_folder: str | None = None,
) -> DataFrame:
    """Load the bundles, register them as ``shelf_*`` views and check their row counts."""
    verified, bundle_store = _load_bundles(
        spark, source, open_output(spark, out), bundle_folder
    )
    bundle_store.create_views()
    return bundle_store.row_counts(verified)


def archive_raw_bundles(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    bundle_folder: str | None = None,
) -> DataFrame:
    """Load the bundles, and convert the whole bundle store to ``<out>/archive`` for downstream jobs.

    Returns per-table counts of the rows written and the rows dropped for lacking a series or year.
    """
    store = open_output(spark, out)
    tables = archiving.build_archive_tables(
        _load_bundles(spark, source, store, bundle_folder)[1]
    )
    archive = Archive(spark, store.path("archive"))

    def write_table(name: str) -> DataFrame:
        parsed = materialize(tables[name])
        has_file_key = archiving.has_file_key(name)
        parsed.filter(has_file_key).hint("rebalance").write.parquet(
            archive.path(name), mode="overwrite"
        )
        counts = {
            "n_rows": count_if(has_file_key),
            "n_left_out": count_if(~has_file_key),
        }
        return parsed.agg(*alias_columns(counts))

    return union_with_labels("table_name", run_for_each_key(spark, tables, write_table))


def _ingest_spool(
    study: Study, sink: SpoolSink, spool_folder: str | None, files_per_batch: int
) -> None:
    file_times = None
    if spool_folder is None:
        spool_folder = f"{sink.root}/spool"
        file_times = restore_area(
            study.archive.table("landing_files"), "spool", spool_folder
        )
    stream = read_spool_stream(study.spark, spool_folder, files_per_batch, file_times)
    run_available_now(stream, sink, f"{sink.root}/checkpoint")


def ingest_spool_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    spool_folder: str | None = None,
    files_per_batch: int = SPOOL_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each completed spool file into ``<out>/lake`` exactly once, and return the lake's items.

    Files are read from ``spool_folder``, or from the archive by default.
    """
    sink = SpoolSink(spark, open_output(spark, out).root)
    _ingest_spool(Study.of(spark, source), sink, spool_folder, files_per_batch)
    return sink.items().select(
        concat(lit("spool/"), "path").alias("file_path"),
        "item_no",
        "dataset",
        "damcode",
        "station",
        col("year").cast("int"),
        "time_text",
        "item_json",
    )


def spool_to_feature_mart(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    spool_folder: str | None = None,
    files_per_batch: int = SPOOL_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new spool files into the raw lake, clean the data and build the feature mart.

    The first run backfills ``<out>/raw/lake`` from the archive. Every run then ingests the new
    files, each overwriting its series and year, and writes the four clean tables and the mart.
    ``out`` can then be used as a warehouse by the storm, trend and forecast jobs.
    """
    study = Study.of(spark, source)
    store = open_output(spark, out)
    sink = RawRowSink(spark, store.path("raw"))
    catalog = study.archive.table("gauge_catalog")
    backfill_marker = f"{sink.root}/_has_history"
    if not files.exists(spark, backfill_marker):
        run_for_each_key(
            spark,
            LAKE_DATASETS,
            lambda dataset: sink.lake.write(dataset, study.archive.raw(dataset)),
        )
        files.write_text(spark, backfill_marker, "")
    _ingest_spool(study, sink, spool_folder, files_per_batch)

    def clean_and_store(dataset: Dataset) -> DataFrame:
        cleaned = cleaning.clean(dataset, sink.lake.read(dataset), catalog)
        return store_clean_table(store, dataset, cleaned)

    hourly, _, rain, level = run_for_each_key(
        spark, LAKE_DATASETS, clean_and_store
    ).values()
    hourly_features = features.with_upstream_features(hourly, rain, level)
    return store_feature_mart(store, hourly_features, "is_gap", "inflow").select(
        "damcode",
        "ts",
        "is_gap",
        "inflow",
        "rain_mm",
        "s3",
        "s3_lag12",
        "s3_d3",
        "rain_sum24",
        "y6",
        "up_rain_sum6",
        "up_dlev3",
        "up_flow",
    )


def classify_api_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Classify API responses as usable, empty, throttled, rejected or malformed."""
    return responses.classify_responses(_read_api_responses(spark, source))


def unwrap_api_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the readings from usable API responses, one row per item."""
    return responses.extract_items(_read_api_responses(spark, source))


def check_raw_tables(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write each raw table as gzipped JSON Lines, read it back and count data quality issues.

    A sample of the stored rows is logged and written to ``<out>/preview.json``.
    """
    archive = Study.of(spark, source).archive
    store = open_output(spark, out)

    def write_table(dataset: Dataset) -> DataFrame:
        raw = archive.raw_on_all_cores(dataset)
        stringified = raw.withColumn("fetched_at", col("fetched_at").cast("string"))
        return write_json_lines(
            stringified, store.path(dataset.raw_table), compression="gzip"
        )

    stored = run_for_each_key(spark, datasets.DATASETS, write_table)
    preview = {
        dataset.name: [row.asDict() for row in stored[dataset].take(_PREVIEW_ROWS)]
        for dataset in _PREVIEW_DATASETS
    }
    logger.info("stored rows look like this: %s", preview)
    files.write_json(spark, store.path("preview.json"), preview)
    issue_counts = {
        dataset.name: quality.raw_traps(dataset, df) for dataset, df in stored.items()
    }
    return union_with_labels("dataset", issue_counts)


def patch_edge_rows(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Store each gauge file's initial download, then append its last-hour row if it arrived late."""
    read_raw = Study.of(spark, source).archive.raw_on_all_cores
    raw = union_by_name(
        downloads.with_file_keys(dataset, read_raw(dataset))
        for dataset in datasets.GAUGE_DATASETS
    )
    first_downloads, _ = downloads.split_first_downloads(raw)
    store = GaugeFileStore(spark, open_output(spark, out).path("gauge_files"))
    store.load(first_downloads)
    store.patch(raw)
    row_counts = store.rows().groupBy(*FILE_KEYS).agg(count("*").alias("rows_after"))
    report = store.states().join(row_counts, FILE_KEYS)
    return report.select(
        *FILE_KEYS, "rows_before", "edge_added", "rows_after", "edge_state"
    )
