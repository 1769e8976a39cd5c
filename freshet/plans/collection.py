"""Jobs that monitor data collection: API calls, ingested files and pending downloads.

Each dataset uses its default year range unless a job is given ``first_year`` or ``last_year``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import call_log, downloads, ingest_log, sites
from freshet.plans.study import Source, Study, open_output
from freshet.sources import files
from freshet.sources.archive import Archive
from freshet.sources.warehouse import Warehouse
from freshet.sources.workspace import materialize

# The full date range available from the source APIs.
FIRST_YEAR = 2006
END_DATE = date(2026, 10, 9)

_AUDIT_TOTAL_COLUMNS = ("expected", "have", "missing", "n_rows", "mb")
_STATUS_TOTAL_COLUMNS = ("expected", "have", "n_rows", "incomplete", "calls_left")


def _list_expected_files(
    archive: Archive, first_year: int | None, last_year: int | None
) -> DataFrame:
    gauges = sites.build_gauge_links(archive.table("gauge_catalog"))
    return downloads.list_expected_files(
        archive.table("dam_codes"),
        gauges,
        archive.table("weather_stations"),
        first_year,
        last_year,
    )


def _audit_files(
    archive: Archive, first_year: int | None, last_year: int | None
) -> DataFrame:
    expected = _list_expected_files(archive, first_year, last_year)
    log = archive.table("ingest_log")
    return materialize(
        downloads.check_expected_files(expected, archive.raw_tables(), log)
    )


def _write_report(
    report: DataFrame, path: str, total_columns: Sequence[str]
) -> DataFrame:
    """Write a report of one row per dataset as a JSON document with totals, and return it."""
    materialized = materialize(report)
    rows = sorted(
        (row.asDict() for row in materialized.collect()), key=lambda row: row["dataset"]
    )
    totals = {name: sum(row[name] for row in rows) for name in total_columns}
    if "mb" in totals:
        totals, *rows = (
            metrics | {"mb": round(metrics["mb"], 1)} for metrics in (totals, *rows)
        )
    files.write_json(report.sparkSession, path, {"totals": totals, "datasets": rows})
    return materialized


def _write_audit_report(
    archive: Archive, findings: DataFrame, store: Warehouse
) -> DataFrame:
    report = downloads.build_audit_report(findings, archive.table("ingest_log"))
    with_sizes = downloads.with_megabytes(report, findings)
    return _write_report(
        with_sizes, store.path("audit.json"), _AUDIT_TOTAL_COLUMNS
    ).drop("mb")


def _compute_progress(archive: Archive, expected: DataFrame) -> DataFrame:
    states = ingest_log.get_file_states(archive.table("ingest_log"))
    return downloads.compute_progress(expected, states, archive.table("call_log"))


def plan_missing_downloads(
    spark: SparkSession,
    source: Source,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Queue the pending downloads, latest year first, so an interrupted collection can resume."""
    archive = Study.of(spark, source).archive
    expected = _list_expected_files(archive, first_year, last_year)
    return downloads.build_download_queue(
        expected, archive.raw_tables(), archive.table("ingest_log")
    )


def plan_collection_period(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    first_year: int = FIRST_YEAR,
    end_date: date = END_DATE,
) -> DataFrame:
    """List every file in a period with its request, size and queue position.

    Also writes audit and progress reports, with sizes, to ``<out>/audit.json`` and ``status.json``.
    """
    archive = Study.of(spark, source).archive
    store = open_output(spark, out)
    findings = _audit_files(archive, first_year, end_date.year)
    _write_audit_report(archive, findings, store)
    status = downloads.with_megabytes(_compute_progress(archive, findings), findings)
    _write_report(status, store.path("status.json"), (*_STATUS_TOTAL_COLUMNS, "mb"))
    return downloads.build_requests(findings, end_date)


def audit_raw_files(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Write per-dataset counts of missing, empty, incomplete and invalid files to ``<out>/audit.json``."""
    archive = Study.of(spark, source).archive
    store = open_output(spark, out)
    return _write_audit_report(
        archive, _audit_files(archive, first_year, last_year), store
    )


def collection_progress(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Write per-dataset progress and the estimated completion time to ``<out>/status.json``."""
    archive = Study.of(spark, source).archive
    report = _compute_progress(
        archive, _list_expected_files(archive, first_year, last_year)
    )
    return _write_report(
        report, open_output(spark, out).path("status.json"), _STATUS_TOTAL_COLUMNS
    )


def collection_progress_by_year(
    spark: SparkSession,
    source: Source,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Report the collection status (done, running or waiting) of each dataset and year."""
    archive = Study.of(spark, source).archive
    states = ingest_log.get_file_states(archive.table("ingest_log"))
    return downloads.compute_progress_by_year(
        _list_expected_files(archive, first_year, last_year), states
    )


def call_log_stats(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write per-dataset API call counts, failures and duration to ``<out>/call_stats.json``."""
    report = call_log.compute_call_stats(
        Study.of(spark, source).archive.table("call_log")
    )
    path = open_output(spark, out).path("call_stats.json")
    return _write_report(report, path, report.drop("dataset", "median_sec").columns)


def quota_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily quota usage per API key and operation, and whether the key was blocked."""
    return call_log.compute_quota_usage(
        Study.of(spark, source).archive.table("call_log")
    )


def ingest_file_state(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each file's current state from the ingest log: its latest save plus later patches."""
    return ingest_log.get_file_states(
        Study.of(spark, source).archive.table("ingest_log")
    )


def reconcile_logged_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each file's logged row count with its stored row count."""
    study = Study.of(spark, source)
    return downloads.reconcile_row_counts(
        study.archive.raw_tables(), ingest_file_state(spark, study)
    )
