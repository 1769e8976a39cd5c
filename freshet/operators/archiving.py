"""Build archive tables from the string-typed tables of a raw bundle store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from freshet.operators.ranking import with_row_number
from freshet.operators.series import deduplicate
from freshet.operators.sites import GAUGE_CATALOG_FIELDS
from freshet.operators.tables import union_by_name
from freshet.sources.bundles import BundleStore
from freshet.sources.datasets import DATASETS, SCHEMAS, WEATHER_HOURLY, Dataset
from freshet.sources.workspace import materialize


def has_file_key(table: str) -> Column:
    """Return a filter for valid archive rows: readings need a non-null series key and year."""
    key_cols = {
        dataset.raw_table: (*dataset.series, "q_from") for dataset in DATASETS
    }.get(table, ())
    return expr(" AND ".join(["true", *(f"{name} IS NOT NULL" for name in key_cols)]))


def _get_latest_readings(store: BundleStore, dataset: Dataset) -> DataFrame:
    """Return the rows of each file's latest delivery, defaulting a null ``q_to`` to year end."""
    year_end = "1231" if dataset is WEATHER_HOURLY else "-12-31"
    end_date = coalesce("q_to", concat(substring("q_from", 1, 4), lit(year_end)))
    return store.table(dataset.name, latest_only=True).withColumn("q_to", end_date)


def _get_latest_entries(entries: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate metadata repeated across bundles, keeping the latest entry for each key."""
    order_cols = dict.fromkeys(("fetched_at", "bundle", *entries.drop(key_col).columns))
    return deduplicate(
        entries.filter(isnotnull(key_col)),
        [key_col],
        [*map(desc_nulls_last, order_cols)],
    )


def _build_catalog_pages(store: BundleStore, kind: str) -> DataFrame:
    """Build one catalog page for each distinct entry in a gauge list."""
    gauges_col, code_col = GAUGE_CATALOG_FIELDS[kind]
    entries = store.table(f"meta.stations_{kind}").filter("q_damcode IS NOT NULL")
    return entries.select(
        "q_damcode", array(struct(code_col, "obsrvtnm")).alias(gauges_col)
    ).distinct()


def _number_data_sheets(store: BundleStore) -> DataFrame:
    """Return the dam specs with a ``spec_no`` row number, ordered by delivery and then line."""
    specs = materialize(store.table("meta.dam_specs"))
    return with_row_number(specs, "spec_no", ["fetched_at", "bundle", "line_no"])


def _build_ingest_log(store: BundleStore) -> DataFrame:
    """Build one log entry per readable file, including the row count from its manifest."""
    readable_files = store.files().filter("n_lines IS NOT NULL")
    log_entries = with_row_number(
        readable_files, "log_no", ["fetched_at", "bundle", "file_name"]
    )
    return log_entries.select(
        "log_no",
        col("fetched_at").alias("logged_at"),
        substring_index("file_name", "/", 1).alias("dataset"),
        regexp_replace("file_name", r"(?s)\A.*/|(\.jsonl)?\.gz\z", "").alias(
            "file_name"
        ),
        col("n_lines").alias("n_rows"),
        col("expected_lines").alias("n_total"),
        lit(True).alias("is_complete"),
    )


def build_archive_tables(store: BundleStore) -> dict[str, DataFrame]:
    """Build all archive tables from the store's observations, metadata and file listing.

    ``fetched_at`` is the bundle's delivery time, and a redelivered file replaces the earlier
    version. Bundles contain no coordinates, API calls or landing files, so those stay empty.
    """
    stations = union_by_name(
        map(store.table, ("meta.asos_stations", "meta.weather_stations"))
    )
    delivery_day = replace(col("fetched_at").cast("date").cast("string"), lit("-"))
    tables = {
        **dict.fromkeys(SCHEMAS, store.spark.range(0)),
        **{
            dataset.raw_table: _get_latest_readings(store, dataset)
            for dataset in DATASETS
        },
        "dam_codes": _get_latest_entries(store.table("meta.dam_codes"), "damcode"),
        "dam_specs": _number_data_sheets(store),
        "gauge_catalog": union_by_name(
            _build_catalog_pages(store, kind) for kind in GAUGE_CATALOG_FIELDS
        ),
        "weather_stations": _get_latest_entries(stations, "stnid").withColumn(
            "seen", coalesce("seen", delivery_day)
        ),
        "ingest_log": _build_ingest_log(store),
    }
    return {
        name: df.to(StructType.fromDDL(SCHEMAS[name])) for name, df in tables.items()
    }
