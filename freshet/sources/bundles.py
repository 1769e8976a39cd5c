"""Verification of delivered JSON Lines bundles, and the raw store that verified ones load into.

A bundle is a folder ``<bundle>/<dataset or meta>/<name>.jsonl.gz`` with a ``MANIFEST.tsv`` that
lists each file's line count and SHA-256.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    element_at,
    format_string,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    url_encode,
    when,
)

from freshet.functions.json_text import field, parse_object_fields
from freshet.functions.values import (
    prevent_filter_pushdown,
    null_to_false,
    null_to_zero,
)
from freshet.operators.series import deduplicate
from freshet.operators.skew import with_group_aggregate
from freshet.operators.tables import union_by_name
from freshet.sources import blobs, files
from freshet.sources.datasets import DATASETS, JSON_KEYS, SPEC_FIELDS, TIME_COLUMNS
from freshet.sources.layered import TOMBSTONE_COLUMN, LayeredTable, keep_latest_by
from freshet.sources.text_formats import read_lines
from freshet.sources.workspace import materialize

MANIFEST_FILE = "MANIFEST.tsv"
METADATA_FOLDER = "meta"

# Some manifests were written with a backslash and a "t" in place of each tab.
_MANIFEST_SEPARATOR = r"\t|\\t"

# The columns of each table in the store. Metadata tables are named after their folder and file.
BUNDLE_TABLES = {
    **{dataset.name: dataset.text_columns for dataset in DATASETS},
    "meta.dam_codes": ("damcode", "damnm"),
    "meta.dam_specs": SPEC_FIELDS,
    "meta.stations_rain": ("q_damcode", "excllncobsrvtcode", "obsrvtnm"),
    "meta.stations_level": ("q_damcode", "walobsrvtcode", "obsrvtnm"),
    "meta.asos_stations": ("stnid", "stnnm", "seen"),
    "meta.weather_stations": ("stnid", "stnnm", "seen"),
}
_KEY_COLUMNS = (*TIME_COLUMNS, "stnid")
_INDEX_SCHEMA = f"""
    bundle string, file_name string, file_id string, n_lines bigint, expected_lines bigint,
    fetched_at timestamp_ntz, batch bigint, {TOMBSTONE_COLUMN} boolean
"""
_FILE_ID_CHARS = 32


def _split_bundle_path(path: Column) -> tuple[Column, Column]:
    parts = split(path, "/", 2)
    return parts[0], parts[1]


def _dataset_from_file_name() -> Column:
    return substring_index("file_name", "/", 1)


def verify_bundles(
    spark: SparkSession, folder: str, modified_times_df: DataFrame | None = None
) -> DataFrame:
    """Verify every bundle in a folder, returning one row per manifest entry or unlisted file.

    ``loaded`` is true if the bundle has a manifest and every listed file exists, is readable and
    matches its line count and hash. The result is materialized, so later file changes do not affect
    it. ``fetched_at`` is the bundle's latest file modification time, taken from the ``modified_at``
    column of ``modified_times_df`` if given.
    """
    bundle, file_name = _split_bundle_path(col("path"))
    listing_df = materialize(blobs.list_files(spark, folder))
    manifests_df = listing_df.filter(file_name == MANIFEST_FILE)

    manifest_fields = split("line", _MANIFEST_SEPARATOR)
    manifest_entries_df = (
        blobs.read_lines(manifests_df, folder)
        .filter(col("line") != "")
        .select(
            concat_ws("/", bundle, manifest_fields[0]).alias("path"),
            get(manifest_fields, 1).try_cast("bigint").alias("expected_lines"),
            get(manifest_fields, 2).alias("expected_hash"),
            lit(True).alias("in_manifest"),
        )
    )
    is_listed = null_to_false(col("in_manifest"))
    is_present = col("sha256").isNotNull()
    hash_ok = null_to_false(col("sha256") == col("expected_hash"))
    file_status = (
        when(~is_listed, "unlisted")
        .when(~is_present, "missing")
        .when(col("lines").isNull(), "unreadable")
        .when(~null_to_false(col("lines") == col("expected_lines")), "bad_lines")
        .when(~hash_ok, "bad_hash")
        .otherwise("ok")
    )
    metadata_df = blobs.compute_file_metadata(listing_df, folder)
    if modified_times_df is not None:
        metadata_df = metadata_df.drop("modified_at").join(
            modified_times_df, "path", "left"
        )
    file_checks_df = materialize(
        manifest_entries_df.join(metadata_df, "path", "full").select(
            bundle.alias("bundle"),
            file_name.alias("file_name"),
            "expected_lines",
            col("lines").alias("actual_lines"),
            when(is_listed & is_present, hash_ok).alias("hash_ok"),
            file_status.alias("verdict"),
            (is_listed | file_name.endswith(".gz")).alias("reported"),
            "sha256",
            "modified_at",
        )
    )
    has_manifest = bool_or(col("file_name") == MANIFEST_FILE)
    all_files_valid = bool_and(col("verdict").isin("ok", "unlisted"))
    bundle_summary = struct(
        (has_manifest & all_files_valid).alias("loaded"),
        F.max("modified_at").alias("fetched_at"),
    )
    verified_df = with_group_aggregate(
        file_checks_df, ["bundle"], "delivery", bundle_summary
    )
    return verified_df.select(*file_checks_df.columns, "delivery.*")


def build_verification_report(verified_df: DataFrame) -> DataFrame:
    """Return the verification results for manifest entries and unlisted ``.gz`` files."""
    return verified_df.filter("reported").drop(
        "reported", "sha256", "modified_at", "fetched_at"
    )


def _store_path() -> Column:
    """Build a file's path in the store. Corrupt files get a ``_`` prefix so Spark skips them."""
    dataset = _dataset_from_file_name()
    name = url_encode(element_at(split("file_name", "/", 2), -1))
    metadata_table = concat_ws(".", dataset, substring_index(name, ".", 1))
    table = when(dataset == METADATA_FOLDER, metadata_table).otherwise(dataset)
    prefix = when(isnull("n_lines"), "_damaged-").otherwise("")

    def escape_partition_value(value: Column | str) -> Column:
        return replace(url_encode(value), lit("+"), lit("%20"))

    partition_values = escape_partition_value(table), escape_partition_value("bundle")
    return format_string(
        "table=%s/bundle=%s/%s%s-%s", *partition_values, prefix, "file_id", name
    )


class BundleStore:
    """Loaded bundle files, stored in ``table=<table>/bundle=<bundle>/`` and read as string columns.

    An index table next to the folder tracks the active files. Files are content-addressed, so none
    is ever modified or deleted, and a load takes effect atomically when the index is committed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        keep_latest = keep_latest_by("bundle", "file_name")
        self._index = LayeredTable(
            spark, f"{root}_index", _INDEX_SCHEMA, keep_latest, order=["bundle"]
        )

    def take(self, verified_df: DataFrame, bundle_folder: str) -> None:
        """Replace each bundle's active files with its ``.gz`` files, or with none if it failed."""
        file_hash = sha2(concat_ws("/", "sha256", "bundle", "file_name"), 256)
        accepted_df = materialize(
            verified_df.filter(col("loaded") & col("file_name").endswith(".gz"))
            .withColumns(
                {
                    "file_id": file_hash.substr(1, _FILE_ID_CHARS),
                    TOMBSTONE_COLUMN: lit(False),
                }
            )
            .withColumnRenamed("actual_lines", "n_lines")
            .distinct()
        )
        copy_paths = {
            "path": concat_ws("/", "bundle", "file_name"),
            "target": _store_path(),
        }
        files.make_folder(self.spark, self.root)
        blobs.copy_files(accepted_df.withColumns(copy_paths), bundle_folder, self.root)

        existing_df = self.files().join(
            verified_df.select("bundle").distinct(), "bundle", "left_semi"
        )
        removed_df = existing_df.join(accepted_df, ["bundle", "file_name"], "left_anti")
        changes_df = union_by_name(
            [accepted_df, removed_df.withColumn(TOMBSTONE_COLUMN, lit(True))]
        )
        change_id = self._index.next_change()
        self._index.append(
            change_id, lambda: changes_df.withColumn("batch", lit(change_id))
        )
        vars(self).pop("_lines", None)

    def files(self) -> DataFrame:
        """Return the active files with their line counts and their bundle's ``fetched_at``."""
        return self._index.read()

    @cached_property
    def _lines(self) -> DataFrame:
        return read_lines(self.spark, self.root, ["table", "bundle"])

    def _with_columns(
        self, condition: Column, columns: Sequence[str], active_files_df: DataFrame
    ) -> DataFrame:
        lines_df = self._lines.filter(condition).withColumn(
            "line_no", monotonically_increasing_id()
        )
        lines_df = lines_df.withColumn("file_id", substring("file", 1, _FILE_ID_CHARS))
        records_df = lines_df.join(
            active_files_df.select("file_id", "fetched_at"), "file_id"
        ).withColumn(
            "fields", prevent_filter_pushdown(parse_object_fields(col("line")))
        )
        fields = col("fields")
        text_cols = [
            field(fields, JSON_KEYS.get(name, name)).alias(name) for name in columns
        ]
        return records_df.select("table", "bundle", "fetched_at", "line_no", *text_cols)

    def table(self, name: str, latest_only: bool = False) -> DataFrame:
        """Read a dataset or metadata table with lower-case column names.

        A line that is not a JSON object yields null fields. ``line_no`` increases within a file.
        With ``latest_only``, a file present in several bundles is read from the latest one.
        """
        active_files_df = self.files()
        if latest_only:
            active_files_df = deduplicate(
                active_files_df, ["file_name"], [desc("fetched_at"), desc("bundle")]
            )
        return self._with_columns(
            col("table") == name, BUNDLE_TABLES[name], active_files_df
        ).drop("table")

    def create_views(self, prefix: str = "shelf_") -> None:
        """Register every table as a temporary view. Dropping a view does not delete its files."""
        for name in BUNDLE_TABLES:
            table_df = self.table(name).drop("fetched_at", "line_no")
            table_df.createOrReplaceTempView(prefix + name.rpartition(".")[2])

    def row_counts(self, verified_df: DataFrame) -> DataFrame:
        """Reconcile stored row counts with the manifest, per loaded bundle and dataset."""
        keys_df = self._with_columns(lit(True), _KEY_COLUMNS, self.files())
        table = col("table")
        dataset = when(
            table.startswith(f"{METADATA_FOLDER}."), METADATA_FOLDER
        ).otherwise(table)
        actual_df = keys_df.groupBy("bundle", dataset.alias("dataset")).agg(
            count("*").alias("n_rows"),
            count(coalesce(*TIME_COLUMNS)).alias("rows_with_time"),
            count("stnid").alias("rows_with_stnid"),
        )
        expected_df = (
            build_verification_report(verified_df)
            .filter("loaded")
            .groupBy("bundle", _dataset_from_file_name().alias("dataset"))
            .agg(
                count_distinct("file_name").alias("n_files"),
                null_to_zero(F.sum("expected_lines")).alias("expected_rows"),
            )
        )
        counts_df = expected_df.join(actual_df, ["bundle", "dataset"], "left").fillna(0)
        return counts_df.withColumn(
            "counts_match", col("n_rows") == col("expected_rows")
        )
