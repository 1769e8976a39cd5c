"""Reconcile expected files with downloaded files and report on their quality and progress."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_date,
    octet_length,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from freshet.functions.values import null_to_false, null_to_zero
from freshet.operators.call_log import (
    DAILY_CALL_LIMIT,
    dataset_from_op,
    compute_quota_usage,
)
from freshet.operators.ingest_log import FILE_KEYS
from freshet.operators.ranking import top_n_per_group, with_row_number
from freshet.operators.skew import with_group_aggregate
from freshet.operators.tables import (
    create_label_df,
    alias_columns,
    explode_records,
    union_by_name,
    union_with_labels,
)
from freshet.sources import datasets
from freshet.sources.datasets import DATASET_NAMES, Dataset

MAX_EXAMPLE_FILES = 5


def with_file_keys(dataset: Dataset, raw: DataFrame) -> DataFrame:
    """Add the ``dataset`` and ``file_name`` that each raw row belongs to."""
    return raw.withColumns(
        {"dataset": lit(dataset.name), "file_name": dataset.file_name()}
    )


def is_edge_row() -> Column:
    """Return whether a gauge row is at 24:00 on its file's last day, which the API often omits."""
    return null_to_false(col("obsrdt") == concat("q_to", lit(" 24:00")))


def split_first_downloads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with their file's earliest ``fetched_at`` and all later ones."""
    with_first_fetch = with_group_aggregate(
        df, FILE_KEYS, "first_fetched_at", F.min("fetched_at")
    )
    is_first = col("fetched_at").eqNullSafe(col("first_fetched_at"))
    return with_first_fetch.filter(is_first).select(
        df.columns
    ), with_first_fetch.filter(~is_first).select(df.columns)


def list_expected_files(
    dam_codes: DataFrame,
    gauges: DataFrame,
    stations: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """List one file per series and year, excluding test rain gauges but not test level gauges.

    ``first_year`` and ``last_year`` default to each dataset's own year range.
    """

    def year_range(dataset: Dataset) -> Column:
        first = first_year or dataset.years[0]
        last = last_year or dataset.years[-1]
        if first > last:
            raise ValueError(
                f"the years of {dataset.name} would run from {first} to {last}"
            )
        return sequence(lit(first), lit(last))

    dams = dam_codes.select(col("damcode").alias("series"))
    gauge_key = concat_ws("_", "damcode", "stn").alias("series")
    series_by_dataset = {
        datasets.DAM_HOURLY: dams,
        datasets.DAM_DAILY: dams,
        datasets.RAIN_HOURLY: gauges.filter("kind = 'rain' AND NOT is_test").select(
            gauge_key
        ),
        datasets.LEVEL_HOURLY: gauges.filter("kind = 'level'").select(gauge_key),
        datasets.WEATHER_HOURLY: stations.select(col("stnid").alias("series")),
    }
    series_years = {
        dataset.name: df.withColumn("year", explode(year_range(dataset)))
        for dataset, df in series_by_dataset.items()
    }
    file_name = concat_ws("_", "series", "year").alias("file_name")
    return (
        union_with_labels("dataset", series_years)
        .select("dataset", file_name, "year")
        .distinct()
    )


def _summarize_stored_files(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the rows and distinct downloads of each file in the raw tables."""
    df = union_by_name(
        with_file_keys(dataset, table).select(*FILE_KEYS, "fetched_at")
        for dataset, table in raw_tables.items()
    )
    return df.groupBy(*FILE_KEYS).agg(
        count("*").alias("stored_rows"), count_distinct("fetched_at").alias("downloads")
    )


def _get_logged_files(ingest_log: DataFrame) -> DataFrame:
    return ingest_log.filter("n_rows IS NOT NULL").select(*FILE_KEYS).distinct()


def _with_queue_position(missing_files: DataFrame) -> DataFrame:
    return with_row_number(
        missing_files, "queue_pos", [desc("year"), "file_name"], ["dataset"]
    )


def build_download_queue(
    expected: DataFrame, raw_tables: Mapping[Dataset, DataFrame], ingest_log: DataFrame
) -> DataFrame:
    """Queue the expected files that have no stored rows and no logged save, latest year first."""
    existing_files = union_by_name(
        [
            _summarize_stored_files(raw_tables).select(*FILE_KEYS),
            _get_logged_files(ingest_log),
        ]
    )
    return _with_queue_position(expected.join(existing_files, FILE_KEYS, "left_anti"))


def reconcile_row_counts(
    raw_tables: Mapping[Dataset, DataFrame], file_states: DataFrame
) -> DataFrame:
    """Compare the logged and stored row counts of each file."""
    logged = col("logged_rows")
    stored = col("stored_rows")
    verdict = (
        when(logged.isNull(), "unlogged")
        .when(stored == logged, "equal")
        .when(stored < logged, "short")
        .otherwise("extra")
    )
    return (
        file_states.select(*FILE_KEYS, col("n_rows").alias("logged_rows"))
        .join(_summarize_stored_files(raw_tables), FILE_KEYS, "full")
        .fillna(0, ["stored_rows", "downloads"])
        .withColumn("verdict", verdict)
    )


def check_expected_files(
    expected: DataFrame, raw_tables: Mapping[Dataset, DataFrame], ingest_log: DataFrame
) -> DataFrame:
    """Size each expected file and flag missing files, duplicate times and absent 24:00 end rows."""

    def select_audit_columns(dataset: Dataset) -> DataFrame:
        is_gauge = dataset in datasets.GAUGE_DATASETS
        return with_file_keys(dataset, raw_tables[dataset]).select(
            *FILE_KEYS,
            col(dataset.time_column).alias("time"),
            (is_edge_row() if is_gauge else lit(True)).alias("has_edge"),
            (octet_length(to_json(struct(*dataset.text_columns))) + 1).alias("n_bytes"),
        )

    shared_aggs = bool_or("has_edge").alias("has_edge"), F.sum("n_bytes").alias(
        "n_bytes"
    )
    file_stats = (
        union_by_name(map(select_audit_columns, raw_tables))
        .groupBy(*FILE_KEYS, "time")
        .agg(count("*").alias("copies"), *shared_aggs)
        .groupBy(*FILE_KEYS)
        .agg(
            F.sum("copies").alias("n_rows"),
            bool_or((col("copies") > 1) & col("time").isNotNull()).alias("repeats"),
            *shared_aggs,
        )
    )
    logged_files = _get_logged_files(ingest_log).withColumn("saved", lit(True))
    joined = expected.join(file_stats, FILE_KEYS, "left").join(
        logged_files, FILE_KEYS, "left"
    )
    return joined.select(
        *FILE_KEYS,
        "year",
        null_to_zero("n_rows").alias("n_rows"),
        null_to_zero("n_bytes").alias("n_bytes"),
        (col("n_rows").isNull() & col("saved").isNull()).alias("missing"),
        null_to_false(col("repeats")).alias("dup"),
        null_to_false(~col("has_edge")).alias("no_edge"),
    )


def build_requests(file_checks: DataFrame, end_date: date) -> DataFrame:
    """Build a request per file from ``check_expected_files``, with a queue position if missing."""

    def lookup_dataset_attribute(attribute: str) -> Column:
        pairs = (
            (dataset.name, getattr(dataset, attribute)) for dataset in datasets.DATASETS
        )
        return create_map(*(lit(value) for pair in pairs for value in pair))[
            col("dataset")
        ]

    return union_by_name(
        [
            _with_queue_position(file_checks.filter("missing")),
            file_checks.filter("NOT missing"),
        ]
    ).select(
        *FILE_KEYS,
        "year",
        lookup_dataset_attribute("operation").alias("op"),
        make_date("year", lit(1), lit(1)).alias("date_from"),
        least(make_date("year", lit(12), lit(31)), lit(end_date)).alias("date_to"),
        lookup_dataset_attribute("page_size").alias("page_size"),
        (~col("missing")).alias("present"),
        "n_rows",
        "n_bytes",
        "queue_pos",
    )


def with_megabytes(report: DataFrame, file_checks: DataFrame) -> DataFrame:
    """Add ``mb`` to a per-dataset report: the size of its files as JSON Lines, in decimal MB."""
    sizes = file_checks.groupBy("dataset").agg((F.sum("n_bytes") / 1e6).alias("mb"))
    return report.join(sizes, "dataset", "left").fillna(0, ["mb"])


def _examples(file_checks: DataFrame, issues: tuple[str, ...]) -> DataFrame:
    exploded_issues = explode_records(
        {"flaw": lit(issue), "applies": col(issue)} for issue in issues
    )
    flagged_files = file_checks.select(*FILE_KEYS, exploded_issues).filter("applies")
    examples = top_n_per_group(
        flagged_files, ["dataset", "flaw"], ["file_name"], MAX_EXAMPLE_FILES
    )
    file_names = {
        issue: when(col("flaw") == issue, col("file_name")) for issue in issues
    }
    return examples.groupBy("dataset").agg(
        *(
            sort_array(collect_list(name)).alias(f"{issue}_examples")
            for issue, name in file_names.items()
        )
    )


def build_audit_report(file_checks: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Summarize ``check_expected_files`` per dataset, with a few example files for each issue."""
    is_present = ~col("missing")
    counts = {
        "expected": count("*"),
        "have": count_if(is_present),
        "missing": count_if("missing"),
        "empty_files": count_if(is_present & (col("n_rows") == 0)),
        "n_rows": F.sum("n_rows"),
        "dup_files": count_if("dup"),
        "no_edge_files": count_if("no_edge"),
    }
    incomplete_saves = ingest_log.filter(~col("is_complete")).groupBy("dataset")
    examples = _examples(file_checks, ("missing", "dup", "no_edge"))
    return (
        create_label_df(ingest_log.sparkSession, "dataset", DATASET_NAMES)
        .join(
            file_checks.groupBy("dataset").agg(*alias_columns(counts)),
            "dataset",
            "left",
        )
        .join(
            incomplete_saves.agg(count_distinct("file_name").alias("incomplete")),
            "dataset",
            "left",
        )
        .join(examples, "dataset", "left")
        .fillna(0)
        .withColumns({name: coalesce(name, array()) for name in examples.columns[1:]})
    )


def compute_progress(
    expected: DataFrame,
    file_states: DataFrame,
    calls: DataFrame,
    limit: int = DAILY_CALL_LIMIT,
) -> DataFrame:
    """Compute download progress per dataset and the days remaining under the daily call limit."""
    today, n_keys = calls.agg(
        F.max("logged_at").cast("date"), count_distinct("key_no")
    ).first()
    today = lit(today).cast("date")
    daily_quota = lit(n_keys * limit).cast("bigint")
    usage_today = (
        compute_quota_usage(calls, limit)
        .filter(col("call_date") == today)
        .groupBy(dataset_from_op().alias("dataset"))
        .agg(F.sum(least("used", lit(limit))).alias("spent"))
    )
    saved_stats = (
        file_states.filter("saves > 0")
        .groupBy("dataset")
        .agg(
            count("*").alias("have"),
            F.sum("n_rows").alias("n_rows"),
            count_if("incomplete").alias("incomplete"),
            avg("n_pages").alias("avg_pages"),
        )
    )
    calls_left = greatest(col("expected") - col("have"), lit(0)) * col("avg_pages")
    calls_after_today = greatest(col("calls_left") - col("left_today"), lit(0.0))
    per_dataset = (
        create_label_df(calls.sparkSession, "dataset", DATASET_NAMES)
        .join(
            expected.groupBy("dataset").agg(count("*").alias("expected")),
            "dataset",
            "left",
        )
        .join(saved_stats, "dataset", "left")
        .join(usage_today, "dataset", "left")
        .fillna({"avg_pages": 1.0})
        .fillna(0)
        .withColumns(
            {"calls_left": calls_left, "left_today": daily_quota - col("spent")}
        )
        .withColumn("days_left", ceil(try_divide(calls_after_today, daily_quota)))
        .drop("spent")
    )
    is_done = bool_and(col("have") >= col("expected"))
    overall = per_dataset.agg(
        collect_list(struct(*per_dataset.columns)).alias("five_datasets"),
        date_add(today, F.max("days_left").cast("int")).alias("eta"),
        when(is_done, "done").otherwise("running").alias("run_state"),
    )
    return overall.select(inline("five_datasets"), "eta", "run_state")


def compute_progress_by_year(expected: DataFrame, file_states: DataFrame) -> DataFrame:
    """Compute percent completion per dataset and year, counting an incomplete file as half."""
    files = expected.join(file_states.filter("saves > 0"), FILE_KEYS, "left")
    yearly_counts = files.groupBy("dataset", "year").agg(
        count("*").alias("expected"),
        count_if(~col("incomplete")).alias("complete"),
        count_if("incomplete").alias("incomplete"),
    )
    total = col("expected")
    complete = col("complete")
    incomplete = col("incomplete")
    state = when(complete == total, "done").when(complete + incomplete > 0, "running")
    return yearly_counts.withColumns(
        {
            "done_pct": floor((100 * complete + 50 * incomplete) / total).cast("int"),
            "state": state.otherwise("waiting"),
        }
    )
