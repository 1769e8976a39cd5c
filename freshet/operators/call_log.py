"""Compute failure statistics and quota usage from the API call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    struct,
    try_element_at,
    when,
)

from freshet.operators.ranking import compute_exact_medians
from freshet.sources.datasets import DATASETS

# Daily call quota per API key and operation, and the calls needed to start another file.
DAILY_CALL_LIMIT = 10_000
CALLS_PER_FILE_RESERVE = 75

# Errors that block an API key for the rest of the day. The more severe one sorts last as a string.
BLOCKING_PROBLEMS = ("quota_exceeded", "unauthorized")
HTTP_TOO_MANY_REQUESTS = 429


def dataset_from_op() -> Column:
    """Map a call's ``op`` to its dataset name; all other operations fetch metadata (``meta``)."""
    map_entries = (
        lit(value)
        for dataset in DATASETS
        for value in (dataset.operation, dataset.name)
    )
    return coalesce(try_element_at(create_map(*map_entries), col("op")), lit("meta"))


def compute_call_stats(calls: DataFrame) -> DataFrame:
    """Compute call, retry and failure counts and the upper median duration per dataset."""
    problem = col("problem")
    result = (
        when(col("n_rows").isNotNull(), "ok_calls")
        .when(col("http_status") == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(problem == "empty_body", "empty_body")
        .when(problem == "URLError", "network_errors")
        .otherwise("other_failures")
    )
    failure_types = ("rate_limited", "empty_body", "network_errors", "other_failures")
    labelled = calls.withColumns({"dataset": dataset_from_op(), "result": result})
    counts = labelled.groupBy("dataset").agg(
        count("*").alias("calls"),
        count("n_rows").alias("ok_calls"),
        count_if(col("attempt") > 1).alias("retries"),
        *(count_if(col("result") == name).alias(name) for name in failure_types),
    )
    durations = compute_exact_medians(labelled, ["dataset"], "sec")
    return counts.join(
        durations.select("dataset", col("upper_median").alias("median_sec")), "dataset"
    )


def compute_quota_usage(calls: DataFrame, limit: int = DAILY_CALL_LIMIT) -> DataFrame:
    """Compute used and remaining calls and any blocking error per API key, operation and day."""
    blocking_error = when(
        col("problem").isin(*BLOCKING_PROBLEMS), struct("logged_at", "problem")
    )
    daily_usage = calls.groupBy(
        "key_no", "op", col("logged_at").cast("date").alias("call_date")
    ).agg(count("*").alias("used"), F.max(blocking_error)["problem"].alias("blocked"))
    remaining = when(col("blocked").isNull(), limit - col("used"))
    return daily_usage.withColumn("calls_left", greatest(remaining, lit(0))).withColumn(
        "may_start", col("calls_left") >= CALLS_PER_FILE_RESERVE
    )
