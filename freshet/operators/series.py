"""Windows and transformations for hourly time series, keyed by series codes and ``hidx``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, lit, sequence, when

from freshet.functions import clock


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by hour index."""
    return Window.partitionBy(*keys).orderBy("hidx")


def trailing_rows_window(hours: int, *keys: str) -> WindowSpec:
    """Return a row-based trailing window including the current hour, for series without gaps."""
    return series_window(*keys).rowsBetween(1 - hours, 0)


def trailing_range_window(hours: int, *keys: str) -> WindowSpec:
    """Return a range-based trailing window including the current hour, for series with gaps."""
    return series_window(*keys).rangeBetween(1 - hours, 0)


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return series_window(*keys).rowsBetween(Window.unboundedPreceding, 0)


def full_series_window(*keys: str) -> WindowSpec:
    """Return a window over the whole series, ordered so it shares a pass with the windows above."""
    return series_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def convert_hour_indexes(df: DataFrame) -> DataFrame:
    """Replace each ``*hidx`` column with a ``*ts`` timestamp column, preserving column order."""
    columns = [
        (
            clock.hidx_to_timestamp(name).alias(name.replace("hidx", "ts"))
            if name.endswith("hidx")
            else name
        )
        for name in df.columns
    ]
    return df.select(columns)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``.

    Spark applies the limit within each task before the shuffle, so even a heavily duplicated
    key shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def fill_missing_hours(
    series: DataFrame,
    keys: Sequence[str],
    first_hidx: Column | None = None,
    last_hidx: Column | None = None,
) -> DataFrame:
    """Add a row for each missing hour of each series, with ``is_gap`` set and null values.

    The range is ``first_hidx`` to ``last_hidx``, defaulting to the bounds of the series. Each row
    is exploded into the hours up to the next row, which avoids joining a calendar table.
    """
    hidx, window = col("hidx"), series_window(*keys)
    start = hidx
    if first_hidx is not None:
        start = when(lag(hidx).over(window).isNull(), first_hidx).otherwise(hidx)
    stop = coalesce(
        lead(hidx).over(window) - 1, hidx if last_hidx is None else last_hidx
    )
    spans = series.withColumns({"_start": start, "_stop": stop})
    exploded = spans.withColumn("_hour", explode(sequence("_start", "_stop", lit(1))))
    is_observed = col("_hour") == hidx
    value_columns = [name for name in series.columns if name not in (*keys, "hidx")]
    return exploded.select(
        *keys,
        col("_hour").alias("hidx"),
        (~is_observed).alias("is_gap"),
        *(when(is_observed, col(name)).alias(name) for name in value_columns),
    )


def label_runs(df: DataFrame, key: str, continues_run: Column) -> DataFrame:
    """Add ``start_hidx``, the first hour of the run that each row belongs to.

    A row starts a new run unless ``continues_run`` is true. The condition may reference earlier rows.
    """
    run_starts = df.withColumn(
        "start_hidx", when(continues_run, None).otherwise(col("hidx"))
    )
    return run_starts.withColumn(
        "start_hidx", F.max("start_hidx").over(cumulative_window(key))
    )


def sessionize(df: DataFrame, key: str, max_step: int) -> DataFrame:
    """Add ``start_hidx`` for sessions of consecutive rows at most ``max_step`` hours apart."""
    step = col("hidx") - lag("hidx").over(series_window(key))
    return label_runs(df, key, step <= max_step)
