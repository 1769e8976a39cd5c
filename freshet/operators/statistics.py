"""Rank tests: Spearman's correlation across dams and Kendall's trend across years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_sort,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from freshet.functions.significance import correlation_p_value, kendall_p_value
from freshet.functions.values import array_median, clamp, safe_corr
from freshet.operators.ranking import compute_value_rank_ranges

SIGNIFICANCE_LEVEL = 0.05


def compute_rank_correlation(
    pairs: DataFrame, group_col: str, x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's ``rho`` and its ``p_value`` over each group's ``n`` non-null pairs."""
    unpivoted = pairs.unpivot(group_col, [x_col, y_col], "axis", "value")
    rank_ranges = compute_value_rank_ranges(unpivoted, [group_col, "axis"], "value")
    ranked = pairs
    for axis in (x_col, y_col):
        average_ranks = rank_ranges.filter(col("axis") == axis).select(
            group_col,
            col("value").alias(axis),
            ((col("first") + col("last")) / 2).alias(f"{axis}_rank"),
        )
        ranked = ranked.join(average_ranks, [group_col, axis])
    rho = clamp(safe_corr(f"{x_col}_rank", f"{y_col}_rank"), -1.0, 1.0)
    correlations = ranked.groupBy(group_col).agg(
        count("*").alias("n"), rho.alias("rho")
    )
    return correlations.withColumn("p_value", correlation_p_value(col("rho"), col("n")))


def compute_yearly_trends(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute Kendall's tau-b, its p-value, the Theil-Sen slope and the peak year per group.

    Each group has one row per year, so it is collected into a small array and its pairwise
    slopes are computed within a single row. Years with a null value are excluded.
    """
    point = when(
        col(value_col).isNotNull(), struct("year", col(value_col).alias("value"))
    )
    series = df.groupBy(group_col).agg(array_sort(collect_list(point)).alias("points"))
    points, n = col("points"), size("points")

    def compute_slopes(earlier: Column, index: Column) -> Column:
        return transform(
            F.slice(points, index + 2, n),
            lambda later: (later["value"] - earlier["value"])
            / (later["year"] - earlier["year"]),
        )

    def add_tie_correction(acc: Column, x: Column) -> Column:
        tie_count = size(F.filter(points, lambda other: other["value"] == x["value"]))
        return acc + (tie_count - 1) * (2 * tie_count + 5)

    slopes = col("slopes")
    pair_stats = series.withColumn(
        "slopes", sort_array(flatten(transform(points, compute_slopes)))
    ).withColumns(
        {
            "rising": size(F.filter(slopes, lambda slope: slope > 0)),
            "falling": size(F.filter(slopes, lambda slope: slope < 0)),
            "tie_term": aggregate(points, lit(0).cast("bigint"), add_tie_correction),
        }
    )
    concordant = col("rising")
    discordant = col("falling")
    tau = try_divide(
        concordant - discordant,
        sqrt(size(slopes).cast("double") * (concordant + discordant)),
    )
    max_position = array_position(points["value"], array_max(points["value"]))
    return pair_stats.select(
        group_col,
        n.cast("bigint").alias("n_years"),
        when(n >= 3, tau).alias("tau"),
        kendall_p_value(n, concordant, discordant, col("tie_term")).alias("p_value"),
        array_median(slopes).alias("slope_per_year"),
        get(points, max_position.cast("int") - 1)["year"].alias("top_year"),
    )


def classify_trend() -> Column:
    """Return ``up`` or ``down`` by the sign of ``tau`` if ``p_value`` is significant, else ``none``."""
    is_significant = col("p_value") < SIGNIFICANCE_LEVEL
    return (
        when(is_significant & (col("tau") > 0), "up")
        .when(is_significant & (col("tau") < 0), "down")
        .otherwise("none")
    )
