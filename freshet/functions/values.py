"""General-purpose column expressions shared by many operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    covar_pop,
    explode,
    expr,
    get,
    lit,
    max_by,
    shiftright,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean condition."""
    return coalesce(condition, lit(False))


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is positive, else null."""
    return when(col(col_name) > 0, col(col_name))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0 in a count or sum."""
    return coalesce(value, lit(0))


def percent(part: Column, total: Column | int, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up."""
    return F.round(part * 100 / total, decimals)


def discrete_quantile(expression: str, fraction: float) -> Column:
    """Aggregate: the ceil(fraction * n)-th smallest of a SQL expression's n non-null values."""
    return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {expression})")


def value_at_max(result: Column | str, order_by: Column) -> Column:
    """Aggregate: ``result`` at the largest non-null ``order_by``, earliest ``hidx`` on ties."""
    return max_by(result, when(order_by.isNotNull(), struct(order_by, -col("hidx"))))


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: Pearson's r of two non-null columns; null, not an error, if either is constant."""
    return try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))


def array_median(values: Column) -> Column:
    """Return the interpolated median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def clamp(value: Column, low: float, high: float | None = None) -> Column:
    """Clamp the value to the given bounds. Unlike ``greatest``, this preserves nulls."""
    clamped = when(value < low, low)
    return (clamped if high is None else clamped.when(value > high, high)).otherwise(
        value
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the column's expression, however
    expensive it is. Pushdown stops at a generator, so the value is emitted through ``explode``.
    """
    return explode(array(value))
