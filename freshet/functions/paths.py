"""SQL expression builders for short arrays of hourly values.

Spark interprets lambdas element by element, which is many times slower than generated code, so
fixed-length arrays that every row needs are unrolled. Building them as SQL strings sends their
hundreds of operations to Spark in one call.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise


def array_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def interpolate_hourly_sql(knots: Mapping[int, str]) -> str:
    """Build SQL for hourly linear interpolation between knots, excluding the first knot."""
    return array_sql(
        (
            y1
            if hour == end
            else f"{y0} + ({y1} - {y0}) * ({hour - start} / {end - start})"
        )
        for (start, y0), (end, y1) in pairwise(knots.items())
        for hour in range(start + 1, end + 1)
    )


def cumulative_sums_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array of the cumulative sums of the expressions."""
    return array_sql(accumulate(exprs, "{} + ({})".format))


def first_matching_hour_sql(array_expr: str, comparison: str) -> str:
    """Build SQL for the 1-based index of the first value matching e.g. ``> 5``; null if none."""
    return f"array_min(transform({array_expr}, (value, i) -> if(value {comparison}, i + 1, null)))"
