"""Interpolate piecewise linear curves stored as pairs of array columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.values import prevent_filter_pushdown

# Step sizes of the binary search for a segment, and the maximum curve size they support.
_BINARY_SEARCH_STEPS = (32, 16, 8, 4, 2, 1)
MAX_CURVE_POINTS = sum(_BINARY_SEARCH_STEPS) + 2


@dataclass(frozen=True)
class Curve:
    """A piecewise linear curve in the array columns ``xs`` and ``ys``, sorted ascending by ``xs``.

    Lookups use the first segment that ends at or after ``x``, falling back to the last, so the
    curve extrapolates beyond both ends. A zero-width segment is treated as one unit wide, and
    distances up to ``slack`` as zero. Positions, segment indices and results are SQL expressions.
    """

    xs: str
    ys: str
    slack: float = 0.0

    def with_segment(self, df: DataFrame, output_col: str, x: str) -> DataFrame:
        """Add the segment index for ``x``. Each binary search step is a codegen projection."""
        df = df.selectExpr("*", f"{x} - {self.slack} AS _sought", "0 AS _segment")
        for stride in _BINARY_SEARCH_STEPS:
            step = f"if(get({self.xs}, _segment + {stride}) < _sought, {stride}, 0)"
            df = df.withColumn("_segment", expr(f"_segment + {step}"))
        segment_index = expr(f"least(_segment, size({self.xs}) - 2)")
        return df.withColumn(output_col, prevent_filter_pushdown(segment_index)).drop(
            "_sought", "_segment"
        )

    def slope(self, segment: str) -> str:
        """Return SQL for the slope of a segment."""
        width = f"get({self.xs}, {segment} + 1) - get({self.xs}, {segment})"
        rise = f"get({self.ys}, {segment} + 1) - get({self.ys}, {segment})"
        return f"(({rise}) / if({width} > {self.slack}, {width}, 1))"

    def value(self, segment: str, x: str) -> str:
        """Return SQL for the interpolated value at ``x``, given its segment index."""
        distance = f"{x} - get({self.xs}, {segment})"
        return f"(get({self.ys}, {segment}) + ({distance}) * {self.slope(segment)})"

    def value_between(self, first: str, last: str, x: str) -> str:
        """Return SQL for the value at ``x``, searching only segments ``first`` through ``last``."""
        return f"""aggregate(
            slice({self.xs}, {first} + 2, {last} - ({first})),
            {first},
            (segment, corner) -> segment + int(corner < {x} - {self.slack}),
            segment -> {self.value("segment", x)}
        )"""
