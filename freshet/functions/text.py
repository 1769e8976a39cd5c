"""Parsing of numeric and empty strings from the observation services."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exists, lit, nanvl, replace, when

from freshet.functions.values import null_to_false

# Allows only the characters of a decimal number, with at least one digit. The cast validates their
# order; this rejects other input a cast would accept, such as "1d", "0x1p3", "NaN" or a leading tab.
_DECIMAL_PATTERN = r"\A[ ,.+-]*+[0-9][0-9 ,.eE+-]*+\z"


def number(text: Column) -> Column:
    """Parse a finite decimal, ignoring commas and surrounding spaces; anything else is null."""
    cleaned = when(text.rlike(_DECIMAL_PATTERN), replace(text, lit(",")))
    # Modulo infinity preserves finite values and turns overflowed ones into NaN. Unlike a
    # comparison, it references the value only once, so the text is parsed once.
    return nanvl(cleaned.try_cast("double") % math.inf, lit(None))


def has_comma(*cols: Column | str) -> Column:
    """Return whether any of the columns contains a comma; never null.

    The lambda makes Spark's codegen split the enclosing projection into many small methods. The
    JVM compiles those far sooner than one method that parses a whole row, and they run as fast.
    """
    return null_to_false(exists(array(*cols), lambda text: text.contains(",")))


def is_null_or_empty(text: Column) -> Column:
    """Return whether the text is null or empty. Whitespace-only text is not empty."""
    return coalesce(text, lit("")) == ""
