"""Attributes derived from a facility's Korean name and its code."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, when

# Keywords in facility and gauge names: dam, weir, regulating pond, estuary barrage, test.
DAM_KEYWORD = "댐"
WEIR_KEYWORD = "보"
POND_KEYWORD = "조정지"
BARRAGE_KEYWORD = "하굿둑"
TEST_KEYWORD = "시험"

# Leading digits of a dam code that identify the five major river basins.
BASIN_DIGITS = ("1", "2", "3", "4", "5")

# Weirs and barrages pass floods through, so their levels do not indicate flood risk.
STORAGE_FACILITY_KINDS = ("dam", "pond")


def facility_kind(name: Column) -> Column:
    """Classify a facility by name as ``weir``, ``pond``, ``barrage`` or, by default, ``dam``."""
    return (
        when(name.endswith(WEIR_KEYWORD), "weir")
        .when(name.contains(POND_KEYWORD), "pond")
        .when(name.contains(BARRAGE_KEYWORD), "barrage")
        .otherwise("dam")
    )


def match_key(name: Column) -> Column:
    """Normalize a name for matching: remove parenthesized text, the dam keyword and whitespace."""
    return regexp_replace(name, rf"\([^)]*\)|{DAM_KEYWORD}|\p{{IsWhite_Space}}", "")


def basin(damcode: Column) -> Column:
    """Return the digit that identifies the dam's river basin, or ``other``."""
    digit = substring(damcode, 1, 1)
    return when(digit.isin(*BASIN_DIGITS), digit).otherwise("other")
