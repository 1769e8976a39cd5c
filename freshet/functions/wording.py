"""Plain-language formatting of figures for non-hydrologists. One m³ of water is one tonne."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, format_string, lit, when

GUIDE_LEVEL_LABELS = {
    "limit": "flood season limit",
    "normal": "normal full level",
    "plan": "design flood level",
}


def format_tonnes(cubic_metres: Column) -> Column:
    """An amount of water, such as ``under 1 t``, ``8,400 t`` or ``12.96 million t``."""
    return (
        when(cubic_metres >= 1e6, format_string("%,.2f million t", cubic_metres / 1e6))
        .when((cubic_metres > 0) & (cubic_metres < 1), "under 1 t")
        .when(cubic_metres.isNotNull(), format_string("%,.0f t", cubic_metres))
    )


def format_release_advice(
    is_sufficient: Column, rate: Column, volume: Column
) -> Column:
    """Format the recommended release action with its per-second rate and total volume."""
    action = when(is_sufficient, "keep releasing").otherwise("raise the release to")
    return format_string(
        "%s %s a second (%s in all)", action, format_tonnes(rate), format_tonnes(volume)
    )


def format_outlook(
    hours_to_plan: Column, hours_to_guide: Column, guide_kind: Column
) -> Column:
    """Describe the most severe threshold that the water level reaches, and when."""
    labels = create_map(
        *(lit(text) for pair in GUIDE_LEVEL_LABELS.items() for text in pair)
    )
    threshold = labels[when(hours_to_plan.isNotNull(), "plan").otherwise(guide_kind)]
    hours = coalesce(hours_to_plan, hours_to_guide)
    return (
        when(hours == 0, format_string("already at or above the %s", threshold))
        .when(hours > 0, format_string("reaches the %s in %d h", threshold, hours))
        .otherwise(format_string("stays under the %s", threshold))
    )
