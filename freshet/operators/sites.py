"""Reference tables for facilities and gauges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit

from freshet.functions import facilities
from freshet.functions.text import number
from freshet.functions.values import null_to_false
from freshet.operators.series import deduplicate
from freshet.operators.tables import union_with_labels

# Gauge kind -> (array column in the catalog, struct field that holds the station code).
GAUGE_CATALOG_FIELDS = {
    "rain": ("rain_gauges", "excllncobsrvtcode"),
    "level": ("level_gauges", "walobsrvtcode"),
}

# Output column -> source field in the dam specifications.
SPEC_SIZE_COLUMNS = {
    "basin_km2": "dgrar",
    "height_m": "hg",
    "capacity": "totrsvwtcpcty",
}
SPEC_LEVEL_COLUMNS = {
    "crest_m": "nrmltal",
    "plan_m": "planfwal",
    "normal_m": "ordtmfwal",
    "limit_m": "floodselmttwal",
    "low_m": "lowlevel",
}


def _entries(catalog: DataFrame, kind: str) -> DataFrame:
    array_column, code_field = GAUGE_CATALOG_FIELDS[kind]
    exploded = catalog.select(col("q_damcode").alias("damcode"), inline(array_column))
    return exploded.select("damcode", col(code_field).alias("stn"), "obsrvtnm").filter(
        "stn IS NOT NULL"
    )


def find_test_gauges(catalog: DataFrame, kind: str) -> DataFrame:
    """Return the station codes (``stn``) of this kind that any dam lists with a test gauge name."""
    test_entries = _entries(catalog, kind).filter(
        col("obsrvtnm").contains(facilities.TEST_KEYWORD)
    )
    return test_entries.select("stn").distinct()


def build_gauge_links(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog to one row per kind, dam and gauge."""

    def build_links(kind: str) -> DataFrame:
        grouped = _entries(catalog, kind).groupBy("damcode", "stn")
        test_gauges = find_test_gauges(catalog, kind).withColumn("is_test", lit(True))
        return (
            grouped.agg(F.min("obsrvtnm").alias("gauge_name"))
            .join(test_gauges, "stn", "left")
            .select(
                "damcode",
                "stn",
                "gauge_name",
                null_to_false(col("is_test")).alias("is_test"),
            )
        )

    return union_with_labels(
        "kind", {kind: build_links(kind) for kind in GAUGE_CATALOG_FIELDS}
    )


def build_dam_directory(dam_codes: DataFrame, specs: DataFrame) -> DataFrame:
    """Return every facility with its kind, basin and specifications.

    Specs have no dam code, so the join key is the name. Duplicates resolve to the highest ``spec_no``.
    """
    name_key = facilities.match_key(col("damnm")).alias("name_key")
    spec_columns = {**SPEC_SIZE_COLUMNS, **SPEC_LEVEL_COLUMNS}
    parsed_specs = specs.filter("damnm IS NOT NULL").select(
        name_key,
        "spec_no",
        col("damdgr").alias("river"),
        *(number(col(field)).alias(name) for name, field in spec_columns.items()),
    )
    kind = facilities.facility_kind(col("damnm"))
    dams = dam_codes.select(
        name_key,
        "damcode",
        "damnm",
        kind.alias("kind"),
        kind.isin(*facilities.STORAGE_FACILITY_KINDS).alias("judgeable"),
        facilities.basin(col("damcode")).alias("basin"),
    )
    latest_specs = deduplicate(parsed_specs, ["name_key"], [desc("spec_no")])
    return dams.join(latest_specs, "name_key", "left").drop("name_key")
