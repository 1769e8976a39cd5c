"""The five observation datasets and the declared schemas of all archive tables.

Observation columns remain strings until cleaning: a number such as ``1,857.835`` would silently
become null under a numeric type.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring

HOURLY_YEARS = range(2020, 2026)
DAILY_YEARS = range(2006, 2026)


@dataclass(frozen=True)
class Dataset:
    """Definition of an observation dataset, downloaded as one file per series and year."""

    name: str
    operation: str
    page_size: int
    series: tuple[str, ...]
    time_column: str
    main_measure: str
    fields: tuple[str, ...]
    years: range = HOURLY_YEARS

    @property
    def raw_table(self) -> str:
        """The name of the dataset's raw table in an archive."""
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        """The name of the dataset's cleaned table in a warehouse."""
        return f"clean_{self.name}"

    @property
    def text_columns(self) -> tuple[str, ...]:
        """The raw string columns: request parameters followed by response fields."""
        return (*self.series, "q_from", "q_to", self.time_column, *self.fields)

    def file_name(self) -> Column:
        """Build a raw row's source file name: its series codes and year, joined by ``_``."""
        return concat_ws("_", *self.series, substring("q_from", 1, 4))


# Operation and field names match those of the upstream observation APIs.
DAM_HOURLY = Dataset(
    name="dam_hourly",
    operation="hourlist",
    page_size=400,
    series=("q_damcode",),
    time_column="obsrdt",
    main_measure="inflowqy",
    fields=("inflowqy", "totdcwtrqy", "rsvwtqy", "rsvwtrt", "lowlevel", "rf"),
)
DAM_DAILY = Dataset(
    name="dam_daily",
    operation="delist",
    page_size=400,
    series=("q_damcode",),
    time_column="obsryymtde",
    main_measure="inflowqy",
    fields=("inflowqy", "totdcwtrqy", "rsvwtqy", "rsvwtrt", "lowlevel", "prcptqy"),
    years=DAILY_YEARS,
)
RAIN_HOURLY = Dataset(
    name="rain_hourly",
    operation="hourrflist",
    page_size=500,
    series=("q_damcode", "q_stn"),
    time_column="obsrdt",
    main_measure="hourrf",
    fields=("hourrf", "acmtlrf", "row_no"),
)
LEVEL_HOURLY = Dataset(
    name="level_hourly",
    operation="hourwallist",
    page_size=500,
    series=("q_damcode", "q_stn"),
    time_column="obsrdt",
    main_measure="hourwal",
    fields=("hourwal", "flux", "row_no"),
)
WEATHER_HOURLY = Dataset(
    name="weather_hourly",
    operation="getWthrDataList",
    page_size=999,
    series=("q_stn",),
    time_column="tm",
    main_measure="ta",
    fields=tuple("""
        rnum stnid stnnm ta taqcflg rn rnqcflg ws wsqcflg wd wdqcflg hm hmqcflg pv td pa paqcflg
        ps psqcflg ss ssqcflg icsr dsnw hr3fhsc dc10tca dc10lmcsca clfmabbrcd lcsch vs gndsttcd
        dmstmtphno ts tsqcflg m005te m01te m02te m03te
        """.split()),
)

DAM_DATASETS = (DAM_HOURLY, DAM_DAILY)
GAUGE_DATASETS = (RAIN_HOURLY, LEVEL_HOURLY)
DATASETS = (*DAM_DATASETS, *GAUGE_DATASETS, WEATHER_HOURLY)
DATASET_NAMES = [dataset.name for dataset in DATASETS]
TIME_COLUMNS = tuple(dict.fromkeys(dataset.time_column for dataset in DATASETS))
# Maps column names to their keys in the delivered JSON, where the two differ.
JSON_KEYS = {"row_no": "no"}

SPEC_FIELDS = tuple("""
    damnm damdgr damfom dgrar hg lt vl nrmltal planfwal ordtmfwal floodselmttwal wollyupvlal
    lowlevel totrsvwtcpcty validrsvwtcpcty floodadjstcpcty fyeruswtrsuplyplanqy rsvwtar strwrkde
    competde
    """.split())


def text_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{column}` string" for column in columns)


SCHEMAS = {
    **{
        dataset.raw_table: f"{text_schema(*dataset.text_columns)}, fetched_at timestamp_ntz"
        for dataset in DATASETS
    },
    "dam_codes": "damcode string, damnm string, lat double, lon double",
    "dam_specs": f"spec_no bigint, {text_schema(*SPEC_FIELDS)}",
    "gauge_catalog": """
        q_damcode string,
        rain_gauges array<struct<excllncobsrvtcode: string, obsrvtnm: string>>,
        level_gauges array<struct<walobsrvtcode: string, obsrvtnm: string>>
    """,
    "weather_stations": "stnid string, stnnm string, seen string, lat double, lon double",
    "ingest_log": """
        log_no bigint, logged_at timestamp_ntz, dataset string, file_name string, n_rows bigint,
        n_total bigint, n_pages int, key_no bigint, is_complete boolean, edge_added int
    """,
    "call_log": """
        logged_at timestamp_ntz, key_no bigint, op string,
        params struct<
            damcode: string, stn: string, date_from: string, date_to: string,
            page_no: int, page_size: int
        >,
        http_status int, sec double, attempt int, n_rows bigint, n_total bigint, problem string
    """,
    "landing_files": "file_path string, modified_at timestamp_ntz, payload binary",
}
