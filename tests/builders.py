"""Builders for small test tables. All codes, names and readings are synthetic."""

import contextlib
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.functions.clock import EPOCH
from freshet.sources.datasets import SCHEMAS

HOUR = timedelta(hours=1)
JULY_START = datetime(2023, 7, 1)

# A synthetic dam whose level rises one metre per 100 m³/s of net inflow over an hour.
DEFAULT_PROFILE = {
    "damnm string": None,
    "kind string": "dam",
    "basin string": "1",
    "judgeable boolean": True,
    "low_m double": 50,
    "normal_m double": 95,
    "limit_m double": 90,
    "plan_m double": 100,
    "max_outflow double": 40,
    "curve_storage array<double>": [0, 18, 36],
    "curve_level array<double>": [0, 50, 100],
}


def make_fetched_at(day: int) -> datetime:
    return datetime(2026, 3, day)


def to_hour_index(timestamp: datetime) -> int:
    return (timestamp - datetime.fromisoformat(EPOCH)) // HOUR


def make_dam_row(
    timestamp: datetime, dam: str = "0100", day: int = 1, **fields: str | None
) -> dict:
    """Build a raw hourly dam row fetched on the given day of March."""
    request_params = {
        "q_damcode": dam,
        "q_from": f"{timestamp.year}-01-01",
        "q_to": f"{timestamp.year}-12-31",
    }
    return {
        **request_params,
        "obsrdt": f"{timestamp:%m-%d %H}시 ",
        "fetched_at": make_fetched_at(day),
        **fields,
    }


def make_gauge_row(
    timestamp: datetime,
    stn: str = "007",
    dam: str = "0100",
    day: int = 1,
    **fields: str | None,
) -> dict:
    """Build a raw rain or level row fetched on the given day of March."""
    return (
        make_dam_row(
            timestamp, dam, day, q_stn=stn, obsrdt=f"{timestamp:%Y-%m-%d %H:%M}"
        )
        | fields
    )


def _to_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(columns, row)) for row in rows)), schema
    )


def table(spark: SparkSession, name: str, records: Iterable[dict] = ()) -> DataFrame:
    """Build a DataFrame with the named archive table's schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], records), SCHEMAS[name])


def write_table(path: Path, name: str, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], records), path)


def write_archive(
    folder: Path, without: Sequence[str] = (), **tables: Iterable[dict]
) -> str:
    """Write an archive, skipping tables in ``without``; other unspecified tables are empty."""
    for name in SCHEMAS.keys() - without:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_hourly_df(
    spark: SparkSession, start: datetime = JULY_START, **series: Sequence[float | None]
) -> DataFrame:
    """Build consecutive hourly rows for dam ``0100``, with one column per series."""
    schema = ", ".join(
        ["damcode string", "hidx int", *(f"{name} double" for name in series)]
    )
    rows = (
        ("0100", to_hour_index(start) + i, *values)
        for i, values in enumerate(zip(*series.values()))
    )
    return make_df(spark, schema, rows)


def profiles(spark: SparkSession, dam_codes: Iterable[str]) -> DataFrame:
    """Build one ``DEFAULT_PROFILE`` row per dam code."""
    schema = ", ".join(["damcode string", *DEFAULT_PROFILE])
    return make_df(
        spark, schema, [(code, *DEFAULT_PROFILE.values()) for code in dam_codes]
    )


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def collect_column(df: DataFrame, column: str, order_by: str = "hidx") -> list:
    return [row[column] for row in collect_records(df, order_by)]


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Set the given ``spark.sql`` options inside a ``with`` block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(f"spark.sql.{key}")


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
