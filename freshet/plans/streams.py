"""Streaming jobs that incrementally update tables as readings and log records arrive.

Each job processes all data received since its last run with the same ``out`` and returns the
stored table. Input Parquet files are read from ``inbox``. If no inbox is given, the archive table
is streamed in ``batches`` micro-batches, which is how a new table is backfilled. The archive table
is first copied into files split by arrival time, unless ``in_place`` is set to stream it directly.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.functions.values import null_to_false
from freshet.operators import cleaning
from freshet.operators.series import convert_hour_indexes
from freshet.plans.study import Source, Study, open_output
from freshet.sources import datasets
from freshet.sources.workspace import materialize
from freshet.streaming import deliveries
from freshet.streaming.dams import DamReadingsSink, LiveBoardSink, StormSink
from freshet.streaming.gauges import LevelSink, RainSumSink
from freshet.streaming.ingest_status import IngestStatusSink

BACKFILL_BATCHES = 3

AnySink = TypeVar("AnySink", bound=deliveries.Sink)


def _run_stream(
    study: Study,
    table_name: str,
    sink_factory: Callable[[SparkSession, str], AnySink],
    root: str,
    inbox: str | None,
    batches: int,
    in_place: bool,
) -> AnySink:
    spark, archive = study.spark, study.archive
    if inbox:
        stream_df = deliveries.read_inbox_stream(spark, inbox, table_name)
    elif in_place:
        stream_df = deliveries.read_backfill_stream(
            spark, archive.path(table_name), table_name, batches
        )
    else:
        deliveries.copy_to_inbox(archive.table(table_name), f"{root}/inbox", batches)
        stream_df = deliveries.read_backfill_stream(
            spark, f"{root}/inbox", table_name, batches
        )
    sink = sink_factory(spark, root)
    deliveries.run_available_now(
        stream_df, sink, deliveries.get_checkpoint_path(spark, root)
    )
    return sink


def stream_clean_dam_hourly(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Clean incoming dam readings and deduplicate them to the best record per dam and hour."""
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_dam_hourly")
    table_name = datasets.DAM_HOURLY.raw_table
    sink = _run_stream(
        study, table_name, DamReadingsSink, root, inbox, batches, in_place
    )
    return convert_hour_indexes(sink.table.read()).select(
        "damcode",
        "ts",
        *cleaning.DAM_HOURLY_MEASURES,
        null_to_false(col("inflow_raw") <= 0).alias("inflow_le0"),
        *cleaning.REPAIR_FLAGS,
    )


def stream_storm_sessions(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Maintain a table of heavy storm sessions per dam, including ongoing storms."""
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_storms")
    sink = _run_stream(
        study, datasets.DAM_HOURLY.raw_table, StormSink, root, inbox, batches, in_place
    )
    return sink.table.read().drop("batch", "day", "year")


def stream_live_assessment(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Maintain a status board with each dam's latest flood status and safe release.

    Thresholds, curves and spike limits are precomputed from the archive before the stream starts.
    """
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_board")
    spike_limits_df = materialize(cleaning.compute_spike_limits(study.store_hourly()))
    sink_factory = partial(
        LiveBoardSink, profiles=study.profiles, limits=spike_limits_df
    )
    sink = _run_stream(
        study,
        datasets.DAM_HOURLY.raw_table,
        sink_factory,
        root,
        inbox,
        batches,
        in_place,
    )
    return sink.board()


def stream_upsert_level_rows(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Upsert river gauge rows, including late and revised ones, and count arrivals per key."""
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_levels")
    sink_factory = partial(LevelSink, catalog=study.archive.table("gauge_catalog"))
    sink = _run_stream(
        study,
        datasets.LEVEL_HOURLY.raw_table,
        sink_factory,
        root,
        inbox,
        batches,
        in_place,
    )
    return convert_hour_indexes(sink.table.read()).select(
        "stn",
        "ts",
        "damcode",
        "level_m",
        "flow",
        "fetched_at",
        "first_fetched_at",
        "n_received",
    )


def stream_rain_windows(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Maintain rainfall totals per gauge over sliding windows of 3, 6, 12 and 24 hours."""
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_rain")
    sink_factory = partial(RainSumSink, catalog=study.archive.table("gauge_catalog"))
    sink = _run_stream(
        study,
        datasets.RAIN_HOURLY.raw_table,
        sink_factory,
        root,
        inbox,
        batches,
        in_place,
    )
    return sink.table.read().drop("batch", "day", "year")


def stream_ingest_status(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Maintain running file and row totals per dataset from the ingest log."""
    study = Study.of(spark, source)
    root = open_output(spark, out).path("live_ingest")
    return _run_stream(
        study, "ingest_log", IngestStatusSink, root, inbox, batches, in_place
    ).status()
