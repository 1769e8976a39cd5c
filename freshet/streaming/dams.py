"""Streaming sinks for hourly dam data: deduplicated readings, storms and the live status board."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from freshet.functions import clock
from freshet.functions.values import null_to_false
from freshet.operators import balance, cleaning, reservoirs, storms
from freshet.operators.ranking import top_n_per_group
from freshet.operators.series import sessionize
from freshet.operators.tables import union_by_name
from freshet.sources.layered import TOMBSTONE_COLUMN, LayeredTable, keep_latest_by
from freshet.sources.workspace import materialize
from freshet.streaming.days import ArrivalWindow, open_daily_table, with_day

_READING_SCHEMA = """
    damcode string, hidx int, inflow_raw double, outflow double, storage double,
    storage_pct double, level_m double, rain_mm double, fix_hour24 boolean, fix_comma boolean
"""
_STORMS_SCHEMA = f"""
    damcode string, start_ts timestamp_ntz, end_ts timestamp_ntz, wet_hours bigint,
    rain_total double, batch bigint, {TOMBSTONE_COLUMN} boolean
"""
_BOARD_SCHEMA = f"""
    damcode string, ts timestamp_ntz, level_m double, peak_level double, status string,
    hours_to_plan int, hours_to_guide int, safe_q double, batch bigint,
    state struct<
        hidx int, level_m double, storage double, release_now double, s3 double, s3_d3 double
    >,
    tail array<struct<{_READING_SCHEMA}>>
"""

_INITIAL_SEARCH_DAYS = 3
_TAIL_READINGS = 24
# A state depends on the previous five hours of inflow, and spike detection needs one more reading.
_STATE_WARMUP_HOURS = 6


class DamReadingsSink:
    """Maintains the best reading per dam and hour in ``table``, without looking up stored rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = open_daily_table(
            spark,
            f"{root}/readings",
            _READING_SCHEMA,
            "damcode",
            cleaning.best_dam_readings,
        )

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, lambda: with_day(cleaning.parse_dam_hourly(raw_df)))

    def take(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a batch of raw rows and return its readings, deduplicated by dam and hour."""
        incoming_df = materialize(
            with_day(cleaning.best_dam_readings(cleaning.parse_dam_hourly(raw_df)))
        )
        self.table.append(batch_id, lambda: incoming_df, resolved=True)
        return incoming_df


class StormSink:
    """Maintains the heavy storms of every dam in ``table``.

    Late readings may extend, merge or split storms, but never across a long dry gap, so only the
    session between the gaps around each incoming reading is recomputed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.readings = DamReadingsSink(spark, root)
        self.table = open_daily_table(
            spark,
            f"{root}/storms",
            _STORMS_SCHEMA,
            "damcode",
            keep_latest_by("damcode", "start_ts"),
        )

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.readings.take(raw_df, batch_id)
        self.table.append(
            batch_id,
            lambda: self._changes(incoming_df).withColumn("batch", lit(batch_id)),
        )

    def _stretches(self, incoming_df: DataFrame) -> tuple[DataFrame, ArrivalWindow]:
        """Return the sessions of wet or incoming hours that the batch affects, and their window.

        The search window is widened until none of these sessions reaches its boundary.
        """
        search_days = _INITIAL_SEARCH_DAYS
        while True:
            search_window = ArrivalWindow(incoming_df, "damcode", search_days)
            hours_df = search_window.readings(self.readings.table).filter(
                "arrived OR rain_mm > 0"
            )
            sessions_df = sessionize(hours_df, "damcode", storms.STORM_GAP_HOURS)
            is_affected = bool_or("arrived").over(
                Window.partitionBy("damcode", "start_hidx")
            )
            affected_df = sessions_df.withColumn("is_touched", is_affected).filter(
                "is_touched"
            )
            session_hours_df = materialize(
                affected_df.select("damcode", "hidx", "rain_mm", "distance")
            )
            if session_hours_df.filter(col("distance") == search_days).isEmpty():
                return session_hours_df, search_window
            search_days *= 4

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        session_hours_df, search_window = self._stretches(incoming_df)
        timestamp_cols = {
            f"{bound}_ts": clock.hidx_to_timestamp(f"{bound}_hidx")
            for bound in ("start", "end")
        }
        upserts_df = with_day(
            storms.find_storms(session_hours_df), "start_hidx"
        ).withColumns(timestamp_cols)
        join_keys = ["damcode", "start_ts"]
        affected_keys_df = session_hours_df.select(
            "damcode", clock.hidx_to_timestamp().alias("start_ts")
        )
        existing_df = self.table.read(search_window.cut).join(
            affected_keys_df, join_keys, "left_semi"
        )
        deletes_df = existing_df.join(upserts_df, join_keys, "left_anti")
        return union_by_name(
            [
                upserts_df.withColumn(TOMBSTONE_COLUMN, lit(False)),
                deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True)),
            ]
        )


class LiveBoardSink:
    """Maintains each dam's flood status and safe release as of its latest assessable hour.

    Each dam's row stores its most recent readings in ``tail``, which is normally all the next batch
    needs. The dam's full history is read only if the tail has no assessable hour and the batch may
    have changed an earlier one. ``profiles`` and spike ``limits`` are static inputs because they
    require years of readings.
    """

    def __init__(
        self, spark: SparkSession, root: str, profiles: DataFrame, limits: DataFrame
    ) -> None:
        self.readings = DamReadingsSink(spark, root)
        keep_latest = keep_latest_by("damcode")
        self.table = LayeredTable(
            spark, f"{root}/board", _BOARD_SCHEMA, keep_latest, fan_in=2
        )
        self.profiles = profiles
        self.limits = limits

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.readings.take(raw_df, batch_id).select(
            *cleaning.DAM_READING_COLUMNS
        )
        assessable_df = incoming_df.join(
            self.profiles.filter("judgeable"), "damcode", "left_semi"
        )
        self.table.append(
            batch_id,
            lambda: self._rows(assessable_df).withColumn("batch", lit(batch_id)),
        )

    def board(self) -> DataFrame:
        """Return one row for each dam that has an assessable hour."""
        return (
            self.table.read().filter("state IS NOT NULL").drop("batch", "state", "tail")
        )

    def _tails(self, incoming_df: DataFrame) -> DataFrame:
        """Return each affected dam's new ``tail``, ``first_arrival`` and prior state (``shown``)."""
        affected_dams_df = incoming_df.groupBy("damcode").agg(
            F.min("hidx").alias("first_arrival")
        )
        existing_df = self.table.read(
            lambda df: df.join(affected_dams_df, "damcode", "left_semi")
        )

        def get_latest_readings(readings_df: DataFrame) -> DataFrame:
            order_by = [desc("hidx")]
            return top_n_per_group(
                readings_df, ["damcode"], order_by, _TAIL_READINGS
            ).drop("place")

        combined_df = union_by_name(
            [existing_df.select(inline("tail")), get_latest_readings(incoming_df)]
        )
        recent_df = get_latest_readings(cleaning.best_dam_readings(combined_df))
        tail = sort_array(collect_list(struct(*cleaning.DAM_READING_COLUMNS)))
        tails_df = (
            recent_df.groupBy("damcode")
            .agg(tail.alias("tail"))
            .join(affected_dams_df, "damcode")
        )
        return tails_df.join(
            existing_df.select("damcode", col("state").alias("shown")),
            "damcode",
            "left",
        )

    def _rows(self, incoming_df: DataFrame) -> DataFrame:
        tails_df = materialize(self._tails(incoming_df))
        warmup_end = col("tail")[0]["hidx"] + _STATE_WARMUP_HOURS
        is_tail_sufficient = (size("tail") < _TAIL_READINGS) | null_to_false(
            col("state.hidx") >= warmup_end
        )
        affects_history = (
            col("first_arrival") <= get("tail", _STATE_WARMUP_HOURS)["hidx"]
        )
        may_be_stale = affects_history | null_to_false(col("shown.hidx") >= warmup_end)
        state_cols = {
            "state": when(is_tail_sufficient, col("state")).otherwise(col("shown")),
            "needs_record": ~is_tail_sufficient & may_be_stale,
        }
        tail_states_df = self._newest_states(tails_df.select(inline("tail")))
        states_df = materialize(
            tails_df.join(tail_states_df, "damcode").withColumns(state_cols)
        )
        needs_history_df = states_df.filter("needs_record").drop("state")
        if not needs_history_df.isEmpty():
            history_df = self.readings.table.read(
                lambda df: df.join(needs_history_df, "damcode", "left_semi")
            )
            recomputed_df = needs_history_df.join(
                self._newest_states(history_df), "damcode"
            )
            states_df = states_df.filter("NOT needs_record").unionByName(recomputed_df)
        projected_df = balance.project_levels(
            states_df.select("*", "state.*"),
            self.profiles,
            "s3",
            balance.TREND_FORECAST,
        )
        return balance.recommend_release(
            balance.assess_flood_risk(projected_df)
        ).withColumn("ts", clock.hidx_to_timestamp())

    def _newest_states(self, readings_df: DataFrame) -> DataFrame:
        """Return each dam's latest assessable ``state`` in these readings, or null if none."""
        grid_df = cleaning.build_dam_hourly_grid(
            readings_df.select(*cleaning.DAM_READING_COLUMNS), self.limits
        )
        assessable_hour = when(
            balance.can_project("s3", balance.TREND_FORECAST), col("hidx")
        )
        state = struct("hidx", *balance.STATE_COLUMNS, "s3", "s3_d3")
        hours_df = reservoirs.reservoir_hours(grid_df, self.limits)
        return hours_df.groupBy("damcode").agg(
            max_by(state, assessable_hour).alias("state")
        )
