"""Intermediate tables derived from an archive and shared across jobs."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freshet.concurrency import run_in_parallel
from freshet.functions import clock
from freshet.operators import (
    balance,
    cleaning,
    dealing,
    features,
    forecasting,
    holdout,
    nearest,
    reservoirs,
    scenarios,
    sites,
    storms,
)
from freshet.session import configure_task_sizes
from freshet.sources import datasets, files
from freshet.sources.archive import Archive
from freshet.sources.datasets import Dataset
from freshet.sources.partitioned import YearPartitionedTable
from freshet.sources.warehouse import Warehouse
from freshet.sources.workspace import (
    materialize,
    materialize_bucketed,
    resolve_output_folder,
)

logger = logging.getLogger(__name__)

# One of "trend" (inflow extrapolation), "learned" (models trained with the row's year held out),
# or a DataFrame with ``damcode``, ``ts``, ``horizon_h`` (3, 6, 9 and 12) and ``predicted``.
ForecastChoice = str | DataFrame


class Study:
    """An archive and the intermediate tables lazily derived from it.

    Tables read more than once downstream are materialized to scratch space to avoid recomputation.
    If a ``warehouse`` is given, its clean tables are used instead of cleaning the raw data again.
    The session's task sizes are tuned to the archive size; see ``configure_task_sizes``.
    """

    def __init__(
        self, spark: SparkSession, archive: str, warehouse: str | None = None
    ) -> None:
        for folder in filter(None, (archive, warehouse)):
            if not files.exists(spark, folder):
                raise FileNotFoundError(f"no such folder: {folder}")
        self.spark = spark
        self.archive = Archive(spark, archive)
        self.warehouse = Warehouse(spark, warehouse) if warehouse else None
        self._dealt: dict[Dataset, tuple[DataFrame, int]] = {}
        configure_task_sizes(spark, self.archive.largest_raw_size())

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Study":
        """Return ``source`` if it is already a study, otherwise create one from an archive path."""
        return source if isinstance(source, cls) else cls(spark, str(source))

    def _by_series(self, dataset: Dataset) -> tuple[DataFrame, int]:
        if dataset not in self._dealt:
            self._dealt[dataset] = dealing.repartition_by_series(
                dataset, self.archive.raw(dataset)
            )
        return self._dealt[dataset]

    def cleaned_anew(self, dataset: Dataset) -> DataFrame:
        """Build a dataset's clean table from its raw rows."""
        is_gauge = dataset in datasets.GAUGE_DATASETS
        catalog_df = self.archive.table("gauge_catalog") if is_gauge else None
        if is_gauge or dataset is datasets.DAM_HOURLY:
            raw_df, _ = self._by_series(dataset)
        else:
            raw_df = self.archive.raw_on_all_cores(dataset)
        return cleaning.clean(dataset, raw_df, catalog_df)

    def clean(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's clean table, reading it from the warehouse if available."""
        if self.warehouse and self.warehouse.has(dataset.clean_table):
            if dataset is datasets.DAM_HOURLY:
                return self._stored_hourly()
            return self.warehouse.read(dataset.clean_table)
        if self.warehouse:
            logger.warning(
                "the warehouse has no rows of %s; cleaning anew", dataset.clean_table
            )
        return self.cleaned_anew(dataset)

    def hourly_table(self, warehouse: Warehouse) -> YearPartitionedTable:
        """Return a handle to the clean hourly dam table in a warehouse."""
        empty_df = self.archive.empty(datasets.DAM_HOURLY.raw_table)
        path = warehouse.path(datasets.DAM_HOURLY.clean_table)
        return YearPartitionedTable(
            self.spark, path, cleaning.clean_dam_hourly(empty_df).schema
        )

    def _stored_hourly(self) -> DataFrame:
        """Read the stored hourly dam table, restoring gap rows if needed.

        A clean lake omits gap rows, but lags and rolling sums use row-based windows and need them.
        """
        table = self.hourly_table(self.warehouse)
        stored_df = self.warehouse.read(datasets.DAM_HOURLY.clean_table)
        if "is_gap" in stored_df.columns:
            return table.read()
        return cleaning.with_gap_rows(stored_df).select(*table.schema.names)

    def forget(self) -> None:
        """Invalidate all cached tables. Call this after the warehouse has changed."""
        self._dealt.clear()
        for name, member in vars(Study).items():
            if isinstance(member, cached_property):
                vars(self).pop(name, None)

    @cached_property
    def hourly(self) -> DataFrame:
        """The clean hourly dam table."""
        return self.clean(datasets.DAM_HOURLY)

    @property
    def _dam_tasks(self) -> int | None:
        """The number of by-dam partitions in cleaning, or None for a year-partitioned warehouse."""
        return None if self.warehouse else self._by_series(datasets.DAM_HOURLY)[1]

    def _materialize_by_dam(self, hourly_df: DataFrame) -> DataFrame:
        """Materialize hourly rows, bucketing by dam to preserve any partitioning from cleaning."""
        num_buckets = self._dam_tasks
        return (
            materialize_bucketed(hourly_df, "damcode", num_buckets)
            if num_buckets
            else materialize(hourly_df)
        )

    def store_hourly(self) -> DataFrame:
        """Return ``hourly``, materializing it for reuse unless a warehouse is configured."""
        if not self.warehouse:
            self.hourly = self._materialize_by_dam(self.hourly)
        return self.hourly

    @cached_property
    def directory(self) -> DataFrame:
        """All facilities with their specifications."""
        return sites.build_dam_directory(
            self.archive.table("dam_codes"), self.archive.table("dam_specs")
        )

    @cached_property
    def station_links(self) -> DataFrame:
        """The mapping from each dam to its nearest weather stations."""
        reference_tables = map(self.archive.table, ("dam_codes", "weather_stations"))
        return nearest.find_nearest_stations(*reference_tables)

    @cached_property
    def upstream_hours(self) -> DataFrame:
        """Hourly dam rows with upstream features. Missing gauge tables are treated as empty."""

        def load_gauge_table(dataset: Dataset) -> DataFrame:
            is_stored = self.warehouse and self.warehouse.has(dataset.clean_table)
            if is_stored or self.archive.has(dataset.raw_table):
                return self.clean(dataset)
            empty_tables = map(self.archive.empty, (dataset.raw_table, "gauge_catalog"))
            return cleaning.clean(dataset, *empty_tables)

        rain_df, level_df = map(load_gauge_table, datasets.GAUGE_DATASETS)
        return features.with_upstream_features(
            self.hourly, rain_df, level_df, self._dam_tasks
        )

    @cached_property
    def weather_hours(self) -> DataFrame:
        """Hourly weather features for each dam with coordinates, over its period of record."""
        readings_df = cleaning.parse_dam_hourly(
            self.archive.raw_on_all_cores(datasets.DAM_HOURLY)
        )
        return features.build_weather_features(
            features.get_record_spans(readings_df),
            self.station_links,
            self.clean(datasets.WEATHER_HOURLY),
        )

    def ladder_hours(
        self,
        horizons: Sequence[int] = features.HORIZONS,
        dams_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build the full hourly feature set for ablation, repartitioned for training.

        Includes dam, gauge, weather and future rain features. Covers all dams unless ``dams_df``
        is given.
        """
        weather_df = self.weather_hours.hint("merge")
        hourly_df = self.upstream_hours.join(weather_df, ["damcode", "hidx"], "left")
        if dams_df is not None:
            hourly_df = hourly_df.join(dams_df, "damcode", "left_semi")
        hourly_df = forecasting.repartition_for_training(hourly_df)
        return features.with_future_rain(
            features.with_dam_features(hourly_df, horizons), horizons
        )

    @cached_property
    def flow_hours(self) -> DataFrame:
        """Hourly rainfall and inflow per dam."""
        return self._materialize_by_dam(storms.flow_hours(self.hourly))

    @cached_property
    def reactions(self) -> DataFrame:
        """Reaction times for heavy storms with a clear inflow peak."""
        return materialize(storms.compute_reaction_times(self.flow_hours))

    @cached_property
    def best_shifts(self) -> DataFrame:
        """The best rain-to-inflow lag for each dam that has a typical reaction time."""
        reaction_summary_df = storms.summarize_reaction_times(self.reactions)
        return materialize(storms.find_best_lags(self.flow_hours, reaction_summary_df))

    @cached_property
    def _reservoir_records(self) -> dict[str, DataFrame]:
        hourly_df = reservoirs.reservoir_hours(self.hourly)
        daily_df = self.clean(datasets.DAM_DAILY).select(
            "damcode", "storage", "level_m", "outflow"
        )
        return run_in_parallel(
            self.spark,
            {
                "hours": lambda: self._materialize_by_dam(hourly_df),
                "days": lambda: materialize(daily_df),
            },
        )

    @property
    def reservoir_hours(self) -> DataFrame:
        """The hourly state of each reservoir."""
        return self._reservoir_records["hours"]

    @cached_property
    def curves(self) -> DataFrame:
        """The fitted storage-to-level curve for each dam."""
        return reservoirs.fit_storage_curves(**self._reservoir_records)

    @cached_property
    def profiles(self) -> DataFrame:
        """Thresholds and storage curve for each dam whose specifications match its readings."""
        records = self._reservoir_records
        return materialize(
            reservoirs.build_dam_profiles(self.directory, self.curves, **records)
        )

    @cached_property
    def hot_hours(self) -> DataFrame:
        """Observed hourly rows of profiled dams, with surge and high-level flags."""
        return reservoirs.hot_hours(self.reservoir_hours, self.profiles)

    def _model_inputs(self, dams_df: DataFrame) -> DataFrame:
        hourly_df = self.reservoir_hours.join(dams_df, "damcode", "left_semi")
        repartitioned_df = forecasting.repartition_for_training(hourly_df)
        return features.with_dam_features(repartitioned_df, balance.FORECAST_HOURS)

    @cached_property
    def learned_hours(self) -> DataFrame:
        """Hourly rows that the trend can project, with out-of-fold forecasts split by year."""
        features_df = self._model_inputs(self.profiles.filter("judgeable"))
        return materialize(holdout.forecast_out_of_fold(features_df))

    def projected(
        self, forecast: ForecastChoice = "trend", include_unknown: bool = False
    ) -> DataFrame:
        """Project water levels for each dam and hour using the given forecast.

        Rows that cannot be projected are dropped unless ``include_unknown`` is set.
        """
        hourly_df = self.reservoir_hours
        forecast_columns = balance.ATTACHED_FORECAST
        if isinstance(forecast, DataFrame):
            predictions_df = materialize(forecast)
            timestamped_df = hourly_df.withColumn("ts", clock.hidx_to_timestamp())
            balance.validate_forecast_horizons(predictions_df)
            hourly_df = balance.attach_forecasts(
                timestamped_df, predictions_df, ["damcode", "ts"]
            )
        elif forecast == "learned" and include_unknown:
            learned_df = self.learned_hours.select(
                "damcode", "hidx", *forecast_columns.values()
            )
            hourly_df = hourly_df.join(learned_df, ["damcode", "hidx"], "left")
        elif forecast == "learned":
            hourly_df = self.learned_hours
        elif forecast == "trend":
            forecast_columns = balance.TREND_FORECAST
        else:
            raise ValueError(
                "forecast must be 'trend', 'learned' or a table of predictions"
            )
        states_df = (
            hourly_df
            if include_unknown
            else hourly_df.filter(balance.can_project("s3", forecast_columns))
        )
        return balance.project_levels(states_df, self.profiles, "s3", forecast_columns)

    def assessed(self, forecast: ForecastChoice = "trend") -> DataFrame:
        """Return the projected hourly rows with their flood status."""
        return balance.assess_flood_risk(self.projected(forecast))

    @cached_property
    def peaks(self) -> DataFrame:
        """The peaks of the largest widespread floods."""
        return materialize(
            scenarios.select_peaks(scenarios.compute_surge_index(self.hot_hours))
        )

    @cached_property
    def series(self) -> DataFrame:
        """Each dam's hourly scenario series around the flood peaks."""
        return materialize(
            scenarios.build_scenario_series(
                self.reservoir_hours, self.profiles, self.peaks
            )
        )

    @cached_property
    def flooded_dams(self) -> DataFrame:
        """The distinct ``damcode`` values in the scenario series."""
        return materialize(self.series.select("damcode").distinct())

    @cached_property
    def holdout_forecasts(self) -> DataFrame:
        """Forecasts for the scenario series from models trained on other years."""
        features_df = self._model_inputs(self.flooded_dams)
        return holdout.holdout_forecasts(self.series, features_df)

    @cached_property
    def learned_series(self) -> tuple[DataFrame, balance.Forecast]:
        """The scenario series joined with the holdout forecasts, and the forecast columns."""
        join_keys = [*scenarios.SERIES_KEYS, "step"]
        series_df = balance.attach_forecasts(
            self.series, self.holdout_forecasts, join_keys
        )
        return materialize(series_df), balance.ATTACHED_FORECAST


Source = str | Study


def open_output(spark: SparkSession, out: str | None) -> Warehouse:
    """Open the warehouse that a job writes its output tables and documents to."""
    return Warehouse(spark, resolve_output_folder(spark, out))
