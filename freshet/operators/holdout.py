"""Out-of-sample forecasts for floods and full time series, from models trained on other years."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lead,
    lit,
    when,
)

from freshet.functions import clock
from freshet.functions.values import clamp
from freshet.operators import forecasting
from freshet.operators.balance import (
    ATTACHED_FORECAST,
    FORECAST_HOURS,
    STATE_COLUMNS,
    TREND_FORECAST,
    can_project,
)
from freshet.operators.learners import BoostedTrees, Learner
from freshet.operators.scenarios import LAST_ASSESSED_STEP, PEAK_STEP, SERIES_KEYS
from freshet.operators.series import series_window
from freshet.operators.tables import alias_columns, explode_records
from freshet.sources.workspace import materialize

# Early-period floods use the model trained on the late period; all others use the early model.
EARLY_YEARS = (2020, 2022)
LATE_YEARS = (2023, 2025)
MIN_TRAINING_ROWS = 3000
LEARNER = BoostedTrees(rate=0.06)


def _format_period(years: tuple[int, int]) -> str:
    return "-".join(map(str, years))


def _period_label(year: Column) -> Column:
    early_label = when(year.between(*EARLY_YEARS), _format_period(EARLY_YEARS))
    return early_label.when(year.between(*LATE_YEARS), _format_period(LATE_YEARS))


def _opposite_period_label(year: Column) -> Column:
    return when(year.between(*EARLY_YEARS), _format_period(LATE_YEARS)).otherwise(
        _format_period(EARLY_YEARS)
    )


def holdout_forecasts(
    series_df: DataFrame,
    features_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = forecasting.DAM_ONLY_FEATURE_SETS,
    learner: Learner = LEARNER,
) -> DataFrame:
    """Return one forecast per feature set for each assessed scenario step and horizon.

    ``features_df`` holds the hourly dam features, with targets for all ``FORECAST_HOURS``.
    """
    target_cols = {
        f"y{h}": lead("s3", h).over(series_window(*SERIES_KEYS)) for h in FORECAST_HOURS
    }
    peak_year = clock.hidx_to_year(col("hidx") - col("step") + PEAK_STEP)
    steps_df = series_df.select(
        *SERIES_KEYS,
        "step",
        "hidx",
        _opposite_period_label(peak_year).alias("train_years"),
        *alias_columns(target_cols),
    ).filter(col("step") <= LAST_ASSESSED_STEP)
    steps_df = materialize(steps_df)
    model_keys = ["damcode", "train_years"]
    feature_cols = dict.fromkeys(
        ("s3", *forecasting.get_feature_columns(feature_sets, FORECAST_HOURS))
    )

    # Floods cover few hours, so broadcast them to flag the rows to predict without a shuffle.
    flood_hours_df = steps_df.groupBy("hidx").agg(
        collect_set("train_years").alias("wanted_from")
    )
    required_periods_df = steps_df.groupBy("damcode").agg(
        collect_set("train_years").alias("needed")
    )
    flagged_df = (
        forecasting.repartition_for_training(features_df)
        .join(
            forecasting.repartition_for_training(required_periods_df).hint(
                "shuffle_hash"
            ),
            "damcode",
        )
        .join(broadcast(flood_hours_df), "hidx", "left")
    )
    train_period = when(isnotnull("s3"), _period_label(col("year")))
    split_records = [{"is_training": lit(True), "train_years": train_period}]
    for period in map(_format_period, (EARLY_YEARS, LATE_YEARS)):
        needs_prediction = array_contains("wanted_from", period)
        split_records.append(
            {"is_training": lit(False), "train_years": when(needs_prediction, period)}
        )
    input_df = flagged_df.select(
        "damcode",
        "hidx",
        "needed",
        *feature_cols,
        *target_cols,
        explode_records(split_records),
    )
    predictions_df = forecasting.fit_predict_by_group(
        input_df.filter(array_contains("needed", col("train_years"))),
        learner,
        feature_sets,
        FORECAST_HOURS,
        keys=model_keys,
        min_training_rows=MIN_TRAINING_ROWS,
    )
    horizon_records = (
        {"horizon_h": lit(h), "actual": col(f"y{h}")}
        | {name: col(f"{name}_{h}") for name in feature_sets}
        for h in FORECAST_HOURS
    )
    wide_df = steps_df.join(
        predictions_df.drop(*target_cols).hint("merge"), [*model_keys, "hidx"], "left"
    )
    forecasts_df = wide_df.select("*", explode_records(horizon_records))
    return forecasts_df.select(
        *SERIES_KEYS,
        "step",
        "horizon_h",
        "hidx",
        "train_years",
        "s3",
        "actual",
        coalesce(*feature_sets).isNotNull().alias("has_forecast"),
        *(clamp(col(name), 0.0).alias(name) for name in feature_sets),
    )


def forecast_out_of_fold(
    features_df: DataFrame, learner: Learner = LEARNER
) -> DataFrame:
    """Return the state and ``ATTACHED_FORECAST`` columns for every hour with a usable trend forecast.

    Each row trains the model for its own period and is predicted by the other period's model.
    ``has_forecast`` is true if there were enough training rows at every horizon.
    """
    year = col("year")
    period_by_split = {
        True: when(isnotnull("s3"), _period_label(year)),
        False: when(can_project("s3", TREND_FORECAST), _opposite_period_label(year)),
    }
    split_records = (
        {"is_training": lit(is_training), "train_years": period}
        for is_training, period in period_by_split.items()
    )
    forecasts_df = forecasting.fit_predict_by_group(
        features_df.select("*", explode_records(split_records)).filter(
            "train_years IS NOT NULL"
        ),
        learner,
        forecasting.DAM_ONLY_FEATURE_SETS,
        FORECAST_HOURS,
        kept=STATE_COLUMNS,
        keys=("damcode", "train_years"),
        min_training_rows=MIN_TRAINING_ROWS,
    )
    return forecasts_df.select(
        "damcode",
        "hidx",
        "train_years",
        "s3",
        *STATE_COLUMNS,
        can_project("s3", ATTACHED_FORECAST).alias("has_forecast"),
        *(clamp(col(name), 0.0).alias(name) for name in ATTACHED_FORECAST.values()),
    )


def unpivot_stages(forecasts_df: DataFrame) -> DataFrame:
    """Unpivot holdout ablation forecasts to one row per ``stage``. Stage m0 is persistence."""
    predictions = {"m0": when(col("has_forecast"), col("s3"))}
    predictions |= {stage: col(stage) for stage in forecasting.ABLATION_FEATURE_SETS}
    stage_records = (
        {"stage": lit(stage), "predicted": value}
        for stage, value in predictions.items()
    )
    return forecasts_df.select(
        *SERIES_KEYS,
        "step",
        "horizon_h",
        "s3",
        "actual",
        explode_records(stage_records),
    )


def compute_rising_water_bias(forecasts_df: DataFrame) -> DataFrame:
    """Compute the ratio of forecast to actual inflow per horizon, where inflow more than doubled."""
    has_doubled = F.round(col("actual") - 2 * col("s3"), 6) > 0
    return (
        forecasts_df.filter(col("has_forecast") & has_doubled)
        .groupBy("horizon_h")
        .agg(
            count("*").alias("n"),
            avg("actual").alias("mean_actual"),
            (F.sum("s3") / F.sum("actual")).alias("persistence_share"),
            (F.sum("predicted") / F.sum("actual")).alias("forecast_share"),
        )
    )
