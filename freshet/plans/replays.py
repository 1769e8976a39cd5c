"""Jobs that backtest alerts and release advice by replaying the largest floods hour by hour.

The ``forecast`` parameter selects the inflow forecast: ``trend`` extrapolates the inflow, and
``learned`` uses models trained with the flood's years held out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.operators import alerts, balance, forecasting, holdout, replay, scenarios
from freshet.operators.series import convert_hour_indexes
from freshet.plans.study import Source, Study, open_output
from freshet.sources import files
from freshet.sources.workspace import materialize


def _run_replay(spark: SparkSession, source: Source, forecast: str) -> DataFrame:
    study = Study.of(spark, source)
    if forecast == "trend":
        series_df = study.series
        forecast_columns = balance.TREND_FORECAST
    elif forecast == "learned":
        series_df, forecast_columns = study.learned_series
    else:
        raise ValueError("forecast must be 'trend' or 'learned'")
    return replay.replay_scenarios(series_df, study.profiles, forecast_columns)


def surge_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an hourly index of how widespread inflow surges are across dams."""
    return convert_hour_indexes(
        scenarios.compute_surge_index(Study.of(spark, source).hot_hours)
    )


def pick_flood_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Select the peaks of the six largest widespread floods, well separated in time."""
    return convert_hour_indexes(Study.of(spark, source).peaks)


def scenario_series(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each dam's hourly series around each flood peak, skipping any with too many gaps."""
    return convert_hour_indexes(Study.of(spark, source).series.drop("s3", "s3_d3"))


def scenario_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each flood scenario: its time window, dams and three most affected rivers."""
    study = Study.of(spark, source)
    return convert_hour_indexes(
        scenarios.build_scenario_catalog(study.peaks, study.series, study.hot_hours)
    )


def replay_outcomes(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Return each replayed flood status with the actual outcome over the next twelve hours."""
    return _run_replay(spark, source, forecast).select(
        "scenario_id",
        "damcode",
        "step",
        "status",
        "actual_levels",
        "actual_max",
        "actual_release",
        "outcome",
        "acted",
    )


def replay_dam_board(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Rank dams by urgency for each replayed hour, with outlook and release advice messages."""
    advice_df = balance.recommend_release(_run_replay(spark, source, forecast))
    return convert_hour_indexes(alerts.replay_board(advice_df))


def replay_alert_score(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Score replayed alerts per flood and overall: hits, false alarms, actions and lead time."""
    return replay.score_alerts(_run_replay(spark, source, forecast))


def replay_level_errors(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Decompose the replayed peak level error into water balance error and forecast error."""
    return replay.compute_level_errors(_run_replay(spark, source, forecast))


def warning_lead_times(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Report per dam and flood whether an alert fired before operators increased the release."""
    return replay.compute_lead_times(_run_replay(spark, source, forecast))


def release_advice_check(
    spark: SparkSession, source: Source, forecast: str = "trend"
) -> DataFrame:
    """Compare the replay's recommended release increases with the actual operator releases."""
    return replay.evaluate_release_advice(_run_replay(spark, source, forecast))


def holdout_replay_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast every hour of each flood using models trained with that flood's years held out."""
    return convert_hour_indexes(Study.of(spark, source).holdout_forecasts)


def rising_water_forecast_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much the holdout forecasts underpredict when inflow more than doubles."""
    return holdout.compute_rising_water_bias(Study.of(spark, source).holdout_forecasts)


def learned_replay_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the floods with the holdout forecasts instead of the trend, and score the alerts."""
    return replay_alert_score(spark, source, "learned").select(
        "scenario_id",
        "gap",
        "already",
        (col("tp") + col("fn")).alias("reached"),
        (col("fp") + col("tn")).alias("not_reached"),
        "tp",
        "fp",
        "fn",
        "tn",
        "operator_raises",
        "warned_first",
        "median_lead_h",
    )


def score_storm_warnings(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Report for each heavy storm whether an alert fired before operators increased the release.

    Also writes the count per verdict and the median lead time to ``<out>/storm_warnings.json``.
    """
    study = Study.of(spark, source)
    warehouse = open_output(spark, out)
    study.store_hourly()
    scored_df = replay.evaluate_storm_warnings(
        study.reactions, study.reservoir_hours, study.profiles
    )
    warnings_df = warehouse.write("storm_warnings", convert_hour_indexes(scored_df))
    summary = replay.summarize_verdicts(warnings_df).first().asDict()
    files.write_json(spark, warehouse.path("storm_warnings.json"), summary)
    return warnings_df


def warning_gain_by_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Run a feature ablation on the replays, from a persistence baseline to known future rain."""
    study = Study.of(spark, source)
    study.store_hourly()
    features_df = study.ladder_hours(balance.FORECAST_HOURS, study.flooded_dams)
    ablation_df = holdout.holdout_forecasts(
        study.series, features_df, forecasting.ABLATION_FEATURE_SETS
    )
    forecasts_df = holdout.unpivot_stages(materialize(ablation_df))
    return replay.score_stages(
        study.series,
        study.profiles,
        forecasts_df,
        ("m0", *forecasting.ABLATION_FEATURE_SETS),
    )
