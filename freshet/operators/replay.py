"""Backtesting of flood alerts against observed outcomes.

Alerts assume a constant release. If operators avert a flood by increasing the release, a valid
alert counts as a false positive. The metrics therefore also cover operator action, alert lead time,
and how much of the level error comes from the inflow forecast rather than the water balance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    forall,
    greatest,
    isnull,
    lead,
    lit,
    median,
    try_divide,
    when,
)

from freshet.functions import clock
from freshet.functions.values import null_to_false
from freshet.operators import balance
from freshet.operators.balance import LOOKAHEAD_HOURS, Forecast
from freshet.operators.ranking import compute_exact_medians
from freshet.operators.scenarios import LAST_ASSESSED_STEP, PEAK_STEP, SERIES_KEYS
from freshet.operators.series import series_window, full_series_window
from freshet.operators.tables import (
    TOTAL_LABEL,
    with_total_group,
    create_label_df,
    alias_columns,
    union_by_name,
)
from freshet.sources.workspace import materialize

UNSCORED_OUTCOMES = ("gap", "already")
OUTCOMES = (*UNSCORED_OUTCOMES, "tp", "fp", "fn", "tn")
VERDICTS = ("no_data", "no_raise", "alarmed_at_start", "warned", "silent")

# A release counts as raised once it reaches 1.2 times its baseline plus 10 m³/s.
RAISE_FACTOR = 1.2
RAISE_FLOW = 10
# A big rise means inflow at least doubles (baseline floored at 1 m³/s) and gains 50 m³/s.
BIG_RISE_FACTOR = 2
BIG_RISE_FLOW = 50


def _with_actual_levels(df: DataFrame, *keys: str) -> DataFrame:
    lookahead = series_window(*keys).rowsBetween(1, LOOKAHEAD_HOURS)
    return df.withColumns(
        {
            "actual_max": F.max("level_m").over(lookahead),
            "levels_seen": count("level_m").over(lookahead),
        }
    )


def _reached_plan_level() -> Column:
    return col("actual_max") >= col("plan_m")


def _classify_outcome() -> Column:
    is_danger = col("status") == "danger"
    return (
        when(col("status").isNull() | (col("levels_seen") < LOOKAHEAD_HOURS), "gap")
        .when(col("level_m") >= col("plan_m"), "already")
        .when(is_danger & _reached_plan_level(), "tp")
        .when(is_danger, "fp")
        .when(_reached_plan_level(), "fn")
        .otherwise("tn")
    )


def _is_scored() -> Column:
    return ~col("outcome").isin(*UNSCORED_OUTCOMES)


def _outcome_counts() -> dict[str, Column]:
    return {name: count_if(col("outcome") == name) for name in OUTCOMES}


def _is_release_raised(release: Column, baseline: Column) -> Column:
    return null_to_false(release >= RAISE_FACTOR * baseline + RAISE_FLOW)


def backtest_history(
    hours: DataFrame, profiles: DataFrame, forecast: Forecast
) -> DataFrame:
    """Compute precision and recall of danger alerts per dam and year over the full history."""
    states = _with_actual_levels(hours, "damcode").filter(
        balance.can_project("s3", forecast)
    )
    assessed = balance.assess_flood_risk(
        balance.project_levels(states, profiles, "s3", forecast)
    )
    counts = (
        assessed.withColumn("outcome", _classify_outcome())
        .groupBy("damcode", clock.hidx_to_year().alias("year"))
        .agg(*alias_columns(_outcome_counts()))
    )
    true_positives = col("tp")
    return counts.withColumns(
        {
            "hit_rate": try_divide(true_positives, true_positives + col("fp")),
            "catch_rate": try_divide(true_positives, true_positives + col("fn")),
        }
    )


def replay_scenarios(
    series: DataFrame,
    profiles: DataFrame,
    forecast: Forecast,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Assess flood risk at each scenario step and add the actuals for the next twelve hours."""
    step_window = series_window(*keys)

    def collect_lookahead(col_name: str) -> Column:
        return array(
            *(
                lead(col_name, n).over(step_window)
                for n in range(1, LOOKAHEAD_HOURS + 1)
            )
        )

    with_actuals = _with_actual_levels(series, *keys).withColumns(
        {
            "release_now": col("outflow_3h"),
            "actual_levels": collect_lookahead("level_m"),
            "actual_inflows": collect_lookahead("inflow_3h"),
            "actual_outflows": collect_lookahead("outflow_3h"),
            "actual_release": avg("outflow_3h").over(
                step_window.rowsBetween(1, LOOKAHEAD_HOURS)
            ),
        }
    )
    states = with_actuals.filter(col("step") <= LAST_ASSESSED_STEP)
    assessed = balance.assess_flood_risk(
        balance.project_levels(states, profiles, "inflow_3h", forecast)
    )
    acted = _reached_plan_level() | _is_release_raised(
        col("actual_release"), col("release_now")
    )
    return assessed.withColumn("outcome", _classify_outcome()).withColumn(
        "acted", when(_is_scored(), acted)
    )


def _classify_warnings(
    assessed: DataFrame, keys: Sequence[str], tolerance: float = 0
) -> DataFrame:
    """Find the first release increase in each series and classify whether an alert preceded it."""
    step = col("step")
    release = col("release_now")
    is_below_plan = col("level_m") < col("plan_m") - tolerance

    def first_step_where(condition: Column) -> Column:
        return F.min(when(condition, step))

    initial_release = F.max(when(step == 0, release)).over(full_series_window(*keys))
    is_raised = (step > 0) & _is_release_raised(release + tolerance, col("opening"))
    first_steps = (
        assessed.withColumn("opening", initial_release)
        .groupBy(*keys, "opening")
        .agg(
            first_step_where(is_raised).alias("raise_step"),
            first_step_where(is_below_plan & (col("status") != "ok")).alias(
                "alarm_step"
            ),
            first_step_where(is_below_plan & (col("status") == "danger")).alias(
                "danger_step"
            ),
        )
    )
    raise_step = col("raise_step")
    is_warned = col("alarm_step").between(1, raise_step)
    verdict = (
        when(isnull("opening"), "no_data")
        .when(raise_step.isNull(), "no_raise")
        .when(col("alarm_step") == 0, "alarmed_at_start")
        .when(is_warned, "warned")
        .otherwise("silent")
    )

    def lead_time(step_col: str) -> Column:
        return when(
            is_warned & (col(step_col) <= raise_step), raise_step - col(step_col)
        )

    return first_steps.select(
        *keys,
        "raise_step",
        verdict.alias("verdict"),
        lead_time("alarm_step").alias("lead_h"),
        lead_time("danger_step").alias("danger_lead_h"),
    )


def compute_lead_times(
    replayed: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the verdict and alert lead time in hours for each series with a release increase."""
    return _classify_warnings(replayed, keys).filter("raise_step IS NOT NULL")


def evaluate_storm_warnings(
    storms: DataFrame, hours: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Classify the warning for each storm at an assessable dam, around the storm's inflow peak."""
    keys = ("damcode", "start_hidx", "inflow_peak_hidx")
    steps = storms.select(
        *keys, explode(lit(list(range(LAST_ASSESSED_STEP + 1)))).alias("step")
    )
    storm_hours = steps.withColumn(
        "hidx", col("inflow_peak_hidx") - PEAK_STEP + col("step")
    )
    states = storm_hours.join(hours.hint("merge"), ["damcode", "hidx"])
    assessed = balance.assess_flood_risk(
        balance.project_levels(states, profiles, "s3", balance.TREND_FORECAST)
    )
    return _classify_warnings(assessed, keys, balance.TOLERANCE)


def summarize_verdicts(warnings: DataFrame) -> DataFrame:
    """Return one row with the count of each verdict and the median of the whole-hour lead times."""
    counts = {verdict: count_if(col("verdict") == verdict) for verdict in VERDICTS}
    return warnings.agg(*alias_columns(counts), median("lead_h").alias("median_lead_h"))


def score_stages(
    series: DataFrame, profiles: DataFrame, forecasts: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Compute the forecast error and the resulting alert metrics for each ``stage``."""
    keys = ("stage", *SERIES_KEYS)
    series_by_stage = series.withColumn("stage", explode(lit(list(stages))))
    with_forecasts = balance.attach_forecasts(
        series_by_stage, forecasts, [*keys, "step"]
    )
    replayed = materialize(
        replay_scenarios(
            with_forecasts, profiles, balance.ATTACHED_FORECAST, keys
        ).select(
            *keys,
            "step",
            "hidx",
            "level_m",
            "plan_m",
            "release_now",
            "status",
            "outcome",
        )
    )
    valid_forecasts = forecasts.filter("predicted IS NOT NULL AND actual IS NOT NULL")
    outcome = col("outcome")
    verdict = col("verdict")
    metrics = {
        "n_forecasts": count("actual"),
        "mae_base": avg(F.abs(col("actual") - col("s3"))),
        "mae": avg(F.abs(col("actual") - col("predicted"))),
        "reached": count_if(outcome.isin("tp", "fn")),
        "tp": count_if(outcome == "tp"),
        "fp": count_if(outcome == "fp"),
        "operator_raises": count(verdict),
        "alarmed_at_start": count_if(verdict == "alarmed_at_start"),
        "warned_first": count_if(verdict == "warned"),
        "silent": count_if(verdict == "silent"),
        "median_lead_h": median("lead_h"),
    }
    stage_labels = create_label_df(series.sparkSession, "stage", stages)
    combined = union_by_name(
        [valid_forecasts, replayed, compute_lead_times(replayed, keys), stage_labels]
    )
    return combined.groupBy("stage").agg(*alias_columns(metrics))


def _aggregate_per_scenario(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Aggregate per scenario and for ``all``. A placeholder row keeps the total on empty input."""
    placeholder = create_label_df(df.sparkSession, "scenario_id", [TOTAL_LABEL])
    combined = union_by_name([with_total_group(df, "scenario_id"), placeholder])
    return combined.groupBy("scenario_id").agg(*alias_columns(metrics))


def score_alerts(replayed: DataFrame) -> DataFrame:
    """Aggregate alert outcomes, operator actions and lead times, per scenario and overall."""
    outcomes = replayed.select("scenario_id", "kind", "status", "outcome", "acted")
    acted, verdict = col("acted"), col("verdict")
    fp_by_kind = {
        k: (col("outcome") == "fp") & (col("kind") == k) for k in ("pond", "dam")
    }
    scored_by_status = {
        status: _is_scored() & (col("status") == status) for status in ("danger", "ok")
    }
    count_conditions = {
        "fp_pond": fp_by_kind["pond"],
        "fp_dam": fp_by_kind["dam"],
        "fp_dam_acted": fp_by_kind["dam"] & acted,
        "n_danger": scored_by_status["danger"],
        "danger_acted": scored_by_status["danger"] & acted,
        "n_ok": scored_by_status["ok"],
        "ok_acted": scored_by_status["ok"] & acted,
        "operator_raises": verdict.isNotNull(),
        "warned_first": verdict == "warned",
        "silent": verdict == "silent",
        "danger_first": col("danger_lead_h").isNotNull(),
    }
    # Lead times are whole hours within a scenario, so low cardinality keeps exact medians cheap.
    metrics = {
        **_outcome_counts(),
        **{name: count_if(condition) for name, condition in count_conditions.items()},
        "median_lead_h": median("lead_h"),
        "median_danger_lead_h": median("danger_lead_h"),
    }
    return _aggregate_per_scenario(
        union_by_name([outcomes, compute_lead_times(replayed)]), metrics
    )


def compute_level_errors(replayed: DataFrame) -> DataFrame:
    """Compute the peak level error given actual releases, for both actual and forecast inflow."""
    inflow_cols = {"balance": "actual_inflows", "forecast": "inflow_path"}
    for name, inflow_col in inflow_cols.items():
        projected = balance.with_water_balance(
            replayed, inflow_col, "get(actual_outflows, {hour})"
        )
        replayed = projected.withColumn(
            name, F.abs(col("peak_level") - col("actual_max"))
        )
    flows = concat("actual_inflows", "actual_outflows")
    is_valid = _is_scored() & forall(flows, lambda flow: flow.isNotNull())
    inflow = col("inflow_3h")
    peak_inflow = array_max("actual_inflows")
    is_big_rise = (peak_inflow >= BIG_RISE_FACTOR * greatest(inflow, lit(1.0))) & (
        peak_inflow >= inflow + BIG_RISE_FLOW
    )
    errors = replayed.select(
        "scenario_id",
        *(when(is_valid, col(name)).alias(name) for name in inflow_cols),
        is_big_rise.alias("is_big_rise"),
    )
    big_rise_error = when(col("is_big_rise"), col("forecast"))
    metrics = {
        "n": count("balance"),
        "mae_balance": avg("balance"),
        "mae_forecast": avg("forecast"),
        "n_big_rise": count(big_rise_error),
        "mae_big_rise": avg(big_rise_error),
    }
    return _aggregate_per_scenario(errors, metrics)


def evaluate_release_advice(replayed: DataFrame) -> DataFrame:
    """Compare recommended and actual releases at steps where an increase was recommended."""
    recommendations = materialize(
        balance.recommend_release(replayed).select(
            "scenario_id", "enough", "safe_q", "actual_release"
        )
    )
    is_comparable = ~col("enough") & (col("actual_release") > 0)
    comparisons = recommendations.select(
        "scenario_id",
        when(is_comparable, col("safe_q")).alias("advised"),
        when(is_comparable, col("actual_release")).alias("actual"),
    ).withColumn("ratio", col("advised") / col("actual"))
    metrics = {
        "n_cases": count("ratio"),
        "mean_advised": avg("advised"),
        "mean_actual": avg("actual"),
    }
    medians = compute_exact_medians(
        with_total_group(comparisons, "scenario_id"), ["scenario_id"], "ratio"
    )
    return (
        _aggregate_per_scenario(comparisons, metrics)
        .join(
            medians.withColumnRenamed("median", "median_ratio"), "scenario_id", "left"
        )
        .select("scenario_id", "n_cases", "median_ratio", "mean_advised", "mean_actual")
    )
