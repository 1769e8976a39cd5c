"""Train and evaluate inflow forecast models, one per dam and horizon.

Models predict the change in smoothed inflow, so a model that learns nothing reduces to the
persistence (no-change) baseline that skill is measured against. The split is chronological: years
before 2023 are for training, 2023 sets anomaly thresholds, and later years are for testing.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    median,
    percentile,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from freshet.operators import features
from freshet.operators.learners import BoostedTrees, Learner, least_squares
from freshet.operators.series import full_series_window
from freshet.operators.tables import (
    create_label_df,
    alias_columns,
    explode_records,
    union_by_name,
    get_task_count,
)

VALIDATION_YEAR = 2023
MIN_TRAINING_ROWS = 5000
MIN_TEST_ROWS = 2000
HIGH_WATER_QUANTILE = 0.95
# Below this baseline MAE (in m^3/s) a dam is nearly dry, so error ratios are not meaningful.
MIN_BASE_ERROR = 0.5

MODEL_KEYS = ("damcode", "horizon_h")
DAM_ONLY_FEATURE_SETS = {"predicted": features.DAM_FEATURES}
LINEAR_FEATURES = ("s3", "s3_d1", "s3_d3", *features.RAIN_FEATURES)
GAUGE_MODEL_FEATURES = (*features.DAM_FEATURES, *features.UPSTREAM_FEATURES)
WEATHER_MODEL_FEATURES = (*GAUGE_MODEL_FEATURES, *features.WEATHER_FEATURES)
ABLATION_FEATURE_SETS = {
    "m1": features.DAM_FEATURES,
    "m2": GAUGE_MODEL_FEATURES,
    "m3": WEATHER_MODEL_FEATURES,
    "m4": (*WEATHER_MODEL_FEATURES, "future_rain{h}"),
}

# Model fitting is slow, so use many small tasks to balance the load.
_TASKS_PER_CORE = 8


def _expand_column_templates(
    templates: Iterable[str], horizons: Sequence[int]
) -> list[str]:
    """Substitute each horizon for ``{h}`` and return the distinct column names."""
    return list(
        dict.fromkeys(template.format(h=h) for template in templates for h in horizons)
    )


def get_feature_columns(
    feature_sets: Mapping[str, Sequence[str]], horizons: Sequence[int]
) -> list[str]:
    """Return the distinct columns required across all feature sets and horizons."""
    return _expand_column_templates(
        (name for names in feature_sets.values() for name in names), horizons
    )


def repartition_for_training(df: DataFrame) -> DataFrame:
    """Repartition by dam into the partitions used for model fitting.

    Features added afterwards keep this partitioning, so only the narrow input rows are shuffled.
    """
    return df.repartition(get_task_count(df, _TASKS_PER_CORE), "damcode")


def _fit_predict_horizon(
    train_pdf: pd.DataFrame,
    predict_pdf: pd.DataFrame,
    learner: Learner,
    feature_sets: Mapping[str, Sequence[str]],
    horizon: int,
) -> dict[str, pd.Series]:
    """Predict with each feature set. Sets differing only in all-null training columns share a model."""
    target_delta = (train_pdf[f"y{horizon}"] - train_pdf["s3"]).to_numpy()
    has_values = train_pdf.notna().any()
    delta_cache, predictions = {}, {}
    for name, templates in feature_sets.items():
        usable_cols = tuple(
            column
            for column in _expand_column_templates(templates, [horizon])
            if has_values[column]
        )
        if usable_cols not in delta_cache:
            x_train, x_predict = (
                pdf[list(usable_cols)].to_numpy(float)
                for pdf in (train_pdf, predict_pdf)
            )
            delta_cache[usable_cols] = learner(x_train, target_delta, x_predict)
        predictions[f"{name}_{horizon}"] = predict_pdf["s3"] + delta_cache[usable_cols]
    return predictions


def fit_predict_by_group(
    features_df: DataFrame,
    learner: Learner,
    feature_sets: Mapping[str, Sequence[str]],
    horizons: Sequence[int],
    kept: Sequence[str] = (),
    keys: Sequence[str] = ("damcode",),
    min_training_rows: int = 1,
) -> DataFrame:
    """Fit a model per group and horizon on the ``is_training`` rows and predict the other rows.

    Returns the non-training rows with ``s3``, ``y<h>``, the ``kept`` passthrough columns and
    predictions ``<feature set>_<h>``, which are null if there are too few training rows. In column
    names, ``{h}`` is a placeholder for the horizon. ``keys`` must include ``damcode``, so group
    size is bounded by the length of one dam's time series.
    """
    passthrough_cols = _expand_column_templates(
        (*keys, "hidx", "s3", "y{h}", *kept), horizons
    )
    feature_cols = get_feature_columns(feature_sets, horizons)
    prediction_cols = _expand_column_templates(
        (f"{name}_{{h}}" for name in feature_sets), horizons
    )

    def fit_predict(group_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.sort_values("hidx")
        predict_pdf = group_pdf[~group_pdf["is_training"]]
        predictions = dict.fromkeys(prediction_cols, np.nan)
        for h in horizons:
            train_pdf = group_pdf[group_pdf["is_training"] & group_pdf[f"y{h}"].notna()]
            if len(predict_pdf) and len(train_pdf) >= min_training_rows:
                predictions |= _fit_predict_horizon(
                    train_pdf, predict_pdf, learner, feature_sets, h
                )
        return predict_pdf[passthrough_cols].assign(**predictions)

    schema = StructType(
        [
            *features_df.select(passthrough_cols).schema,
            *(StructField(name, DoubleType()) for name in prediction_cols),
        ]
    )
    input_df = features_df.select(
        *dict.fromkeys((*passthrough_cols, *feature_cols, "is_training"))
    )
    return (
        repartition_for_training(input_df)
        .groupBy(*keys)
        .applyInPandas(fit_predict, schema)
    )


def predict(
    features_df: DataFrame,
    learner: Learner,
    feature_sets: Mapping[str, Sequence[str]],
    horizons: Sequence[int],
    kept: Sequence[str] = (),
    keys: Sequence[str] = ("damcode",),
    min_training_rows: int = 1,
) -> DataFrame:
    """Run ``fit_predict_by_group`` and unpivot to one row per ``horizon_h``, with its ``actual``."""
    wide_df = fit_predict_by_group(
        features_df, learner, feature_sets, horizons, kept, keys, min_training_rows
    )
    column_templates = {
        "actual": "y{h}",
        **{name.replace("{h}", ""): name for name in kept},
        **{name: f"{name}_{{h}}" for name in feature_sets},
    }
    horizon_records = (
        {
            "horizon_h": lit(h),
            **{name: col(c.format(h=h)) for name, c in column_templates.items()},
        }
        for h in horizons
    )
    return wide_df.select(*keys, "hidx", "s3", explode_records(horizon_records))


def forecast_test_years(
    features_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = DAM_ONLY_FEATURE_SETS,
    learner: Learner = BoostedTrees(),
    horizons: Sequence[int] = features.HORIZONS,
    kept: Sequence[str] = (),
    with_validation: bool = False,
) -> DataFrame:
    """Forecast the test years, and optionally the validation year, from the training years.

    Only rows with non-null ``s3`` and ``actual`` are used. A dam is skipped at any horizon where it
    has too few training or test rows.
    """
    year = col("year")
    dam_window = full_series_window("damcode")
    is_training = year < VALIDATION_YEAR
    is_test = year > VALIDATION_YEAR
    split_cols = {"is_training": is_training, "is_test": is_test}
    for h in horizons:
        actual = col(f"y{h}")
        n_train = count(when(is_training, actual)).over(dam_window)
        n_test = count(when(is_test, actual)).over(dam_window)
        high_water_threshold = percentile(
            when(is_training, actual), HIGH_WATER_QUANTILE
        ).over(dam_window)
        split_cols |= {
            f"y{h}": when(
                (n_train >= MIN_TRAINING_ROWS) & (n_test >= MIN_TEST_ROWS), actual
            ),
            f"n_train{h}": n_train,
            f"high_water{h}": high_water_threshold,
        }
    eligible_df = (
        features_df.where(
            col("s3").isNotNull() & (lit(with_validation) | is_training | is_test)
        )
        .withColumns(split_cols)
        .where(coalesce(*(f"y{h}" for h in horizons)).isNotNull())
    )
    kept = ("is_test", "n_train{h}", "high_water{h}", *kept)
    forecasts_df = predict(eligible_df, learner, feature_sets, horizons, kept).where(
        "actual IS NOT NULL"
    )
    return forecasts_df.withColumn(
        "is_high", F.round("actual", 6) >= F.round("high_water", 6)
    )


def forecast_with_upstream(
    features_df: DataFrame, with_validation: bool = False
) -> DataFrame:
    """Forecast with dam features only (``predicted``) and with gauges added (``with_upstream``)."""
    feature_sets = {**DAM_ONLY_FEATURE_SETS, "with_upstream": GAUGE_MODEL_FEATURES}
    return forecast_test_years(
        features_df, feature_sets, kept=["gauged"], with_validation=with_validation
    )


def _mean_absolute_error(forecast_col: str, high_water: bool = False) -> Column:
    abs_error = F.abs(col("actual") - col(forecast_col))
    return avg(when(col("is_high"), abs_error) if high_water else abs_error)


def _rounded_mae(forecast_col: str, high_water: bool = False) -> Column:
    return F.round(_mean_absolute_error(forecast_col, high_water), 2)


def _skill_score(forecast_col: str, high_water: bool = False) -> Column:
    """Return the relative MAE reduction over the baseline, using the rounded MAEs as reported."""
    baseline_mae = _rounded_mae("s3", high_water)
    model_mae = _rounded_mae(forecast_col, high_water)
    return when(
        baseline_mae >= MIN_BASE_ERROR, F.round(1 - model_mae / baseline_mae, 3)
    )


def score_linear_forecasts(features_df: DataFrame) -> DataFrame:
    """Compute the test MAE of least-squares and persistence forecasts per dam and horizon."""
    forecasts_df = forecast_test_years(
        features_df, {"predicted": LINEAR_FEATURES}, least_squares
    )
    return forecasts_df.groupBy(*MODEL_KEYS, "n_train").agg(
        count("*").alias("n_test"),
        _mean_absolute_error("s3").alias("mae_base"),
        _mean_absolute_error("predicted").alias("mae_model"),
    )


def compute_forecast_skill(forecasts_df: DataFrame) -> DataFrame:
    """Compute test MAE and skill per dam and horizon, overall and for high water."""
    metrics = {
        "n_test": count("*"),
        "n_high": count_if("is_high"),
        "mae_base": _rounded_mae("s3"),
        "mae_model": _rounded_mae("predicted"),
        "mae_base_high": _rounded_mae("s3", high_water=True),
        "mae_model_high": _rounded_mae("predicted", high_water=True),
        "skill": _skill_score("predicted"),
        "skill_high": _skill_score("predicted", high_water=True),
    }
    return (
        forecasts_df.where("is_test").groupBy(*MODEL_KEYS).agg(*alias_columns(metrics))
    )


def summarize_skill(skill_df: DataFrame) -> DataFrame:
    """Return the number of dams beating the baseline and the median skill per horizon and scope."""
    horizons_df = create_label_df(skill_df.sparkSession, "horizon_h", features.HORIZONS)
    skill_col_by_scope = {"all": "skill", "high_water": "skill_high"}
    long_df = union_by_name([skill_df, horizons_df]).select(
        "horizon_h",
        explode_records(
            {"scope": lit(scope), "value": col(c)}
            for scope, c in skill_col_by_scope.items()
        ),
    )
    # Skill is rounded to three decimals, so an exact median tracks only a few thousand values.
    return long_df.groupBy("horizon_h", "scope").agg(
        count("value").alias("dams_evaluated"),
        count_if(col("value") > 0).alias("dams_beating_base"),
        F.round(median("value"), 3).alias("median_skill"),
    )


def compute_upstream_skill(forecasts_df: DataFrame) -> DataFrame:
    """Compare the skill of ``predicted`` and ``with_upstream`` per gauged dam and horizon."""
    metrics = {
        "n_test": count("*"),
        "mae_base": _rounded_mae("s3"),
        "skill_dam_only": _skill_score("predicted"),
        "skill_upstream": _skill_score("with_upstream"),
    }
    skill_df = (
        forecasts_df.where("is_test AND gauged")
        .groupBy(*MODEL_KEYS)
        .agg(*alias_columns(metrics))
    )
    return skill_df.withColumn(
        "gain", F.round(col("skill_upstream") - col("skill_dam_only"), 3)
    )


def with_median_gain(skill_df: DataFrame) -> DataFrame:
    """Add each horizon's ``median_gain`` to the ``compute_upstream_skill`` output, reading it twice."""
    median_gain_df = skill_df.groupBy("horizon_h").agg(
        median("gain").alias("median_gain")
    )
    return skill_df.join(broadcast(median_gain_df), "horizon_h").select(
        *skill_df.columns, "median_gain"
    )


def score_feature_ablation(features_df: DataFrame) -> DataFrame:
    """Compute test MAE per ablation stage, from persistence (``m0``) to known future rain (``m4``)."""
    stages = ("m0", *ABLATION_FEATURE_SETS)
    forecasts_df = forecast_test_years(
        features_df, ABLATION_FEATURE_SETS, kept=["gauged"]
    )
    shared_metrics = {
        "n_dams": count_distinct("damcode"),
        "n_test": count("*"),
        "n_high": count_if("is_high"),
        "mae_base": _mean_absolute_error("s3"),
    }
    stage_errors = [
        struct(
            lit(stage).alias("stage"),
            _mean_absolute_error(stage).alias("mae"),
            _mean_absolute_error(stage, high_water=True).alias("mae_high"),
        )
        for stage in stages
    ]
    return (
        forecasts_df.withColumn("m0", col("s3"))
        .groupBy("horizon_h", "gauged")
        .agg(*alias_columns(shared_metrics), array(*stage_errors).alias("errors"))
        .select("*", inline("errors"))
        .select("stage", "horizon_h", "gauged", *shared_metrics, "mae", "mae_high")
    )
