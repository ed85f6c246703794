"""Tests that evaluate the models on held-out data."""

import random
from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from skyledger.plans.inputs import read_filings, read_legs, read_weather_reports
from skyledger.plans.inputs import read_weather_buckets
from skyledger.plans.models import flight_outcomes, queries, sql
from skyledger.plans.models.demand import forecast_passengers
from skyledger.plans.models.learning import learn_duration, learn_probability
from skyledger.plans.models.regimes import (
    MEASUREMENT_COLUMNS,
    regime_means,
    with_regimes,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

BUCKETS_SCHEMA = "temp_f double, dew_f double, wind_kt double, visibility_mi double"


def get_predictions_and_history(spark, lake, query, outcomes_sql):
    """Return the predictions and training rows, asserting that the predictions cover exactly the held-out rows."""
    predictions = query(spark, lake).toArrow()
    labels = run_sql(outcomes_sql, lake)
    assert_same_rows(
        predictions.drop_columns(predictions.column_names[-1]),
        labels.filter(labels["later"]).drop_columns("later"),
    )
    return predictions.to_pandas(), labels.to_pandas().query("not later")


@pytest.mark.parametrize(
    ("query", "outcomes", "least_area", "most_bias"),
    [
        (queries.predict_departure_delay, sql.DELAY_OUTCOMES, 0.62, 0.08),
        (queries.predict_cancellation, sql.CANCELLATION_OUTCOMES, 0.68, 0.03),
    ],
    ids=["delay", "cancellation"],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, lake, query, outcomes, least_area, most_bias
):
    predictions, _ = get_predictions_and_history(spark, lake, query, outcomes)
    is_positive = predictions.iloc[:, 1]
    auc = (
        predictions.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert predictions.probability.between(0, 1).all()
    assert (
        auc >= least_area
        and abs(predictions.probability.mean() - is_positive.mean()) <= most_bias
    )


@pytest.mark.parametrize(
    ("query", "outcomes", "label", "most_error"),
    [
        (queries.predict_taxi_out, sql.TAXI_OUTCOMES, "taxi_out", 0.85),
        (queries.predict_time_to_landing, sql.LANDING_OUTCOMES, "minutes_left", 0.3),
    ],
    ids=["taxi", "landing"],
)
def test_duration_models_beat_training_mean_baseline(
    spark, lake, query, outcomes, label, most_error
):
    predictions, training_rows = get_predictions_and_history(
        spark, lake, query, outcomes
    )
    assert predictions.predicted_minutes.between(0, 1000).all()
    mae = (predictions[label] - predictions.predicted_minutes).abs().mean()
    baseline_mae = (predictions[label] - training_rows[label].mean()).abs().mean()
    assert mae <= most_error * baseline_mae


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward_lake, tmp_path
):
    legs_df = read_legs(spark, awkward_lake, "sched_dep")
    reports_df = read_weather_reports(
        spark, awkward_lake, *flight_outcomes.WEATHER_FIELDS
    )
    relabeled_df = legs_df.withColumn(
        "status", expr("IF(year(fl_date) < 2024, status, 'cancelled')")
    ).repartition(7)
    first_df, second_df = (
        flight_outcomes.predict_cancellation_probability(
            input_df, reports_df, date(2024, 1, 1), str(tmp_path / name)
        ).table
        for name, input_df in {"first": legs_df, "second": relabeled_df}.items()
    )
    assert collect_sorted_rows(
        first_df, "record_id", "prediction"
    ) == collect_sorted_rows(second_df, "record_id", "prediction")
    assert len(PipelineModel.load(str(tmp_path / "first")).stages) == 2


@pytest.mark.parametrize("learn", [learn_probability, learn_duration])
@pytest.mark.parametrize(
    "past", [[], [(1, "seen", 0.0, False)]], ids=["no past", "one example"]
)
def test_scores_unseen_category_with_little_or_no_training_data(
    table, tmp_path, learn, past
):
    examples_df = table(
        "id int, kind string, label double, later boolean",
        [*past, (2, "unseen", 1.0, True)],
    )
    ((scored_id, prediction),) = collect_sorted_rows(
        learn(examples_df, ["kind"], str(tmp_path / "model")).table, "id", "prediction"
    )
    assert scored_id == 2 and 0 <= prediction <= 1


def test_forecast_beats_summer_mean_baseline_without_data_leakage(spark, lake):
    forecast = queries.forecast_route_passengers(spark, lake).toArrow()
    actuals = run_sql(sql.LAST_QUARTER_PASSENGERS, lake)
    assert_same_rows(
        forecast.drop_columns("forecast"), actuals.drop_columns("summer_mean")
    )
    merged = forecast.to_pandas().merge(actuals.to_pandas())
    assert (merged.forecast >= 0).all()
    assert (merged.actual - merged.forecast).abs().sum() <= 0.9 * (
        merged.actual - merged.summer_mean
    ).abs().sum()
    history_df = read_filings(spark, lake).where("flight_year < 2024 OR month_num <= 9")
    assert_same_rows(
        forecast_passengers(history_df, 2024, 9, 3).drop("actual"),
        forecast.drop_columns("actual"),
    )


def test_regime_clusters_are_compact_and_numbered_by_size(spark, lake):
    regimes = queries.weather_regimes(spark, lake).toArrow()
    reference = run_sql(sql.REGIME_FEATURES, lake)
    assert_same_rows(
        regimes.drop_columns("regime"), reference.select(["station", "bucket"])
    )
    merged = regimes.to_pandas().merge(reference.to_pandas())
    features = merged[reference.column_names[2:]]
    scaled = (features - features.mean()) / features.std()
    inertia = (
        ((scaled - scaled.groupby(merged.regime).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    sizes = merged.regime.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4, 5, 6] and sizes.is_monotonic_decreasing
    assert inertia <= 0.45 * (scaled**2).to_numpy().sum()
    assert merged.groupby(list(features)).regime.nunique().max() == 1
    assert sizes.min() >= 0.01 * len(merged), "a regime was spent on faulty readings"


@pytest.mark.parametrize(
    "faults", [{"temp_f": 9999}, {"temp_f": 700}, {"dew_f": -9999, "wind_kt": 9999}]
)
def test_regime_clusters_are_robust_to_outliers(spark, lake, faults):
    buckets = (
        read_weather_buckets(spark, lake, *MEASUREMENT_COLUMNS)
        .dropna()
        .orderBy("station", "valid")
        .select(*MEASUREMENT_COLUMNS)
        .toPandas()
    )
    for row, (column, outlier) in enumerate(faults.items()):
        buckets.loc[row, column] = outlier
    clustered = with_regimes(spark.createDataFrame(buckets), 6).toPandas()
    features = clustered[list(MEASUREMENT_COLUMNS)].assign(
        dew_f=clustered.temp_f - clustered.dew_f
    )
    scaled = (features - features.mean()) / features.std()
    inertia = (
        ((scaled - scaled.groupby(clustered.regime).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        clustered.regime.nunique() == 6
        and inertia <= 0.45 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 6])
def test_each_distinct_point_gets_own_regime_when_at_most_k_exist(table, kinds):
    rows = [
        (10.0**kind, 0.0, 5.0, 10.0)
        for kind in range(kinds)
        for _ in range(kinds - kind)
    ]
    means_df = regime_means(
        with_regimes(table(BUCKETS_SCHEMA, [*rows, (1.0, None, 1.0, 1.0)]), 6)
    )
    expected = [(kind + 1, kinds - kind, 10.0**kind) for kind in range(kinds)]
    assert collect_sorted_rows(means_df, "regime", "buckets", "temp_f") == expected


def test_regimes_are_independent_of_partitioning(table):
    rng = random.Random(3)
    buckets_df = table(
        BUCKETS_SCHEMA,
        [tuple(float(rng.randint(0, 9)) for _ in range(4)) for _ in range(300)],
    )
    assert collect_sorted_rows(with_regimes(buckets_df, 6)) == collect_sorted_rows(
        with_regimes(buckets_df.repartition(7), 6)
    )
