"""Validate the models against direct fits, held-out data and synthetic data with known effects."""

import math
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from isobeat.kernels.spans import find_significant_spans
from isobeat.models import (
    anomalies,
    forecast,
    outcomes,
    profiles,
    sunshine,
    weather_effects,
)
from isobeat.models.expectation import filter_reported_months, compute_expected_counts
from isobeat.reports.floods import read_valid_floods
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import FACTORS
from tests.brute_force import great_circle_m
from tests.support import collect_rows, create_df

AREA_CRIME_TYPE_KEYS = ["boundary_id", "crime_type"]
COUNT_SCHEMA = (
    "boundary_id long, longitude double, latitude double, date_id int, crime_count long"
)
FLOOD_SCHEMA = "flood_id long, date_id int, longitude double, latitude double"


def read_model_scores(job_args, model_name):
    return Warehouse(*job_args).table("model", f"{model_name}_scores").read().first()


def rmse(errors):
    return math.sqrt((errors**2).mean())


def test_multiple_regression_matches_numpy_least_squares(built, sample):
    factors = list(FACTORS.values())
    groups = (
        sample.frame("monthly_series")
        .dropna(subset=factors)
        .groupby(AREA_CRIME_TYPE_KEYS)
    )
    actual = collect_rows(weather_effects.weather_multiple_regression(*built))
    eligible_group_sizes = {
        key: len(group) for key, group in groups if len(group) >= 24
    }
    assert {row[:2]: row[2] for row in actual} == eligible_group_sizes != {}
    for area, crime_type, _, *results in actual:
        group = groups.get_group((area, crime_type))
        varying_factors = [name for name in factors if np.ptp(group[name]) >= 1e-6]
        design = group.assign(one=1.0)[["one", *varying_factors]]
        y = group.normalized_crime_per_month
        solution = np.linalg.lstsq(design, y)[0]
        coefficients = dict(zip(design, solution))
        expected = [
            *map(coefficients.get, ["one", *factors]),
            rmse(y - design @ solution),
        ]
        assert results == pytest.approx(expected, abs=1e-7)


def test_count_model_converges_to_maximum_likelihood(built, sample):
    months = (
        sample.frame("dim_weather").merge(sample.frame("dim_date")).query("year > 2010")
    )
    months = months.merge(sample.frame("dim_boundary")).dropna(subset="rainfall")
    counts = sample.frame("monthly_series")[
        [*AREA_CRIME_TYPE_KEYS, "year", "month", "crime_count"]
    ]
    totals = months.merge(counts).groupby("crime_type").crime_count.sum()
    actual = collect_rows(weather_effects.weather_count_model(*built))
    assert {row[0]: row[1] for row in actual} == totals[totals >= 100].to_dict() != {}
    for crime_type, total, temp_effect, rain_effect in actual:
        type_counts = counts[counts.crime_type == crime_type]
        panel = months.merge(type_counts, how="left").fillna({"crime_count": 0})
        x = panel[["average_temp", "rainfall"]].to_numpy() / [1, 100]
        panel["odds"] = np.exp(x @ [temp_effect, rain_effect])
        stratum_totals = panel.groupby(["boundary_id", "year"])[
            ["crime_count", "odds"]
        ].transform("sum")
        residual = (
            panel.crime_count
            - panel.odds * stratum_totals.crime_count / stratum_totals.odds
        )
        assert np.abs(residual @ x).max() / total < 1e-9


def test_bootstrap_bounds_approximate_reference_quantiles(built, sample):
    gradients = sample.frame("weather_gradients").dropna(subset="slope_temp")
    actual = collect_rows(weather_effects.slope_bootstrap_intervals(*built))
    assert len(actual) == gradients.crime_type.nunique()
    for crime_type, count, mean, lower, upper in actual:
        slopes = gradients.slope_temp[gradients.crime_type == crime_type]
        means = (
            np.random.default_rng(1).choice(slopes, (20_000, len(slopes))).mean(axis=1)
        )
        assert (count, mean) == pytest.approx((len(slopes), slopes.mean()))
        for bound, quantiles in [(lower, [0.01, 0.045]), (upper, [0.955, 0.99])]:
            assert bound == pytest.approx(
                np.clip(bound, *np.quantile(means, quantiles)), abs=1e-12
            )


def test_bootstrap_of_single_area_returns_its_slope(spark):
    rows = [("a", 0.3), ("a", None), ("b", None)]
    gradients_df = create_df(spark, rows, "crime_type string, slope_temp double")
    result_df = weather_effects.bootstrap_mean_slopes(
        gradients_df, resamples=150, seed=1
    )
    assert collect_rows(result_df) == [("a", 1, 0.3, 0.3, 0.3)]


def test_forecast_outperforms_seasonal_naive_baseline(built, sample):
    forecasts = forecast.area_crime_forecast(*built).toPandas()
    trends = sample.frame("area_monthly_trends").query("73 <= date_id <= 84")
    joined = forecasts.merge(trends, validate="one_to_one")
    assert len(joined) == len(forecasts) == len(trends) and joined.actual_count.equals(
        joined.crime_count
    )
    predictions = (joined.forecast_count, joined.count_year_before)
    errors = [rmse(prediction - joined.actual_count) for prediction in predictions]
    assert errors[0] < errors[1]
    assert joined.forecast_count.sum() == pytest.approx(
        joined.actual_count.sum(), rel=0.1
    )
    assert read_model_scores(built, "crime_forecast")[:2] == pytest.approx(errors)


@pytest.mark.parametrize("future", [0, 1000])
def test_forecast_captures_level_and_seasonality_without_data_leakage(spark, future):
    rows = [
        (
            area,
            (year - 2011) * 12 + month,
            year,
            month,
            area * month if year < 2017 else future,
        )
        for area, year, month in product([0, 1, 5], range(2015, 2019), range(1, 13))
    ]
    schema = "boundary_id int, date_id int, year int, month int, crime_count int"
    counts_df = create_df(spark, rows, schema)
    actual = collect_rows(
        forecast.forecast_year(counts_df, 2017).drop("actual_count", "baseline_count")
    )
    assert actual == [
        (area, 72 + m, area * m) for area, m in product([0, 1, 5], range(1, 13))
    ]
    assert set(
        collect_rows(forecast.forecast_year(counts_df, 2015), "forecast_count")
    ) == {(0.0,)}


def test_classifier_matches_baseline_accuracy_on_holdout_set(built, sample):
    incidents = sample.frame("clean_incidents").dropna(subset=["year", "outcome"])
    incidents["kind"] = incidents.crime_type.str.lower().fillna("?")
    incidents["end"] = incidents.outcome.str.lower()
    mode_by_type = (
        incidents.query("year < 2017")
        .groupby("kind")
        .end.agg(lambda labels: labels.mode().min())
    )
    holdout = incidents.query("year >= 2017")
    baseline = (holdout.kind.map(mode_by_type) == holdout.end).mean()

    predictions = outcomes.outcome_classifier(*built).toPandas()
    accuracy = predictions.query(
        "outcome == predicted_outcome"
    ).incident_count.sum() / len(holdout)
    assert (
        predictions.incident_count.sum() == len(holdout)
        and predictions.confidence.between(0, 1).all()
    )
    assert accuracy >= baseline - 0.01
    assert read_model_scores(built, "outcome_model") == pytest.approx(
        (accuracy, baseline)
    )


def test_classifier_needs_enough_samples_for_force_specific_predictions(spark):
    feature_schema = "crime_type string, reported_by string"
    training_rows = [
        ("theft", "usual", "closed", 5000),
        ("theft", None, "charged", 1000),
        ("theft", "tiny", "charged", 3),
        (None, "usual", "warned", 10),
    ]
    train_df = create_df(
        spark, training_rows, f"{feature_schema}, outcome string, incident_count long"
    )
    expected = [
        (None, "new", "warned"),
        ("new", "new", "closed"),
        ("theft", None, "charged"),
        ("theft", "tiny", "closed"),
    ]
    test_df = create_df(spark, expected, feature_schema)
    predictions_df = outcomes.predict_outcomes(test_df, outcomes.fit_outcomes(train_df))
    assert (
        collect_rows(predictions_df, *test_df.columns, "predicted_outcome") == expected
    )
    untrained_df = outcomes.predict_outcomes(
        test_df, outcomes.fit_outcomes(train_df.limit(0))
    )
    assert (
        collect_rows(untrained_df, "predicted_outcome", "confidence")
        == [(None, None)] * 4
    )


def test_each_area_is_assigned_to_nearest_centroid(built, sample):
    counts = (
        sample.frame("fact_incident")
        .groupby(AREA_CRIME_TYPE_KEYS)
        .size()
        .unstack(fill_value=0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        profiles.area_profile_clusters(*built)
        .toPandas()
        .set_index("boundary_id")
        .sort_index()
    )
    centroids = shares.groupby(actual.cluster_no).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert actual.crime_count.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.cluster_no.drop_duplicates().tolist() == [1, 2, 3, 4]
    assert actual.distance.tolist() == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (
        Warehouse(*built).table("model", "profile_centres").read().count()
        == centroids.size
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [(1, "a", 1), (2, "b", 2), (3, "a", 7), (4, "b", 1)]
    counts_df = create_df(
        spark, rows, "boundary_id long, crime_type string, crime_count long"
    )
    profiles_df = profiles.build_crime_profiles(
        counts_df, profiles.index_crime_types(counts_df)
    )
    result_df = profiles.assign_clusters(profiles_df, clusters=4, seed=0)
    assert collect_rows(result_df, "boundary_id", "cluster_no") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_sunshine_imputation_outperforms_monthly_mean_baseline(built, sample):
    key_cols = ["feed", "year", "month"]
    readings = sample.frame("clean_weather").query("has_point and 1 <= month <= 12")
    observed = readings.groupby(key_cols).hours_of_sun.mean()
    imputed = (
        sunshine.sunshine_imputation(*built).toPandas().set_index(key_cols).sort_index()
    )

    assert imputed.observed_sun.to_dict() == pytest.approx(
        observed.to_dict(), nan_ok=True
    )
    assert imputed.filled_sun.equals(imputed.observed_sun.fillna(imputed.predicted_sun))
    baseline = imputed.groupby("month").observed_sun.transform("mean")
    errors = [
        rmse(prediction - imputed.observed_sun)
        for prediction in (imputed.predicted_sun, baseline)
    ]
    assert errors[0] < 0.8 * errors[1] and (imputed.predicted_sun >= 0).all()
    assert read_model_scores(built, "filled_sunshine") == pytest.approx(errors)
    estimates_df = (
        Warehouse(*built).table("model", "filled_sunshine").read().where("is_estimate")
    )
    assert (
        collect_rows(estimates_df, *key_cols)
        == observed.index[observed.isna()].tolist()
    )


@pytest.mark.parametrize("own_sun", [100.0, -5.0, 1e300])
def test_sunshine_prediction_excludes_observations_from_same_feed(spark, own_sun):
    schema = "feed string, year int, month int, observed_sun double"
    rows = [("a", 2014, 1, own_sun), ("a", 2015, 1, own_sun), ("a", 2014, 7, None)]
    rows += [("b", 2014, 1, 40.0), ("b", 2013, 1, 60.0), ("b", 2014, 6, 200.0)]
    monthly_df = create_df(spark, rows, schema).selectExpr(
        "*", "0 AS longitude", "0 AS latitude"
    )
    predictions_df = sunshine.predict_sunshine(monthly_df).where("feed = 'a'")
    expected = [(2014, 1, 40.0), (2014, 7, 100.0), (2015, 1, 50.0)]
    assert collect_rows(predictions_df, "year", "month", "predicted_sun") == expected
    single_feed_df = sunshine.predict_sunshine(monthly_df.where("feed = 'a'"))
    assert collect_rows(single_feed_df, "predicted_sun") == [(None,)] * 3


def compute_baseline_count(area, month, temperature):
    return (10 + area) * math.exp(0.04 * temperature) * (1.5 if month == 20 else 1)


def make_counts_with_effect(spark, affected_area, affected_months, rate_ratio):
    """Generate seasonal counts and weather for 30 areas with two locations each. The data includes
    a national spike in month 20, a police force with a one-year reporting gap, and one location
    whose crime rate is multiplied by ``rate_ratio`` during ``affected_months``."""
    rng = np.random.default_rng(1)
    counts, weather = [], []
    for area, month in product(range(30), range(1, 49)):
        temperature = 10 + 7 * math.sin(month * math.pi / 6) + rng.normal(0, 2)
        weather.append((area, month, temperature))
        for lat in (50.0, 50.5):
            mean = compute_baseline_count(area, month, temperature)
            mean *= (
                rate_ratio
                if (area, lat) == (affected_area, 50.0) and month in affected_months
                else 1
            )
            if (count := rng.poisson(mean)) and not (area == 9 and month <= 12):
                counts.append(
                    (area, float(area), lat, month, count, "Lax" if area == 9 else "A")
                )
    counts = create_df(spark, counts, f"{COUNT_SCHEMA}, reported_by string")
    weather = create_df(
        spark, weather, "boundary_id long, date_id int, average_temp double"
    )
    return counts, filter_reported_months(counts, weather)


@pytest.fixture(scope="module")
def planted(spark):
    return make_counts_with_effect(spark, 7, range(20, 23), 3)


def test_only_unreported_months_are_filtered_out(planted):
    missing = set(product(range(30), range(1, 49))) - {
        row[:2] for row in collect_rows(planted[1])
    }
    assert missing == {(9, month) for month in range(1, 13)}


def test_scan_detects_only_injected_anomaly(planted):
    counts_df, weather_df = planted
    (anomaly,) = anomalies.scan_spans(
        counts_df, compute_expected_counts(counts_df, weather_df), 0.05
    ).collect()
    assert anomaly[:5] == (7, 7.0, 50.0, 20, 22)


def test_scan_reports_sustained_increase_as_single_span(spark):
    counts_df, weather_df = make_counts_with_effect(spark, 7, range(20, 34), 3)
    (anomaly,) = anomalies.scan_spans(
        counts_df, compute_expected_counts(counts_df, weather_df), 0.05
    ).collect()
    assert anomaly[:5] == (7, 7.0, 50.0, 20, 33)
    assert anomaly.rate_ratio == pytest.approx(3, rel=0.1)


def test_nearby_spikes_are_reported_as_separate_spans():
    observed = [10] * 20 + [90] + [10] * 4 + [45] + [10] * 20
    months = [
        {"date_id": date_id, "observed": count, "expected": np.mean(observed)}
        for date_id, count in enumerate(observed)
    ]
    (spans,) = find_significant_spans(pa.array([months]), threshold=10).to_pylist()
    assert [(span["first_date_id"], span["last_date_id"]) for span in spans] == [
        (20, 20),
        (25, 25),
    ]


def test_flood_effects_are_estimated_for_large_crime_reductions(spark, planted):
    counts_df, weather_df = planted
    multiplier = expr("if(boundary_id >= 20 AND date_id = boundary_id - 2, 0.15, 1)")
    counts_df = counts_df.withColumn(
        "crime_count", F.round(col("crime_count") * multiplier).cast("long")
    )
    rows = [(area, area - 2, float(area), 50.25) for area in range(20, 30)]
    floods_df = create_df(spark, rows, FLOOD_SCHEMA)
    reported_df = filter_reported_months(counts_df, weather_df)
    ratios = (
        anomalies.estimate_effects(counts_df, reported_df, floods_df, 30_000.0)
        .toPandas()
        .rate_ratio
    )
    # A single month's count has about 10% sampling noise, so only the mean gets a tight tolerance.
    assert len(ratios) == 10 and ratios.between(0.1, 0.22).all()
    assert ratios.mean() == pytest.approx(0.15, abs=0.015)


def test_only_facts_near_floods_are_grouped_by_location(spark):
    rows = [(1, 0.0, 50 + step / 100, 1, 1, "A") for step in [0, 4, *range(50, 90)]]
    facts_df = create_df(spark, rows, f"{COUNT_SCHEMA}, reported_by string")
    floods_df = create_df(spark, [(1, 1, 0.0, 50.0), (2, 1, 0.0, 50.001)], FLOOD_SCHEMA)
    counts_df = anomalies.count_facts_around_floods(facts_df, floods_df, 5000.0)
    assert collect_rows(counts_df, "latitude", "crime_count") == [
        (None, 40),
        (50.0, 1),
        (50.04, 1),
    ]


def test_flood_effect_estimate_controls_for_national_spike(spark, planted):
    rows = [(1, 20, 7.0, 50.0), (2, 20, 15.0, 50.0), (3, 20, 99.0, 0.0)]
    floods_df = create_df(spark, rows, FLOOD_SCHEMA)
    affected, unaffected = sorted(
        anomalies.estimate_effects(*planted, floods_df, 5000.0).collect()
    )
    temperatures = dict(
        collect_rows(planted[1].where("date_id = 20"), "boundary_id", "average_temp")
    )
    for effect, area, ratio in [(affected, 7, 3), (unaffected, 15, 1)]:
        true_mean = compute_baseline_count(area, 20, temperatures[area])
        assert effect.expected_count == pytest.approx(true_mean, rel=0.12)
        assert effect.ratio_lower < ratio < effect.ratio_upper < 2 * effect.ratio_lower
        assert effect.control_areas == 28


def test_flood_observed_counts_match_nearby_incidents(built, sample):
    effects = anomalies.flood_effect_estimate(*built).toPandas().set_index("flood_id")
    nearby_counts = sample.frame("incidents_near_floods").groupby("flood_id").size()
    assert sorted(effects.index) == sorted(sample.frame("flood_events").flood_id)
    assert (
        effects.observed_count[nearby_counts.index].tolist() == nearby_counts.tolist()
    )


def test_hotspot_scan_independently_detects_high_impact_floods(spark, sample_dir):
    # The sample dataset has too few incidents near each flood for a detectable effect.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    effects_df = anomalies.flood_effect_estimate(spark, data_dir)
    floods_df = read_valid_floods(Warehouse(spark, data_dir)).join(
        effects_df, "flood_id"
    )
    high_impact_df = floods_df.where("ratio_lower > 3 AND excess_count > 40")
    hotspots = anomalies.emerging_hotspots(spark, data_dir).collect()
    assert not high_impact_df.isEmpty()
    for month, *centre in collect_rows(
        high_impact_df, "date_id", "longitude", "latitude"
    ):
        locations = [
            hotspot[1:3] for hotspot in hotspots if hotspot.first_date_id == month
        ]
        assert min(great_circle_m(centre, location) for location in locations) < 10_000
