"""Tests for model accuracy on held-out rides and for data leakage."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from cabgrid.models.anomalies import AnomalyModel
from cabgrid.models.demand import forecast_demand
from cabgrid.models.destinations import DestinationModel
from cabgrid.models.duration import DurationModel
from cabgrid.models.tariff import TariffModel
from cabgrid.models.tips import TipModel
from cabgrid.operators.grid import grid_rides
from cabgrid.plans import common_sql as sql
from cabgrid.plans import live, models
from cabgrid.plans.rides_sql import GEO_DISTANCE
from cabgrid.sources.tables import read_curated_rides
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_df,
    add_ride_seq,
    make_ride,
    fetch_sql_rows,
)

TEST_START = datetime(2025, 6, 2)
TRAINING_SET_SQL = (
    f"FROM ({sql.CURATED_RIDES}) WHERE pickup_datetime < TIMESTAMP '{TEST_START}'"
)
TEST_SET_SQL = (
    f"FROM ({sql.CURATED_RIDES}) WHERE pickup_datetime >= TIMESTAMP '{TEST_START}'"
)
PAID_BY_CARD_SQL = "coalesce(upper(trim(payment_type)) = 'CRD', false)"


def mean_absolute_error(predicted, actual) -> float:
    return np.abs(np.array(predicted) - np.array(actual)).mean()


def assert_saved_metrics(model_dir, **expected_metrics):
    saved_metrics = json.loads((model_dir / "evaluation.json").read_text())
    assert {name: saved_metrics[name] for name in expected_metrics} == pytest.approx(
        expected_metrics
    )


def test_duration_model_beats_linear_baseline(spark, city, tmp_path):
    def fetch_distances_and_durations(rides_sql):
        columns = f"ride_seq, straight_m, {sql.DURATION}"
        query = f"SELECT {columns} FROM ({rides_sql}) JOIN ({GEO_DISTANCE}) USING (ride_seq)"
        return np.array(sorted(fetch_sql_rows(city, query))).T

    coefficients = np.polyfit(*fetch_distances_and_durations(TRAINING_SET_SQL)[1:], 1)
    seqs, metres, secs = fetch_distances_and_durations(TEST_SET_SQL)
    rows = sorted(models.trip_duration_model(spark, city, str(tmp_path)).collect())
    assert [row[:2] for row in rows] == list(zip(seqs, secs))
    model_mae = mean_absolute_error([row.predicted_secs for row in rows], secs)
    baseline_mae = mean_absolute_error(np.polyval(coefficients, metres), secs)
    assert model_mae <= 0.75 * baseline_mae
    assert_saved_metrics(
        tmp_path / "duration_model", model_error=model_mae, baseline_error=baseline_mae
    )

    unseen_df = make_df(
        spark, "rides", [make_ride((1, 1), (300, 300)), make_ride((7, 7), (7, 7))]
    )
    features_df = unseen_df.select("pickup_datetime", unseen_df.colRegex("`.*itude`"))
    predictions = (
        DurationModel(f"{tmp_path}/duration_model").predict(features_df).collect()
    )
    assert all(0 < row.predicted_secs <= 10_800 for row in predictions)


def test_tip_model_beats_median_baseline_without_target_leakage(spark, city, tmp_path):
    rows = models.tip_estimate_model(spark, city, str(tmp_path)).collect()
    expected = fetch_sql_rows(
        city, f"SELECT ride_seq, {PAID_BY_CARD_SQL}, tip_amount FROM ({TEST_SET_SQL})"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.estimated_tip < np.inf for row in rows)
    [[median]] = fetch_sql_rows(
        city,
        f"SELECT {sql.quantile('tip_amount')} FROM ({TRAINING_SET_SQL}) WHERE {PAID_BY_CARD_SQL}",
    )
    tips, estimates = zip(*(row[2:] for row in rows if row.by_card))
    model_mae = mean_absolute_error(estimates, tips)
    baseline_mae = mean_absolute_error(median, tips)
    assert model_mae <= 0.6 * baseline_mae
    assert_saved_metrics(
        tmp_path / "tip_model", model_error=model_mae, baseline_error=baseline_mae
    )

    features_df = make_df(spark, "rides", [make_ride()]).drop(
        "tip_amount", "total_amount", "payment_type"
    )
    assert (
        TipModel(f"{tmp_path}/tip_model").predict(features_df).first().estimated_tip > 0
    )


def test_destination_model_beats_most_frequent_baseline(spark, city, tmp_path):
    actual = dict(
        fetch_sql_rows(city, f"SELECT ride_seq, end_cell_id FROM ({TEST_SET_SQL})")
    )
    training_counts = dict(
        fetch_sql_rows(
            city, f"SELECT end_cell_id, count(*) FROM ({TRAINING_SET_SQL}) GROUP BY ALL"
        )
    )
    predictions = defaultdict(dict)
    for row in models.destination_model(spark, city, str(tmp_path)).collect():
        assert (
            row.actual_area == actual[row.ride_seq]
            and row.predicted_area in training_counts
        )
        predictions[row.ride_seq][row.predicted_area] = row.rank
    assert all(sorted(predictions[seq].values()) == [1, 2, 3, 4, 5] for seq in actual)
    most_frequent = sorted(
        training_counts, key=lambda area: (-training_counts[area], area)
    )[:5]
    model_hit_rate = np.mean([area in predictions[seq] for seq, area in actual.items()])
    baseline_hit_rate = np.mean([area in most_frequent for area in actual.values()])
    assert model_hit_rate >= 1.05 * baseline_hit_rate
    assert_saved_metrics(
        tmp_path / "destination_model",
        model_hit_rate=model_hit_rate,
        baseline_hit_rate=baseline_hit_rate,
    )


def test_unseen_start_cell_and_hour_fall_back_to_citywide_destinations(spark, tmp_path):
    model = DestinationModel(spark, str(tmp_path))
    training_records = [
        make_ride(end=(9, 9)),
        make_ride(end=(9, 9)),
        make_ride(end=(5, 5)),
    ]
    model.fit(grid_rides(make_df(spark, "rides", training_records)))
    unseen_df = grid_rides(
        make_df(spark, "rides", [make_ride(start=(77, 77), dropoff=at(minutes=600))])
    )
    assert model.predict(unseen_df).first().choices == ["9.9", "5.5"]


def test_demand_forecast_beats_mean_baseline_without_lookahead(spark, city, tmp_path):
    pickups = fetch_sql_rows(
        city,
        f"SELECT start_cell_id, date_trunc('hour', pickup_datetime) {sql.CURATED_RIDES}",
    )
    hourly_counts = Counter(pickups)
    training_areas = {area for area, hour in pickups if hour < TEST_START}
    prior_week_counts = Counter(
        area for area, hour in pickups if -7 <= (hour - TEST_START).days < 0
    )
    hours = [TEST_START + timedelta(hours=hour) for hour in range(24)]
    rows = models.area_demand_forecast(spark, city, str(tmp_path)).collect()
    expected = [
        (area, hour, hourly_counts[area, hour])
        for area in training_areas
        for hour in hours
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast < np.inf for row in rows)
    model_mse = np.mean([(row.forecast - row.actual) ** 2 for row in rows])
    baseline_mse = np.mean(
        [(prior_week_counts[row.area] / 168 - row.actual) ** 2 for row in rows]
    )
    assert model_mse <= 0.85 * baseline_mse
    assert_saved_metrics(
        tmp_path / "demand_model", model_error=model_mse, baseline_error=baseline_mse
    )

    history_df = read_curated_rides(spark, city).filter(
        to_date("pickup_datetime") < "2025-06-02"
    )
    no_lookahead_df = forecast_demand(history_df, TEST_START.date()).select(
        "area", "hour_start", "forecast"
    )
    assert_same_rows(
        no_lookahead_df, [(row.area, row.hour_start, row.forecast) for row in rows]
    )


def test_profit_forecast_beats_persistence_baseline(spark, city, tmp_path):
    profits = defaultdict(list)
    for start, area, profit in fetch_sql_rows(
        city,
        f"""SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime), start_cell_id, fare_plus_tip
        FROM ({sql.GRID_RIDES})
        WHERE isfinite(fare_plus_tip) AND dropoff_datetime >= TIMESTAMP '{TEST_START}'""",
    ):
        profits[start, area].append(profit)
    medians = {key: median_low(values) for key, values in profits.items()}
    expected = [
        (start, area, median, medians.get((start + timedelta(minutes=30), area)))
        for (start, area), median in medians.items()
    ]
    rows = models.area_profit_forecast(spark, city, str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert np.isfinite([row.forecast for row in rows]).all()
    current_medians, next_medians, forecasts = zip(
        *(row[2:] for row in rows if row.next_median is not None)
    )
    model_mae = mean_absolute_error(forecasts, next_medians)
    baseline_mae = mean_absolute_error(current_medians, next_medians)
    assert model_mae <= 0.85 * baseline_mae
    assert_saved_metrics(
        tmp_path / "area_profit_model",
        model_error=model_mae,
        baseline_error=baseline_mae,
    )


def test_stream_fare_check_uses_least_squares_tariff(spark, data):
    columns = f"fare_amount, 1, trip_distance, {sql.DURATION}"
    training_data = np.array(
        fetch_sql_rows(data, f"SELECT {columns} {sql.CURATED_RIDES}")
    )
    coefficients = np.linalg.lstsq(training_data[:, 1:], training_data[:, 0])[0]
    expected = [
        (
            partition,
            offset,
            fare,
            float(coefficients @ features),
            bool(fare > 2 * coefficients @ features),
        )
        for partition, offset, fare, *features in fetch_sql_rows(
            data,
            f"""SELECT msg_partition, msg_offset, {columns} FROM ({sql.MESSAGE_RIDES})
            WHERE trip_distance > 0 AND trip_distance <= 100 AND isfinite(fare_amount)
                AND {sql.DURATION} BETWEEN 1 AND 10800""",
        )
    ]
    assert_same_rows(live.stream_fare_check(spark, data), expected)


def test_tariff_model_fits_collinear_distance_and_duration(spark, tmp_path):
    records = [
        make_ride(secs=100 * n, trip_distance=n, fare_amount=3 + 2 * n)
        for n in (1.0, 2.0, 4.0)
    ]
    rides_df = make_df(spark, "rides", records)
    model = TariffModel(str(tmp_path))
    model.fit(rides_df)
    for row in model.predict(rides_df).collect():
        assert row.expected_fare == pytest.approx(row.fare_amount)


def test_anomaly_model_detects_tampered_rides_and_reports_top_feature(
    spark, city, tmp_path
):
    historical_scores = models.ride_anomaly_scores(spark, city, str(tmp_path)).collect()
    assert_same_rows(
        [row[:1] for row in historical_scores],
        fetch_sql_rows(city, "SELECT ride_seq FROM rides"),
    )
    assert all(0 <= row.score < np.inf for row in historical_scores)

    defaults = {
        "start": (157, 161),
        "end": (154, 160),
        "secs": 420,
        "trip_distance": 1.3,
    }
    defaults |= {"fare_amount": 7.0, "tip_amount": 1.3}
    anomaly_cases = {
        "route": {"start": (40, 41), "end": (37, 40)},
        "detour": {
            "secs": 4200,
            "trip_distance": 13.0,
            "fare_amount": 70.0,
            "tip_amount": 13.0,
        },
        "speed": {"secs": 10},
        "fare": {"fare_amount": 280.0, "tip_amount": 52.0},
        "tip": {"tip_amount": NAN},
    }
    records = add_ride_seq(
        [
            make_ride(**defaults),
            *(
                make_ride(**defaults | overrides)
                for overrides in anomaly_cases.values()
            ),
        ]
    )
    model = AnomalyModel(spark, f"{tmp_path}/anomaly_model")
    normal_row, *anomalous_rows = sorted(
        model.predict(make_df(spark, "rides", records)).collect()
    )
    assert normal_row.score < np.median([row.score for row in historical_scores])
    assert [row.oddest for row in anomalous_rows] == list(anomaly_cases)
    assert all(row.score > normal_row.score + 4 for row in anomalous_rows)


@pytest.mark.parametrize(
    ("job", "guess"),
    [
        (models.trip_duration_model, "predicted_secs"),
        (models.tip_estimate_model, "estimated_tip"),
        (models.area_demand_forecast, "forecast"),
        (models.area_profit_forecast, "forecast"),
        (models.ride_anomaly_scores, "score"),
    ],
)
def test_predictions_are_finite_on_small_edge_case_dataset(spark, odd, job, guess):
    predictions = [row[guess] for row in job(spark, odd).collect()]
    assert predictions and np.isfinite(predictions).all()
