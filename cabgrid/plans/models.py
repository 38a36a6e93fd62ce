"""Jobs that train a model on the archive, save it and score held-out rides.

Rides from `test_day` onward are held out. Each job writes error metrics for the model and a simple
baseline to `evaluation.json` in the model directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode

from cabgrid.functions import ride
from cabgrid.functions.clock import timestamp_literal
from cabgrid.models.anomalies import AnomalyModel
from cabgrid.models.area_profit import AreaProfitModel, half_hour_medians
from cabgrid.models.demand import forecast_demand
from cabgrid.models.destinations import DestinationModel
from cabgrid.models.duration import DurationModel
from cabgrid.models.evaluation import report_metrics
from cabgrid.models.tips import TipModel
from cabgrid.operators.places import POINTS
from cabgrid.session import materialize, new_scratch_path, tidy
from cabgrid.sinks.tables import overwrite_partitions
from cabgrid.sources.tables import read_curated_rides, read_grid_rides, read_rides

TEST_DAY = date(2025, 6, 2)


def _model_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or new_scratch_path(spark, 'models')}/{name}"


def _train_test_split(
    df: DataFrame, time_col: str, test_day: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` for reuse in training and evaluation, then split it at `test_day`."""
    materialized = materialize(df)
    is_training = col(time_col) < timestamp_literal(test_day.isoformat())
    return materialized.filter(is_training), materialized.filter(~is_training)


def _split_rides(
    spark: SparkSession, data_dir: str, test_day: date, *columns: str
) -> tuple[DataFrame, DataFrame]:
    rides = read_curated_rides(spark, data_dir).select(
        "ride_seq", "pickup_datetime", *columns
    )
    return _train_test_split(rides, "pickup_datetime", test_day)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Return each held-out ride's actual duration and the duration predicted at pickup."""
    columns = ("dropoff_datetime", *POINTS.values())
    train_df, test_df = _split_rides(spark, data_dir, test_day, *columns)
    model = DurationModel(_model_path(spark, output, "duration_model"))
    model.fit(train_df)
    model.evaluate(train_df, test_df)
    actual_secs = ride.duration_secs().alias("actual_secs")
    return model.predict(test_df).select("ride_seq", actual_secs, "predicted_secs")


def tip_estimate_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Estimate the tip for each held-out ride, since cash tips mostly go unrecorded."""
    columns = ("payment_type", "trip_distance", "fare_amount", "tip_amount")
    train_df, test_df = _split_rides(spark, data_dir, test_day, *columns)
    model = TipModel(_model_path(spark, output, "tip_model"))
    model.fit(train_df)
    model.evaluate(train_df, test_df)
    by_card = ride.paid_by_card().alias("by_card")
    return model.predict(test_df).select(
        "ride_seq", by_card, "tip_amount", "estimated_tip"
    )


@tidy
def destination_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Return each held-out ride's top five predicted destinations and its actual destination."""
    train_df, test_df = _split_rides(
        spark, data_dir, test_day, "start_cell_id", "end_cell_id"
    )
    model = DestinationModel(spark, _model_path(spark, output, "destination_model"))
    model.fit(train_df)
    model.evaluate(train_df, test_df)
    return (
        model.predict(test_df)
        .select(
            "ride_seq",
            "end_cell_id",
            posexplode("choices").alias("place", "predicted_area"),
        )
        .select(
            "ride_seq",
            (col("place") + 1).alias("rank"),
            "predicted_area",
            col("end_cell_id").alias("actual_area"),
        )
    )


@tidy
def area_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Return forecast and actual pickup counts per area and hour of `test_day`."""
    path = _model_path(spark, output, "demand_model")
    predictions = forecast_demand(read_curated_rides(spark, data_dir), test_day)
    stored = overwrite_partitions(
        predictions.withColumn("day", lit(test_day)), f"{path}/forecasts", "day"
    )
    forecasts = stored.filter(col("day") == test_day)
    report_metrics(
        forecasts,
        path,
        area_hours=count("*"),
        model_error=avg(F.pow(col("forecast") - col("actual"), 2)),
        baseline_error=avg(F.pow(col("baseline") - col("actual"), 2)),
    )
    return forecasts.drop("baseline", "day")


def area_profit_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Forecast the next period's median profit for each held-out half hour and active area."""
    medians = half_hour_medians(read_grid_rides(spark, data_dir))
    train_df, test_df = _train_test_split(medians, "period_start", test_day)
    model = AreaProfitModel(spark, _model_path(spark, output, "area_profit_model"))
    model.fit(train_df)
    model.evaluate(test_df)
    return model.predict(test_df)


def ride_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every archived record for route, detour, speed, fare and tip anomalies."""
    model = AnomalyModel(spark, _model_path(spark, output, "anomaly_model"))
    model.fit(read_curated_rides(spark, data_dir))
    return model.predict(read_rides(spark, data_dir))
