"""Tests for ride deduplication: what counts as a duplicate and how many rows a lookup scans.

All rides are synthetic test data.
"""

from pyspark.sql.functions import expr

from cabgrid.plans.rides import rides_curated
from cabgrid.schema import RIDE_FIELDS
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_df,
    add_ride_seq,
    make_ride,
    write_data,
)


def count_rows_scanned(executed_df) -> int:
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_duplicate_lookup_avoids_full_scan_of_curated_rides(spark, tmp_path):
    # Every 450th ride appears twice, so duplicates are spread across the whole archive.
    medallion_col = expr("ride_seq - (ride_seq + 1) div 451").cast("string")
    rides_df = spark.range(45_100).toDF("ride_seq")
    rides_df = rides_df.crossJoin(
        make_df(spark, "rides", [make_ride()]).drop("ride_seq")
    )
    rides_df.withColumn("medallion", medallion_col).write.parquet(
        f"{tmp_path}/rides.parquet"
    )
    verdicts_df = rides_curated(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        verdicts_df.groupBy("verdict").count(), [("kept", 45_000), ("repeat", 100)]
    )

    duplicated_df = spark.read.parquet(f"{tmp_path}/curated_rides").filter(
        "reports > 1"
    )
    assert len(duplicated_df.collect()) == 100
    assert count_rows_scanned(duplicated_df) < 45_000 / 2


def test_deduplication_handles_nulls_edge_values_and_duplicate_ride_seq(
    spark, tmp_path
):
    cases = [
        (make_ride(medallion=None, hack_license="A"), "kept"),
        (make_ride(medallion=None, hack_license="A"), "repeat"),
        (make_ride(medallion="A", hack_license=None), "kept"),
        (make_ride(medallion="", hack_license="A"), "kept"),
        (make_ride(surcharge=None), "kept"),
        (make_ride(surcharge=None, tolls_amount=-0.0), "repeat"),
        (make_ride(surcharge=None, dropoff_datetime=at(seconds=1e-6)), "kept"),
        (make_ride(mta_tax=None), "kept"),
        (make_ride(total_amount=NAN), "kept"),
        (make_ride(total_amount=-NAN), "repeat"),
        (make_ride(total_amount=NAN), "repeat"),
        (dict.fromkeys(RIDE_FIELDS), "bad_time"),
        (dict.fromkeys(RIDE_FIELDS), "bad_time"),
    ]
    records = add_ride_seq(record | {"verdict": verdict} for record, verdict in cases)
    data_dir = write_data(tmp_path / "data", rides=records * 2)
    verdicts_df = rides_curated(spark, data_dir, str(tmp_path))

    accepted = [record for record in records if record["verdict"] == "kept"]
    rejected = [record for record in records if record["verdict"] != "kept"] * 2
    assert_same_rows(
        verdicts_df,
        [(record["ride_seq"], record["verdict"]) for record in accepted + rejected],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_rides"), map(dict.values, rejected)
    )
