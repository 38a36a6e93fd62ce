"""End-to-end CLI tests, from trip file ingestion to map payloads."""

import pytest

from cabgrid.cli import JOBS, main
from cabgrid.sources.tables import read_rides
from tests.support import (
    assert_same_rows,
    at,
    line,
    add_ride_seq,
    make_ride,
    read_map_payloads,
    write_data,
    write_gzip,
)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_run_applies_options_and_writes_output(spark, tmp_path):
    data_dir = write_data(tmp_path / "data", rides=add_ride_seq([make_ride()]))
    main(
        [
            "run",
            "freq_routes_windowed",
            data_dir,
            "--output",
            str(tmp_path),
            "--windows",
            "60/30",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/freq_routes_windowed")
    assert_same_rows(output_df.select("window_end"), [(at(0.5),), (at(1),)])


def test_run_rejects_unsupported_job_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not take speed"):
        main(["run", "route_counts", str(tmp_path), "--speed", "2"])


def test_import_creates_archive_and_fails_if_it_exists(spark, tmp_path):
    records = [make_ride(), make_ride(medallion="TAXI2")]
    # The malformed line is synthetic test data.
    write_gzip(tmp_path / "a.gz", [line(records[0]), "not a ride", line(records[1])])
    command = ["import", f"{tmp_path}/a.gz", f"{tmp_path}/data"]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)
    expected = [(seq, *record.values()) for seq, record in zip((0, 2), records)]
    assert_same_rows(read_rides(spark, f"{tmp_path}/data"), expected)
    assert spark.read.parquet(f"{tmp_path}/data/malformed_lines.parquet").count() == 1


def test_load_ingests_trip_files(spark, tmp_path):
    write_gzip(tmp_path / "in" / "a.gz", [line(make_ride())])
    main(["load", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/rides").count() == 1


def test_replay_and_consume_produce_map_payloads(spark, tmp_path):
    records = [make_ride(dropoff=at(minute)) for minute in (0, 1, 2, 9)]
    write_gzip(tmp_path / "in" / "a.gz", map(line, records))
    main(["replay", f"{tmp_path}/in", f"{tmp_path}/replay"])
    main(
        [
            "consume",
            "maps",
            f"{tmp_path}/replay/topic",
            f"{tmp_path}/live",
            "--windows",
            "30/5",
        ]
    )
    payload = read_map_payloads(tmp_path / "live" / "maps")["FreqRoutes"]
    assert payload["window_end"] == at(seconds=5).isoformat()
    assert [item["label"] for item in payload["items"]] == ["150.160;152.161"]
