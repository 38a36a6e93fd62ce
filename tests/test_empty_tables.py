"""Tests that all jobs handle empty input tables and can run concurrently in one SparkSession."""

from concurrent.futures import ThreadPoolExecutor

from cabgrid.cli import JOBS
from tests.support import write_data

# Jobs that return rows even when the input is empty.
EXPECTED_ROW_COUNTS = {"current_window_views": 8, "revenue_rollup": 1}


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    empty_data_dir = write_data(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda job: len(job(spark, empty_data_dir).collect()), job
            )
            for name, job in JOBS.items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: outcome for name, outcome in outcomes.items() if outcome != 0
    } == EXPECTED_ROW_COUNTS
