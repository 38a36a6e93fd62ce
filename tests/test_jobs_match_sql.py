"""Verify that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cabgrid.cli import JOBS
from cabgrid.session import default_settings
from tests.odd_data import make_boundary_value_tables
from tests.support import NO_COALESCE_CONF, assert_matches_sql, write_data


def get_reference_sql(job_name: str) -> str | None:
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name):
        return getattr(importlib.import_module(sql_module_name), job_name.upper(), None)
    return None


# Jobs that do arithmetic on IDs, extreme timestamps or summed amounts.
BOUNDARY_VALUE_JOBS = (
    "profit_areas_windowed",
    "revenue_rollup",
    "rides_csv_roundtrip",
    "rides_apply_corrections",
    "replay_schedule",
    "replay_messages",
    "serve_live_maps",
    "stream_late_rides",
    "stream_routes_by_arrival",
    "topic_partition_health",
)
CASES = [(name, "odd") for name in JOBS if get_reference_sql(name)]
CASES += [(name, "extreme") for name in BOUNDARY_VALUE_JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark, data, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates the runtime."""
    data_dirs = {
        "odd": data,
        "extreme": write_data(
            tmp_path_factory.mktemp("x"), **make_boundary_value_tables()
        ),
    }

    def assert_job_matches_sql(job_name: str, dataset: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dirs[dataset]),
            data_dirs[dataset],
            get_reference_sql(job_name),
        )

    tests = (test for test in request.session.items if test.module is request.module)
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["rows"]) for test in tests
    ]
    with default_settings(spark, NO_COALESCE_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(assert_job_matches_sql, *case) for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "rows"), CASES)
def test_job_matches_reference_sql(comparisons, name, rows):
    comparisons[name, rows].result()
