"""Edge-case test data: hot keys, ties, boundary values, nulls and malformed lines.

All trip reports and corrupted text in this module are synthetic.
"""

import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from cabgrid.schema import RIDE_FIELDS
from tests.support import (
    INFINITY,
    NAN,
    make_line_rows,
    line,
    make_message,
    make_ride,
    write_data,
)

# Shortly before a DST gap in the test session's time zone, and before an ordinary midnight.
BUSY_TIMES = (datetime(2024, 10, 6, 1, 30), datetime(2025, 6, 1, 23))
CELLS = (
    (9, 99),
    (10, 100),
    (99, 9),
    (100, 10),
    (150, 160),
    (151, 160),
    (151, 161),
    (300, 300),
)

EDGE_CASE_TEXTS = ("", " ", "crd ", "Taxi1", "出租车🚕x", "ab", "a,b", 'say "hi"')
EDGE_CASE_NUMBERS = (
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -7.5,
    5e-4,
    1.25e7,
    300.0,
    100.0,
)
EDGE_CASE_COORDINATES = (NAN, INFINITY, 0.0, 41.9, -75.2, 120.0, -73.0, 40.12, 40.13)
EDGE_CASE_TIMES = (
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2025, 6, 2),
)
MALFORMED_LINES = (
    "",
    "    ",
    "12345",
    "a,b,c",
    "," * 16,
    "🚕🚕🚕🚕",
    ",".join(RIDE_FIELDS),
)


def _generate_report(rng: random.Random, fractions: bool) -> dict:
    step = rng.choice((1, 60, 300))
    dropoff = rng.choice(BUSY_TIMES) + timedelta(seconds=rng.randrange(0, 7200, step))
    duration_secs = rng.choice((0, 1, 60, 300, 300, 600, 900, 10_800, 10_801, -60))
    if fractions and rng.random() < 0.3:
        dropoff += timedelta(microseconds=rng.choice((1, 500_000, 999_999)))
        duration_secs += rng.choice((0, 0.5))
    report = make_ride(
        rng.choice(CELLS + CELLS[4:5] * 4),
        rng.choice(CELLS + CELLS[5:6] * 4),
        dropoff,
        duration_secs,
        medallion=rng.choice(("HOT1", "HOT1", f"TAXI{rng.randrange(30)}")),
        hack_license=rng.choice(("BUSY", f"LICENSE{rng.randrange(30)}")),
        fare_amount=rng.choice((5.0, 7.5, 7.5, 8.0, 8.0, 9.1, 60.0)),
        tip_amount=rng.choice((0.0, 0.1, 1.2, 2.0)),
    )
    if rng.random() < 0.4:
        name, dtype = rng.choice(list(RIDE_FIELDS.items()))
        numbers = EDGE_CASE_COORDINATES if name.endswith("itude") else EDGE_CASE_NUMBERS
        edge_cases = {
            "string": EDGE_CASE_TEXTS,
            "timestamp_ntz": EDGE_CASE_TIMES,
            "int": (-1,),
            "double": numbers,
        }
        report[name] = rng.choice((None, *edge_cases[dtype]))
    return report


def _generate_reports(
    rng: random.Random, count: int, fractions: bool = False
) -> list[dict]:
    """Generate reports with duplicates, skewed so one report is about a third of the rows."""
    reports = [_generate_report(rng, fractions) for _ in range(count)]
    reports += rng.sample(reports, count // 10)
    reports += [make_ride(CELLS[4], CELLS[5], BUSY_TIMES[1], medallion="HOT1")] * (
        count // 2
    )
    rng.shuffle(reports)
    return reports


def _messages(rng: random.Random) -> list[dict]:
    """Generate messages in approximate drop-off order, with independent offsets per partition."""
    events = [
        ((report["dropoff_datetime"] or BUSY_TIMES[0]), line(report))
        for report in _generate_reports(rng, 300)
    ]
    events += [(BUSY_TIMES[1], text) for text in (*MALFORMED_LINES, None)]
    delayed_events = [
        (
            max(time, BUSY_TIMES[0])
            + timedelta(seconds=rng.choice((0, 1.5, 600, 900, 9000))),
            text,
        )
        for time, text in events
    ]
    messages = []
    for index, (time, text) in enumerate(
        sorted(delayed_events, key=lambda event: event[0])
    ):
        partition = rng.choice((20, 20, 21, 22))
        messages.append(
            {
                "msg_offset": index * {20: 1, 21: 30, 22: 1000}[partition],
                "msg_partition": partition,
                "msg_time": time - timedelta(seconds=rng.choice((0, 0, 5, 4000))),
                "msg_key": rng.choice((text and text[:4], text and text[:4], None)),
                "msg_value": text,
            }
        )
    return messages


def _generate_corrections(rng: random.Random, ride_seqs: list[int]) -> list[dict]:
    target_seqs = rng.sample(ride_seqs, 40) + [-9001, -9002, -9003]
    corrections = []
    for index in range(100):
        voided = rng.random() < 0.3
        corrections.append(
            {
                "correction_id": -1 - index,
                "ride_seq": rng.choice(target_seqs),
                "issued_at": datetime(2025, 6, 3, rng.randrange(3)),
                "voided": voided,
            }
            | ({} if voided else _generate_report(rng, fractions=True))
        )
    return corrections + corrections[:5]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case rows for every table, using negative IDs and partitions 20 and above."""
    rng = random.Random(7)
    reports = _generate_reports(rng, 600, fractions=True)
    rides = [
        {"ride_seq": -3 * (index + 1)} | report for index, report in enumerate(reports)
    ]
    texts = [*MALFORMED_LINES, *map(line, _generate_reports(rng, 200))]
    lines = [
        {
            "line_id": 7 * index - 9000,
            "file_name": f"odd {index // 100}+%.gz",
            "line_text": text,
        }
        for index, text in enumerate(texts)
    ]
    return {
        "rides": rides,
        "ride_lines": lines,
        "ride_messages": _messages(rng),
        "ride_corrections": _generate_corrections(
            rng, [row["ride_seq"] for row in rides]
        ),
    }


def write_edge_case_data(output_dir: Path, source_dir: str) -> str:
    """Copy the tables in `source_dir` to `output_dir`, appending the edge-case rows."""
    tables = {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist() + rows
        for table, rows in make_edge_case_tables().items()
    }
    return write_data(output_dir, **tables)


def make_boundary_value_tables() -> dict[str, list[dict]]:
    """Build small tables with IDs, timestamps, amounts and text at the limits of their types."""
    reports = [
        *(
            make_ride(dropoff=datetime(year, 10, 10))
            for year in (1, 1582, 1970, 2300, 9999)
        ),
        make_ride(dropoff=datetime(9999, 10, 10, 0, 12)),
        make_ride(pickup_datetime=datetime(9999, 1, 1)),
        make_ride(dropoff_datetime=datetime(1970, 1, 1, microsecond=500)),
        make_ride(fare_amount=1.7e308, tip_amount=1.7e308),
        make_ride((7, 7), (7, 7), fare_amount=5e-324, trip_time_in_secs=-(2**31)),
        make_ride(pickup_longitude=-73.98 + 360),
        make_ride(pickup_latitude=1e300),
        make_ride(medallion="a\x00b\u2028", hack_license="L" * 9000),
        make_ride(medallion="x\ny"),
    ]
    ids = [2**63 - 1 - n if n % 2 else n - 2**63 for n in range(len(reports))]
    partitions = cycle((-(2**31), -1, 2**31 - 1))
    timestamps = cycle(
        (datetime(1969, 12, 31, 23, 59, 59, 999_000), datetime(1900, 1, 1))
    )
    return {
        "rides": [{"ride_seq": n} | report for n, report in zip(ids, reports)],
        "ride_lines": [
            make_line_rows([line(report)], first=n)[0]
            for n, report in zip(ids, reports)
        ],
        "ride_messages": [
            make_message(
                0, report, next(partitions), msg_offset=n, msg_time=next(timestamps)
            )
            for n, report in zip(ids, reports)
        ],
        "ride_corrections": [
            {
                "correction_id": n,
                "ride_seq": n,
                "issued_at": datetime.max,
                "voided": False,
            }
            | report
            for n, report in zip(ids[::2], reversed(reports))
        ],
    }
