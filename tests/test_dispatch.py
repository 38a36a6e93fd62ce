"""Tests comparing the dispatch planning jobs with brute-force solutions on the same rides."""

import heapq
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabgrid.dispatch import auction, chains, network, stands
from cabgrid.operators.grid import grid_rides
from cabgrid.plans import common_sql as sql
from cabgrid.plans import dispatch, fleet_sql
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    add_ride_seq,
    make_ride,
    fetch_sql_rows,
    write_data,
)

ROUTE_COUNTS_SQL = (
    f"SELECT start_cell_id, end_cell_id, count(*) FROM ({sql.GRID_RIDES}) GROUP BY ALL"
)
CELL_DEGREES = np.array([0.004491556, 0.005986])
NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def indices(area: str) -> tuple[int, int]:
    x, y = area.split(".")
    return int(x), int(y)


def make_grid_rides_df(spark, records):
    return grid_rides(make_df(spark, "rides", add_ride_seq(records)))


def reference_page_rank(routes) -> dict[str, float]:
    areas = sorted({area for route in routes for area in route[:2]})
    area_index = {area: index for index, area in enumerate(areas)}
    flows = np.zeros((len(areas), len(areas)))
    for start, end, ride_count in routes:
        flows[area_index[end], area_index[start]] = ride_count
    transition_matrix = flows / np.maximum(flows.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(areas)) - 0.85 * transition_matrix, np.ones(len(areas))
    )
    return dict(zip(areas, scores / scores.sum()))


def test_flow_rank_matches_reference_page_rank(spark, data):
    scores = dict(dispatch.area_flow_rank(spark, data).collect())
    assert scores == pytest.approx(
        reference_page_rank(fetch_sql_rows(data, ROUTE_COUNTS_SQL)), rel=1e-7
    )


def test_flow_rank_handles_areas_with_only_self_loops(spark):
    rides_df = make_grid_rides_df(
        spark,
        [
            make_ride((5, 5), (5, 5)),
            make_ride((9, 9), (9, 9)),
            make_ride((9, 9), (9, 9)),
        ],
    )
    assert dict(network.flow_rank(rides_df).collect()) == pytest.approx(
        {"5.5": 0.5, "9.9": 0.5}
    )


def test_fastest_paths_match_dijkstra(spark, data):
    adjacency, pickups = defaultdict(list), Counter()
    for start, end, secs, ride_count in fetch_sql_rows(
        data,
        f"""SELECT start_cell_id, end_cell_id, {sql.quantile(sql.DURATION)}, count(*)
        FROM ({sql.CURATED_RIDES}) GROUP BY ALL""",
    ):
        adjacency[start].append((end, secs))
        pickups[start] += ride_count
    source = min(pickups, key=lambda area: (-pickups[area], area))
    shortest_paths, queue = {}, [(0, 0, source)]
    while queue:
        secs, hops, area = heapq.heappop(queue)
        if area not in shortest_paths:
            shortest_paths[area] = (area, source, secs, hops)
            for end, cost in adjacency[area]:
                heapq.heappush(queue, (secs + cost, hops + 1, end))
    assert_same_rows(dispatch.area_fastest_paths(spark, data), shortest_paths.values())


def test_fastest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain = [make_ride((x, 1), (x + 1, 1), secs=10) for x in range(1, 14)]
    shortcut = make_ride((1, 1), (3, 1), secs=20)
    disconnected = make_ride((50, 50), (51, 50))
    paths_df = network.fastest_paths(
        make_grid_rides_df(spark, [*chain, shortcut, disconnected])
    )
    actual = {row.area: (row.travel_secs, row.hops) for row in paths_df.collect()}
    assert (actual["1.1"], actual["3.1"], actual["14.1"]) == (
        (0, 0),
        (20, 1),
        (130, 12),
    )
    assert len(actual) == 14


def test_long_run_values_solve_bellman_equations(spark, data):
    legs = fetch_sql_rows(
        data,
        f"""SELECT from_area, end_cell_id, fare_plus_tip,
            0.5 ** ((idle_secs + {sql.DURATION}) / 3600)
        FROM ({fleet_sql.TAXI_IDLE_GAPS}) JOIN ({sql.CURATED_RIDES}) later
            ON next_ride_seq = later.ride_seq
        WHERE idle_secs BETWEEN 0 AND 3600""",
    )
    areas = sorted({area for leg in legs for area in leg[:2]})
    area_index = {area: n for n, area in enumerate(areas)}
    leg_counts = Counter(leg[0] for leg in legs)
    coefficients = np.eye(len(areas))
    rewards = np.zeros(len(areas))
    dangling_indices = [area_index[area] for area in areas if not leg_counts[area]]
    for start, end, profit, discount in legs:
        for rows, count in (
            (area_index[start], leg_counts[start]),
            (dangling_indices, len(legs)),
        ):
            coefficients[rows, area_index[end]] -= discount / count
            rewards[rows] += discount * profit / count
    actual = sorted(dispatch.area_long_run_value(spark, data).collect())
    assert [row[:2] for row in actual] == [(area, leg_counts[area]) for area in areas]
    assert [row.value for row in actual] == pytest.approx(
        np.linalg.solve(coefficients, rewards), 1e-8
    )


def test_long_run_values_converge_for_cycle_of_one_second_rides(spark, tmp_path):
    cells = [(5, 5), (6, 6), (5, 5), (6, 6)]
    records = [make_ride(*cells[n : n + 2], at(seconds=n), secs=1) for n in range(3)]
    values_df = dispatch.area_long_run_value(
        spark, write_data(tmp_path, rides=add_ride_seq(records))
    )
    discounted_fare_sum = 10 / (2 ** (1 / 3600) - 1)
    assert [row.value for row in values_df.collect()] == pytest.approx(
        [discounted_fare_sum] * 2
    )


def test_hotspots_are_connected_components_of_busy_cells(spark, data):
    busy_cells_by_hour = defaultdict(dict)
    for hour, x, y, pickups in fetch_sql_rows(
        data,
        f"""FROM (SELECT date_trunc('hour', pickup_datetime) AS begun, start_cell_x, start_cell_y,
            count(*) AS n FROM ({sql.GRID_RIDES}) GROUP BY ALL)
        QUALIFY n > avg(n) OVER (PARTITION BY begun)""",
    ):
        busy_cells_by_hour[hour][x, y] = pickups
    expected = []
    for hour, busy_cells in busy_cells_by_hour.items():
        regions = []
        for x, y in busy_cells:
            adjacent = [
                r
                for r in regions
                if any((x + dx, y + dy) in r for dx, dy in NEIGHBOUR_OFFSETS)
            ]
            regions = [r for r in regions if r not in adjacent] + [
                {(x, y)}.union(*adjacent)
            ]
        for region in regions:
            region_summary = (
                "{}.{}".format(*min(region)),
                len(region),
                sum(map(busy_cells.get, region)),
            )
            expected += [
                (hour, f"{x}.{y}", busy_cells[x, y], *region_summary) for x, y in region
            ]
    assert_same_rows(dispatch.hotspot_regions(spark, data), expected)


def test_district_modularity_meets_grid_baseline_and_is_near_local_optimum(spark, data):
    rows = dispatch.travel_districts(spark, data).collect()
    area_index = {row.area: index for index, row in enumerate(rows)}
    weights = np.zeros((len(rows), len(rows)))
    for start, end, ride_count in fetch_sql_rows(data, ROUTE_COUNTS_SQL):
        if start != end:
            weights[area_index[start], area_index[end]] += ride_count
    weights += weights.T
    assert [row.ride_ends for row in rows] == weights.sum(axis=1).tolist()
    weights /= weights.sum()
    modularity_matrix = weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))

    def one_hot_encode(labels):
        return (np.array(labels)[:, None] == np.unique(labels)).astype(float)

    districts = one_hot_encode([row.district for row in rows])
    blocks = one_hot_encode(
        [str([index // 10 for index in indices(row.area)]) for row in rows]
    )
    district_modularity = districts.T @ modularity_matrix @ districts
    assert np.trace(district_modularity) >= np.trace(
        blocks.T @ modularity_matrix @ blocks
    )
    assert (
        2 * (district_modularity - np.diag(np.diag(district_modularity))).max() <= 0.002
    )
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ districts
    assert (
        2 * (affinity - (affinity * districts).sum(axis=1, keepdims=True)).max()
        <= 0.002
    )
    for district in {row.district for row in rows}:
        assert district == min(row.area for row in rows if row.district == district)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.tuples(st.integers(0, 40), st.integers(0, 40))] * 2), max_size=6
    )
)
def test_auction_cost_is_near_optimal(trips):
    supply = [trip[0] for trip in trips]
    demand = [trip[1] for trip in trips]
    balances = Counter(supply)
    balances.subtract(demand)
    plan = auction.plan_moves(dict(balances), slack=0.1)
    for (start, end), taxis in plan.items():
        balances[start] -= taxis
        balances[end] += taxis
    assert not any(balances.values())
    optimal_cost = min(
        sum(map(auction.cells_apart, supply, order)) for order in permutations(demand)
    )
    assert (
        sum(taxis * auction.cells_apart(*move) for move, taxis in plan.items())
        <= 1.1 * optimal_cost
    )


def min_assignment_cost(balances: dict[tuple[int, int], int]) -> int:
    """Return the minimum cost of assigning individual taxis, using the Hungarian algorithm."""
    supply, demand = (
        np.array(
            [cell for cell, taxis in balances.items() for _ in range(sign * taxis)]
        )
        for sign in (1, -1)
    )
    costs = np.abs(supply[:, None] - demand).sum(axis=2)
    size = len(costs)
    potentials = np.zeros(size)
    assigned_taxi = np.full(size, -1)
    for taxi in range(size):
        dist = costs[taxi] + potentials
        predecessor = np.full(size, -1)
        visited = np.zeros(size, bool)
        while (
            assigned_taxi[
                slot := np.where(
                    visited, np.inf, dist + (assigned_taxi >= 0) / 2
                ).argmin()
            ]
            >= 0
        ):
            visited[slot] = True
            adjusted_costs = costs[assigned_taxi[slot]] + potentials
            candidate_dist = dist[slot] + adjusted_costs - adjusted_costs[slot]
            predecessor[candidate_dist < dist] = slot
            dist = np.minimum(dist, candidate_dist)
        potentials[visited] += dist[slot] - dist[visited]
        while predecessor[slot] >= 0:
            assigned_taxi[slot], slot = (
                assigned_taxi[predecessor[slot]],
                predecessor[slot],
            )
        assigned_taxi[slot] = taxi
    return costs[assigned_taxi, np.arange(size)].sum()


def test_rebalancing_clears_daily_imbalances_at_near_optimal_cost(spark, data):
    daily_balances = defaultdict(Counter)
    for day, start, end in fetch_sql_rows(
        data,
        f"SELECT dropoff_datetime::DATE, start_cell_id, end_cell_id FROM ({sql.GRID_RIDES})",
    ):
        daily_balances[day][indices(end)] += 1
        daily_balances[day][indices(start)] -= 1
    remaining = {day: Counter(balances) for day, balances in daily_balances.items()}
    costs = Counter()
    for day, start, end, taxis, distance in dispatch.taxi_rebalancing_plan(
        spark, data
    ).collect():
        start, end = indices(start), indices(end)
        assert taxis > 0 and daily_balances[day][start] > 0 > daily_balances[day][end]
        assert distance == abs(start[0] - end[0]) + abs(start[1] - end[1])
        remaining[day].update({start: -taxis, end: taxis})
        costs[day] += taxis * distance
    assert not any(
        taxis for balances in remaining.values() for taxis in balances.values()
    )
    for day, cost in costs.items():
        assert 1 <= cost / min_assignment_cost(daily_balances[day]) <= 1.2


def test_ride_chains_are_valid_and_maximal(spark, data, many_tasks):
    trips = {
        seq: (np.array([x1, y1, pickup]), np.array([x2, y2, dropoff]))
        for seq, x1, y1, pickup, x2, y2, dropoff in fetch_sql_rows(
            data,
            f"""SELECT ride_seq, start_cell_x, start_cell_y, {sql.secs("pickup_datetime")},
                end_cell_x, end_cell_y, {sql.secs("dropoff_datetime")}
            FROM ({sql.CURATED_RIDES})""",
        )
    }

    def can_follow(starts, end):
        dx, dy, wait = (starts - end).T
        return (abs(dx) <= 1) & (abs(dy) <= 1) & (wait >= 60) & (wait <= 900)

    rows = dispatch.fleet_ride_chains(spark, data).collect()
    assert sorted(row.ride_seq for row in rows) == sorted(trips)
    rows_by_seq = {row.ride_seq: row for row in rows}
    linked_rows = [row for row in rows if row.next_ride_seq is not None]
    chain_heads = trips.keys() - {row.next_ride_seq for row in linked_rows}
    assert linked_rows and len(chain_heads) == len(trips) - len(linked_rows)
    assert all(
        (rows_by_seq[seq].chain_id, rows_by_seq[seq].leg) == (seq, 1)
        for seq in chain_heads
    )
    for row in linked_rows:
        next_row = rows_by_seq[row.next_ride_seq]
        assert can_follow(trips[next_row.ride_seq][0], trips[row.ride_seq][1])
        assert (next_row.chain_id, next_row.leg) == (row.chain_id, row.leg + 1)
    unmatched_starts = np.array([trips[seq][0] for seq in chain_heads])
    chain_tails = trips.keys() - {row.ride_seq for row in linked_rows}
    assert not any(
        can_follow(unmatched_starts, trips[seq][1]).any() for seq in chain_tails
    )


RUNS = st.dictionaries(st.integers(0, 30), st.integers(1, 4), min_size=1)


@given(RUNS, RUNS)
def test_vectorized_fifo_matching_equals_sequential_matching(vehicles, fares):
    vehicle_queue, expected = sorted(Counter(vehicles).elements()), Counter()
    for pickup_at in sorted(Counter(fares).elements()):
        vehicle_queue = [
            free_at for free_at in vehicle_queue if free_at >= pickup_at - 5
        ]
        if vehicle_queue and vehicle_queue[0] <= pickup_at:
            expected[vehicle_queue.pop(0), pickup_at] += 1
    supply, demand = (
        np.array(sorted(counts.items())).T for counts in (vehicles, fares)
    )
    matches = zip(*chains._match_fifo(*supply, *demand, wait=5))
    assert {
        (supply[0, i], demand[0, j]): ride_count for i, j, ride_count in matches
    } == expected


def test_long_chain_is_numbered_consecutively_and_wait_bounds_are_inclusive(spark):
    waits = [60, 900] * 35 + [901, 59]
    dropoffs = np.cumsum([0, *(wait + 1000 for wait in waits)]).tolist()
    records = [
        make_ride(
            (10 + 2 * leg, 20 + leg),
            (11 + 2 * leg, 20 + leg),
            at(seconds=secs),
            secs=1000,
        )
        for leg, secs in enumerate(dropoffs)
    ]
    rows = sorted(chains.ride_chains(make_grid_rides_df(spark, records)).collect())
    assert [row.leg for row in rows] == [*range(1, 72), 1, 1]


def test_stand_sites_converge_and_outperform_busiest_cells_baseline(spark, city):
    pickups = fetch_sql_rows(
        city,
        f"SELECT start_cell_id, pickup_latitude, pickup_longitude FROM ({sql.CURATED_RIDES})",
    )
    cells = np.array([row[0] for row in pickups])
    points = np.array([row[1:] for row in pickups])

    def squared_distances(sites):
        return (((points[:, None] - np.array(sites)) / CELL_DEGREES) ** 2).sum(axis=2)

    rows = sorted(dispatch.taxi_stand_sites(spark, city).collect())
    sites = [(row.lat, row.lng) for row in rows]
    assert [row.site for row in rows] == list(range(1, 21)) and sites == sorted(
        set(sites)
    )
    nearest_site = squared_distances(sites).argmin(axis=1)
    cost = squared_distances(sites).min(axis=1).sum()
    assert [row.pickups for row in rows] == np.bincount(nearest_site).tolist()
    centroids = [points[nearest_site == site].mean(axis=0) for site in range(20)]
    assert squared_distances(centroids).min(axis=1).sum() > 0.98 * cost
    baseline_sites = [
        points[cells == cell].mean(axis=0) for cell, _ in Counter(cells).most_common(20)
    ]
    assert cost <= squared_distances(baseline_sites).min(axis=1).sum() / 4


@pytest.mark.parametrize("distinct_points", [3, 7])
def test_stand_sites_handle_few_distinct_points_in_one_cell(spark, distinct_points):
    records = [
        make_ride(pickup_latitude=40.75 + step * 1e-5)
        for step in range(distinct_points)
    ] * 2
    rows = stands.stand_sites(make_grid_rides_df(spark, records), count=5).collect()
    assert (
        len({(row.lat, row.lng) for row in rows})
        == len(rows)
        == min(distinct_points, 5)
    )
    assert sum(row.pickups for row in rows) == len(records)
