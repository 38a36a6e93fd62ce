"""Sliding-window reports: window summaries, ranking changes and recommendation backtests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.clock import from_seconds, round_down, to_seconds
from cabgrid.functions.values import make_struct
from cabgrid.operators import quantiles
from cabgrid.operators.top import TOP_N, top
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import broadcast_if_small, materialize


def get_latest_window(
    rides: DataFrame, windows: Windows = HALF_HOURS
) -> tuple[DataFrame, Column]:
    """Return the rides and end time of the last complete window as of the latest drop-off."""
    latest_secs = rides.agg(to_seconds(F.max("dropoff_datetime"))).first()[0]
    if latest_secs is None:
        return rides.limit(0), lit(None).cast("timestamp_ntz")
    window = windows.newest_complete(latest_secs)
    return rides.filter(windows.covers(window, window)), from_seconds(
        lit(window + windows.length)
    )


def _with_first_occurrence(panes: DataFrame, key: str, windows: Windows) -> DataFrame:
    """Explode one row per `key` and pane into windows, flagging each key's first row per window."""
    previous_pane = F.lag("pane").over(Window.partitionBy(key).orderBy("pane"))
    is_first = coalesce(col("seen_before") < col("window"), lit(True))
    return windows.spread(panes.withColumn("seen_before", previous_pane)).withColumn(
        "is_first", is_first
    )


def summarize_windows(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Compute the ride count, exact distinct taxi and route counts, and profit per `window`."""
    route_panes = rides.groupBy(windows.pane_of(), "route").agg(
        count("*").alias("rides"), F.sum(ride.profit()).alias("profit")
    )
    taxi_panes = rides.select(windows.pane_of(), "medallion").dropna().distinct()
    route_stats = (
        _with_first_occurrence(route_panes, "route", windows)
        .groupBy("window")
        .agg(
            F.sum("rides").alias("rides"),
            count_if("is_first").alias("routes"),
            F.sum("profit").alias("profit"),
        )
    )
    taxi_counts = (
        _with_first_occurrence(taxi_panes, "medallion", windows)
        .groupBy("window")
        .agg(count_if("is_first").alias("taxis"))
    )
    return route_stats.join(taxi_counts, "window", "left").select(
        "window", "rides", zeroifnull("taxis").alias("taxis"), "routes", "profit"
    )


def find_trending_routes(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Return the top ten routes per `window` by increase in ride count, compared with the window
    that ends at its start."""
    if windows.length % windows.slide:
        raise ValueError("no window ends where another begins")
    # A double-length window covers both the current window and the preceding one.
    double_windows = Windows(2 * windows.length, windows.slide)
    panes = rides.groupBy(windows.pane_of(), "route").agg(count("*").alias("rides"))
    is_current = col("at") >= col("window")
    gains = (
        double_windows.spread_by(panes.withColumn("at", col("pane")), "route")
        .withColumn("window", col("window") + windows.length)
        .groupBy("window", "run", "route")
        .agg(
            F.sum(when(is_current, col("rides")).otherwise(0)).alias("total"),
            F.sum(when(is_current, 0).otherwise(col("rides"))).alias("previous_total"),
        )
        .drop("run")
        .withColumn("gain", col("total") - col("previous_total"))
    )
    return top(gains.filter(col("gain") > 0), ["window"], [desc("gain"), asc("route")])


def detect_ranking_changes(
    ranked_routes: DataFrame, windows: Windows = HALF_HOURS
) -> DataFrame:
    """Return windows whose top routes differ from the previous window's in membership or order."""
    route_lists = ranked_routes.groupBy("window").agg(
        sort_array(collect_list(struct("rank", "route")))["route"].alias("routes")
    )
    current_and_next = array("window", col("window") + windows.slide)

    def routes_at_lag(lag: int) -> Column:
        return flatten(collect_list(when(col("steps_back") == lag, col("routes"))))

    return (
        route_lists.select(
            "routes", posexplode(current_and_next).alias("steps_back", "window")
        )
        .groupBy("window")
        .agg(routes_at_lag(0).alias("now"), routes_at_lag(1).alias("before"))
        .filter(col("now") != col("before"))
        .select(
            windows.start(),
            array_join("now", "|").alias("routes"),
            size(array_except("now", "before")).alias("entered"),
            size(array_except("before", "now")).alias("dropped"),
        )
    )


def find_area_streaks(
    ranked_areas: DataFrame, windows: Windows = HALF_HOURS
) -> DataFrame:
    """Find runs of consecutive windows in which an area is ranked with positive profitability."""
    row_number = (
        F.row_number().over(Window.partitionBy("area").orderBy("window")).cast("bigint")
    )
    return (
        ranked_areas.filter(col("profitability") > 0)
        .withColumn("streak", col("window") - row_number * windows.slide)
        .groupBy("area", "streak")
        .agg(
            from_seconds(F.min("window")).alias("first_start"),
            from_seconds(F.max("window")).alias("last_start"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("profitability").alias("peak_profitability"),
        )
        .drop("streak")
    )


def backtest(
    ranked_areas: DataFrame, rides: DataFrame, windows: Windows = HALF_HOURS
) -> DataFrame:
    """Return each ranked area's pickup count and median profit in the window after its ranking,
    with the citywide median as a baseline."""
    recommendations = materialize(
        ranked_areas.select(
            (col("window") + windows.length).alias("window"),
            "rank",
            "area",
            "medianprofit",
        )
    )
    histogram = materialize(
        quantiles.build_histogram(
            rides,
            [windows.pane_of("pickup_datetime"), col("start_cell_id").alias("area")],
            ride.profit().alias("profit"),
        )
    )
    join_keys = ["window", "area"]
    area_stats = quantiles.summarize(
        windows.spread(histogram).join(
            broadcast_if_small(recommendations), join_keys, "left_semi"
        ),
        join_keys,
        "profit",
        F.sum("n").alias("next_pickups"),
        quantiles.lower_median("profit").alias("next_median"),
    )
    city_histogram = histogram.groupBy("pane", "profit").agg(F.sum("n").alias("n"))
    city_medians = quantiles.window_medians(city_histogram, windows, [], "profit")
    return (
        recommendations.join(area_stats, join_keys, "left")
        .join(city_medians, "window", "left")
        .select(
            from_seconds("window").alias("window_end"),
            "rank",
            "area",
            "medianprofit",
            zeroifnull("next_pickups").alias("next_pickups"),
            "next_median",
            col("median").alias("city_median"),
        )
    )


def find_nearest_profitable_area(
    ranked_areas: DataFrame, rides: DataFrame, windows: Windows = HALF_HOURS
) -> DataFrame:
    """For each drop-off, find the nearest profitable area ranked in the latest complete window.

    Candidates are collected into one row per window, so the join never duplicates rides.
    """
    x, y = geo.cell_indices("area")
    candidate = make_struct(rank=col("rank"), area=col("area"), x=x, y=y)
    recommendations = materialize(
        ranked_areas.filter(col("profitability") > 0)
        .groupBy("window")
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
    )

    def squared_cell_distance(index: int) -> Column:
        area = get("candidates", index)
        return F.pow(area["x"] - col("end_cell_x"), 2) + F.pow(
            area["y"] - col("end_cell_y"), 2
        )

    latest_window = round_down(
        to_seconds("dropoff_datetime") - windows.length, windows.slide
    )
    min_sq_distance = array_min("squares")
    nearest = get(
        "candidates", array_position("squares", min_sq_distance).cast("int") - 1
    )
    return (
        rides.select(
            "ride_seq", "end_cell_x", "end_cell_y", latest_window.alias("window")
        )
        .join(broadcast_if_small(recommendations), "window", "left")
        .withColumn("squares", array(*map(squared_cell_distance, range(TOP_N))))
        .select(
            "ride_seq",
            windows.end(),
            nearest["area"].alias("area"),
            nearest["rank"].alias("rank"),
            (geo.CELL_METRES * sqrt(min_sq_distance)).alias("distance_m"),
        )
    )
