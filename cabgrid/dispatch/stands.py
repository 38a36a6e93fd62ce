"""Sites for taxi stands close to where rides begin, by k-means over the pickup points.

Distances are measured in cells, so that a step north counts as much as a step east.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc,
    col,
    element_at,
    floor,
    lit,
    max_by,
)

from cabgrid.functions.geo import CELL_DEGREES_EAST, CELL_DEGREES_SOUTH
from cabgrid.operators.top import top
from cabgrid.session import cached, materialize

Site = tuple[float, float]


def _weighted_mean(name: str) -> Column:
    return (F.sum(col(name) * col("pickups")) / F.sum("pickups")).alias(name)


def _initialize_sites(points: DataFrame, count: int, seed: int) -> list[Site]:
    """Cluster the mean point of every cell, which is far cheaper than clustering all points."""
    south = col("lat") / CELL_DEGREES_SOUTH
    east = col("lng") / CELL_DEGREES_EAST
    # The grid bounds these rows. In one fixed order they give the same sites on any cluster.
    cells = (
        points.groupBy(floor(south).alias("row"), floor(east).alias("column"))
        .agg(
            _weighted_mean("lat"),
            _weighted_mean("lng"),
            F.sum("pickups").alias("weight"),
        )
        .repartition(1)
        .sortWithinPartitions("row", "column")
    )
    with cached(
        cells.withColumn("features", array_to_vector(array(south, east)))
    ) as cells:
        if cells.count() <= count:
            return [(cell.lat, cell.lng) for cell in cells.collect()]
        model = KMeans(k=max(count, 2), weightCol="weight", seed=seed, tol=0.05).fit(
            cells
        )
    centres = model.clusterCenters()[:count]
    return [
        (float(y * CELL_DEGREES_SOUTH), float(x * CELL_DEGREES_EAST))
        for y, x in centres
    ]


def _summarize_clusters(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Per `site` with any nearest points: their pickups, mean, cost and farthest point."""
    squares = (
        F.pow((col("lat") - lat) / CELL_DEGREES_SOUTH, 2)
        + F.pow((col("lng") - lng) / CELL_DEGREES_EAST, 2)
        for lat, lng in sites
    )
    return (
        points.withColumn("squares", array(*squares))
        .withColumn("square", array_min("squares"))
        .groupBy(array_position("squares", col("square")).cast("int").alias("site"))
        .agg(
            _weighted_mean("lat"),
            _weighted_mean("lng"),
            F.sum("pickups").alias("pickups"),
            F.sum(col("square") * col("pickups")).alias("cost"),
            max_by("lat", "square").alias("far_lat"),
            max_by("lng", "square").alias("far_lng"),
        )
    )


def _squared_cell_distance(one: Site, other: Site) -> float:
    south = (one[0] - other[0]) / CELL_DEGREES_SOUTH
    east = (one[1] - other[1]) / CELL_DEGREES_EAST
    return south**2 + east**2


def stand_sites(
    curated: DataFrame, count: int = 20, min_saving: float = 0.005, seed: int = 0
) -> DataFrame:
    """`count` sites, numbered by latitude and longitude, with the pickups nearest to each.

    Sites move to the mean of their points until that would save less than `min_saving` of the
    sum of squared distances. A site without points moves to a badly served one.
    """
    points = materialize(
        curated.groupBy(
            col("pickup_latitude").alias("lat"), col("pickup_longitude").alias("lng")
        ).agg(F.count("*").alias("pickups"))
    )
    if points.count() <= count:
        in_order = top(points, [], [asc("lat"), asc("lng")], count)
        return in_order.withColumnRenamed("rank", "site")

    sites = sorted(_initialize_sites(points, count, seed))
    while True:
        catchments = _summarize_clusters(points, sites)
        served = sorted(catchments.collect(), key=lambda row: -row.cost)
        means = [(row.lat, row.lng) for row in served]
        saving = sum(
            row.pickups * _squared_cell_distance(mean, sites[row.site - 1])
            for row, mean in zip(served, means)
        )
        if len(served) == count and saving <= min_saving * sum(
            row.cost for row in served
        ):
            break
        worst_served = [
            (row.far_lat, row.far_lng) for row in served[: count - len(served)]
        ]
        sites = sorted(means + worst_served)

    lat, lng = (element_at(lit(list(axis)), col("site")) for axis in zip(*sites))
    return catchments.select("site", lat.alias("lat"), lng.alias("lng"), "pickups")
