"""Great-circle distances and the city grid.

The grid has 500 m cells, indexed from 1 going east (`x`) and south (`y`) of an origin. Distances
are unsigned, so points west or north of the origin are mirrored into the grid. NaN or infinite
coordinates map to index 0. Rankings include such points, and the coverage audit counts them.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    concat_ws,
    cos,
    floor,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    substring_index,
)

from cabgrid.functions.values import as_column

# Grid definition: origin in degrees, cell size in metres and degrees, and maximum index.
ORIGIN_LAT = 41.474937
ORIGIN_LNG = -74.913585
CELL_METRES = 500
CELL_DEGREES_SOUTH = 0.004491556
CELL_DEGREES_EAST = 0.005986
MAX_INDEX = 300

# Upper bound on the row count of any per-area table, regardless of ride volume.
MAX_AREAS = (MAX_INDEX + 1) ** 2

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_MILE = 1609.344

# The haversine of the arc from the origin to the far edge of the last cell.
EDGE_HAVERSINE = math.sin(MAX_INDEX * CELL_METRES / (2 * EARTH_RADIUS_METRES)) ** 2


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _east_term(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    return cos(radians(lat1)) * cos(radians(lat2)) * _haversine(lng2 - lng1)


def _arc_metres(haversine: Column) -> Column:
    return 2 * EARTH_RADIUS_METRES * atan2(sqrt(haversine), sqrt(1 - haversine))


def distance_metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle distance between two points, or NaN for non-finite coordinates."""
    return _arc_metres(_haversine(lat2 - lat1) + _east_term(lat1, lng1, lat2, lng2))


def metres_east(lat: Column, lng: Column) -> Column:
    return _arc_metres(_east_term(lit(ORIGIN_LAT), lit(ORIGIN_LNG), lat, lng))


def metres_south(lat: Column) -> Column:
    return _arc_metres(_haversine(lat - ORIGIN_LAT))


def cell_index(metres: Column, cell_metres: Column | int = CELL_METRES) -> Column:
    """Convert a distance from the origin to a cell index, or 0 if the distance is null or NaN.

    The result is non-nullable, which stops the optimizer from duplicating the trigonometry in the
    null filters it infers from join keys.
    """
    cells = coalesce(nanvl(metres / cell_metres, lit(-1.0)), lit(-1.0))
    return (floor(cells) + 1).cast("int")


def cell_of(lat: Column, lng: Column) -> tuple[Column, Column]:
    """Return the `x` and `y` indices of the cell that contains a point."""
    return cell_index(metres_east(lat, lng)), cell_index(metres_south(lat))


def is_on_grid(lat: Column, lng: Column, allow_index_zero: bool = True) -> Column:
    """Check that neither cell index exceeds `MAX_INDEX`. Never true for null coordinates.

    Comparing haversines generates far less code than computing the indices. This matters because
    the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    east = _east_term(lit(ORIGIN_LAT), lit(ORIGIN_LNG), lat, lng)
    south = _haversine(lat - ORIGIN_LAT)
    if allow_index_zero:
        east = nanvl(east, lit(0.0))
        south = nanvl(south, lit(0.0))
        return (east < EDGE_HAVERSINE) & (south < EDGE_HAVERSINE)
    return (sqrt(east) < math.sqrt(EDGE_HAVERSINE)) & (south < EDGE_HAVERSINE)


def cell_id(x: Column | str, y: Column | str) -> Column:
    return concat_ws(".", x, y)


def cell_indices(area: Column | str) -> tuple[Column, Column]:
    """Parse a cell ID into its `x` and `y` indices."""
    x, y = (substring_index(area, ".", side).cast("int") for side in (1, -1))
    return x, y


def route_id(start: Column | str, end: Column | str) -> Column:
    return concat_ws(";", start, end)


def is_route_id(label: Column | str) -> Column:
    """Check whether `label` is a route ID rather than a cell ID."""
    return as_column(label).contains(";")


def first_cell_id(label: Column | str) -> Column:
    """Extract the start cell from a route ID. A cell ID is returned unchanged."""
    return substring_index(label, ";", 1)


def cell_position(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Return the latitude and longitude used to plot a cell on a map."""
    return (
        ORIGIN_LAT - as_column(y) * CELL_DEGREES_SOUTH,
        ORIGIN_LNG + as_column(x) * CELL_DEGREES_EAST,
    )
