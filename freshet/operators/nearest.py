"""Exact k-nearest-neighbour search from dams to weather stations, without a full cross join.

Coordinates are projected onto the unit sphere, where Euclidean and great-circle distances give the
same ordering and the poles and date line need no special handling. Stations are indexed in a
hierarchical grid of cubic cells. The search starts at the root cell for each dam and descends level
by level, pruning cells that cannot contain one of its nearest stations. This leaves only a few
small candidate cells per dam, regardless of the local station density.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from freshet.operators.ranking import top_n_per_group
from freshet.sources.workspace import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Each level splits a cell into four along each axis; the deepest cells are a centimetre wide.
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 15
# Broadcast up to this level: there are at most 4,096 cells, and a shuffle join could be skewed
# because all dams may fall into the same cell.
_COARSE_LEVEL = 2
# Prevents rounding errors from pruning a cell; equivalent to six millimetres on Earth.
_DISTANCE_TOLERANCE = 1e-9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km between two coordinates given in degrees."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def _project_to_unit_sphere(locations: DataFrame, id_col: str) -> DataFrame:
    lat, lon = radians("lat"), radians("lon")
    point = struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )
    valid_df = locations.filter(
        col("lat").between(-90, 90) & col("lon").between(-180, 180)
    )
    return valid_df.select(id_col, "lat", "lon", point.alias("point"))


def _cell_id(level: Column | int) -> Column:
    """Return the grid cell containing ``point``. Level 0 is a single cube enclosing the sphere."""
    resolution = F.pow(lit(_SPLITS_PER_AXIS), lit(level))
    positions = (
        least((col("point")[axis] + 1) / 2 * resolution, resolution - 1)
        for axis in _AXES
    )
    return struct(
        *(floor(position).alias(axis) for axis, position in zip(_AXES, positions))
    )


def _build_grid_index(stations: DataFrame) -> DataFrame:
    """Compute the station count and bounding box of each non-empty cell at every level."""
    level, point = col("level"), col("point")
    exploded = stations.withColumn("level", explode(lit(list(range(_MAX_LEVEL + 1)))))
    return exploded.groupBy(
        level, _cell_id(level - 1).alias("cell"), _cell_id(level).alias("child")
    ).agg(
        count("*").alias("stations"),
        struct(*(F.min(point[axis]).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in _AXES)).alias("high"),
    )


def _expand_frontier(
    frontier: DataFrame, bounding_boxes: DataFrame, k: int
) -> DataFrame:
    """Replace each dam's cells with child cells that may contain its ``k`` nearest stations."""
    point = col("point")
    axis_offsets = [
        (col("low")[a] - point[a], point[a] - col("high")[a]) for a in _AXES
    ]
    candidates = frontier.join(bounding_boxes, "cell").withColumns(
        {
            "nearest": sqrt(
                sum(greatest(*pair, lit(0.0)) ** 2 for pair in axis_offsets)
            ),
            "farthest": sqrt(sum(least(*pair) ** 2 for pair in axis_offsets)),
        }
    )
    distance_window = Window.partitionBy("damcode").orderBy("farthest")
    upper_bound = when(F.sum("stations").over(distance_window) >= k, col("farthest"))
    search_radius = F.min("sufficient").over(Window.partitionBy("damcode"))
    return (
        candidates.withColumn("sufficient", upper_bound)
        .withColumn("reach", search_radius)
        .filter(
            col("reach").isNull()
            | (col("nearest") <= col("reach") + _DISTANCE_TOLERANCE)
        )
        .withColumn("cell", col("child"))
        .select(*frontier.columns)
    )


def find_nearest_stations(
    dams: DataFrame, stations: DataFrame, k: int = 3, leaf_size: int = 32
) -> DataFrame:
    """Return the ``k`` nearest stations for each dam, breaking ties by the smaller ``stnid``.

    Dams and stations without valid coordinates are excluded.
    """
    station_points = _project_to_unit_sphere(stations, "stnid")
    # Among stations with identical coordinates, only the first k by ID can be selected.
    station_points = materialize(
        top_n_per_group(station_points, ["lat", "lon"], ["stnid"], k)
    )
    grid_index = materialize(_build_grid_index(station_points))
    max_overfull_level = (
        grid_index.filter(col("stations") > leaf_size).agg(F.max("level")).first()[0]
    )
    depth = 0 if max_overfull_level is None else min(max_overfull_level + 1, _MAX_LEVEL)

    frontier = _project_to_unit_sphere(dams, "damcode").withColumn("cell", _cell_id(0))
    for level in range(1, depth + 1):
        bounding_boxes = grid_index.filter(col("level") == level)
        bounding_boxes = (
            broadcast(bounding_boxes) if level <= _COARSE_LEVEL else bounding_boxes
        )
        frontier = _expand_frontier(frontier, bounding_boxes, k)

    leaf_stations = station_points.select(
        _cell_id(depth).alias("cell"), "stnid", struct("lat", "lon").alias("station")
    )
    if depth == 0:
        # Safe to broadcast: even the root cell holds at most ``leaf_size`` stations.
        leaf_stations = broadcast(leaf_stations)
    distance = great_circle_km(*map(col, ("lat", "lon", "station.lat", "station.lon")))
    pairs = frontier.join(leaf_stations, "cell").select(
        "damcode", "stnid", distance.alias("distance_km")
    )
    return top_n_per_group(pairs, ["damcode"], ["distance_km", "stnid"], k).select(
        "damcode", col("place").alias("near_rank"), "stnid", "distance_km"
    )
