"""Exact k-nearest-neighbour search on a sphere that avoids all-pairs comparisons in dense areas.

A fixed grid compares all pairs in a cell, which is quadratic where points are dense. Instead, each site
(distinct coordinate pair) bounds its search radius using a multi-resolution grid, then searches the level
with the matching cell size.

Distances are rounded to whole metres, so finer grids do not help for points less than half a metre apart.
These ties are broken by lowest id, so a site is compared only with points up to its own cell's id cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from tripweave.functions.geo import EARTH_RADIUS_M, distance_m, to_ecef
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import top_per_key
from tripweave.operators.skew import HotKeys
from tripweave.workspace import checkpointed, spilled

_AXES = ("x", "y", "z")
_CELL_KEY = ["level", "cell_x", "cell_y", "cell_z"]
# At this size, all distances within a cell round to 0 m, and any point at 0 m is at most two cells away.
_FINEST_CELL_M = 0.26
# Half a metre for distance rounding, plus a millimetre for floating-point error.
_DISTANCE_TOLERANCE_M = 0.501


def nearest_neighbours(
    points: DataFrame, label_col: str, count: int, radius_m: int
) -> DataFrame:
    """Find each point's `count` nearest neighbours within `radius_m`, ordered by whole metres, then `row_id`.

    `points` must have a unique `row_id`, valid `lat` and `lon`, and `label_col`. The result has `label_col`,
    `neighbour_no`, `neighbour_<label_col>` and `distance_m`.
    """
    # Points with identical coordinates form a site and share one search. Each point also matches itself, so
    # fetch one extra candidate. A site's points beyond that limit can never be selected as neighbours.
    n_candidates = count + 1
    gridded = _assign_grid_cells(
        top_per_key(points, ["lat", "lon"], ["row_id"], n_candidates), radius_m
    )
    pairs = _sparse_candidate_pairs(
        _sparse_sites(gridded, n_candidates, radius_m), gridded, label_col
    )
    finest_grid = gridded.where(col("level") == 0)
    if not (dense_cells := _dense_cells(finest_grid, n_candidates)).isEmpty():
        pairs = pairs.unionByName(
            _dense_candidate_pairs(dense_cells, finest_grid, label_col),
            allowMissingColumns=True,
        )

    nearest_by_site = (
        top_per_key(pairs, ["lat", "lon"], ["distance_m", "row_id"], n_candidates)
        .groupBy("lat", "lon")
        .agg(
            sort_array(collect_list(struct("distance_m", "row_id", label_col))).alias(
                "found"
            )
        )
    )
    neighbours = F.slice(
        F.filter("found", lambda point: point.row_id != col("row_id")), 1, count
    )
    return (
        Lookup(checkpointed(nearest_by_site), ["lat", "lon"])
        .join(points)
        .select(label_col, posexplode(neighbours).alias("index", "other"))
        .select(
            label_col,
            (col("index") + 1).alias("neighbour_no"),
            col("other")[label_col].alias(f"neighbour_{label_col}"),
            "other.distance_m",
        )
    )


def _cell_index(coordinate_m: Column) -> Column:
    return floor(coordinate_m / (_FINEST_CELL_M * F.pow(2.0, "level")))


def _assign_grid_cells(candidates: DataFrame, radius_m: int) -> DataFrame:
    """Assign each point a cell at every grid level, up to the first whose cell width covers the radius."""
    ecef_points = spilled(candidates.withColumns(to_ecef(col("lat"), col("lon"))))
    max_level = int((radius_m + _DISTANCE_TOLERANCE_M) / _FINEST_CELL_M).bit_length()
    points_by_level = ecef_points.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    )
    return points_by_level.withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    )


def _sparse_sites(gridded: DataFrame, n_candidates: int, radius_m: int) -> DataFrame:
    """Return the sites outside dense cells with their search radius, `reach_m`, capped at `radius_m`.

    The radius extends to the farthest corner of the tightest enclosing bounding box with enough points.
    """
    bounds = [
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in _AXES
        for agg_func in (F.min, F.max)
    ]
    bounding_boxes = (
        gridded.groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("n"), *bounds)
        .where(col("n") >= n_candidates)
    )
    spans = (
        greatest(col(a) - col(f"min_{a}"), col(f"max_{a}") - col(a)) for a in _AXES
    )
    chord = sqrt(sum(span * span for span in spans))
    arc = 2 * EARTH_RADIUS_M * asin(F.min(chord) / (2 * EARTH_RADIUS_M))
    is_dense = bool_or((col("level") == 0) & isnotnull("n"))
    return (
        Lookup(checkpointed(bounding_boxes), _CELL_KEY)
        .join(gridded.where(col("rank") == 1), "left")
        .groupBy("lat", "lon", *_AXES)
        .agg(
            floor(least(arc + _DISTANCE_TOLERANCE_M, lit(radius_m))).alias("reach_m"),
            is_dense.alias("is_crowded"),
        )
        .where(~col("is_crowded"))
    )


def _sparse_candidate_pairs(
    sites: DataFrame, gridded: DataFrame, label_col: str
) -> DataFrame:
    """Pair each site with the points in its search radius, probing at most 27 cells at the matching level."""
    search_radius = col("reach_m") + _DISTANCE_TOLERANCE_M
    probes = sites.withColumn(
        "level", ceil(log2(search_radius / _FINEST_CELL_M)).cast("int")
    )
    for axis in _AXES:
        cells = sequence(
            _cell_index(col(axis) - search_radius),
            _cell_index(col(axis) + search_radius),
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cells))
    pairs = HotKeys(gridded, _CELL_KEY).join(_as_neighbours(gridded, label_col), probes)
    return _with_distance(pairs).where(col("distance_m") <= col("reach_m"))


def _dense_cells(finest_grid: DataFrame, n_candidates: int) -> DataFrame:
    """Return the finest cells with at least `n_candidates` points, with `last_id` as their neighbour id cutoff."""
    lowest_ids = top_per_key(
        finest_grid.select(*_CELL_KEY, "row_id"), _CELL_KEY, ["row_id"], n_candidates
    )
    return checkpointed(
        lowest_ids.where(col("rank") == n_candidates).select(
            *_CELL_KEY, col("row_id").alias("last_id")
        )
    )


def _dense_candidate_pairs(
    dense_cells: DataFrame, finest_grid: DataFrame, label_col: str
) -> DataFrame:
    """Pair each site in a dense cell with the points at 0 m whose ids do not exceed the cell's `last_id`."""
    search_cells = dense_cells
    for cell_col in (f"cell_{axis}" for axis in _AXES):
        search_cells = search_cells.withColumn(
            cell_col, explode(sequence(col(cell_col) - 2, col(cell_col) + 2))
        )
    nearby_points = Lookup(search_cells, _CELL_KEY).join(
        _as_neighbours(finest_grid, label_col)
    )
    candidates = checkpointed(
        nearby_points.where(col("row_id") <= col("last_id")).drop(*_CELL_KEY)
    )
    sites = (
        Lookup(dense_cells, _CELL_KEY)
        .join(finest_grid.where(col("rank") == 1))
        .select("last_id", "lat", "lon")
    )
    return _with_distance(Lookup(candidates, ["last_id"]).join(sites)).where(
        col("distance_m") == 0
    )


def _as_neighbours(gridded: DataFrame, label_col: str) -> DataFrame:
    return gridded.select(
        *_CELL_KEY,
        "row_id",
        label_col,
        col("lat").alias("to_lat"),
        col("lon").alias("to_lon"),
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    distance = distance_m(*map(col, ["lat", "lon", "to_lat", "to_lon"]))
    return pairs.withColumn("distance_m", floor(distance + 0.5).cast("int"))
