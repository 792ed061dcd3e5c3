"""Find each plant's k nearest neighbours using a multi-resolution grid that adapts to density."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS, r_squared

EARTH_RADIUS_KM = 6371.0
DISTANCE_DECIMALS = 6
GRID_LEVELS = 16
AXES = ("x", "y", "z")


def sites(metadata: DataFrame) -> DataFrame:
    """Return ``plant_code, x, y, z`` in km from the Earth's centre, dropping invalid coordinates.

    Cartesian coordinates avoid special cases at the date line and the poles.
    """
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians(lat))"
    return metadata.filter("abs(lat) <= 90 AND abs(lon) <= 180").selectExpr(
        "plant_code",
        f"{xy_radius} * cos(radians(lon)) AS x",
        f"{xy_radius} * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each query point within ``radius_km``.

    Both inputs come from :func:`sites`. The output columns are
    ``plant_code, place, neighbour_code, distance_km``.

    Space is divided into cubic cells whose size halves at each level. If a query shares a cell with
    ``k`` other plants, its neighbours lie within that cell's diagonal, so the finest such level
    bounds its search radius. Among plants with identical coordinates, only the ``k + 1`` smallest
    codes can be returned. Together these bounds avoid an all-pairs join within dense clusters.
    """
    location_window = Window.partitionBy(*AXES).orderBy("plant_code")
    eligible = candidates.withColumn(
        "turn", F.row_number().over(location_window)
    ).filter(f"turn <= {k + 1}")
    gridded = _explode_grid_levels(eligible, radius_km)
    dense_cells = gridded.groupBy("cube").count().filter(F.col("count") > k)

    margin = 10.0 ** (1 - DISTANCE_DECIMALS)
    finest_levels = (
        _explode_grid_levels(queries, radius_km)
        .join(dense_cells, "cube", "left")
        .groupBy("plant_code", *AXES)
        .agg(
            F.expr(
                "greatest(max(level) FILTER (WHERE `count` IS NOT NULL), 1) AS level"
            )
        )
    )
    search_radius = f"least({math.sqrt(3)}D * {_cell_size_sql(radius_km)}, {radius_km}D) + {margin}D"
    probes = finest_levels.selectExpr(
        "plant_code", *AXES, f"{search_radius} AS reach", "level - 1 AS level"
    )
    for axis in AXES:
        low, high = (
            f"floor(({axis} {sign} reach) / {_cell_size_sql(radius_km)})"
            for sign in "-+"
        )
        probes = probes.withColumn(
            f"step_{axis}", F.expr(f"explode(sequence({low}, {high}))")
        )
    probes = probes.withColumn(
        "cube", F.array("level", *(f"step_{axis}" for axis in AXES))
    )

    candidate_cells = gridded.selectExpr(
        "cube", "plant_code AS neighbour_code", "struct(x, y, z) AS there"
    )
    chord = (
        "sqrt(" + " + ".join(f"pow({axis} - there.{axis}, 2)" for axis in AXES) + ")"
    )
    diameter = 2 * EARTH_RADIUS_KM
    rank_window = Window.partitionBy("plant_code").orderBy(
        F.round("distance_km", DISTANCE_DECIMALS), "neighbour_code"
    )
    return (
        probes.join(candidate_cells, "cube")
        .withColumn(
            "distance_km",
            F.expr(f"{diameter}D * asin(least({chord} / {diameter}D, 1))"),
        )
        .filter(f"plant_code <> neighbour_code AND distance_km <= {radius_km}")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select("plant_code", "place", "neighbour_code", "distance_km")
    )


def _cell_size_sql(radius_km: float) -> str:
    return f"({2 * radius_km}D / shiftleft(1, level))"


def _explode_grid_levels(points: DataFrame, radius_km: float) -> DataFrame:
    cell_indices = ", ".join(
        f"floor({axis} / {_cell_size_sql(radius_km)})" for axis in AXES
    )
    with_levels = points.selectExpr(
        "*", f"explode(sequence(0, {GRID_LEVELS})) AS level"
    )
    return with_levels.selectExpr("*", f"array(level, {cell_indices}) AS cube")


def score_neighbours(neighbours: DataFrame, plants: DataFrame) -> DataFrame:
    """Add ``n_months, r2`` of each plant's measured series against its neighbour's reports."""
    measured = plants.select("plant_code", "measured")
    reported = plants.selectExpr(
        "plant_code AS neighbour_code", "map_from_entries(reported) AS reported"
    )
    n_months = F.count("reported")
    return (
        neighbours.join(measured, "plant_code")
        .join(reported, "neighbour_code", "left")
        .selectExpr("*", "inline_outer(measured)")
        .withColumn("reported", F.expr("reported[slot]"))
        .groupBy(*neighbours.columns)
        .agg(
            n_months.alias("n_months"),
            F.when(n_months >= MIN_MONTHS, r_squared("reported", "value")).alias("r2"),
        )
    )
