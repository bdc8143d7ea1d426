"""Join of places by distance, over the cells of a grid in space.

Points are placed on the globe in metres from its centre, so neither the poles
nor the 180th meridian is a border.  A point lies in one cell and reaches at
most eight, so the join has equal cells as its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0


def great_circle_metres(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance on a sphere of ``EARTH_METRES`` between points in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def pairs_within(places: DataFrame, id_col: str, metres: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Pairs of different ids that have points at most ``metres`` apart: ``id_a`` < ``id_b``, and the least distance.

    An id may have several points; rows without an id or coordinates have none.
    """
    points = places.select(F.col(id_col).alias("id"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    points = points.dropna().distinct()
    y, x = F.radians("lat"), F.radians("lon")
    axes = [F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)]
    # A straight line is never longer than the way over the ground; the millimetre covers rounding.
    reach = metres + 0.001

    def cell(axis: Column, shift: float) -> Column:
        return F.floor((axis * EARTH_METRES + shift) / (2 * reach))

    home = points.select(*(F.col(c).alias(f"{c}_a") for c in points.columns), *(cell(a, 0).alias(f"cell_{i}") for i, a in enumerate(axes)))
    # Within reach are one or two cells along each axis, as a cell is twice as wide.
    reached = points.select(*(F.col(c).alias(f"{c}_b") for c in points.columns),
                            *(F.sequence(cell(a, -reach), cell(a, reach)).alias(f"cell_{i}") for i, a in enumerate(axes)))
    for i in range(3):
        reached = reached.withColumn(f"cell_{i}", F.explode(f"cell_{i}"))
    apart = great_circle_metres("lat_a", "lon_a", "lat_b", "lon_b")
    return (home.join(reached, [f"cell_{i}" for i in range(3)]).where("id_a < id_b").withColumn("metres", apart)
            .where(F.col("metres") <= metres).groupBy("id_a", "id_b").agg(F.min("metres").alias("metres")))
