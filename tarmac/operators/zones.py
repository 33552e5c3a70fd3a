"""Point-in-polygon join: the time zone whose polygon contains each point.

A point ``(lon, lat)`` lies in a polygon when a ray towards increasing longitude crosses the
polygon's rings an odd number of times. An edge counts when exactly one endpoint is strictly
north of the point and the crossing is strictly east of it, so holes exclude and a point on a
shared north-south edge belongs to the polygon east of it.

Plan: rings become edges, each edge is copied into the one-degree latitude bands it spans, and
points join edges on their band (an equi-join, never a cross product). Crossings are counted per
point and polygon with a grouped aggregate. The edge table comes from the fixed zone table and is
broadcast behind a size check; points are never shuffled by coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import broadcast_if_small

OUTSIDE_EVERY_ZONE = "UTC"


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """One row per non-horizontal ring edge and latitude band it spans:
    ``zone, polygon_id, band, x1, y1, x2, y2``."""
    rings = (polygons.dropDuplicates(["polygon_id"])
             .select("zone", "polygon_id", F.explode("rings").alias("ring")))
    edges = rings.select(
        "zone", "polygon_id",
        F.explode(F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                               F.slice("ring", 2, F.size("ring") - 1).alias("b"))).alias("e"))
    flat = edges.select("zone", "polygon_id",
                        F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
                        F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2"))
    flat = flat.filter(F.col("y1") != F.col("y2"))
    band = F.explode(F.sequence(F.floor(F.least("y1", "y2")), F.floor(F.greatest("y1", "y2"))))
    return flat.select("*", band.alias("band"))


def zone_of_points(points: DataFrame, polygons: DataFrame, key: str,
                   lon: str = "lon_value", lat: str = "lat_value") -> DataFrame:
    """``key, zone`` for every point of ``points`` (numeric ``lon``/``lat`` columns): the least
    zone name among polygons containing it, or ``UTC`` when none does. Points with a null
    coordinate are returned with a null zone."""
    edges = broadcast_if_small(polygon_edges(polygons))
    pts = points.select(F.col(key), F.col(lon).alias("px"), F.col(lat).alias("py"))
    located = pts.filter(F.col("px").isNotNull() & F.col("py").isNotNull()) \
        .withColumn("band", F.floor("py"))
    crossing_x = F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) \
        / (F.col("y2") - F.col("y1"))
    crossings = (located.join(edges, "band")
                 .filter(((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py")))
                         & (crossing_x > F.col("px"))))
    inside = (crossings.groupBy(key, "polygon_id", "zone").count()
              .filter(F.col("count") % 2 == 1)
              .groupBy(key).agg(F.min("zone").alias("inside_zone")))
    return (pts.join(inside, key, "left")
            .select(key, F.when(F.col("px").isNotNull() & F.col("py").isNotNull(),
                                F.coalesce("inside_zone", F.lit(OUTSIDE_EVERY_ZONE)))
                    .alias("zone")))
