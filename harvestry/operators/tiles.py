"""Map points summed up into the tiles of every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.dashboard import SELECTION

MAX_ZOOM = 10


def _tile(share: Column, tiles: int) -> Column:
    """The tile at ``share`` of the map's width or height; its far edge belongs to the last tile."""
    return F.least(F.greatest(F.floor(share * tiles), F.lit(0)), F.lit(tiles - 1)).cast("int")


def map_tiles(points: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """How many of the map points of each date and crop lie in each tile of the web map, for all zoom levels.

    Points are counted once, in the smallest tiles. A tile of any other level is
    made of four of the next, so its count is a sum of theirs. Points without a
    position lie in no tile.
    """
    lon, lat = F.get("position", F.lit(0)), F.radians(F.get("position", F.lit(1)))
    across = (lon + 180) / 360
    down = (1 - F.asinh(F.tan(lat)) / math.pi) / 2
    tiles = 2 ** max_zoom
    smallest = points.where(lon.isNotNull() & lat.isNotNull()).groupBy(
        *SELECTION, _tile(across, tiles).alias("x"), _tile(down, tiles).alias("y")).agg(F.count("*").alias("points"))
    levels = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    larger = [F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c) for c in ("x", "y")]
    return levels.groupBy(*SELECTION, "zoom", *larger).agg(F.sum("points").alias("points"))
