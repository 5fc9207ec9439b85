"""Locations: the country box, geohash cells and the business-area cache.

The cache (``geohash``, ``areas``) is an ordinary table: rows look areas up with an
equi-join on the cell, cells still to be fetched are found with an anti join, and new
geocoder answers are merged in with a full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.geohash import geohash
from adsight.functions.numbers import java_double_sql
from adsight.functions.text import not_blank
from adsight.schema import CHINA_BOX

CELL_PRECISION = 8


def coordinates() -> tuple[Column, Column]:
    """``long`` and ``lat`` text read as numbers (unreadable text counts as 0)."""
    return F.expr(java_double_sql("`long`")), F.expr(java_double_sql("`lat`"))


def in_bounds(box: tuple[float, float, float, float] = CHINA_BOX) -> Column:
    """True when the point lies inside ``box`` = (min long, max long, min lat, max lat),
    edges included."""
    lon, lat = coordinates()
    lo_x, hi_x, lo_y, hi_y = box
    return F.coalesce(lon.between(lo_x, hi_x) & lat.between(lo_y, hi_y), F.lit(False))


def with_cell(log: DataFrame, precision: int = CELL_PRECISION,
              box: tuple[float, float, float, float] = CHINA_BOX) -> DataFrame:
    """All rows, with ``_cell`` = the geohash cell of in-bounds rows (NULL otherwise).

    The coordinates are parsed once into columns and the cell is computed from those.
    """
    lon, lat = coordinates()
    lo_x, hi_x, lo_y, hi_y = box
    parsed = log.withColumn("_lon", lon).withColumn("_lat", lat)
    inside = F.col("_lon").between(lo_x, hi_x) & F.col("_lat").between(lo_y, hi_y)
    return parsed.withColumn(
        "_cell", F.when(F.coalesce(inside, F.lit(False)), geohash("_lon", "_lat", precision))
    ).drop("_lon", "_lat")


def located_rows(log: DataFrame, precision: int = CELL_PRECISION,
                 box: tuple[float, float, float, float] = CHINA_BOX) -> DataFrame:
    """In-bounds rows with ``geohash`` and the numeric point ``_lon``, ``_lat`` added."""
    lon, lat = coordinates()
    lo_x, hi_x, lo_y, hi_y = box
    parsed = log.withColumn("_lon", lon).withColumn("_lat", lat)
    inside = F.col("_lon").between(lo_x, hi_x) & F.col("_lat").between(lo_y, hi_y)
    return parsed.where(F.coalesce(inside, F.lit(False))).withColumn(
        "geohash", geohash("_lon", "_lat", precision)
    )


def cell_counts(log: DataFrame) -> DataFrame:
    """In-bounds rows per cell."""
    return located_rows(log.select("long", "lat")).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows")
    )


def with_cached_areas(located: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join of the cached area list (as stored, NULL when the cell is not cached)."""
    c = cache.select(F.col("geohash").alias("_cell"), F.col("areas"))
    return located.join(c, located["geohash"] == c["_cell"], "left").drop("_cell")


def area_names(areas: Column | str) -> Column:
    """The non-blank names of an area list (empty for NULL)."""
    a = F.col(areas) if isinstance(areas, str) else areas
    return F.filter(F.coalesce(a, F.array().cast("array<string>")), not_blank)


def uncached_cells(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of in-bounds rows whose areas are unknown (no cache row, or NULL / empty),
    each with its smallest point ``(long, lat)``, long compared first."""
    cells = (
        located_rows(log.select("long", "lat"))
        .groupBy("geohash")
        .agg(F.min(F.struct(F.col("_lon").alias("long"), F.col("_lat").alias("lat"))).alias("p"))
    )
    known = cache.where(F.coalesce(F.size("areas") > 0, F.lit(False))).select("geohash")
    return cells.join(known, "geohash", "left_anti").select(
        "geohash", F.col("p.long").alias("long"), F.col("p.lat").alias("lat")
    )


def refresh_area_cache(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Merge new answers ``(geohash, fetched_at, tiebreak, areas)`` into the cache.

    Cells with a non-empty cached list keep it. Otherwise the newest answer of the cell
    (ties broken by the larger ``tiebreak``) supplies the list, even when empty; cells
    without answers keep what they had. Applying the same answers twice changes nothing.
    """
    newest = answers.groupBy("geohash").agg(
        F.max_by("areas", F.struct("fetched_at", "tiebreak")).alias("_new")
    )
    old = cache.select("geohash", F.col("areas").alias("_old"))
    merged = old.join(newest, "geohash", "full_outer")
    keep_old = F.coalesce(F.size("_old") > 0, F.lit(False))
    return merged.select(
        "geohash",
        F.when(keep_old, F.col("_old"))
        .when(F.col("_new").isNotNull(), F.col("_new"))
        .otherwise(F.col("_old"))
        .alias("areas"),
    )
