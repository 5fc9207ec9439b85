"""Location jobs: the country box, geohash cells, the area cache and geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators import geo
from adsight.operators.history import cache_version_changes
from adsight.operators.ids import has_identifier, primary_id
from adsight.plans.sqltext import HAS_ID, PRIMARY_ID, nb, with_cells
from adsight.schema import ID_COLUMNS
from adsight.session import scratch_path
from adsight.sources import geocoder, sinks
from adsight.sources.tables import load_log, read_table


def in_bounds_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its stored coordinates and whether they lie in the country box."""
    log = load_log(spark, data_dir).select("sessionid", "long", "lat")
    return log.select("sessionid", "long", "lat", geo.in_bounds().alias("in_bounds"))


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-bounds rows per 8-character geohash cell."""
    return geo.cell_counts(load_log(spark, data_dir))


def valid_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocoder answers that succeeded and carry a result."""
    valid = geocoder.valid_responses(read_table(spark, data_dir, "geo_responses"))
    return valid.select("geohash", "location", F.col("fetched_at").cast("timestamp"))


VALID_GEOCODE_RESPONSES_SQL = """
SELECT geohash, location, fetched_at FROM geo_responses
WHERE json_valid(response)
  AND json_type(response) = 'OBJECT'
  AND json_extract(response, '$.status') IS NOT NULL
  AND json_type(response, '$.status') <> 'NULL'
  AND json_extract_string(response, '$.status') <> '0'
  AND json_type(response, '$.regeocode') = 'OBJECT'
  AND len(json_keys(response, '$.regeocode')) > 0
"""


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = geocoder.valid_responses(read_table(spark, data_dir, "geo_responses"))
    return valid.select("geohash", F.col("fetched_at").cast("timestamp"), "response",
                        geocoder.business_areas("_regeocode").alias("areas"))


def business_areas_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business-area names of each valid answer, in order, for its cell."""
    return _answers(spark, data_dir).select("geohash", "fetched_at", "areas")


def area_cache(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The last version of the area cache under ``store``; the table ``area_cache`` if there is
    none yet, or no store is given."""
    cache = sinks.latest_version(spark, store) if store else None
    return read_table(spark, data_dir, "area_cache") if cache is None else cache


def area_lookup(spark: SparkSession, data_dir: str, cache_store: str | None = None) -> DataFrame:
    """Every in-bounds row with its cell and the cell's cached areas (NULL if uncached)."""
    located = geo.located_rows(load_log(spark, data_dir).select("sessionid", "long", "lat"))
    joined = geo.with_cached_areas(located, area_cache(spark, data_dir, cache_store))
    return joined.select("sessionid", "geohash", "areas")


def uncached_geo_cells(spark: SparkSession, data_dir: str, cache_store: str | None = None) -> DataFrame:
    """Cells still to be geocoded, each with the point to ask for."""
    return geo.uncached_cells(load_log(spark, data_dir), area_cache(spark, data_dir, cache_store))


def refreshed_area_cache(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The area cache with the newest valid answers merged in: the last version under
    ``store`` if there is one, else the table ``area_cache``."""
    answers = _answers(spark, data_dir).withColumnRenamed("response", "tiebreak")
    return geo.refresh_area_cache(area_cache(spark, data_dir, store), answers)


def save_area_cache(cache: DataFrame, store: str) -> int:
    """Write the cache as a new version under ``store``; returns the version number."""
    return sinks.write_version(cache, store)


def area_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cache, store it as a new version, and return that version."""
    store = scratch_path(spark, "area-cache")
    save_area_cache(refreshed_area_cache(spark, data_dir), store)
    return sinks.latest_version(spark, store)


def area_cache_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored version of the area cache holds and changed."""
    return cache_version_changes(read_table(spark, data_dir, "area_cache_history"))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of interest per business area over all valid answers."""
    valid = geocoder.valid_responses(read_table(spark, data_dir, "geo_responses"))
    return geocoder.poi_area_counts(valid)


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of interest per type part."""
    valid = geocoder.valid_responses(read_table(spark, data_dir, "geo_responses"))
    return geocoder.poi_type_counts(valid)


def business_area_counts(spark: SparkSession, data_dir: str, cache_store: str | None = None) -> DataFrame:
    """In-bounds rows and distinct primary users per business area.

    Rows are first counted per (cell, user) - a far smaller table than the log - and only
    those counts are joined to the cache and spread over the cell's areas.
    """
    log = load_log(spark, data_dir).select("long", "lat", *ID_COLUMNS)
    located = geo.located_rows(log).withColumn("user_id", F.when(has_identifier(), primary_id()))
    per_cell_user = located.groupBy("geohash", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    cache = area_cache(spark, data_dir, cache_store)
    with_areas = geo.with_cached_areas(per_cell_user, cache)
    spread = with_areas.select(
        F.explode(F.array_distinct(geo.area_names("areas"))).alias("area"), "user_id", "rows"
    )
    return spread.groupBy("area").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("user_id").alias("users")
    )


# ---------------------------------------------------------------- SQL restatements

IN_BOUNDS_ROWS_SQL = f"SELECT sessionid, long, lat, inb AS in_bounds FROM ({with_cells('ad_log')})"
GEO_CELLS_SQL = f"""
SELECT cell AS geohash, count(*)::BIGINT AS rows FROM ({with_cells('ad_log')}) WHERE inb GROUP BY 1
"""
AREA_LOOKUP_SQL = f"""
SELECT l.sessionid, l.cell AS geohash, c.areas
FROM ({with_cells('ad_log')}) l LEFT JOIN area_cache c ON c.geohash = l.cell WHERE l.inb
"""
UNCACHED_GEO_CELLS_SQL = f"""
WITH l AS (SELECT cell, x, y FROM ({with_cells('ad_log')}) WHERE inb),
p AS (SELECT cell, min({{'long': x, 'lat': y}}) AS m FROM l GROUP BY cell)
SELECT cell AS geohash, m.long AS long, m.lat AS lat FROM p
WHERE cell NOT IN (SELECT geohash FROM area_cache WHERE areas IS NOT NULL AND len(areas) > 0)
"""
BUSINESS_AREA_COUNTS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN {HAS_ID} THEN {PRIMARY_ID} END AS user_id
           FROM ({with_cells('ad_log')}) WHERE inb),
a AS (SELECT DISTINCT l.rid, l.user_id, t.a AS area
      FROM (SELECT row_number() OVER () AS rid, * FROM l) l
      JOIN area_cache c ON c.geohash = l.cell, unnest(c.areas) AS t(a)
      WHERE {nb('t.a')})
SELECT area, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users FROM a GROUP BY area
"""

_VALID = f"SELECT * FROM geo_responses WHERE {VALID_GEOCODE_RESPONSES_SQL.split('WHERE', 1)[1]}"
_AREAS = f"""coalesce(list_filter(
  [json_extract_string(x, '$.name') FOR x IN json_extract(response, '$.regeocode.addressComponent.businessAreas[*]')
   IF json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'],
  lambda n: {nb('n')}), [])"""
BUSINESS_AREAS_FROM_RESPONSES_SQL = f"""
SELECT geohash, fetched_at, {_AREAS} AS areas FROM ({_VALID})
"""
AREA_CACHE_REFRESH_SQL = f"""
WITH v AS (SELECT geohash, fetched_at, response, {_AREAS} AS areas FROM ({_VALID})),
n AS (SELECT geohash, arg_max(areas, {{'t': fetched_at, 'r': response}}) AS areas FROM v GROUP BY 1)
SELECT coalesce(c.geohash, n.geohash) AS geohash,
       CASE WHEN c.areas IS NOT NULL AND len(c.areas) > 0 THEN c.areas
            WHEN n.geohash IS NOT NULL THEN n.areas ELSE c.areas END AS areas
FROM area_cache c FULL OUTER JOIN n ON c.geohash = n.geohash
"""
AREA_CACHE_VERSIONS_SQL = """
WITH h AS (SELECT DISTINCT version, geohash, areas FROM area_cache_history),
v AS (SELECT version, max(saved_at) AS saved_at, lag(version) OVER (ORDER BY version) AS prev
      FROM area_cache_history GROUP BY version)
SELECT version, saved_at,
  (SELECT count(*) FROM h WHERE h.version = v.version) AS cells,
  (SELECT count(*) FROM h WHERE h.version = v.version AND len(areas) > 0) AS cells_with_areas,
  (SELECT count(*) FROM h WHERE h.version = v.version
     AND NOT EXISTS (SELECT 1 FROM h o WHERE o.version = v.prev AND o.geohash = h.geohash)) AS cells_added,
  (SELECT count(*) FROM h o WHERE o.version = v.prev AND len(o.areas) > 0
     AND NOT EXISTS (SELECT 1 FROM h WHERE h.version = v.version AND h.geohash = o.geohash
                     AND h.areas IS NOT DISTINCT FROM o.areas)) AS cells_overwritten
FROM v
"""
_POIS = f"""SELECT p FROM ({_VALID}), unnest(json_extract(response, '$.regeocode.pois[*]')) AS t(p)
WHERE json_type(p) = 'OBJECT'"""
POI_AREA_COUNTS_SQL = f"""
SELECT businessarea, count(*)::BIGINT AS n FROM (
  SELECT CASE json_type(p, '$.businessarea')
           WHEN 'VARCHAR' THEN json_extract_string(p, '$.businessarea')
           WHEN 'ARRAY' THEN json_extract(p, '$.businessarea')::VARCHAR END AS businessarea
  FROM ({_POIS}))
WHERE businessarea IS NOT NULL AND businessarea <> '' GROUP BY 1
"""
POI_TYPE_COUNTS_SQL = f"""
WITH t AS (SELECT json_extract_string(p, '$.type') AS t FROM ({_POIS}) WHERE json_type(p, '$.type') = 'VARCHAR')
SELECT type, count(*)::BIGINT AS n FROM (
  SELECT unnest(CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, ';+') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(t, ';+$', ''), ';') END) AS type FROM t)
GROUP BY 1
"""
