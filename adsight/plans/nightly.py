"""The nightly run: from raw log lines to stored profiles of merged users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators.identity import packed_users
from adsight.plans import ingest, places
from adsight.plans.audience import DEFAULT_PROFILE_DAY, STORE_SCHEMA
from adsight.plans.sqltext import parsed_lines
from adsight.plans.users import UNIFIED_PACKED_PROFILES_SQL
from adsight.session import scratch_path
from adsight.sources import sinks
from adsight.sources.tables import read_log


def nightly_profile_run(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY,
                        root: str | None = None) -> DataFrame:
    """Ingest the log lines, refresh the area cache and store the day's profiles of merged
    users; returns that day of the store.

    Under ``root`` (new if not given) lie the stores ``log``, ``rejects`` and
    ``profile_store``, in which only ``day`` is replaced, and ``area_cache``, which gets a new
    version built on its last one. Running a day again gives the same profiles.
    """
    root = root or scratch_path(spark, "nightly")
    stamp = F.lit(day)
    sinks.replace_day(ingest.log_ingest(spark, data_dir).drop("line_id").withColumn("day", stamp), f"{root}/log", day)
    sinks.replace_day(ingest.log_ingest_rejects(spark, data_dir).withColumn("day", stamp), f"{root}/rejects", day)
    areas = f"{root}/area_cache"
    places.save_area_cache(places.refreshed_area_cache(spark, data_dir, areas), areas)
    users = packed_users(read_log(spark, f"{root}/log/day={day}"), ingest.app_dictionary(spark, data_dir),
                         ingest.stop_word_set(spark, data_dir), sinks.latest_version(spark, areas))
    store = f"{root}/profile_store"
    sinks.replace_day(users.select(F.array_join("members", ",").alias("user_id"), "tags", stamp.alias("day")), store, day)
    return spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("day") == day)


_REFRESHED = places.AREA_CACHE_REFRESH_SQL.replace("FROM area_cache", "FROM main.area_cache")
NIGHTLY_PROFILE_RUN_SQL = f"""
WITH ad_log AS MATERIALIZED ({parsed_lines('log_lines', 'line')}), area_cache AS MATERIALIZED ({_REFRESHED})
SELECT array_to_string(members, ',') AS user_id, tags, '{DEFAULT_PROFILE_DAY}' AS day
FROM ({UNIFIED_PACKED_PROFILES_SQL})
"""
