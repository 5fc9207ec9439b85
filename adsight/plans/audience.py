"""Audience jobs: identifiers, per-tagger tags, user profiles and the daily profile store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators import profiles as prof
from adsight.operators.attribution import CLICK, WINDOW_SECONDS, attribute_clicks
from adsight.operators.history import merge_profile_days
from adsight.operators.ids import all_ids, identified_rows, primary_id
from adsight.operators.lookalike import similar_users
from adsight.operators.tags import PROFILE_TAGGERS, sum_tags, tag_rows
from adsight.plans.ingest import app_dictionary, publish_dictionary, stop_word_set
from adsight.plans.places import area_cache
from adsight.plans.sqltext import (
    ALL_IDS,
    HAS_ID,
    PRIMARY_ID,
    tag_profile_sql,
    tag_rows_sql,
    tag_rows_with_areas_sql,
)
from adsight.session import scratch_path
from adsight.sources import sinks
from adsight.sources.tables import load_log, read_table

STORE_SCHEMA = "user_id string, tags string, day string"

# Day under which the daily identifier-list profiles are stored when none is given.
DEFAULT_PROFILE_DAY = "2026-11-08"


def _side(spark: SparkSession, data_dir: str):
    return (app_dictionary(spark, data_dir), stop_word_set(spark, data_dir),
            read_table(spark, data_dir, "area_cache"))


# ---------------------------------------------------------------- identifiers

def primary_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified log rows with their primary user id."""
    return identified_rows(load_log(spark, data_dir)).select("sessionid", primary_id().alias("user_id"))


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified log rows with all their identifiers, labelled, in priority order."""
    return identified_rows(load_log(spark, data_dir)).select("sessionid", all_ids().alias("user_ids"))


# ---------------------------------------------------------------- single taggers

def tag_profile(spark: SparkSession, data_dir: str, taggers: Sequence[str],
                cache_store: str | None = None) -> DataFrame:
    """``(user_id, tag, weight)`` from the given taggers only; side tables are read only
    when a tagger needs them, business areas from ``cache_store`` if given."""
    dictionary = app_dictionary(spark, data_dir) if "app" in taggers else None
    stop = stop_word_set(spark, data_dir) if "keyword" in taggers else None
    cache = area_cache(spark, data_dir, cache_store) if "business_area" in taggers else None
    rows = identified_rows(load_log(spark, data_dir)).withColumn("user_id", primary_id())
    tagged = tag_rows(rows, ["user_id"], taggers, dictionary, stop, cache)
    return sum_tags(tagged, ["user_id"])


def slot_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with the names of the ad slot types they were shown."""
    return tag_profile(spark, data_dir, ["slot_name"])


def slot_type_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with numbered ad slot type codes."""
    return tag_profile(spark, data_dir, ["slot_type"])


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with the apps they used."""
    return tag_profile(spark, data_dir, ["app"])


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with the ad platform channel that served them."""
    return tag_profile(spark, data_dir, ["channel"])


def os_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with their operating-system code."""
    return tag_profile(spark, data_dir, ["os"])


def network_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with their network type code."""
    return tag_profile(spark, data_dir, ["network"])


def carrier_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with their carrier code."""
    return tag_profile(spark, data_dir, ["carrier"])


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with their request keywords, stop words removed."""
    return tag_profile(spark, data_dir, ["keyword"])


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tagged with the province and city of their requests."""
    return tag_profile(spark, data_dir, ["region"])


def business_area_tags(spark: SparkSession, data_dir: str, cache_store: str | None = None) -> DataFrame:
    """Users tagged with the cached business areas around their requests."""
    return tag_profile(spark, data_dir, ["business_area"], cache_store)


# ---------------------------------------------------------------- profiles

def row_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag rows of every identified log row before summing."""
    dictionary, stop, _ = _side(spark, data_dir)
    return prof.user_tag_rows(load_log(spark, data_dir), dictionary, stop)


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary user id, the summed weight of every tag of the profile taggers."""
    dictionary, stop, _ = _side(spark, data_dir)
    return prof.user_profiles(load_log(spark, data_dir), dictionary, stop)


def save_profiles(profiles: DataFrame, out_dir: str) -> None:
    """Write profiles as Parquet to the output folder."""
    profiles.write.mode("overwrite").parquet(out_dir)


def profiles_from_store(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """User profiles whose app names come from the latest snapshot of the published
    app-name store at ``store``."""
    names = sinks.latest_version(spark, store)
    if names is None:
        raise FileNotFoundError(f"no published app-name snapshot under {store}")
    _, stop, _ = _side(spark, data_dir)
    return prof.user_profiles(load_log(spark, data_dir), names, stop)


def published_dict_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dictionary to a fresh store, then build profiles from that store."""
    store = scratch_path(spark, "app-dict-store")
    publish_dictionary(spark, data_dir, store)
    return profiles_from_store(spark, data_dir, store)


def packed_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with its tags packed as ``tag,weight,...`` in tag order."""
    return prof.pack_profiles(user_tag_profiles(spark, data_dir), "user_id")


def profile_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` packed profiles in user-id order, with their rank.

    The ``n`` smallest ids are found first (a top-k over distinct ids) so only those
    users' tags are packed.
    """
    dictionary, stop, _ = _side(spark, data_dir)
    log = load_log(spark, data_dir)
    ids = identified_rows(log).select(primary_id().alias("user_id")).distinct()
    first = ids.orderBy("user_id").limit(n)
    rows = identified_rows(log).withColumn("user_id", primary_id()).join(
        first, "user_id", "left_semi")
    profiles = sum_tags(tag_rows(rows, ["user_id"], PROFILE_TAGGERS, dictionary, stop), ["user_id"])
    packed = prof.pack_profiles(profiles, "user_id")
    return prof.first_rows(packed, "user_id", n)


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding each tag and the tag's total weight."""
    return user_tag_profiles(spark, data_dir).groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("weight")
    )


def id_set_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags summed per exact identifier list, business areas included."""
    dictionary, stop, cache = _side(spark, data_dir)
    return prof.id_set_profiles(load_log(spark, data_dir), dictionary, stop, cache)


def daily_id_set_profiles(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY
                          ) -> DataFrame:
    """One day's identifier-list profiles as ``(user_id, tags, day)`` rows."""
    return prof.daily_id_set_rows(id_set_profiles(spark, data_dir), day)


def save_daily_profiles(rows: DataFrame, store: str, day: str) -> None:
    """Store the rows of ``day``, replacing that day only, also by nothing; creates the
    store."""
    sinks.replace_day(rows, store, day)


def profile_store_day_overwrite(spark: SparkSession, data_dir: str,
                                day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Copy the existing profile store, overwrite day ``day`` with fresh profiles, and
    return the whole store after the write."""
    store = scratch_path(spark, "profile-store")
    existing = read_table(spark, data_dir, "profile_store").select("user_id", "tags", "day")
    sinks.write_day(existing, store)
    save_daily_profiles(daily_id_set_profiles(spark, data_dir, day), store, day)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def profile_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lasting profile per person from all days of the profile store."""
    return merge_profile_days(read_table(spark, data_dir, "profile_store"))


# ---------------------------------------------------------------- clicks

def click_attribution(spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each click with the impressions that led up to it."""
    return attribute_clicks(load_log(spark, data_dir), window_seconds)


def lookalike_audience(spark: SparkSession, data_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """How much every other user resembles the seed audience (``user_id``), by default the
    users who clicked."""
    if seed is None:
        clicks = load_log(spark, data_dir).where((F.col("requestmode") == CLICK) & (F.col("iseffective") == 1))
        seed = identified_rows(clicks).select(primary_id().alias("user_id"))
    return similar_users(user_tag_profiles(spark, data_dir), seed)


# ---------------------------------------------------------------- SQL restatements

PRIMARY_USER_IDS_SQL = f"SELECT sessionid, {PRIMARY_ID} AS user_id FROM ad_log WHERE {HAS_ID}"
ALL_USER_IDS_SQL = f"SELECT sessionid, {ALL_IDS} AS user_ids FROM ad_log WHERE {HAS_ID}"
SLOT_NAME_TAGS_SQL = tag_profile_sql(["slot_name"])
SLOT_TYPE_TAGS_SQL = tag_profile_sql(["slot_type"])
APP_TAGS_SQL = tag_profile_sql(["app"])
CHANNEL_TAGS_SQL = tag_profile_sql(["channel"])
OS_TAGS_SQL = tag_profile_sql(["os"])
NETWORK_TAGS_SQL = tag_profile_sql(["network"])
CARRIER_TAGS_SQL = tag_profile_sql(["carrier"])
KEYWORD_TAGS_SQL = tag_profile_sql(["keyword"])
REGION_TAGS_SQL = tag_profile_sql(["region"])
USER_TAG_PROFILES_SQL = tag_profile_sql(PROFILE_TAGGERS)
PUBLISHED_DICT_PROFILES_SQL = USER_TAG_PROFILES_SQL
ROW_TAGS_SQL = (tag_rows_sql(PROFILE_TAGGERS, keys="sessionid, user_id")
                + "\nSELECT sessionid, user_id, tag, 1::BIGINT AS weight FROM tags")
PACKED_USER_PROFILES_SQL = f"""WITH p AS ({USER_TAG_PROFILES_SQL})
SELECT user_id, string_agg(tag || ',' || weight, ',' ORDER BY tag) AS tags FROM p GROUP BY user_id"""
PROFILE_PREVIEW_SQL = f"""WITH q AS ({PACKED_USER_PROFILES_SQL})
SELECT (row_number() OVER (ORDER BY user_id))::INT AS rank, user_id, tags
FROM q ORDER BY user_id LIMIT 20"""
TAG_AUDIENCE_SIZES_SQL = f"""WITH p AS ({USER_TAG_PROFILES_SQL})
SELECT tag, count(*)::BIGINT AS users, sum(weight)::BIGINT AS weight FROM p GROUP BY tag"""
BUSINESS_AREA_TAGS_SQL = (tag_rows_with_areas_sql(["business_area"], "user_id", PRIMARY_ID)
                          + "\nSELECT user_id, tag, count(*)::BIGINT AS weight FROM tags GROUP BY ALL")
ID_SET_PROFILES_SQL = (
    tag_rows_with_areas_sql(
        ["slot_name", "app", "channel", "os", "network", "carrier", "keyword", "region",
         "business_area"], "user_id", ALL_IDS)
    + "\nSELECT user_id AS user_ids, tag, count(*)::BIGINT AS weight FROM tags GROUP BY ALL")
DAILY_ID_SET_PROFILES_SQL = f"""
WITH p AS ({ID_SET_PROFILES_SQL})
SELECT array_to_string(user_ids, ',') AS user_id,
       string_agg(tag || ',' || weight, ',' ORDER BY tag) AS tags, '{DEFAULT_PROFILE_DAY}' AS day
FROM p GROUP BY user_ids
"""
PROFILE_STORE_DAY_OVERWRITE_SQL = f"""
SELECT user_id, tags, day FROM profile_store WHERE day <> '{DEFAULT_PROFILE_DAY}'
UNION ALL ({DAILY_ID_SET_PROFILES_SQL})
"""
_EVENTS = f"""SELECT sessionid, {PRIMARY_ID} AS user_id, requestdate, requestmode, try_cast(requestdate AS TIMESTAMP) AS t
FROM ad_log WHERE {HAS_ID} AND iseffective = 1 AND regexp_full_match(requestdate, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL"""
CLICK_ATTRIBUTION_SQL = f"""
WITH e AS ({_EVENTS}),
c AS (SELECT row_number() OVER () AS n, * FROM e WHERE requestmode = 3),
i AS (SELECT * FROM e WHERE requestmode = 2)
SELECT any_value(c.sessionid) AS sessionid, any_value(c.user_id) AS user_id, any_value(c.requestdate) AS clicked_at,
       count(i.t)::BIGINT AS impressions, max(i.requestdate) AS impression_at,
       arg_min(i.sessionid, {{'age': c.t - i.t, 's': i.sessionid}}) AS impression_sessionid
FROM c LEFT JOIN i ON i.user_id = c.user_id AND i.t BETWEEN c.t - INTERVAL 24 HOUR AND c.t
GROUP BY c.n
"""
LOOKALIKE_AUDIENCE_SQL = f"""
WITH p AS ({USER_TAG_PROFILES_SQL}),
s AS (SELECT DISTINCT {PRIMARY_ID} AS user_id FROM ad_log WHERE {HAS_ID} AND requestmode = 3 AND iseffective = 1),
w AS (SELECT tag, sum(weight)::DOUBLE AS wanted FROM p WHERE user_id IN (SELECT user_id FROM s) GROUP BY tag)
SELECT p.user_id, coalesce(sum(p.weight * w.wanted) / sqrt(sum(p.weight::DOUBLE * p.weight))
                           / (SELECT sqrt(sum(wanted * wanted)) FROM w), 0)::DOUBLE AS similarity
FROM p LEFT JOIN w USING (tag) WHERE p.user_id NOT IN (SELECT user_id FROM s) GROUP BY p.user_id
"""
PROFILE_HISTORY_MERGE_SQL = """
WITH RECURSIVE r AS (SELECT list_filter(string_split(user_id, ','), lambda x: x <> '') AS ids, tags, day FROM profile_store),
u AS (SELECT DISTINCT list_min(ids) AS a, unnest(ids) AS b FROM r),
e AS (SELECT a, b FROM u UNION SELECT b, a FROM u),
reach(id, root) AS (SELECT a, a FROM e UNION SELECT e.b, reach.root FROM reach JOIN e ON reach.id = e.a),
c AS (SELECT id, min(root) AS person FROM reach GROUP BY id),
t AS (SELECT list_min(ids) AS id, day, unnest(regexp_extract_all(tags, '(?s)(.*?),([0-9]{1,9})(?:,|$)', 1)) AS tag,
             unnest(regexp_extract_all(tags, '(?s)(.*?),([0-9]{1,9})(?:,|$)', 2))::BIGINT AS weight
      FROM r WHERE len(ids) > 0)
SELECT c.person, t.tag, sum(t.weight)::BIGINT AS weight, max(t.day) AS last_day FROM t JOIN c USING (id) GROUP BY ALL
"""
