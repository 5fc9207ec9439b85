"""Taggers: each maps a log row to tags of weight 1, and ``tag_rows`` runs any set of them.

A tagger is a function from a row to an ``array<struct<tag, weight, stop_key>>`` Column.
Most are pure expressions; three read side tables that ``tag_rows`` joins on first:

* ``app``            - the app dictionary (``_dict_name``), joined by exact ``appid``;
* ``keyword``        - candidates carry their word in ``stop_key`` and one anti join with
                       the stop-word set removes stop words (other tags have a NULL
                       ``stop_key``, which never matches and so always passes);
* ``business_area``  - the area cache (``areas``), joined by the row's geohash cell.

Everything happens in one scan of the log and one ``explode``; side tables are small
enough that Spark broadcasts them, and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.sql import ident, lit
from adsight.functions.text import not_blank_sql, utf16_length_sql
from adsight.operators import geo
from adsight.operators.joins import left_lookup
from adsight.operators.labels import with_dictionary_name
from adsight.schema import OTHER

TAG_STRUCT = "array<struct<tag:string,weight:bigint,stop_key:string>>"

# Operating-system tag per client code; anything else gets the fallback.
OS_TAGS = {1: "AndroidD00010001", 2: "IOSD00010002", 3: "WinPhoneD00010003"}
OS_FALLBACK = "_" + OTHER + "D00010004"
# Network tag per exact network name; anything else (NULL included) gets the fallback.
NETWORK_TAGS = {"Wifi": "WIFI D00020001", "4G": "WIFI D00020002", "3G": "WIFI D00020003",
                "2G": "WIFI D00020004"}
NETWORK_FALLBACK = "_D00020005"
# Carrier tag per exact carrier name; anything else (NULL included) gets the fallback.
CARRIER_TAGS = {"移动": "移动 D00030001", "联通": "联通 D00030002", "电信": "电信 D00030003"}
CARRIER_FALLBACK = "_ D00030004"
# Keyword parts become tags when their UTF-16 length lies in this range.
KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def _entry(tag: str, weight: int = 1, stop_key: str = "CAST(NULL AS STRING)") -> str:
    return (f"named_struct('tag', {tag}, 'weight', CAST({weight} AS BIGINT), "
            f"'stop_key', {stop_key})")


def _one(tag: str) -> str:
    """SQL text: a single tag, none when ``tag`` is NULL."""
    return f"filter(array({_entry(tag)}), e -> e.tag IS NOT NULL)"


def _lookup(col: str, table: dict, fallback: str) -> str:
    whens = " ".join(f"WHEN {k if isinstance(k, int) else lit(k)} THEN {lit(v)}"
                     for k, v in table.items())
    return f"CASE {col} {whens} ELSE {lit(fallback)} END"


def _nb(col: str) -> str:
    return not_blank_sql(ident(col))


def slot_name_tags_sql() -> str:
    """``LN`` + ad slot type name, when the name is not blank."""
    return _one(f"CASE WHEN {_nb('adspacetypename')} THEN concat('LN', adspacetypename) END")


def slot_type_tags_sql() -> str:
    """``LC01``..``LC09`` for slot types 1-9, ``LC`` + number above 9, none for 0 or below."""
    return _one("CASE WHEN adspacetype BETWEEN 1 AND 9 THEN concat('LC0', CAST(adspacetype AS STRING)) "
                "WHEN adspacetype > 9 THEN concat('LC', CAST(adspacetype AS STRING)) END")


def channel_tags_sql() -> str:
    """``CN`` + ad platform provider id in decimal (``CN0`` for 0)."""
    return _one("concat('CN', CAST(adplatformproviderid AS STRING))")


def os_tags_sql() -> str:
    return _one(_lookup("client", OS_TAGS, OS_FALLBACK))


def network_tags_sql() -> str:
    return _one(_lookup("networkmannername", NETWORK_TAGS, NETWORK_FALLBACK))


def carrier_tags_sql() -> str:
    return _one(_lookup("ispname", CARRIER_TAGS, CARRIER_FALLBACK))


def region_tags_sql() -> str:
    """``ZP`` + province and ``ZC`` + city, each when not blank."""
    return "concat({}, {})".format(
        _one(f"CASE WHEN {_nb('provincename')} THEN concat('ZP', provincename) END"),
        _one(f"CASE WHEN {_nb('cityname')} THEN concat('ZC', cityname) END"),
    )


def app_tags_sql() -> str:
    """``APP`` + app name under the tag policy (needs ``_dict_name`` joined on)."""
    return _one(f"concat('APP', CASE WHEN {_nb('appname')} THEN appname "
                f"WHEN {_nb('appid')} THEN coalesce(_dict_name, appid) END)")


def keyword_tags_sql() -> str:
    """``K`` + each ``|``-separated keyword of 3 to 8 UTF-16 units, raw; repeats count.

    Each candidate carries its word as ``stop_key`` for the stop-word anti join.
    """
    parts = "coalesce(split(keywords, '\\\\|', -1), CAST(array() AS ARRAY<STRING>))"
    kept = (f"filter({parts}, w -> {utf16_length_sql('w')} "
            f"BETWEEN {KEYWORD_MIN_LEN} AND {KEYWORD_MAX_LEN})")
    entry = _entry("concat('K', w)", stop_key="w")
    return f"transform({kept}, w -> {entry})"


def business_area_tags_sql() -> str:
    """One unprefixed tag per non-blank area name of the row's cell (needs ``areas``)."""
    names = (f"filter(coalesce(areas, CAST(array() AS ARRAY<STRING>)), "
             f"a -> {not_blank_sql('a')})")
    return f"transform({names}, a -> {_entry('a')})"


def _column(sql_builder: Callable[[], str]) -> Callable[[], Column]:
    def build() -> Column:
        return F.expr(sql_builder())

    build.__doc__ = sql_builder.__doc__
    return build


slot_name_tags = _column(slot_name_tags_sql)
slot_type_tags = _column(slot_type_tags_sql)
channel_tags = _column(channel_tags_sql)
os_tags = _column(os_tags_sql)
network_tags = _column(network_tags_sql)
carrier_tags = _column(carrier_tags_sql)
region_tags = _column(region_tags_sql)
app_tags = _column(app_tags_sql)
keyword_tags = _column(keyword_tags_sql)
business_area_tags = _column(business_area_tags_sql)

TAGGER_SQL: dict[str, Callable[[], str]] = {
    "slot_name": slot_name_tags_sql,
    "slot_type": slot_type_tags_sql,
    "app": app_tags_sql,
    "channel": channel_tags_sql,
    "os": os_tags_sql,
    "network": network_tags_sql,
    "carrier": carrier_tags_sql,
    "keyword": keyword_tags_sql,
    "region": region_tags_sql,
    "business_area": business_area_tags_sql,
}

TAGGERS: dict[str, Callable[[], Column]] = {
    "slot_name": slot_name_tags,
    "slot_type": slot_type_tags,
    "app": app_tags,
    "channel": channel_tags,
    "os": os_tags,
    "network": network_tags,
    "carrier": carrier_tags,
    "keyword": keyword_tags,
    "region": region_tags,
    "business_area": business_area_tags,
}

# The taggers of the user profiles (slot type codes are off by default).
PROFILE_TAGGERS = ("slot_name", "app", "channel", "os", "network", "carrier", "keyword", "region")
# The taggers of the merged-user profiles: no channel, plus business areas.
UNIFIED_TAGGERS = ("slot_name", "app", "os", "network", "carrier", "keyword", "region",
                   "business_area")
# The taggers of identifier-list profiles: all profile taggers plus business areas.
ID_SET_TAGGERS = PROFILE_TAGGERS + ("business_area",)


Tagger = str | Callable[[], Column]


def prepare(rows: DataFrame, taggers: Sequence[Tagger], dictionary: DataFrame | None = None,
            area_cache: DataFrame | None = None) -> DataFrame:
    """Join on the side columns the chosen taggers read."""
    unknown = {t for t in taggers if isinstance(t, str)} - set(TAGGERS)
    if unknown:
        raise ValueError(f"unknown taggers: {sorted(unknown)}")
    if "app" in taggers:
        if dictionary is None:
            raise ValueError("the app tagger needs the app dictionary")
        rows = with_dictionary_name(rows, dictionary)
    if "business_area" in taggers:
        if area_cache is None:
            raise ValueError("the business-area tagger needs the area cache")
        rows = geo.with_cell(rows)
        cache = area_cache.select(F.col("geohash").alias("_cache_cell"), F.col("areas"))
        rows = left_lookup(rows, cache, F.col("_cell"), "_cache_cell", F.col("_cell").isNotNull())
    return rows


def tag_array(taggers: Sequence[Tagger], extra: Sequence[Column] = ()) -> Column:
    """All tags of a prepared row, concatenated in tagger order, repeats kept.

    A tagger is a built-in name or a function returning an ``array<struct<tag, weight,
    stop_key>>`` Column built from the row's columns (``TAG_STRUCT``). Built-in taggers
    are combined into one SQL expression.
    """
    names = [t for t in taggers if isinstance(t, str)]
    own = [t().cast(TAG_STRUCT) for t in taggers if not isinstance(t, str)]
    built = [F.expr("concat({})".format(", ".join(TAGGER_SQL[t]() for t in names)))] if names else []
    return F.concat(*built, *own, *extra)


def tag_rows(rows: DataFrame, keys: Sequence[str], taggers: Sequence[Tagger],
             dictionary: DataFrame | None = None, stop_words: DataFrame | None = None,
             area_cache: DataFrame | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One row ``(*keys, tag, weight)`` per tag produced for each input row.

    ``extra`` adds more tag arrays built from the row (used for weight-0 identifier tags).
    """
    prepared = prepare(rows, taggers, dictionary, area_cache)
    exploded = prepared.select(*[F.col(k) for k in keys],
                               F.inline(tag_array(taggers, extra)))
    if "keyword" in taggers:
        if stop_words is None:
            raise ValueError("the keyword tagger needs the stop-word set")
        stop = stop_words.select(F.col("word").alias("_stop"))
        exploded = exploded.join(stop, exploded["stop_key"] == stop["_stop"], "left_anti")
    return exploded.select(*[F.col(k) for k in keys], "tag", "weight")


def sum_tags(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total weight per key and tag (partial sums on the map side)."""
    return tagged.groupBy(*keys, "tag").agg(F.sum("weight").cast("long").alias("weight"))
