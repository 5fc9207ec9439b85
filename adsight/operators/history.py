"""Stored histories: profiles of many days merged per person, and versions of the area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.components import connected_components
from adsight.operators.identity import attach_components

# A tag, which may hold commas, then its weight. Each match starts where the last one ended.
TAG_AND_WEIGHT = r"(?s)\G(.*?),([0-9]{1,9})(?:,|\z)"


def merge_profile_days(store: DataFrame) -> DataFrame:
    """``(person, tag, weight, last_day)`` over all days of a profile store.

    Rows that share an identifier, also through other rows, are one person, named by the
    smallest identifier. Weights are summed per row's smallest identifier before persons are
    looked up, so a much-used identifier brings a row per tag, not one per day.
    """
    ids = F.filter(F.split("user_id", ","), lambda part: part != "")
    rows = store.select(ids.alias("ids"), "tags", "day").where(F.size("ids") > 0)
    links = rows.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct()
    found = [F.regexp_extract_all("tags", F.lit(TAG_AND_WEIGHT), F.lit(group)) for group in (1, 2)]
    pairs = rows.select(F.array_min("ids").alias("id"), "day", F.explode(F.arrays_zip(
        found[0].alias("tag"), found[1].alias("weight"))).alias("pair"))
    totals = pairs.groupBy("id", F.col("pair.tag").alias("tag")).agg(
        F.sum(F.col("pair.weight").cast("long")).alias("weight"), F.max("day").alias("last_day"))
    return attach_components(totals, connected_components(links)).groupBy(
        F.col("component").alias("person"), "tag").agg(
        F.sum("weight").alias("weight"), F.max("last_day").alias("last_day"))


def cache_version_changes(history: DataFrame) -> DataFrame:
    """Per stored version of the area cache: its cells, those with areas, those new since the
    version before, and those whose known areas were lost or replaced (0 if all went well)."""
    cells = history.groupBy("version", "geohash").agg(
        F.max("areas").alias("areas"), F.max(F.col("saved_at").cast("timestamp")).alias("saved_at"))
    # One row per version, so a window over all of them stays small.
    following = cells.select("version").distinct().select(
        "version", F.lead("version").over(Window.orderBy("version")).alias("next"))
    before = cells.join(following, "version").where(F.col("next").isNotNull()).select(
        F.col("next").alias("version"), "geohash", F.col("areas").alias("old"), F.lit(True).alias("was"))
    both = cells.withColumn("present", F.lit(True)).join(before, ["version", "geohash"], "full")
    lost = (F.size("old") > 0) & ~F.col("areas").eqNullSafe(F.col("old"))
    return both.groupBy("version").agg(
        F.max("saved_at").alias("saved_at"), F.count("present").alias("cells"),
        F.count_if(F.size("areas") > 0).alias("cells_with_areas"),
        F.count_if(F.col("present").isNotNull() & F.col("was").isNull()).alias("cells_added"),
        F.count_if(lost).alias("cells_overwritten"))
