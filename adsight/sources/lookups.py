"""Side tables: the app dictionary, the stop-word set and the published app-name store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import split_keep_empty


def app_dictionary(lines: DataFrame, line_col: str = "line", order_col: str = "line_no"
                   ) -> DataFrame:
    """``(appid, appname)`` from tab-separated dictionary lines.

    Field 4 (from 0) is the id and field 1 the name, both raw. Lines with fewer than five
    fields or an empty id are ignored; when an id repeats, the line with the largest
    ``order_col`` wins. One partial aggregate per id, so a repeated id costs one row.
    """
    parts = split_keep_empty(F.col(line_col), "\t")
    rows = (
        lines.select(F.col(order_col).alias("_pos"), parts.alias("_f"))
        .where(F.size("_f") >= 5)
        .select("_pos", F.get("_f", 4).alias("appid"), F.get("_f", 1).alias("appname"))
        .where(F.col("appid") != "")
    )
    return rows.groupBy("appid").agg(F.max_by("appname", "_pos").alias("appname"))


def stop_word_set(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct exact words (no trimming, no case folding; the empty line is a word)."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def publish_app_dict(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the ``previous`` id-to-name snapshot.

    Ids in ``updates`` take its name; other ids keep their previous name. Publishing the
    same updates again gives the same snapshot.
    """
    fresh = updates.select("appid", "appname")
    if previous is None:
        return fresh
    kept = previous.select("appid", "appname").join(fresh.select("appid"), "appid", "left_anti")
    return kept.unionByName(fresh)
