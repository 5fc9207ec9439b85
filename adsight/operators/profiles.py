"""User profiles: tags summed per user, per identifier list, and packed into strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.ids import all_ids, identified_rows, primary_id
from adsight.operators.tags import ID_SET_TAGGERS, PROFILE_TAGGERS, sum_tags, tag_rows


def user_tag_rows(log: DataFrame, dictionary: DataFrame | None, stop_words: DataFrame | None,
                  taggers: Sequence[str] = PROFILE_TAGGERS, area_cache: DataFrame | None = None
                  ) -> DataFrame:
    """``(sessionid, user_id, tag, weight)``: every tag of every row with a primary id."""
    rows = identified_rows(log).withColumn("user_id", primary_id())
    return tag_rows(rows, ["sessionid", "user_id"], taggers, dictionary, stop_words, area_cache)


def user_profiles(log: DataFrame, dictionary: DataFrame | None, stop_words: DataFrame | None,
                  taggers: Sequence[str] = PROFILE_TAGGERS, area_cache: DataFrame | None = None
                  ) -> DataFrame:
    """``(user_id, tag, weight)``: tag weights summed per primary id."""
    rows = identified_rows(log).withColumn("user_id", primary_id())
    tagged = tag_rows(rows, ["user_id"], taggers, dictionary, stop_words, area_cache)
    return sum_tags(tagged, ["user_id"])


def id_set_profiles(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                    area_cache: DataFrame, taggers: Sequence[str] = ID_SET_TAGGERS) -> DataFrame:
    """``(user_ids, tag, weight)``: tags summed per exact identifier list; lists that
    overlap but differ stay apart."""
    rows = identified_rows(log).withColumn("user_ids", all_ids())
    tagged = tag_rows(rows, ["user_ids"], taggers, dictionary, stop_words, area_cache)
    return sum_tags(tagged, ["user_ids"])


def packed_tags(tag: str = "tag", weight: str = "weight") -> Column:
    """Aggregate: ``'tag,weight,tag,weight,...'`` ordered by tag in code-point order."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(tag).alias("t"), F.col(weight).alias("w"))))
    return F.array_join(
        F.transform(pairs, lambda p: F.concat(p["t"], F.lit(","), p["w"].cast("string"))), ","
    )


def pack_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per key with its packed tag string (tags containing commas are not escaped)."""
    return profiles.groupBy(key).agg(packed_tags().alias("tags"))


def daily_id_set_rows(id_set: DataFrame, day: str) -> DataFrame:
    """``(user_id, tags, day)``: each identifier list joined with commas, its packed tags,
    and the day the profiles are stored under."""
    packed = id_set.groupBy("user_ids").agg(packed_tags().alias("tags"))
    return packed.select(
        F.array_join("user_ids", ",").alias("user_id"), "tags", F.lit(day).alias("day")
    )


def first_rows(df: DataFrame, order_col: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` and their ``rank`` 1..n.

    A top-k: each task keeps its own ``n`` smallest and only those reach the final merge;
    the rank is numbered over those ``n`` rows only.
    """
    top = df.orderBy(order_col).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(order_col)).cast("int").alias("rank"), "*"
    )
