"""The identity graph: identifiers that appear in one log row belong to one user.

Each identified row links its first identifier (in priority order, labelled
``'PREFIX : value'``) to every identifier it carries. Connected components of these links
are merged users, labelled by their smallest identifier. Tags of a row are placed on its
first identifier only, so a row is counted once however many identifiers it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.operators.components import connected_components
from adsight.operators.ids import all_ids, identified_rows
from adsight.operators.profiles import packed_tags
from adsight.schema import ID_COLUMNS
from adsight.operators.tags import TAG_STRUCT, UNIFIED_TAGGERS, sum_tags, tag_rows


def id_rows(log: DataFrame) -> DataFrame:
    """Identified rows with ``ids`` (all identifiers) and ``first_id`` added."""
    return identified_rows(log).withColumn("ids", all_ids()).withColumn(
        "first_id", F.get(F.col("ids"), 0)
    )


def id_list_counts(log: DataFrame) -> DataFrame:
    """``(ids, rows)``: each distinct identifier list with the number of rows carrying it.

    Devices repeat the same list on many rows, so graph work starts from this much smaller
    table; the count keeps row totals exact.
    """
    return id_rows(log.select(*_id_cols())).groupBy("ids").agg(F.count(F.lit(1)).alias("rows"))


def _id_cols() -> list[str]:
    return list(ID_COLUMNS)


def edges(log: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``: first identifier to each identifier,
    itself included."""
    lists = id_list_counts(log)
    return lists.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def components(log: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` for every identifier, the label being the smallest identifier
    of its merged user.

    A row connects all its identifiers, so linking each to the smallest of its list gives
    the same components as the first-identifier star, and starts the rounds closer to
    the final stars. ``exclude`` (column ``id``, e.g. from ``hub_ids``) names placeholder
    identifiers that should link nothing: they become components of their own.
    """
    lists = id_list_counts(log)
    pairs = lists.select(F.explode("ids").alias("id"), "ids")
    if exclude is not None:
        banned = exclude.select("id").distinct()
        kept = pairs.join(banned, "id", "left_anti")
        lists = kept.groupBy("ids").agg(F.collect_set("id").alias("kept")).select(
            F.col("kept").alias("ids"))
        alone = pairs.join(banned, "id", "left_semi").select(
            F.col("id").alias("src"), F.col("id").alias("dst"))
    links = lists.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst"))
    if exclude is not None:
        links = links.unionByName(alone)
    return connected_components(links.distinct())


def id_tags() -> Column:
    """Every identifier of the row as a tag of weight 0."""
    return F.expr("transform(ids, i -> named_struct('tag', i, 'weight', CAST(0 AS BIGINT), "
                  "'stop_key', CAST(NULL AS STRING)))").cast(TAG_STRUCT)


def first_id_tags(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                  area_cache: DataFrame, taggers: Sequence[str] = UNIFIED_TAGGERS) -> DataFrame:
    """``(first_id, tag, weight)``: the tags each row places on its first identifier plus
    its identifiers at weight 0, summed."""
    tagged = tag_rows(id_rows(log), ["first_id"], taggers, dictionary, stop_words, area_cache,
                      extra=[id_tags()])
    return sum_tags(tagged, ["first_id"])


def vertices(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
             area_cache: DataFrame) -> DataFrame:
    """``(id, tag, weight)``: tags on first identifiers; identifiers never first get one
    row with a NULL tag and weight 0."""
    placed = first_id_tags(log, dictionary, stop_words, area_cache).withColumnRenamed(
        "first_id", "id"
    )
    places = id_list_counts(log).select(F.posexplode("ids").alias("place", "id"))
    never_first = places.groupBy("id").agg(F.min("place").alias("place")).where("place > 0").select(
        "id", F.lit(None).cast("string").alias("tag"), F.lit(0).cast("long").alias("weight")
    )
    return placed.unionByName(never_first)


def rows_of(log: DataFrame, comps: DataFrame) -> DataFrame:
    """Log rows whose first identifier is among the vertices of ``comps``."""
    ids = comps.select(F.col("id").alias("_vertex"))
    return log.join(ids, F.get(all_ids(), F.lit(0)) == F.col("_vertex"), "left_semi")


def attach_components(df: DataFrame, comps: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` with the ``component`` of their vertex ``id_col`` (inner join on the
    one-row-per-vertex label table)."""
    labels = comps.select(F.col("id").alias(id_col), "component")
    return df.join(labels, id_col)


def unified_profiles(log: DataFrame, comps: DataFrame, dictionary: DataFrame,
                     stop_words: DataFrame, area_cache: DataFrame) -> DataFrame:
    """``(component, tag, weight)``: tags summed over every row of a merged user.

    Tags are summed per first identifier before the join to the labels, so the join and
    the final aggregate see one row per (identifier, tag), not one per log row.
    """
    per_first = first_id_tags(log, dictionary, stop_words, area_cache)
    joined = attach_components(per_first, comps, "first_id")
    return sum_tags(joined.select("component", "tag", "weight"), ["component"])


def pack_members(profiles: DataFrame, comps: DataFrame) -> DataFrame:
    """``(component, members, tags)``: one row per merged user, with its sorted identifiers
    and its packed profile."""
    members = comps.groupBy("component").agg(F.sort_array(F.collect_list("id")).alias("members"))
    tags = profiles.groupBy("component").agg(packed_tags().alias("tags"))
    return members.join(tags, "component").select("component", "members", "tags")


def packed_users(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame, area_cache: DataFrame,
                 exclude: DataFrame | None = None) -> DataFrame:
    """The merged users of a log, packed. ``exclude`` (column ``id``) names placeholder
    identifiers that link nothing; without it a user shares a row with all whom one links."""
    comps = components(log, exclude)
    return pack_members(unified_profiles(log, comps, dictionary, stop_words, area_cache), comps)


def component_sizes(log: DataFrame, comps: DataFrame) -> DataFrame:
    """``(component, members, rows)``: identifiers per merged user and the log rows whose
    identifiers lie in it."""
    lists = id_list_counts(log)
    per_first = lists.groupBy(F.get("ids", 0).alias("id")).agg(F.sum("rows").alias("rows"))
    rows = per_first.join(comps, "id").groupBy("component").agg(
        F.sum("rows").cast("long").alias("rows")
    )
    members = comps.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return members.join(rows, "component", "left").select(
        "component", "members", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def hub_ids(log: DataFrame, threshold: int = 50) -> DataFrame:
    """``(id, partners, rows)`` for identifiers seen together with at least ``threshold``
    distinct other identifiers.

    Pairs are formed inside each distinct identifier list only (at most 15 x 14 per list),
    then de-duplicated and counted per identifier with partial aggregation, so a
    placeholder id shared by millions of rows never gathers in one task.
    """
    lists = id_list_counts(log)
    rows = lists.select(F.explode("ids").alias("id"), "rows").groupBy("id").agg(
        F.sum("rows").cast("long").alias("rows")
    )
    pairs = lists.select(F.explode("ids").alias("id"), "ids").select(
        "id", F.explode("ids").alias("partner")
    ).where(F.col("id") != F.col("partner")).distinct()
    partners = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    return partners.where(F.col("partners") >= threshold).join(rows, "id").select(
        "id", F.col("partners").cast("long").alias("partners"), "rows"
    )
