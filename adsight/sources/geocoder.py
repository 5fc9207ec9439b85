"""Stored reverse-geocoder answers: validity, business areas and points of interest.

Every level of the JSON is parsed with nested ``from_json`` calls whose leaves are strings,
so one odd item (an array or a number where an object is expected) never voids the rest of
its array: each item keeps its raw JSON text and is judged on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import not_blank, split_drop_trailing

_TOP = "status string, regeocode string, _bad string"
_STRICT = {"columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE"}


def _is_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def _field(item: Column, name: str, *kinds: str) -> Column:
    """Text of a field of a JSON object if its JSON type is one of ``kinds`` (``STRING``,
    ``ARRAY``), else NULL; an array gives its compact JSON text."""
    found = F.from_json(item, f"{name} variant").getField(name)
    kind = F.regexp_extract(F.schema_of_variant(found), "^[A-Z]+", 0)
    return F.when(kind.isin(*kinds), F.from_json(item, f"{name} string").getField(name))


def parsed_response(response: Column | str) -> Column:
    """Struct ``(ok, regeocode)``: ``ok`` when the whole text is JSON with a non-zero status
    and a ``regeocode`` object that has at least one field."""
    r = F.col(response) if isinstance(response, str) else response
    top = F.from_json(r, _TOP, _STRICT)
    regeo = top.getField("regeocode")
    fields = F.from_json(regeo, "map<string,string>")
    ok = (
        top.isNotNull()
        & top.getField("_bad").isNull()
        & top.getField("status").isNotNull()
        & (top.getField("status") != "0")
        & _is_object(regeo)
        & F.coalesce(F.size(fields) > 0, F.lit(False))
    )
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), regeo.alias("regeocode"))


def valid_responses(responses: DataFrame, response_col: str = "response") -> DataFrame:
    """Rows whose response succeeded and carries a result, with ``_regeocode`` text added."""
    p = parsed_response(response_col)
    return (
        responses.withColumn("_p", p)
        .where(F.col("_p.ok"))
        .withColumn("_regeocode", F.col("_p.regeocode"))
        .drop("_p")
    )


def business_areas(regeocode: Column | str) -> Column:
    """Names of the object items of ``addressComponent.businessAreas``, in order.

    Items that are not objects, or whose name is no string or blank, are skipped; names stay
    whole (commas included). No list gives an empty array.
    """
    r = F.col(regeocode) if isinstance(regeocode, str) else regeocode
    comp = F.from_json(r, "addressComponent string").getField("addressComponent")
    items = F.from_json(
        F.from_json(comp, "businessAreas string").getField("businessAreas"), "array<string>"
    )
    names = F.transform(
        F.filter(F.coalesce(items, F.array().cast("array<string>")), _is_object),
        lambda it: _field(it, "name", "STRING"),
    )
    return F.filter(names, not_blank)


def poi_items(regeocode: Column | str) -> Column:
    """The object items of ``pois`` as structs ``(businessarea, type)``. An area is a string
    or the text of an array, a type is a string; other values are NULL."""
    r = F.col(regeocode) if isinstance(regeocode, str) else regeocode
    items = F.from_json(F.from_json(r, "pois string").getField("pois"), "array<string>")
    return F.transform(
        F.filter(F.coalesce(items, F.array().cast("array<string>")), _is_object),
        lambda it: F.struct(_field(it, "businessarea", "STRING", "ARRAY").alias("businessarea"),
                            _field(it, "type", "STRING").alias("type")),
    )


def poi_area_counts(valid: DataFrame) -> DataFrame:
    """POIs per business area over all valid responses (no de-duplication).

    A POI's area is its ``businessarea`` string when non-empty, or the compact JSON text of
    an array value (so an empty array counts as ``[]``); empty and missing areas are skipped.
    """
    pois = valid.select(F.explode(poi_items("_regeocode")).alias("p"))
    area = F.col("p.businessarea")
    return (
        pois.where(area.isNotNull() & (area != ""))
        .groupBy(area.alias("businessarea"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def poi_type_counts(valid: DataFrame) -> DataFrame:
    """Occurrences of each ``;``-separated part of the POI types (trailing empties dropped)."""
    pois = valid.select(F.explode(poi_items("_regeocode")).alias("p"))
    t = F.col("p.type")
    parts = pois.where(t.isNotNull()).select(F.explode(split_drop_trailing(t, ";")).alias("type"))
    return parts.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
