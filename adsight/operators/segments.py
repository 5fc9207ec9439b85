"""Segments of users with similar interests: k-means by cosine over their tag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.session import RoundTable, materialize

SETTLED_SHARE = 0.008  # segments are final when no more users than this are nearer to another one
CLEARLY_NEARER = 5e-7


def _packed_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_id, profile, tags)``: each user's tags with weights relative to the first tag, so
    that profiles which differ only in length are the same, and a digest that names them."""
    tags = F.sort_array(F.collect_list(F.struct("tag", F.col("weight").cast("double").alias("weight"))))
    relative = "transform(tags, t -> named_struct('tag', t.tag, 'weight', t.weight / tags[0].weight))"
    return profiles.groupBy("user_id").agg(tags.alias("tags")).withColumn("tags", F.expr(relative)).select(
        "user_id", F.md5(F.to_json("tags")).alias("profile"), "tags")


def _tag_sums(members: DataFrame, segments: int) -> DataFrame:
    """``(tag, sums)``: for each segment the summed weight of a tag over its users."""
    weight = F.col("users") * F.col("t.weight")
    return members.where("segment IS NOT NULL").select("users", "segment", F.explode("tags").alias("t")).groupBy(
        F.col("t.tag").alias("tag")).agg(F.array(*[
            F.sum(F.when(F.col("segment") == i, weight).otherwise(0.0)) for i in range(segments)]).alias("sums"))


def _compared(members: DataFrame, sums: DataFrame, segments: int) -> DataFrame:
    """``members`` with ``similarity`` to the centre of their segment and the ``nearest`` one."""
    lengths = sums.agg(*[F.sqrt(F.sum(F.col("sums")[i] * F.col("sums")[i])) for i in range(segments)]).first()
    dots = [F.sum(F.col("t.weight") * F.coalesce(F.col("sums")[i], F.lit(0.0))) for i in range(segments)]
    cosines = F.array(*[dot / F.lit(length) if length else F.lit(-1.0) for dot, length in zip(dots, lengths)])
    compared = members.select("profile", "users", "segment", F.explode("tags").alias("t")).join(
        sums, F.col("t.tag") == sums["tag"], "left").groupBy("profile", "users", "segment").agg(
        F.collect_list("t").alias("tags"), cosines.alias("cosines"))
    own, best = F.coalesce(F.get("cosines", F.col("segment")), F.lit(-2.0)), F.array_max("cosines")
    nearest = F.when(own >= best - CLEARLY_NEARER, F.col("segment")).otherwise(
        (F.array_position("cosines", best) - 1).cast("int"))
    return compared.select("profile", "users", "segment", "tags", F.least(own, F.lit(1.0)).alias("similarity"),
                           nearest.alias("nearest"))


def segment_users(profiles: DataFrame, segments: int = 8) -> tuple[DataFrame, DataFrame]:
    """Group the users of ``profiles`` (``user_id, tag, weight``; weights above 0) by interests.

    Returns ``(user_id, segment, similarity)`` for every user, with the cosine to the centre of
    their segment, and the centres as ``(segment, tag, weight)``: the mean of their users'
    profiles, each scaled to length 1.

    Equal profiles are compared once, whatever the number of their users, and always share a
    segment. Segments that run empty take the profiles that fit theirs worst, so all are used
    if there are as many different profiles. Only counts per segment reach the driver.
    """
    spark = profiles.sparkSession
    users = materialize(_packed_profiles(profiles), "segment-users")
    length = "sqrt(aggregate(tags, 0D, (s, t) -> s + t.weight * t.weight))"
    different = users.groupBy("profile").agg(F.count("*").alias("users"), F.first("tags").alias("tags")).withColumn(
        "tags", F.expr(f"transform(tags, t -> named_struct('tag', t.tag, 'weight', t.weight / {length}))"))
    member_table, sum_table = RoundTable(spark, "segment-members"), RoundTable(spark, "segment-sums")
    members = member_table.replace(different.withColumn("segment", F.lit(None).cast("int")))
    seeds = [row["profile"] for row in members.select("profile").orderBy("profile").limit(segments).collect()]
    started = F.array_position(F.array(*map(F.lit, seeds)).cast("array<string>"), F.col("profile")).cast("int") - 1
    sums = sum_table.replace(_tag_sums(members.withColumn("segment", F.when(started >= 0, started)), segments))
    while True:
        members = member_table.replace(_compared(members, sums, segments))
        moving = ~F.col("segment").eqNullSafe(F.col("nearest"))
        state = members.agg(F.sum("users").alias("users"), F.sum(F.when(moving, F.col("users")).otherwise(0)).alias("moving"),
                            F.collect_set("segment").alias("used"), F.collect_set("nearest").alias("next")).first()
        if not state["users"] or state["moving"] <= SETTLED_SHARE * state["users"] and len(state["used"]) == segments:
            break
        empty = sorted(set(range(segments)) - set(state["next"]))
        worst = members.where(F.col("segment").isNotNull() & (F.col("similarity") < 1 - 1e-12)).orderBy(
            "similarity", "profile").limit(len(empty)).collect() if empty else []
        if not state["moving"] and not worst:
            break  # fewer different profiles than segments
        segment = F.col("nearest")
        for number, row in zip(empty, worst):
            segment = F.when(F.col("profile") == row["profile"], number).otherwise(segment)
        members = members.withColumn("segment", segment)
        sums = sum_table.replace(_tag_sums(members, segments))
    sizes = members.groupBy("segment").agg(F.sum("users").alias("size"))
    centres = sums.select("tag", F.posexplode("sums").alias("segment", "sum")).where("sum > 0").join(
        F.broadcast(sizes), "segment").select("segment", "tag", (F.col("sum") / F.col("size")).alias("weight"))  # a row per segment
    return users.select("user_id", "profile").join(members, "profile").select("user_id", "segment", "similarity"), centres
