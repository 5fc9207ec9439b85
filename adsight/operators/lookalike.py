"""Users whose tag profiles resemble those of a seed audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.session import materialize


def similar_users(profiles: DataFrame, seed: DataFrame) -> DataFrame:
    """``(user_id, similarity)`` for every user of ``profiles`` (``user_id, tag, weight``) who
    is not in ``seed`` (``user_id``): the cosine between the user's weights and the seed users'
    summed weights.

    The seed's weights are written before the join, so that Spark can split a tag that many
    users hold.
    """
    marked = seed.select("user_id").distinct().withColumn("seeded", F.lit(True))
    users = materialize(profiles.join(marked, "user_id", "left"), "audience-profiles")
    wanted = materialize(users.where("seeded").groupBy("tag").agg(
        F.sum(F.col("weight").cast("double")).alias("wanted")), "seed-profile")
    length = wanted.agg(F.sqrt(F.sum(F.col("wanted") * F.col("wanted")))).first()[0] or 0.0
    weight = F.col("weight").cast("double")
    sums = users.where(F.col("seeded").isNull()).join(wanted, "tag", "left").groupBy("user_id").agg(
        F.sum(weight * F.coalesce("wanted", F.lit(0.0))).alias("shared"), F.sqrt(F.sum(weight * weight)).alias("own"))
    lengths = F.col("own") * F.lit(length)
    return sums.select("user_id", F.when(lengths > 0, F.least(F.col("shared") / lengths, F.lit(1.0)))
                       .otherwise(0.0).alias("similarity"))
