"""Where people go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.geo import area_names


def next_cells(stops: DataFrame) -> DataFrame:
    """``(user_id, cell, next_cell)`` for every stop but a user's last one.

    ``stops`` are distinct rows of ``user_id``, ``at`` (seconds) and ``cell``, ordered by time and
    then by cell. They are put in order hour by hour, and the last stop of an hour goes on to the
    first of the user's next one. So an identifier that stands on very many rows spreads over
    tasks.
    """
    stops = stops.withColumn("hour", F.floor(F.col("at") / 3600))
    within = Window.partitionBy("user_id", "hour").orderBy("at", "cell")
    hours = stops.groupBy("user_id", "hour").agg(F.min(F.struct("at", "cell")).alias("first"))
    hours = hours.select("user_id", "hour", F.lead("first.cell").over(
        Window.partitionBy("user_id").orderBy("hour")).alias("after"))
    followed = stops.withColumn("following", F.lead("cell").over(within)).join(hours, ["user_id", "hour"])
    return followed.select("user_id", "cell", F.coalesce("following", "after").alias("next_cell")).where(
        F.col("next_cell").isNotNull())


def area_moves(steps: DataFrame, cache: DataFrame) -> DataFrame:
    """``(from_area, to_area, moves, users)``: a step between two cells is a move from every area
    that only the first has to every area that only the second has. Cells that the cache doesn't
    know have no areas."""
    known = cache.select("geohash", F.array_distinct(area_names("areas")).alias("areas")).where(F.size("areas") > 0)
    counted = steps.where("cell != next_cell").groupBy("user_id", "cell", "next_cell").agg(F.count("*").alias("n"))
    placed = counted.join(known.select(F.col("geohash").alias("cell"), F.col("areas").alias("here")), "cell").join(
        known.select(F.col("geohash").alias("next_cell"), F.col("areas").alias("there")), "next_cell")
    moves = placed.select("user_id", "n", "here", F.explode(F.array_except("there", "here")).alias("to_area"), "there").select(
        "user_id", "n", F.explode(F.array_except("here", "there")).alias("from_area"), "to_area")
    return moves.groupBy("from_area", "to_area", "user_id").agg(F.sum("n").alias("n")).groupBy("from_area", "to_area").agg(
        F.sum("n").alias("moves"), F.count("*").alias("users"))
