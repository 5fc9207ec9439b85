"""How the chance to win a bid grows with its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def win_curve(bids: DataFrame, group: str) -> DataFrame:
    """``(group, price, wins, at_risk, win_probability)`` for every price at which a bid was won.

    ``bids`` has ``group``, ``price`` (over 0 and finite) and ``won``. A lost bid only tells that
    its price was too low, so bids count as censored observations of the price to beat:
    ``at_risk`` are those at that price or higher, and the probability is 1 minus the product of
    ``1 - wins / at_risk`` over all prices up to that one.

    Bids are counted per price first. Running totals over prices come from totals over 32 price
    ranges to each doubling plus those inside a range, so no group passes through one task.
    """
    prices = bids.groupBy(group, "price").agg(F.count("*").alias("bids"), F.count_if("won").alias("wins")).withColumn(
        "range", F.floor(F.log2("price") * 32))
    place = [group, "range"]
    later = Window.partitionBy(group).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*place).orderBy(F.desc("price"))
    higher = prices.groupBy(*place).agg(F.sum("bids").alias("bids")).select(
        *place, F.coalesce(F.sum("bids").over(later), F.lit(0)).alias("higher"))
    won = prices.join(higher, place).withColumn("at_risk", F.col("higher") + F.sum("bids").over(inside)).where("wins > 0")
    # The product as a sum of logarithms. Where nothing is left at risk the probability is 1.
    left = F.when(F.col("wins") < F.col("at_risk"), F.log1p(-F.col("wins") / F.col("at_risk")))
    won = won.withColumn("left", F.coalesce(left, F.lit(0.0)))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = won.groupBy(*place).agg(F.sum("left").alias("left")).select(
        *place, F.coalesce(F.sum("left").over(earlier), F.lit(0.0)).alias("lower"))
    so_far = F.col("lower") + F.sum("left").over(Window.partitionBy(*place).orderBy("price"))
    return won.join(lower, place).select(
        group, "price", "wins", "at_risk",
        F.when(F.col("wins") == F.col("at_risk"), 1.0).otherwise(-F.expm1(so_far)).alias("win_probability"))
