"""Which impression led to a click: the last one that the same user saw before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.ids import with_primary_id

WINDOW_SECONDS = 24 * 3600
IMPRESSION, CLICK = 2, 3  # requestmode


def event_seconds(text: str = "requestdate") -> Column:
    """Seconds since 1970 of a time written exactly ``yyyy-MM-dd HH:mm:ss``, without a time
    zone; NULL for any other text."""
    c = F.col(text)
    exact = (F.length(c) == 19) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    day = F.unix_date(c.substr(1, 10).try_cast("date")).cast("long")
    hour, minute, second = (c.substr(at, 2).try_cast("long") for at in (12, 15, 18))
    return F.when(exact, day * 86400 + hour * 3600 + minute * 60 + second)


def attribute_clicks(log: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every effective click with the impressions its user saw at most ``window_seconds``
    earlier: their number, and the time and session of the latest one.

    Impressions and clicks are first reduced to one row per user and second. Each user's time
    is then cut into periods as long as the window, and an impression counts in its own period
    and the next. So however many rows an identifier has, one group holds a few rows per second
    of two periods at most.
    """
    events = with_primary_id(log.where(F.col("requestmode").isin(IMPRESSION, CLICK) & (F.col("iseffective") == 1)))
    events = events.select("requestmode", "sessionid", "user_id", "requestdate",
                           event_seconds().alias("at")).where(F.col("at").isNotNull())
    clicks = events.where(F.col("requestmode") == CLICK)
    seen = events.where(F.col("requestmode") == IMPRESSION).groupBy("user_id", "at").agg(
        F.count("*").alias("seen"), F.struct("at", F.min("requestdate").alias("date"),
                                             F.min("sessionid").alias("session")).alias("latest"))
    length = max(window_seconds, 1)
    period = F.floor(F.col("at") / length)
    # A click asks twice how many impressions came so far: before its window opens, and at its end.
    asked = clicks.select("user_id", "at").distinct().select(
        "user_id", period.alias("period"), F.col("at").alias("click"),
        F.explode(F.array(F.struct((F.col("at") - window_seconds).alias("at"), F.lit(0).alias("step"), F.lit(-1).alias("sign")),
                          F.struct("at", F.lit(2).alias("step"), F.lit(1).alias("sign")))).alias("point"),
    ).select("user_id", "period", "click", "point.*")
    points = asked.unionByName(
        seen.select("user_id", "at", "seen", "latest", F.lit(1).alias("step"),
                    F.explode(F.array(period, period + 1)).alias("period")), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "period").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    counted = points.withColumn("total", F.coalesce(F.sum("seen").over(so_far), F.lit(0))).withColumn(
        "latest", F.last("latest", ignorenulls=True).over(so_far)).where(F.col("click").isNotNull())
    answers = counted.groupBy("user_id", "period", "click").agg(
        F.sum(F.col("sign") * F.col("total")).alias("impressions"),
        F.max(F.when(F.col("sign") == 1, F.col("latest"))).alias("latest"))
    latest = F.when(F.col("impressions") > 0, F.col("latest"))
    return clicks.join(answers.withColumn("latest", latest).withColumnRenamed("click", "at"), ["user_id", "at"]).select(
        "sessionid", "user_id", F.col("requestdate").alias("clicked_at"), "impressions",
        F.col("latest.date").alias("impression_at"), F.col("latest.session").alias("impression_sessionid"))
