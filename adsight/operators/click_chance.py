"""How likely users are to click on a given day, learned from the day before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.operators.attribution import CLICK, event_seconds
from adsight.operators.ids import with_primary_id

PRIOR_USERS = 50  # a kind of user counts as this many average ones more


def _kind(before: Column) -> Column:
    """What a user did on the days ``before`` a given one, coarsely: clicks, rows (in doublings)
    and days with rows."""
    total = lambda column: F.coalesce(F.sum(F.when(before, F.col(column))), F.lit(0))
    return F.when(total("rows") > 0, F.struct(
        F.least(total("clicks"), F.lit(4)).alias("clicks"), F.least(F.floor(F.log2(total("rows"))), F.lit(8)).alias("rows"),
        F.least(F.count_if(before), F.lit(7)).alias("days")))


def next_day_clicks(log: DataFrame, day: str) -> DataFrame:
    """``(user_id, click_probability, clicked)`` for every user with rows before ``day``.

    Users are put into kinds by what they did until then. The probability is the share of users
    of that kind, judged a day earlier, who clicked on the day before ``day``; kinds with few
    users are drawn towards the share of all. Later rows have no influence on it. The table of
    kinds is small whatever the size of the log.
    """
    at = F.floor(event_seconds() / 86400)
    target = F.unix_date(F.lit(day).cast("date"))
    days = with_primary_id(log).select("user_id", at.alias("day"), (
        F.coalesce((F.col("requestmode") == CLICK) & (F.col("iseffective") == 1), F.lit(False))).alias("click")).where(
        F.col("day") <= target).groupBy("user_id", "day").agg(F.count("*").alias("rows"), F.count_if("click").alias("clicks"))
    clicked_on = lambda when: F.count_if((F.col("day") == when) & (F.col("clicks") > 0)) > 0
    users = days.groupBy("user_id").agg(
        _kind(F.col("day") < target).alias("kind"), clicked_on(target).alias("clicked"),
        _kind(F.col("day") < target - 1).alias("earlier_kind"), clicked_on(target - 1).alias("clicked_before"))
    learned = users.where("earlier_kind IS NOT NULL").groupBy(F.col("earlier_kind").alias("of_kind")).agg(
        F.count("*").alias("users"), F.count_if("clicked_before").alias("clickers"))
    usual = learned.agg(((F.coalesce(F.sum("clickers"), F.lit(0)) + 1) / (F.coalesce(F.sum("users"), F.lit(0)) + 2)).alias("usual"))
    share = (F.coalesce("clickers", F.lit(0)) + F.col("usual") * PRIOR_USERS) / (F.coalesce("users", F.lit(0)) + PRIOR_USERS)
    return users.where("kind IS NOT NULL").join(learned, F.col("kind") == F.col("of_kind"), "left").join(
        F.broadcast(usual)).select("user_id", share.alias("click_probability"), "clicked")  # ``usual`` is one row
