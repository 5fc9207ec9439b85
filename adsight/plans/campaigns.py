"""Jobs for running campaigns: bills, reach and frequency, bid prices, segments and where people move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.numbers import money_total
from adsight.operators import bidding, geo, identity, moves
from adsight.operators.attribution import IMPRESSION, event_seconds
from adsight.operators.click_chance import next_day_clicks
from adsight.operators.ids import with_primary_id
from adsight.operators.segments import segment_users
from adsight.plans import ingest, places, users
from adsight.plans.audience import DEFAULT_PROFILE_DAY, user_tag_profiles
from adsight.plans.sqltext import ALL_IDS, HAS_ID, PRIMARY_ID, parsed_lines, with_cells
from adsight.schema import ID_COLUMNS
from adsight.session import materialize, scratch_path
from adsight.sources import sinks
from adsight.sources.log_text import ingest_lines
from adsight.sources.tables import load_log, read_table


def advertiser_billing_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What each advertiser owes for each day, straight from the raw lines: wins, spend and cost.

    A line that was delivered more than once is charged once. Under ``root`` (new if not given)
    the bills are stored by day in ``bills``, where a day billed again replaces the old bill,
    and the lines that can't be read in ``bill_rejects``.
    """
    root = root or scratch_path(spark, "billing")
    lines = ingest_lines(read_table(spark, data_dir, "log_lines").select("line"), "line", keep=["line"])
    # Only billed lines are compared, which are few.
    billed = lines.where("iseffective = 1 AND isbilling = 1 AND iswin = 1").select(
        "line", "advertisersid", F.substring("requestdate", 1, 10).alias("day"), "adorderid",
        *[F.when(F.abs(c) < float("inf"), F.col(c)).otherwise(0.0).alias(c) for c in ("winprice", "adpayment")])
    bills = materialize(billed.dropDuplicates(["line"]).groupBy("advertisersid", "day").agg(
        F.count_if(F.col("adorderid") != 0).alias("wins"), money_total("winprice").alias("spend"),
        money_total("adpayment").alias("cost")), "bills")
    sinks.write_day(bills, f"{root}/bills")
    ingest.log_ingest_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{root}/bill_rejects")
    return bills


def advertiser_reach_frequency(spark: SparkSession, data_dir: str,
                               threshold: int = users.HUB_PARTNER_THRESHOLD) -> DataFrame:
    """How many people saw each advertiser's ads once, twice and so on.

    A person is everything that shared identifiers connect, without those that ``threshold`` or
    more others appear with. Impressions are counted per identifier list before they are
    joined to people.
    """
    log = load_log(spark, data_dir)
    hubs = materialize(identity.hub_ids(log, threshold).select("id"), "hub-ids")
    seen = identity.id_rows(log.where((F.col("requestmode") == IMPRESSION) & (F.col("iseffective") == 1)).select(
        "advertisersid", *ID_COLUMNS)).groupBy("advertisersid", "ids").agg(F.count("*").alias("n"))
    known = seen.withColumn("id", F.explode("ids")).join(hubs, "id", "left_anti").groupBy("advertisersid", "ids").agg(
        F.min("id").alias("id"), F.first("n").alias("n"))
    people = identity.attach_components(known, identity.components(log, exclude=hubs))
    return people.groupBy("advertisersid", "component").agg(F.sum("n").alias("frequency")).groupBy(
        "advertisersid", "frequency").agg(F.count("*").alias("people"))


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between which business areas people move, by the freshly refreshed area cache."""
    log = load_log(spark, data_dir).select("long", "lat", "requestdate", *ID_COLUMNS)
    stops = with_primary_id(geo.located_rows(log)).select("user_id", event_seconds().alias("at"), F.col("geohash").alias("cell"))
    steps = moves.next_cells(stops.where(F.col("at").isNotNull()).distinct())
    return moves.area_moves(steps, places.refreshed_area_cache(spark, data_dir))


def bid_win_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a bid of a given price is to win on each ad platform, lost bids included."""
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    bids = load_log(spark, data_dir).where("iseffective = 1 AND isbilling = 1 AND isbid = 1").select(
        "adplatformproviderid", F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price"), won.alias("won"))
    return bidding.win_curve(bids.where((F.col("price") > 0) & (F.col("price") < float("inf"))), "adplatformproviderid")


def next_day_click_scores(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """How likely each known user is to click on ``day``, and whether they did."""
    return next_day_clicks(load_log(spark, data_dir), day)


def audience_segments(spark: SparkSession, data_dir: str, segments: int = 8, root: str | None = None) -> DataFrame:
    """Every user's segment of similar interests, and how well they fit it.

    What each segment is interested in is stored as one weight per tag in ``segment_centres``
    under ``root`` (new if not given).
    """
    users_of, centres = segment_users(user_tag_profiles(spark, data_dir), segments)
    centres.write.mode("overwrite").parquet(f"{root or scratch_path(spark, 'segments')}/segment_centres")
    return users_of


# ---------------------------------------------------------------- SQL restatements

_PAID = "sum(CASE WHEN isfinite({0}) THEN {0} ELSE 0 END) / 1000 AS {1}"
ADVERTISER_BILLING_RUN_SQL = f"""
SELECT advertisersid, substr(requestdate, 1, 10) AS day, count_if(adorderid <> 0)::BIGINT AS wins,
       {_PAID.format('winprice', 'spend')}, {_PAID.format('adpayment', 'cost')}
FROM ({parsed_lines('(SELECT DISTINCT line FROM log_lines)', 'line')})
WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 GROUP BY 1, 2
"""
ADVERTISER_REACH_FREQUENCY_SQL = f"""
WITH RECURSIVE h AS MATERIALIZED (SELECT id FROM ({users.IDENTITY_HUB_IDS_SQL})),
l AS MATERIALIZED (SELECT row_number() OVER () AS n, advertisersid, requestmode = 2 AND iseffective = 1 AS seen, {ALL_IDS} AS ids
      FROM ad_log WHERE {HAS_ID}),
k AS MATERIALIZED (SELECT * FROM (SELECT n, advertisersid, seen, unnest(ids) AS id FROM l) WHERE id NOT IN (SELECT id FROM h)),
f AS (SELECT n, min(id) AS first FROM k GROUP BY n),
u AS MATERIALIZED (SELECT f.first AS a, k.id AS b FROM f JOIN k USING (n) UNION SELECT k.id, f.first FROM f JOIN k USING (n)),
reach(id, root) AS (SELECT a, a FROM u UNION SELECT u.b, reach.root FROM reach JOIN u ON reach.id = u.a),
p AS (SELECT id, min(root) AS person FROM reach GROUP BY id),
i AS (SELECT advertisersid, person, count(DISTINCT n)::BIGINT AS frequency FROM k JOIN p USING (id) WHERE seen GROUP BY 1, 2)
SELECT advertisersid, frequency, count(*)::BIGINT AS people FROM i GROUP BY 1, 2
"""
AREA_FLOWS_SQL = f"""
WITH s AS (SELECT DISTINCT {PRIMARY_ID} AS user_id, requestdate AS t, cell FROM ({with_cells('ad_log')})
           WHERE inb AND {HAS_ID} AND regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND TRY_CAST(requestdate AS TIMESTAMP) IS NOT NULL),
n AS (SELECT user_id, cell, lead(cell) OVER (PARTITION BY user_id ORDER BY t, cell) AS next FROM s),
a AS (SELECT DISTINCT geohash, area FROM (SELECT geohash, unnest(areas) AS area FROM ({places.AREA_CACHE_REFRESH_SQL}))
      WHERE trim(coalesce(area, '')) <> '')
SELECT x.area AS from_area, y.area AS to_area, count(*)::BIGINT AS moves, count(DISTINCT user_id)::BIGINT AS users
FROM n JOIN a x ON x.geohash = n.cell JOIN a y ON y.geohash = n.next
WHERE NOT EXISTS (FROM a z WHERE z.geohash = n.next AND z.area = x.area)
  AND NOT EXISTS (FROM a z WHERE z.geohash = n.cell AND z.area = y.area) GROUP BY 1, 2
"""
BID_WIN_CURVE_SQL = """
WITH b AS (SELECT adplatformproviderid, iswin = 1 AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
           FROM ad_log WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1),
c AS (SELECT adplatformproviderid, price, count_if(won)::BIGINT AS wins, count(*) AS bids FROM b
      WHERE price > 0 AND isfinite(price) GROUP BY 1, 2),
r AS (SELECT *, (sum(bids) OVER (PARTITION BY adplatformproviderid ORDER BY price DESC))::BIGINT AS at_risk FROM c)
SELECT adplatformproviderid, price, wins, at_risk,
       1 - product(1 - wins / at_risk) OVER (PARTITION BY adplatformproviderid ORDER BY price) AS win_probability
FROM r WHERE wins > 0
"""
