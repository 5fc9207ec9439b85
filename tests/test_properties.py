"""Cross-checks between jobs, and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from adsight.operators import funnel
from adsight.operators.ids import has_identifier, primary_id
from adsight.plans import audience, reports, users
from adsight.sources.tables import load_log

BID_REPORTS = ["region_funnel_report", "carrier_funnel_report", "network_funnel_report",
               "device_funnel_report", "os_funnel_report", "app_funnel_report"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _totals(df):
    return tuple(df.agg(*[F.sum(m) for m in funnel.MEASURES]).first())


def test_bid_reports_share_totals(spark, sf_mid):
    totals = {_totals(getattr(reports, name)(spark, sf_mid)) for name in BID_REPORTS}
    rounded = {tuple(round(v, 6) for v in t) for t in totals}
    assert len(rounded) == 1
    terminal = reports.terminal_funnel_report(spark, sf_mid)
    per_dim = terminal.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in funnel.MEASURES])
    for row in per_dim.collect():
        assert tuple(round(row[m], 6) for m in funnel.MEASURES) == next(iter(rounded))


def test_rate_report_equals_joined_form(spark, sf_mid):
    log = load_log(spark, sf_mid).where("provincename IS NOT NULL AND cityname IS NOT NULL")
    keys = ["provincename", "cityname"]
    whole = funnel.funnel_report(log, keys, "win_exact")
    req = whole.select(*keys, "raw_requests", "valid_requests", "ad_requests")
    clk = whole.select(*keys, "impressions", "clicks")
    bid = whole.select(*keys, "bids", "wins", "spend", "cost")
    joined = funnel.join_reports([req, clk, bid], keys)
    one = funnel.with_rates(joined).select(*keys, *funnel.MEASURES, "win_rate", "click_rate")
    direct = reports.region_rate_report(spark, sf_mid)
    assert sorted(one.collect()) == sorted(direct.collect())


def test_unified_profiles_conserve_weight(spark, sf_small):
    unified = users.unified_user_profiles(spark, sf_small)
    vertices = users.identity_vertices(spark, sf_small)
    total_u = unified.agg(F.sum("weight")).first()[0]
    total_v = vertices.agg(F.sum("weight")).first()[0]
    assert total_u == total_v and total_u > 0


def test_repartitioning_changes_nothing(spark, sf_small):
    a = audience.user_tag_profiles(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = audience.user_tag_profiles(spark, sf_small)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("name", ["region_funnel_report", "terminal_funnel_report",
                                  "app_funnel_report", "region_rate_report"])
def test_report_plans_scan_the_log_once_without_python(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    assert plan.count("ad_log.parquet") == 1
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_profile_plan_has_no_python_and_prunes_columns(spark, sf_small):
    df = audience.user_tag_profiles(spark, sf_small)
    plan = _plan(df)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert "sdkversion" not in plan and "requestdate" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_estimates_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r.provincename, r.cityname): r.users
             for r in reports.region_user_reach(spark, data_dir).collect()}
    approx = {(r.provincename, r.cityname): r.users_estimate
              for r in reports.region_user_reach_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    log = load_log(spark, data_dir).withColumn("user_id", F.when(has_identifier(), primary_id()))
    exact_app = {r.appid: r.n for r in log.groupBy(F.coalesce("appid", F.lit("")).alias("appid"))
                 .agg(F.count_distinct("user_id").alias("n")).collect()}
    per_app = {r.appid: r.users_estimate
               for r in reports.app_user_reach_approx(spark, data_dir).collect()}
    assert per_app.keys() == exact_app.keys()
    for k, n in exact_app.items():
        assert abs(per_app[k] - n) <= 0.05 * n
