"""Funnel and reach reports over the ad log.

Every report is one scan of the columns it needs and one aggregate; the scans are pruned
to those columns by Spark. Keys are the stored text with NULL read as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.text import as_text
from adsight.operators import funnel, labels
from adsight.operators.ids import has_identifier, primary_id
from adsight.plans.sqltext import DICTIONARY, HAS_ID, PRIMARY_ID, funnel_aggregates, nb, txt
from adsight.schema import ID_COLUMNS
from adsight.sources import sinks
from adsight.sources.lookups import app_dictionary
from adsight.sources.tables import load_log, read_table

REGION = ["provincename", "cityname"]


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load_log(spark, data_dir).select(*cols)


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, data_dir, "app_dict_lines"))


# ---------------------------------------------------------------- region reports

def region_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per (province, city)."""
    log = _log(spark, data_dir, *REGION)
    return log.groupBy(as_text("provincename").alias("provincename"),
                       as_text("cityname").alias("cityname")).agg(
        F.count(F.lit(1)).alias("n"))


REGION_COUNT_REPORT_SQL = f"""
SELECT {txt('provincename')} AS provincename, {txt('cityname')} AS cityname, count(*)::BIGINT AS n
FROM ad_log GROUP BY 1, 2
"""


def save_region_count_report(report: DataFrame, table: str, json_path: str) -> None:
    """Append the counts to a SQL table and write them as JSON, one folder per region."""
    sinks.append_to_table(report, table)
    sinks.write_partitioned_json(report, REGION, json_path)


def _funnel(spark: SparkSession, data_dir: str, keys, rule: str) -> DataFrame:
    log = _log(spark, data_dir, *sorted({*REGION, *funnel.INPUT_COLUMNS}))
    return funnel.funnel_report(log, keys, rule)


def _region_keys():
    return [as_text("provincename").alias("provincename"), as_text("cityname").alias("cityname")]


def region_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine funnel measures per (province, city) under rule ``bid``."""
    return _funnel(spark, data_dir, _region_keys(), "bid")


def region_win_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine funnel measures per (province, city) under rule ``win``."""
    return _funnel(spark, data_dir, _region_keys(), "win")


def region_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``win_exact`` per (province, city) with win and click rates; rows whose
    province or city is NULL are left out."""
    log = _log(spark, data_dir, *REGION, *funnel.INPUT_COLUMNS).where(
        F.col("provincename").isNotNull() & F.col("cityname").isNotNull()
    )
    return funnel.with_rates(funnel.funnel_report(log, REGION, "win_exact"))


def _region_sql(rule: str) -> str:
    return f"""
SELECT {txt('provincename')} AS provincename, {txt('cityname')} AS cityname,
       {funnel_aggregates(rule)}
FROM ad_log GROUP BY 1, 2
"""


REGION_FUNNEL_REPORT_SQL = _region_sql("bid")
REGION_WIN_FUNNEL_REPORT_SQL = _region_sql("win")
REGION_RATE_REPORT_SQL = f"""
SELECT *, CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate
FROM (SELECT provincename, cityname, {funnel_aggregates('win_exact')}
      FROM ad_log WHERE provincename IS NOT NULL AND cityname IS NOT NULL GROUP BY 1, 2)
"""


def save_funnel_text(report: DataFrame, keys: list[str], path: str) -> None:
    """Write a funnel report as ``(key,List(...))`` text lines."""
    sinks.write_report_text(report, keys, funnel.MEASURES, path)


def save_to_table(report: DataFrame, table: str) -> None:
    """Append a report to a SQL table."""
    sinks.append_to_table(report, table)


# ---------------------------------------------------------------- terminal reports

def carrier_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per raw carrier name."""
    return funnel.funnel_report(
        _log(spark, data_dir, "ispname", *funnel.INPUT_COLUMNS),
        [as_text("ispname").alias("ispname")], "bid")


def network_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per raw network type name."""
    return funnel.funnel_report(
        _log(spark, data_dir, "networkmannername", *funnel.INPUT_COLUMNS),
        [as_text("networkmannername").alias("networkmannername")], "bid")


def device_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per device class (phone, tablet, other)."""
    return funnel.funnel_report(
        _log(spark, data_dir, "devicetype", *funnel.INPUT_COLUMNS),
        [labels.device_class().alias("device_class")], "bid")


def os_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per operating-system label."""
    return funnel.funnel_report(
        _log(spark, data_dir, "client", *funnel.INPUT_COLUMNS),
        [labels.os_label().alias("os")], "bid")


def terminal_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, network, device-class and OS funnels (rule ``bid``) from one scan.

    Each row is expanded into its four (dimension, value) keys inside the scan's
    pipeline and aggregated once; partial aggregation keeps the shuffle to one row per
    key per task.
    """
    log = _log(spark, data_dir, "ispname", "networkmannername", "devicetype", "client",
               *funnel.INPUT_COLUMNS)
    dims = F.array(
        F.struct(F.lit("carrier").alias("dimension"), labels.unknown_as_other("ispname").alias("value")),
        F.struct(F.lit("network").alias("dimension"),
                 labels.unknown_as_other("networkmannername").alias("value")),
        F.struct(F.lit("device").alias("dimension"), labels.device_class().alias("value")),
        F.struct(F.lit("os").alias("dimension"), labels.terminal_os_label().alias("value")),
    )
    expanded = log.select(F.inline(dims), *funnel.INPUT_COLUMNS)
    return funnel.funnel_report(expanded, ["dimension", "value"], "bid")


def _one_key_sql(expr: str, name: str, rule: str = "bid") -> str:
    return f"SELECT {expr} AS {name}, {funnel_aggregates(rule)}\nFROM ad_log GROUP BY 1"


_DEVICE = "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
_OS = "CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' WHEN 3 THEN 'Wp' ELSE '其他' END"
CARRIER_FUNNEL_REPORT_SQL = _one_key_sql(txt("ispname"), "ispname")
NETWORK_FUNNEL_REPORT_SQL = _one_key_sql(txt("networkmannername"), "networkmannername")
DEVICE_FUNNEL_REPORT_SQL = _one_key_sql(_DEVICE, "device_class")
OS_FUNNEL_REPORT_SQL = _one_key_sql(_OS, "os")


def _unknown_other(c: str) -> str:
    return f"CASE WHEN {txt(c)} = '未知' THEN '其他' ELSE {txt(c)} END"


TERMINAL_FUNNEL_REPORT_SQL = f"""
WITH d AS (
  SELECT 'carrier' AS dimension, {_unknown_other('ispname')} AS value, * FROM ad_log
  UNION ALL SELECT 'network', {_unknown_other('networkmannername')}, * FROM ad_log
  UNION ALL SELECT 'device', {_DEVICE}, * FROM ad_log
  UNION ALL SELECT 'os', CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END, *
  FROM ad_log)
SELECT dimension, value, {funnel_aggregates('bid')} FROM d GROUP BY 1, 2
"""


# ---------------------------------------------------------------- app reports

def app_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per app name; empty names with an id are named from the dictionary
    (``其他`` when the id is unknown)."""
    log = _log(spark, data_dir, "appid", "appname", *funnel.INPUT_COLUMNS)
    named = labels.with_dictionary_name(log, _dictionary(spark, data_dir))
    return funnel.funnel_report(named, [labels.app_for_report().alias("app")], "bid")


def media_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ``bid`` per media app; placeholder names are replaced from the dictionary and
    rows the dictionary cannot name are left out."""
    log = _log(spark, data_dir, "appid", "appname", *funnel.INPUT_COLUMNS)
    named = labels.with_dictionary_name(log, _dictionary(spark, data_dir))
    resolved = named.withColumn("app", labels.app_for_media()).where(F.col("app").isNotNull())
    return funnel.funnel_report(resolved, ["app"], "bid")


_DICT_SQL = """
dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines)
    , LATERAL (SELECT f[5] AS appid, f[2] AS appname)
  WHERE len(f) >= 5 AND f[5] <> '' GROUP BY appid)
"""

APP_FUNNEL_REPORT_SQL = f"""
WITH {_DICT_SQL}
SELECT CASE WHEN {txt('l.appname')} = '' AND {txt('l.appid')} <> ''
            THEN coalesce(d.appname, '其他') ELSE {txt('l.appname')} END AS app,
       {funnel_aggregates('bid')}
FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid GROUP BY 1
"""

MEDIA_FUNNEL_REPORT_SQL = f"""
WITH {_DICT_SQL},
r AS (SELECT l.*, CASE WHEN {txt('l.appname')} IN ('其他', '未知') THEN d.appname
                       ELSE {txt('l.appname')} END AS app
      FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid)
SELECT app, {funnel_aggregates('bid')} FROM r WHERE app IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- per-row views

def row_funnel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures of every log row under each rule (three rows per log row)."""
    log = _log(spark, data_dir, "sessionid", *funnel.INPUT_COLUMNS)
    per_rule = F.array(*[
        F.struct(F.lit(rule).alias("rule"), *funnel.row_measures(rule)) for rule in funnel.RULES
    ])
    return log.select("sessionid", F.inline(per_rule))


def device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system and device-class names of every log row."""
    log = _log(spark, data_dir, "sessionid", "client", "devicetype")
    return log.select("sessionid", labels.os_label().alias("os"),
                      labels.device_class().alias("device_class"))


def app_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row's app name under the report, media and tag policies."""
    log = _log(spark, data_dir, "sessionid", "appid", "appname")
    named = labels.with_dictionary_name(log, _dictionary(spark, data_dir))
    return named.select("sessionid", labels.app_for_report().alias("app_report"),
                        labels.app_for_media().alias("app_media"),
                        labels.app_for_tag().alias("app_tag"))


DEVICE_LABELS_SQL = f"SELECT sessionid, {_OS} AS os, {_DEVICE} AS device_class FROM ad_log"


# ---------------------------------------------------------------- reach

def _primary(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    log = _log(spark, data_dir, *cols, *ID_COLUMNS)
    return log.withColumn("user_id", F.when(has_identifier(), primary_id()))


def region_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct primary users and rows per (province, city)."""
    log = _primary(spark, data_dir, *REGION)
    return log.groupBy(*_region_keys()).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


REGION_USER_REACH_SQL = f"""
SELECT {txt('provincename')} AS provincename, {txt('cityname')} AS cityname,
       count(DISTINCT CASE WHEN {HAS_ID} THEN {PRIMARY_ID} END)::BIGINT AS users,
       count(*)::BIGINT AS rows
FROM ad_log GROUP BY 1, 2
"""

# Log2 of the sketch's registers. The sketch counts small groups exactly until values
# collide, and an error of 5 % is several standard deviations away for large ones.
REACH_SKETCH_LG_K = 14


def _estimated_users() -> Column:
    sketch = F.hll_sketch_agg("user_id", REACH_SKETCH_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("users_estimate")


def region_user_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct primary users per (province, city), from mergeable HyperLogLog
    sketches: no per-user shuffle."""
    log = _primary(spark, data_dir, *REGION)
    return log.groupBy(*_region_keys()).agg(
        _estimated_users()
    )


def app_user_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct primary users per app id."""
    log = _primary(spark, data_dir, "appid")
    return log.groupBy(as_text("appid").alias("appid")).agg(
        _estimated_users()
    )


APP_NAME_RESOLUTION_SQL = f"""
WITH {DICTIONARY}
SELECT l.sessionid,
  CASE WHEN {txt('l.appname')} = '' AND {txt('l.appid')} <> '' THEN coalesce(d.appname, '其他')
       ELSE {txt('l.appname')} END AS app_report,
  CASE WHEN {txt('l.appname')} IN ('其他', '未知') THEN d.appname ELSE {txt('l.appname')} END AS app_media,
  CASE WHEN {nb('l.appname')} THEN l.appname WHEN {nb('l.appid')} THEN coalesce(d.appname, l.appid) END
    AS app_tag
FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
"""


def _row_rule_sql(rule: str) -> str:
    billable = "iseffective = 1 AND isbilling = 1"
    if rule == "bid":
        raw, valid, ad = "processnode IN (1,2,3)", "processnode IN (2,3)", "processnode = 3"
        win = f"{billable} AND isbid = 1 AND adorderid <> 0"
        paid = win
    else:
        raw, valid = "processnode >= 1", "processnode >= 2"
        ad = "processnode >= 3" if rule == "win" else "processnode = 3"
        win = f"{billable} AND iswin = 1 AND adorderid <> 0"
        paid = f"{billable} AND iswin = 1"

    def flag(c):
        return f"(CASE WHEN {c} THEN 1 ELSE 0 END)::BIGINT"

    return f"""SELECT sessionid, '{rule}' AS rule,
  {flag(f'requestmode = 1 AND {raw}')} AS raw_requests,
  {flag(f'requestmode = 1 AND {valid}')} AS valid_requests,
  {flag(f'requestmode = 1 AND {ad}')} AS ad_requests,
  {flag('requestmode = 2 AND iseffective = 1')} AS impressions,
  {flag('requestmode = 3 AND iseffective = 1')} AS clicks,
  {flag(f'{billable} AND isbid = 1')} AS bids,
  {flag(win)} AS wins,
  CASE WHEN {paid} THEN winprice / 1000.0 ELSE 0.0 END AS spend,
  CASE WHEN {paid} THEN adpayment / 1000.0 ELSE 0.0 END AS cost
FROM ad_log"""


ROW_FUNNEL_MEASURES_SQL = "\nUNION ALL\n".join(_row_rule_sql(r) for r in funnel.RULES)
