import pytest
from pyspark.sql import functions as F

from adsight.operators import funnel

from tests.builders import log_rows

# requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
RULE_CASE = [
    (1, 1, 0, 0, 0, 0, 0, 0, 0),
    (1, 2, 0, 0, 0, 0, 0, 0, 0),
    (1, 3, 1, 1, 1, 1, 7, 2000, 1000),
    (1, 4, 0, 0, 0, 0, 0, 0, 0),
    (2, 0, 1, 1, 1, 0, 7, 4000, 3000),
    (2, 0, 1, 1, 0, 1, 0, 8000, 5000),
    (3, 0, 1, 1, 1, 0, 7, 1000, 500),
    (3, 0, 0, 1, 1, 1, 7, 9000, 9000),
    (0, 0, 1, 1, 1, 0, 0, 500, 500),
]
NAMES = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
         "adorderid", "winprice", "adpayment"]
EXPECTED = {
    "bid": (3, 2, 1, 2, 1, 4, 3, 7.0, 4.5),
    "win": (4, 3, 2, 2, 1, 4, 1, 10.0, 6.0),
    "win_exact": (4, 3, 1, 2, 1, 4, 1, 10.0, 6.0),
}


@pytest.fixture(scope="module")
def rule_log(spark):
    rows = [dict(zip(NAMES, r)) for r in RULE_CASE]
    return log_rows(spark, rows)


@pytest.mark.parametrize("rule", list(EXPECTED))
def test_three_rules_separate(rule_log, rule):
    row = funnel.funnel_report(rule_log, [F.lit("k").alias("k")], rule).first()
    assert tuple(row[m] for m in funnel.MEASURES) == EXPECTED[rule]


@pytest.mark.parametrize("rule", list(EXPECTED))
def test_row_measures_sum_to_report(rule_log, rule):
    per_row = rule_log.select(*funnel.row_measures(rule))
    totals = per_row.agg(*[F.sum(m).alias(m) for m in funnel.MEASURES]).first()
    assert tuple(totals) == pytest.approx(EXPECTED[rule])


def test_rates(rule_log, spark):
    rep = funnel.with_rates(funnel.funnel_report(rule_log, [F.lit("k").alias("k")], "win_exact"))
    r = rep.first()
    assert r.win_rate == 0.25 and r.click_rate == 0.5
    first = log_rows(spark, [dict(zip(NAMES, RULE_CASE[0]))])
    r1 = funnel.with_rates(funnel.funnel_report(first, [F.lit("k").alias("k")], "win_exact")).first()
    assert r1.win_rate is None and r1.click_rate is None


def test_partials_merge_to_one_pass(rule_log):
    half = rule_log.withColumn("_half", F.col("sessionid") < "s4")
    parts = half.groupBy("_half").agg(*funnel.partial_aggregates("bid"))
    merged = parts.agg(*funnel.merge_partials()).first()
    assert tuple(merged[m] for m in funnel.MEASURES) == EXPECTED["bid"]


def test_combined_partials_merge_to_one_pass(rule_log):
    quarter = rule_log.withColumn("_q", F.substring("sessionid", 2, 1))
    parts = quarter.groupBy("_q").agg(*funnel.partial_aggregates("bid"))
    halves = parts.groupBy((F.col("_q") < "4").alias("_h")).agg(*funnel.combine_partials())
    merged = halves.agg(*funnel.merge_partials()).first()
    assert tuple(merged[m] for m in funnel.MEASURES) == EXPECTED["bid"]


def test_odd_amounts_leave_the_others_exact(spark):
    import math
    import random

    from adsight.functions.numbers import money_total

    # Decimal fractions whose double sum depends on the order.
    ordinary = [0.1, 0.2, 0.3, 1e9 + 0.7, -0.4, 123456.789] * 50
    groups = {"plain": [], "huge": [3e25], "infinite": [float("inf"), 5e24], "nan": [float("nan"), float("inf")]}
    exact = 50 * 1000123457.689 / 1000
    expected = {"plain": exact, "huge": exact + 3e22, "infinite": math.inf, "nan": math.nan}
    rows = [(g, v) for g, odd in groups.items() for v in [*ordinary, *odd, None]] + [("none", None)]
    seen = set()
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame(rows, "g string, v double").repartition(5)
        got = {r.g: r.total for r in table.groupBy("g").agg(money_total("v").alias("total")).collect()}
        assert got.pop("none") == 0.0
        assert got == pytest.approx(expected, rel=1e-15, nan_ok=True)
        seen.add(repr(sorted(got.items())))
    assert len(seen) == 1


def test_every_device_code_and_unknown_names(spark, tmp_path):
    from adsight.plans import reports

    codes = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 1), (-1, -1), (None, None)]
    log = log_rows(spark, [{"client": c, "devicetype": d} for c, d in codes])
    log.write.parquet(str(tmp_path / "ad_log.parquet"))
    got = [tuple(r)[1:] for r in reports.device_labels(spark, str(tmp_path)).orderBy("sessionid").collect()]
    assert got == [("其他", "其他"), ("Android", "手机"), ("IOS", "平板"), ("Wp", "其他"), ("其他", "手机"), ("其他", "其他"),
                   ("其他", "其他")]

    names = ["未知", "未知 ", "", None, "移动", "其他"]
    carriers = log_rows(spark, [{"ispname": n, "networkmannername": n, "client": 3, "requestmode": 2, "iseffective": 1} for n in names])
    carriers.write.parquet(str(tmp_path / "carriers" / "ad_log.parquet"))
    rows = reports.terminal_funnel_report(spark, str(tmp_path / "carriers")).collect()
    seen = {(r.dimension, r.value): r.impressions for r in rows}
    expected = {"其他": 2, "未知 ": 1, "": 2, "移动": 1}
    assert seen == {(d, v): n for d in ("carrier", "network") for v, n in expected.items()} | {
        ("device", "其他"): 6, ("os", "其他"): 6}
