"""Campaign jobs on hand-worked and made-up logs."""

import math
import random

import pytest

from adsight.operators import bidding, moves
from adsight.operators.click_chance import next_day_clicks
from adsight.plans import campaigns
from adsight.schema import LOG_FIELDS

from tests.builders import log_rows, write_tables


def _line(**fields):
    return ",".join(str(fields.get(name, "0" if kind == "i" else "x")) for name, kind in LOG_FIELDS)


def test_bills_charge_a_line_once(spark, tmp_path):
    won = dict(advertisersid=5, iseffective=1, isbilling=1, iswin=1, winprice="1500", adpayment=" 2e3 ", requestdate="2026-11-02 10:00:00")
    lines = [_line(**won, adorderid=9), _line(**won, adorderid=9), _line(**won, adorderid=9, sessionid="other"), _line(**won),
             _line(**won | {"winprice": "NaN", "adpayment": "Infinity"}, adorderid=1), _line(**won | {"iswin": 0}), "too,short"]
    data = write_tables(str(tmp_path / "data"), {"log_lines": spark.createDataFrame(
        [(i, f"f{i}", line) for i, line in enumerate(lines)], "line_id long, file_name string, line string")})
    root = str(tmp_path / "out")
    for _ in range(2):  # billing again replaces the bills
        bills = [tuple(r) for r in campaigns.advertiser_billing_run(spark, data, root).collect()]
        assert bills == [(5, "2026-11-02", 3, 4.5, 6.0)]
        stored = spark.read.parquet(f"{root}/bills").select("advertisersid", "wins", "spend").collect()
        assert [tuple(r) for r in stored] == [(5, 3, 4.5)]
        assert spark.read.parquet(f"{root}/bill_rejects").count() == 1


def test_win_curve_matches_multiplying_price_by_price(spark):
    rnd = random.Random(4)
    bids = [(g, round(math.exp(rnd.gauss(3, 2)), rnd.choice([0, 1, 5])) + 0.01, rnd.random() < 0.4) for g in (1, 1, 1, 2, None) for _ in range(300)]
    bids += [(3, 5.0, False), (4, 5.0, True), (5, 5.0, True), (5, 7.0, False)]
    found = {(r.g, r.price): tuple(r)[2:] for r in bidding.win_curve(spark.createDataFrame(bids, "g int, price double, won boolean"), "g").collect()
             if r.g is not None}
    expected = {}
    for group in range(1, 6):
        left = 1.0
        for price in sorted({p for g, p, won in bids if g == group and won}):
            wins = sum(g == group and p == price and won for g, p, won in bids)
            at_risk = sum(g == group and p >= price for g, p, _ in bids)
            left *= 1 - wins / at_risk
            expected[group, price] = (wins, at_risk, pytest.approx(1 - left, abs=1e-12))
    assert found == expected
    assert found[4, 5.0] == (1, 1, 1.0) and found[5, 5.0][2] == 0.5


def test_moves_between_areas(spark):
    hour = 3600
    stops = [("a", 10, "x"), ("a", hour - 1, "y"), ("a", 5 * hour, "x"), ("a", 5 * hour, "y"), ("b", 7, "x"), ("b", 8, "unknown"),
             ("b", 9, "y"), ("c", 1, "y"), ("c", 2 * hour, "y"), ("c", 3 * hour, "z")]
    steps = moves.next_cells(spark.createDataFrame(stops, "user_id string, at long, cell string"))
    assert sorted(map(tuple, steps.collect())) == [
        ("a", "x", "y"), ("a", "x", "y"), ("a", "y", "x"), ("b", "unknown", "y"), ("b", "x", "unknown"), ("c", "y", "y"), ("c", "y", "z")]
    cache = spark.createDataFrame([("x", ["Dock", "Mall", " ", None]), ("y", ["Mall", "Hill", "Hill"]), ("z", ["Dock"]), ("w", None)],
                                  "geohash string, areas array<string>")
    found = {tuple(r) for r in moves.area_moves(steps, cache).collect()}
    assert found == {("Dock", "Hill", 2, 1), ("Hill", "Dock", 2, 2), ("Mall", "Dock", 1, 1)}


def test_frequency_counts_people_not_devices(spark, tmp_path):
    seen = {"requestmode": 2, "iseffective": 1, "advertisersid": 1}
    rows = [{**seen, "imei": "1"}, {**seen, "mac": "m"}, {"requestmode": 1, "imei": "1", "mac": "m"},  # one person
            {**seen, "imei": "2"}, {**seen, "imei": "2", "advertisersid": 0}, {**seen}, {**seen, "idfa": "shared"}]
    rows += [{**seen, "imei": f"d{i}", "idfa": "shared"} for i in range(4)]
    data = write_tables(str(tmp_path), {"ad_log": log_rows(spark, rows)})
    found = {tuple(r) for r in campaigns.advertiser_reach_frequency(spark, data, threshold=4).collect()}
    assert found == {(1, 2, 1), (1, 1, 5), (0, 1, 1)}
    joined = {tuple(r) for r in campaigns.advertiser_reach_frequency(spark, data, threshold=5).collect()}
    assert joined == {(1, 2, 1), (1, 1, 1), (1, 5, 1), (0, 1, 1)}


def test_click_chances_beat_the_average(spark):
    """Made-up users of whom a fifth click nearly every day."""
    rnd = random.Random(5)
    rows = []
    for user in range(1500):
        keen = user % 5 == 0
        for day in range(2, 9):
            if rnd.random() < 0.8:
                rows.append({"imei": str(user), "requestmode": 1, "requestdate": f"2026-11-{day:02} 08:00:00"})
            if rnd.random() < (0.8 if keen else 0.05):
                rows.append({"imei": str(user), "requestmode": 3, "iseffective": 1, "requestdate": f"2026-11-{day:02} 09:00:00"})
    rows += [{"imei": "new", "requestdate": "2026-11-08 01:00:00"}, {"imei": "odd", "requestdate": "2026-11-07"}]
    log = log_rows(spark, rows).cache()
    found = next_day_clicks(log, "2026-11-08").collect()
    users = {r.user_id for r in found}
    assert "IMnew" not in users and "IModd" not in users and len(users) == len(found) > 1490
    loss = lambda chance, clicked: -math.log(chance if clicked else 1 - chance)
    share = sum(r.clicked for r in found) / len(found)
    assert sum(loss(r.click_probability, r.clicked) for r in found) < 0.9 * sum(loss(share, r.clicked) for r in found)
    earlier = next_day_clicks(log.where("requestdate < '2026-11-08'"), "2026-11-08").collect()
    assert {r.user_id: r.click_probability for r in earlier} == {r.user_id: r.click_probability for r in found}
    assert next_day_clicks(log.limit(0), "2026-11-08").count() == 0
