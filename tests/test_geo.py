import random

import pytest
from pyspark.sql import functions as F

from adsight.functions.geohash import GEOHASH_ALPHABET, geohash
from adsight.operators import geo
from adsight.sources import geocoder

from tests.builders import log_rows, side_tables, write_tables


def bisect_geohash(lat: float, lon: float, precision: int) -> str:
    """Reference geohash by explicit interval bisection."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = lon >= mid
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = lat >= mid
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        ch = (ch << 1) | int(bit)
        bits += 1
        even = not even
        if bits == 5:
            out.append(GEOHASH_ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


GOLDEN = [(57.64911, 10.40744, "u4pruydq"), (39.99, 116.31, "wx4eqxyq"),
          (3.0, 73.0, "t8ecj4hu"), (54.0, 135.0, "z1850n2h"), (45.0, 90.0, "y0000000")]


def test_geohash_golden_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in GOLDEN], "lat double, lon double")
    assert [r[0] for r in df.select(geohash("lon", "lat")).collect()] == [g for *_, g in GOLDEN]


@pytest.mark.parametrize("precision", [1, 5, 8, 11])
def test_geohash_matches_bisection(spark, precision):
    rnd = random.Random(precision)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    # Points exactly on slice edges at this precision.
    pts += [(-90 + 180 * k / 2 ** 10, -180 + 360 * k / 2 ** 12) for k in range(0, 1024, 37)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geohash("lon", "lat", precision)).collect()]
    assert got == [bisect_geohash(a, b, precision) for a, b in pts]


def test_in_bounds_edges_and_bad_text(spark):
    rows = [("73", "3"), ("135", "54"), ("72.99", "30"), ("n/a", "30"), ("", ""),
            (None, "30"), ("116.31", "39.99"), ("0", "0")]
    log = log_rows(spark, [{"long": a, "lat": b} for a, b in rows])
    got = [r[0] for r in log.select(geo.in_bounds()).orderBy(F.col("sessionid")).collect()]
    assert got == [True, True, False, False, False, False, True, False]


RESPONSES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},[],'
    '{"name":"Dock"}]},"pois":[{"businessarea":"North","type":"food;cafe"},'
    '{"businessarea":[],"type":"food;"}]}}',
    '{"status":"0"}',
    '{"status":1,"regeocode":{"pois":[7,{"businessarea":"North","type":"shop"},'
    '{"businessarea":"","type":"shop"}]}}',
    '{"status":"1","regeocode":{}}',
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A,B"},'
    '{"name":" "},{"id":3}]}},"info":',
]


@pytest.fixture()
def responses(spark):
    return spark.createDataFrame([(i, r) for i, r in enumerate(RESPONSES)], "i int, response string")


def test_valid_responses_and_areas(responses):
    valid = geocoder.valid_responses(responses)
    got = {r.i: r.areas for r in valid.select("i", geocoder.business_areas("_regeocode").alias("areas")).collect()}
    assert got == {0: ["North", "Dock"], 2: []}


def test_poi_counts(responses):
    valid = geocoder.valid_responses(responses)
    areas = {r.businessarea: r.n for r in geocoder.poi_area_counts(valid).collect()}
    types = {r.type: r.n for r in geocoder.poi_type_counts(valid).collect()}
    assert areas == {"North": 2, "[]": 1}
    assert types == {"food": 2, "shop": 2, "cafe": 1}


def test_area_cache_refresh_keeps_known_cells_and_is_idempotent(spark):
    cache = spark.createDataFrame(
        [("c1", ["Old"]), ("c2", []), ("c3", None), ("c4", [])],
        "geohash string, areas array<string>")
    answers = spark.createDataFrame(
        [("c1", 1, "a", ["New"]), ("c2", 1, "a", ["X"]), ("c2", 2, "b", []),
         ("c3", 1, "a", ["Y"]), ("c5", 1, "a", ["Z"]), ("c5", 1, "b", ["W"])],
        "geohash string, fetched_at int, tiebreak string, areas array<string>")
    once = geo.refresh_area_cache(cache, answers)
    got = {r.geohash: r.areas for r in once.collect()}
    assert got == {"c1": ["Old"], "c2": [], "c3": ["Y"], "c4": [], "c5": ["W"]}
    twice = {r.geohash: r.areas for r in geo.refresh_area_cache(once, answers).collect()}
    assert twice == got


def test_uncached_cells_pick_smallest_point(spark):
    log = log_rows(spark, [{"long": "116.31", "lat": "39.99"}, {"long": "116.3100001", "lat": "39.98999"},
                           {"long": "100", "lat": "30"}, {"long": "n/a", "lat": "30"}])
    cell = log.select(geo.located_rows(log).columns and F.lit(1)).count()
    assert cell == 4
    cache = spark.createDataFrame([("wx4eqxyq", [])], "geohash string, areas array<string>")
    got = {r.geohash: (r.long, r.lat) for r in geo.uncached_cells(log, cache).collect()}
    assert got["wx4eqxyq"] == (116.31, 39.99)
    assert len(got) == 2


def test_json_values_are_judged_by_type(spark):
    text = ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Pier"},{"name":7},'
            '{"name":["x"]},{"name":{"a":1}}]},"pois":[{"businessarea":5,"type":"inn"},'
            '{"businessarea":{"a":1},"type":[]},{"businessarea":["Pier"],"type":5},{"businessarea":"Pier"}]}}')
    valid = geocoder.valid_responses(spark.createDataFrame([(text,)], "response string"))
    assert valid.select(geocoder.business_areas("_regeocode")).first()[0] == ["Pier"]
    assert {r.businessarea: r.n for r in geocoder.poi_area_counts(valid).collect()} == {'["Pier"]': 1, "Pier": 1}
    assert {r.type: r.n for r in geocoder.poi_type_counts(valid).collect()} == {"inn": 1}


def test_areas_of_places_and_users(spark, tmp_path):
    """A filled cache: a cell with areas, one known to have none, one never looked up."""
    from adsight.plans import audience, places
    from adsight.sources import sinks

    here, near, outside = {"long": "116.31", "lat": "39.99"}, {"long": "90", "lat": "45"}, {"long": "10", "lat": "57"}
    log = log_rows(spark, [
        {**here, "imei": "1"}, {**here, "imei": "1"}, {**here, "imei": "2"}, {**here}, {**near, "imei": "1"},
        {**near, "imei": "3"}, {**outside, "imei": "1"}, {"long": "73", "lat": "3", "imei": "4"}])
    cache = [("wx4eqxyq", ["Dock", " ", "Mall", None, "Dock"]), ("y0000000", [])]
    data = write_tables(str(tmp_path / "data"), {"ad_log": log, **side_tables(spark, cache=cache)})

    found = {r.sessionid: (r.geohash, r.areas) for r in places.area_lookup(spark, data).collect()}
    dock = ("wx4eqxyq", ["Dock", " ", "Mall", None, "Dock"])
    assert found == {"s0": dock, "s1": dock, "s2": dock, "s3": dock, "s4": ("y0000000", []), "s5": ("y0000000", []),
                     "s7": ("t8ecj4hu", None)}
    tags = {(r.user_id, r.tag): r.weight for r in audience.business_area_tags(spark, data).collect()}
    assert tags == {("IM1", "Dock"): 4, ("IM1", "Mall"): 2, ("IM2", "Dock"): 2, ("IM2", "Mall"): 1}
    counts = {r.area: (r.rows, r.users) for r in places.business_area_counts(spark, data).collect()}
    assert counts == {"Dock": (4, 2), "Mall": (4, 2)}

    store = str(tmp_path / "cache")
    assert places.area_lookup(spark, data, store).where("size(areas) > 0").count() == 4  # nothing stored yet
    refreshed = spark.createDataFrame([("y0000000", ["Hill"]), ("t8ecj4hu", ["Reef"])], cache_schema := "geohash string, areas array<string>")
    sinks.write_version(spark.createDataFrame([("y0000000", ["Old"])], cache_schema), store)
    places.save_area_cache(refreshed, store)
    tags = {(r.user_id, r.tag): r.weight for r in audience.business_area_tags(spark, data, store).collect()}
    assert tags == {("IM1", "Hill"): 1, ("IM3", "Hill"): 1, ("IM4", "Reef"): 1}
    assert [r.geohash for r in places.uncached_geo_cells(spark, data, store).collect()] == ["wx4eqxyq"]
