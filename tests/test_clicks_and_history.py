from adsight.operators.attribution import attribute_clicks
from adsight.operators.history import cache_version_changes, merge_profile_days
from adsight.operators.lookalike import similar_users
from adsight.plans.nightly import nightly_profile_run

from tests.builders import log_rows


def _event(mode, time, session, user="1"):
    return {"requestmode": mode, "iseffective": 1, "requestdate": time, "sessionid": session, "imei": user}


def test_clicks_take_the_last_impression_in_the_window(spark):
    log = log_rows(spark, [
        _event(2, "2026-11-01 12:00:00", "exactly a day"), _event(2, "2026-11-01 11:59:59", "too old"),
        _event(2, "2026-11-02 11:00:00", "b"), _event(2, "2026-11-02 11:00:00", "a"),
        _event(2, "2026-11-02 12:00:01", "too late"), _event(2, "2026-11-02 11:30:00", "other user", "2"),
        _event(2, "2026-11-02 11:30", "no time"), _event(2, "2026-02-30 11:30:00", "no day"),
        _event(3, "2026-11-02 12:00:00", "click"), _event(3, "2026-11-02 12:00:00", "click"),
        _event(3, "2026-11-05 00:00:00", "lonely"), _event(3, "yesterday", "no time")])
    found = sorted(tuple(r) for r in attribute_clicks(log).drop("user_id", "clicked_at").collect())
    assert found == [("click", 3, "2026-11-02 11:00:00", "a")] * 2 + [("lonely", 0, None, None)]
    at_once = attribute_clicks(log, window_seconds=0).select("impressions").collect()
    assert [r[0] for r in at_once] == [0, 0, 0]


def test_similarity_to_a_seed(spark):
    profiles = spark.createDataFrame(
        [("seed", "x", 3), ("seed", "y", 4), ("same", "x", 6), ("same", "y", 8), ("half", "x", 1), ("none", "z", 5)],
        "user_id string, tag string, weight bigint")
    seed = spark.createDataFrame([("seed",), ("seed",), ("unknown",)], "user_id string")
    scores = {r.user_id: round(r.similarity, 9) for r in similar_users(profiles, seed).collect()}
    assert scores == {"same": 1.0, "half": 0.6, "none": 0.0}
    assert {r.similarity for r in similar_users(profiles, seed.limit(0)).collect()} == {0.0}


def test_days_merge_through_shared_identifiers(spark):
    store = spark.createDataFrame([
        ("b,c", "tag,1,with, comma,2,", "2026-11-01"), ("c,,d", "tag,4,rest", "2026-11-03"), ("d,a", "tag,1234567890", "2026-11-04"),
        ("e", "tag,7", "2026-11-02"), ("e", "tag,7", "2026-11-02"), (",", "tag,1", "2026-11-02"), ("f", "", "2026-11-02")],
        "user_id string, tags string, day string")
    assert sorted(tuple(r) for r in merge_profile_days(store).collect()) == [
        ("a", "tag", 5, "2026-11-03"), ("a", "with, comma", 2, "2026-11-01"), ("e", "tag", 14, "2026-11-02")]


def test_cache_versions_show_lost_areas(spark):
    history = spark.sql("""SELECT * FROM VALUES
        (1L, 'p', array('x')), (1L, 'q', array('y', 'z')), (1L, 'r', NULL), (1L, 's', array('x')), (1L, 'p', array('x')),
        (4L, 'p', array('x')), (4L, 'q', array('z', 'y')), (4L, 'r', array('x')), (4L, 't', array())
        AS t(version, geohash, areas)""").selectExpr("*", "TIMESTAMP '2026-11-01 00:00:00' AS saved_at")
    assert sorted(tuple(r) for r in cache_version_changes(history).drop("saved_at").collect()) == [
        (1, 4, 3, 4, 0), (4, 4, 3, 1, 2)]


def test_a_day_run_again_gives_the_same_store(spark, sf_small, tmp_path):
    first = sorted(nightly_profile_run(spark, sf_small, "2026-11-08", str(tmp_path)).collect())
    nightly_profile_run(spark, sf_small, "2026-11-09", str(tmp_path))
    assert first and sorted(nightly_profile_run(spark, sf_small, "2026-11-08", str(tmp_path)).collect()) == first
    days = spark.read.parquet(f"{tmp_path}/profile_store").groupBy("day").count().collect()
    assert {str(r.day): r["count"] for r in days} == {"2026-11-08": len(first), "2026-11-09": len(first)}
    assert spark.read.parquet(f"{tmp_path}/area_cache").select("version").distinct().count() == 3
