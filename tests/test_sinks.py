import os

from pyspark.sql import functions as F

from adsight.operators.profiles import daily_id_set_rows, pack_profiles
from adsight.sources import sinks
from adsight.sources.lookups import app_dictionary, publish_app_dict, stop_word_set


def test_report_text_lines(spark):
    df = spark.createDataFrame([("P", "C", 1, 2.5), ("Q", "", 0, 0.0)], "p string, c string, a long, b double")
    lines = sorted(r.value for r in sinks.report_text_lines(df, ["p", "c"], ["a", "b"]).collect())
    assert lines == ["((P,C),List(1.0, 2.5))", "((Q,),List(0.0, 0.0))"]
    one = sinks.report_text_lines(df.where("p = 'P'"), ["p"], ["a"]).first().value
    assert one == "(P,List(1.0))"


def test_day_overwrite_keeps_other_days(spark, tmp_path):
    store = str(tmp_path / "store")
    old = spark.createDataFrame([("u1", "a,1", "2026-11-01"), ("u2", "b,1", "2026-11-02"),
                                 ("u2", "b,1", "2026-11-02")], "user_id string, tags string, day string")
    sinks.write_day(old, store)
    new = spark.createDataFrame([("u3", "c,2", "2026-11-02")], "user_id string, tags string, day string")
    sinks.write_day(new, store)
    sinks.write_day(new, store)
    got = sorted(tuple(r) for r in spark.read.schema("user_id string, tags string, day string").parquet(store).collect())
    assert got == [("u1", "a,1", "2026-11-01"), ("u3", "c,2", "2026-11-02")]


def test_day_without_rows_is_emptied(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "user_id string, tags string, day string"
    sinks.write_day(spark.createDataFrame([("u1", "a,1", "2026-11-01"), ("u2", "b,1", "2026-11-02")], schema), store)
    sinks.replace_day(spark.createDataFrame([], schema), store, "2026-11-02")
    assert [tuple(r) for r in spark.read.schema(schema).parquet(store).collect()] == [("u1", "a,1", "2026-11-01")]


def test_snapshots_keep_earlier_versions(spark, tmp_path):
    store = str(tmp_path / "names")
    v1 = spark.createDataFrame([("a", "A"), ("b", "B")], "appid string, appname string")
    assert sinks.write_version(v1, store) == 1
    upd = spark.createDataFrame([("b", "B2"), ("c", "C")], "appid string, appname string")
    v2 = publish_app_dict(sinks.latest_version(spark, store), upd)
    staged = str(tmp_path / "staged")
    v2.write.parquet(staged)
    assert sinks.write_version(spark.read.parquet(staged), store) == 2
    latest = {r.appid: r.appname for r in sinks.latest_version(spark, store).collect()}
    assert latest == {"a": "A", "b": "B2", "c": "C"}
    first = spark.read.parquet(store).where("version = 1").count()
    assert first == 2
    again = {r.appid: r.appname for r in publish_app_dict(sinks.latest_version(spark, store), upd).collect()}
    assert again == latest


def test_dictionary_and_stop_words(spark):
    # Made-up dictionary lines: a repeated id, a short line, an empty id, a trailing space.
    lines = [(1, "0\tOld\tp\tc\tA1\tv\tu"), (2, "1\tNew \tp\tc\tA1\tv\tu"), (3, "short\tline"),
             (4, "2\tNoId\tp\tc\t\tv\tu"), (5, "3\t Sp\tp\tc\t A2\tv")]
    d = {r.appid: r.appname for r in app_dictionary(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert d == {"A1": "New ", " A2": " Sp"}
    words = spark.createDataFrame([("app",), (" app",), ("App",), ("app",), ("",)], "word string")
    assert sorted(r.word for r in stop_word_set(words).collect()) == ["", " app", "App", "app"]


def test_packing_orders_by_code_point(spark):
    prof = spark.createDataFrame([("u", "K1", 2), ("u", "APPx", 1), ("u", "_x", 1), ("u", "中", 3)],
                                 "user_id string, tag string, weight long")
    assert pack_profiles(prof).first().tags == "APPx,1,K1,2,_x,1,中,3"
    ids = spark.createDataFrame([(["IM : 1", "MA : 2"], "Z", 1)], "user_ids array<string>, tag string, weight long")
    row = daily_id_set_rows(ids, "2026-11-08").first()
    assert (row.user_id, row.tags, row.day) == ("IM : 1,MA : 2", "Z,1", "2026-11-08")


def test_writers_at_the_same_time_get_a_version_each(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "names")
    write = lambda name: sinks.write_version(spark.createDataFrame([(name, i) for i in range(50)], "name string, n int"), store)
    claim, numbers = sinks._claimed, []

    def overtaken(spark, root, number):
        """Another writer begins and ends between this one's look at the store and its claim."""
        monkeypatch.setattr(sinks, "_claimed", claim)
        numbers.append(write("second"))
        return claim(spark, root, number)

    monkeypatch.setattr(sinks, "_claimed", overtaken)
    numbers.append(write("first"))
    assert numbers == [1, 2]
    counts = spark.read.parquet(store).groupBy("version", "name").count().collect()
    assert sorted(map(tuple, counts)) == [(1, "second", 50), (2, "first", 50)]


def test_store_without_a_finished_version_is_empty(spark, tmp_path):
    store = tmp_path / "names"
    assert sinks.latest_version(spark, str(store)) is None
    (store / "_temporary").mkdir(parents=True)
    assert sinks.latest_version(spark, str(store)) is None
