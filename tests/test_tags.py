import pytest
from pyspark.sql import functions as F

from adsight.operators import labels
from adsight.operators.profiles import user_profiles
from adsight.operators.tags import tag_rows
from adsight.sources.lookups import app_dictionary, stop_word_set

from tests.builders import log_rows


def _dictionary(spark, pairs):
    lines = [(i, f"{i}\t{name}\tp\tc\t{appid}\tv\tu") for i, (appid, name) in enumerate(pairs)]
    return app_dictionary(spark.createDataFrame(lines, "line_no long, line string"))


def _stop(spark, words):
    return stop_word_set(spark.createDataFrame([(w,) for w in words], "word string"))


def test_profile_golden_row(spark):
    log = log_rows(spark, [{
        "imei": "1", "adspacetypename": "banner", "appname": "Chat", "adplatformproviderid": 9,
        "client": 2, "networkmannername": "4G", "ispname": "联通", "provincename": "P",
        "cityname": "", "keywords": "ab|news|news|spam|waytoolong",
    }])
    prof = user_profiles(log, _dictionary(spark, []), _stop(spark, ["spam"]))
    got = {(r.user_id, r.tag): r.weight for r in prof.collect()}
    assert got == {("IM1", "Knews"): 2, ("IM1", "LNbanner"): 1, ("IM1", "APPChat"): 1,
                   ("IM1", "CN9"): 1, ("IM1", "IOSD00010002"): 1, ("IM1", "WIFI D00020002"): 1,
                   ("IM1", "联通 D00030002"): 1, ("IM1", "ZPP"): 1}


APP_CASES = [
    # appname, appid, report, media, tag
    ("Chat", "a1", "Chat", "Chat", "APPChat"),
    ("", "a1", "Maps", "", "APPMaps"),
    ("", "a9", "其他", "", "APPa9"),
    ("未知", "a1", "未知", "Maps", "APP未知"),
    ("其他", "a9", "其他", None, "APP其他"),
    (" ", "a1", " ", " ", "APPMaps"),
    ("", "", "", "", None),
]


def test_app_name_policies(spark):
    log = log_rows(spark, [{"appname": a, "appid": i, "imei": "1"} for a, i, *_ in APP_CASES])
    named = labels.with_dictionary_name(log, _dictionary(spark, [("a1", "Maps")]))
    got = named.select("sessionid", labels.app_for_report().alias("r"),
                       labels.app_for_media().alias("m"),
                       F.concat(F.lit("APP"), labels.app_for_tag()).alias("t")).collect()
    by = {r.sessionid: (r.r, r.m, r.t) for r in got}
    assert [by[f"s{i}"] for i in range(len(APP_CASES))] == [tuple(c[2:]) for c in APP_CASES]


def test_keyword_rules(spark):
    # Made-up keywords: emoji outside the BMP, stop words in other cases and spacing.
    log = log_rows(spark, [{"imei": "1", "keywords": "abc|ABC| abc|abcdefgh|abcdefghi|ab\U0001F600\U0001F600\U0001F600|ab||x"}])
    tags = tag_rows(log.withColumn("user_id", F.lit("u")), ["user_id"], ["keyword"],
                    stop_words=_stop(spark, ["abc"]))
    got = sorted(r.tag for r in tags.collect())
    assert got == sorted(["KABC", "K abc", "Kabcdefgh", "Kab\U0001F600\U0001F600\U0001F600"])


def test_slot_type_and_fallback_tags(spark):
    log = log_rows(spark, [
        {"imei": "1", "adspacetype": 7, "client": 9, "networkmannername": "WIFI", "ispname": "移动 "},
        {"imei": "1", "adspacetype": 12, "client": 3, "networkmannername": None, "ispname": None},
        {"imei": "1", "adspacetype": 0},
    ])
    tags = tag_rows(log.withColumn("user_id", F.lit("u")), ["user_id"],
                    ["slot_type", "os", "network", "carrier"])
    got = sorted(r.tag for r in tags.collect())
    assert got == sorted(["LC07", "_其他D00010004", "_D00020005", "_ D00030004",
                          "LC12", "WinPhoneD00010003", "_D00020005", "_ D00030004",
                          "_其他D00010004", "_D00020005", "_ D00030004"])
