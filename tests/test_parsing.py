from pyspark.sql import functions as F

from adsight.functions import java_double, java_int, split_drop_trailing, utf16_length
from adsight.functions.text import is_blank


def test_int_parsing_follows_jvm_rules(spark):
    cases = {"7": 7, "+7": 7, "007": 7, "-3": -3, "": 0, "abc": 0, "1.0": 0,
             "2147483648": 0, " 7": 0, "７": 7, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", java_int("s")).collect()}
    assert got == cases


def test_double_parsing_follows_jvm_rules(spark):
    cases = {"1e3": 1000.0, "1.5d": 1.5, "abc": 0.0, " 2.5 ": 2.5, "1,5": 0.0, "nan": 0.0,
             "Infinity": float("inf"), "+.5": 0.5, "": 0.0, "n/a": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", java_double("s")).collect()}
    assert got == cases
    nan = df.sparkSession.createDataFrame([("NaN",)], "s string").select(java_double("s")).first()[0]
    assert nan != nan


def test_blank_covers_unicode_spaces(spark):
    # Made-up values: ideographic space, tab, plain spaces, and real content.
    cases = {"": True, " ": True, "\t": True, "　": True, None: True, " a ": False, "x": False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", is_blank("s")).collect()} == cases


def test_split_drops_trailing_empty_parts_only(spark):
    cases = {"a;b": ["a", "b"], "a;": ["a"], "a;;b": ["a", "", "b"], "": [""], ";": [],
             ";;": [], ";a": ["", "a"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", split_drop_trailing("s", ";")).collect()}
    assert got == cases


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("ab\U0001F600",), ("abc",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [4, 3]


def _line(fields):
    return ",".join(fields)
