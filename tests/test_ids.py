"""Hand-worked identifiers, in their order and with their prefixes."""

from pyspark.sql import functions as F

from adsight.operators import identity
from adsight.operators.ids import with_all_ids, with_primary_id
from adsight.operators.joins import left_lookup

from tests.builders import log_rows

# Column, prefix: most trusted first.
ORDER = """
imei IM, mac MA, openudid OD, androidid AD, idfa IF,
imeimd5 IMM, macmd5 MAM, openudidmd5 ODM, androididmd5 ADM, idfamd5 IFM,
imeisha1 IMS, macsha1 MAS, openudidsha1 ODS, androididsha1 ADS, idfasha1 IFS
"""
IDS = [pair.split() for pair in ORDER.split(",")]


def test_each_identifier_gives_way_to_those_before_it(spark):
    """Row n holds the identifiers from the n-th on; those before are blank."""
    log = log_rows(spark, [{column: f"v{column}" for column, _ in IDS[n:]} | {column: " " for column, _ in IDS[:n]}
                           for n in range(len(IDS) + 1)])
    first = {r.sessionid: r.user_id for r in with_primary_id(log).collect()}
    assert first == {f"s{n}": f"{prefix}v{column}" for n, (column, prefix) in enumerate(IDS)}
    every = {r.sessionid: r.user_ids for r in with_all_ids(log).collect()}
    assert every == {f"s{n}": [f"{prefix} : v{column}" for column, prefix in IDS[n:]] for n in range(len(IDS))}


def test_rows_of_some_vertices(spark):
    log = log_rows(spark, [{"imei": "1", "mac": "a"}, {"mac": "a"}, {"imei": "2"}, {}])
    comps = spark.createDataFrame([("MA : a", "x"), ("IM : 2", "x")], "id string, component string")
    assert {r.sessionid for r in identity.rows_of(log, comps).collect()} == {"s1", "s2"}


def test_lookup_by_user_reads_no_further_column(spark, tmp_path):
    log_rows(spark, [{"imei": "1", "appid": "x"}]).write.parquet(str(tmp_path / "log"))
    rows = with_primary_id(spark.read.parquet(str(tmp_path / "log")))
    names = spark.createDataFrame([("x", "Chat")], "id string, name string")
    found = left_lookup(rows, names, F.col("appid"), "id", F.col("appid") != "").select("user_id", "name")
    assert [tuple(r) for r in found.collect()] == [("IM1", "Chat")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "sessionid" not in plan
