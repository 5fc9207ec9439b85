import os
import random

import pytest

from adsight.operators.components import connected_components
from adsight.plans import users

from tests.builders import log_rows, side_tables, write_tables


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _labels(spark, edges, vertices=None, kind="bigint"):
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}") if vertices else None
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_small_graph_by_hand(spark):
    # A ring with a tail, a pair given in both directions, and a vertex without links.
    edges = [(30, 20), (20, 40), (40, 30), (40, 55), (55, 90), (12, 11), (11, 12)]
    got = _labels(spark, edges, [11, 12, 20, 30, 40, 55, 70, 90])
    assert got == {11: 11, 12: 11, 20: 20, 30: 20, 40: 20, 55: 20, 90: 20, 70: 70}


def test_hot_vertex_is_split(spark):
    """A round's joins let adaptive execution split a hub that holds most edges."""
    from adsight.operators import components

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        edges = spark.range(1, 300_001).selectExpr("id * 7 AS big", "if(id % 10 = 0, id, 0L) AS small")
        round_ = components._large_star(edges)
        round_.collect()
        assert "skew=true" in round_._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rnd = random.Random(seed)
    n = 300
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(220)]
    edges += [(e[1], e[0]) for e in edges[:20]] + [(5, 5), (7, 7)]
    verts = list(range(n))
    assert _labels(spark, edges, verts) == union_find(verts, edges)


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(0, 400)]
    hub = [(1000, j) for j in range(1001, 1300)]
    edges = chain + hub + [(399, 1299)]
    verts = sorted({x for e in edges for x in e})
    assert _labels(spark, edges, verts) == union_find(verts, edges)


def test_string_ids_compare_by_code_point(spark):
    # "Aa" and "BB" share a JVM string hash; they must stay separate vertices.
    edges = [("Aa", "x"), ("BB", "y"), ("b", "B")]
    got = _labels(spark, edges, kind="string")
    assert got == {"Aa": "Aa", "x": "Aa", "BB": "BB", "y": "BB", "b": "B", "B": "B"}


@pytest.fixture(scope="module")
def identity_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("identity"))
    log = log_rows(spark, [
        {"imei": "1", "mac": "2", "provincename": "P"},
        {"mac": "2", "idfa": "3", "provincename": "P"},
        {"idfa": "3", "provincename": "P"},
        {"imei": "9", "provincename": "P"},
        {"imei": " ", "provincename": "P"},
    ])
    return write_tables(base, {"ad_log": log, **side_tables(spark)})


def test_unified_profiles_golden(spark, identity_dir):
    got = {(r.component, r.tag): r.weight
           for r in users.unified_user_profiles(spark, identity_dir).collect()}
    comp = "IF : 3"
    assert got[(comp, "ZPP")] == 3
    assert got[(comp, "IM : 1")] == 0 and got[(comp, "MA : 2")] == 0 and got[(comp, "IF : 3")] == 0
    assert got[("IM : 9", "ZPP")] == 1 and got[("IM : 9", "IM : 9")] == 0
    assert {c for c, _ in got} == {comp, "IM : 9"}


def test_identity_components_sizes_and_vertices(spark, identity_dir):
    comps = {r.id: r.component for r in users.identity_components(spark, identity_dir).collect()}
    assert comps == {"IM : 1": "IF : 3", "MA : 2": "IF : 3", "IF : 3": "IF : 3", "IM : 9": "IM : 9"}
    sizes = {r.component: (r.members, r.rows)
             for r in users.identity_component_sizes(spark, identity_dir).collect()}
    assert sizes == {"IF : 3": (3, 3), "IM : 9": (1, 1)}
    verts = {(r.id, r.tag): r.weight for r in users.identity_vertices(spark, identity_dir).collect()}
    assert verts[("IM : 1", "ZPP")] == 1 and verts[("MA : 2", "ZPP")] == 1
    assert verts[("IF : 3", "ZPP")] == 1
    assert verts[("MA : 2", "IF : 3")] == 0


def test_packed_and_preview(spark, identity_dir):
    packed = {r.component: (r.members, r.tags)
              for r in users.unified_packed_profiles(spark, identity_dir).collect()}
    assert packed["IF : 3"][0] == ["IF : 3", "IM : 1", "MA : 2"]
    assert packed["IF : 3"][1] == (
        "IF : 3,0,IM : 1,0,MA : 2,0,ZPP,3,_ D00030004,3,_D00020005,3,_其他D00010004,3")
    preview = users.unified_profile_preview(spark, identity_dir).collect()
    assert [r["rank"] for r in preview] == [1, 2]
    assert [r.component for r in preview] == ["IF : 3", "IM : 9"]


def test_hub_ids(spark, tmp_path):
    rows = [{"imei": f"i{k}", "mac": "02:00:00:00:00:00"} for k in range(60)]
    log = log_rows(spark, rows + rows[:5])
    base = write_tables(str(tmp_path), {"ad_log": log})
    got = users.identity_hub_ids(spark, base).collect()
    assert [(r.id, r.partners, r.rows) for r in got] == [("MA : 02:00:00:00:00:00", 60, 65)]


def test_excluded_placeholder_links_nothing(spark, tmp_path):
    from adsight.operators import identity
    from adsight.sources.tables import load_log

    rows = [{"imei": "i1", "mac": "02:00:00:00:00:00"}, {"imei": "i2", "mac": "02:00:00:00:00:00"},
            {"imei": "i3", "androidid": "a3"}]
    base = write_tables(str(tmp_path), {"ad_log": log_rows(spark, rows)})
    log = load_log(spark, base)
    merged = {r.id: r.component for r in identity.components(log).collect()}
    assert merged["IM : i1"] == merged["IM : i2"]
    hubs = spark.createDataFrame([("MA : 02:00:00:00:00:00",)], "id string")
    apart = {r.id: r.component for r in identity.components(log, hubs).collect()}
    assert apart == {"IM : i1": "IM : i1", "IM : i2": "IM : i2", "IM : i3": "AD : a3",
                     "AD : a3": "AD : a3", "MA : 02:00:00:00:00:00": "MA : 02:00:00:00:00:00"}
