"""Vector search and url rules against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from adsight.llm import near_vectors, top_k, url_rules


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, label int, entry string")


ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0, 2.0]]


def made_up(count, seed=1):
    rnd = np.random.default_rng(seed)
    rows = rnd.normal(size=(count, 16))
    rows[count // 2:] = rows[:count - count // 2] + rnd.normal(size=(count - count // 2, 16)) * 0.1
    rows[:40] = rows[0]  # copies
    return rows.astype(np.float32).astype(float)


def test_top_k_with_ties_matches_sorting(spark):
    rows = made_up(700)
    table = vectors(spark, [*enumerate(rows.tolist()), *((1000 + i, v) for i, v in enumerate(ODD))])
    found = {}
    for r in top_k.top_k(table.where("vec_id % 20 = 0"), table, 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    cells = np.floor(rows * 1024).astype(np.int64)
    for query in range(0, 700, 20):
        scores = cells @ cells[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        assert [found[query][rank] for rank in range(1, 11)] == [(i, scores[i]) for i in best]
    assert len(found) == 35
    few = top_k.top_k(table.where("vec_id = 3"), table.where("vec_id < 5"), 10).collect()
    assert sorted(r.vec_id for r in few) == [0, 1, 2, 4]
    assert top_k.top_k(table.limit(0), table.limit(0), 3).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rows = made_up(900, seed=2)
    table = vectors(spark, [*enumerate(rows.tolist()), *((1000 + i, v) for i, v in enumerate(ODD))])
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    links = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(900)])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    for i in range(len(ODD)):
        own = found[1000 + i]
        assert (own.n_links, own.component_id, own.kept) == (0, 1000 + i, True)
    assert {found[i].component_id for i in range(40)} == {0}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_near_vectors_in_pairs_meet_without_a_shuffle(spark, monkeypatch):
    plans, link_entries = [], near_vectors.link_entries

    def kept(*args):
        found = link_entries(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(near_vectors, "link_entries", kept)
    rnd = np.random.default_rng(4)
    rows = rnd.normal(size=(300, 32))
    rows = np.concatenate([rows, rows * 3 + rnd.normal(size=(300, 32)) * 0.01])
    found = near_vectors.near_duplicate_vectors(vectors(spark, enumerate(rows.tolist()))).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1, i % 300) for i in range(600)}
    assert len(plans) == 1 and "Exchange" not in plans[0]


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.example.org", "/es/x", "allow")]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h), len(p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_url_verdicts_match_testing_every_rule(spark):
    rnd = random.Random(4)
    hosts = ["org", "Example.org", "a.example.org", "b.a.example.org", "notexample.org", "x.com", "com", "net", "", "org:80"]
    paths = ["", "/", "/es/", "/es/x1", "/en/12", "/fr/a", "/de/", "/es?/q", "#/es/"]
    urls = [f"http://{rnd.choice(hosts)}{rnd.choice(paths)}" for _ in range(600)]
    urls += [None, "", "no scheme.org/", "http://a.example.org/es/?u=http://b", "x\ny://org/\n?"] + ["http://example.org/es/1"] * 300
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: judge(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where(F.col("rule").isNotNull()).count() == 0
