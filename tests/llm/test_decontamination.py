"""Benchmark passages against looking for every window in every document."""

import hashlib
import random
import re

import pytest

from adsight.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(docs, items):
    """``[(key, n_words, hit words, items)]`` by trying every window everywhere."""
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    found = []
    for key, text in docs:
        own, hits, held = words(text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                some = windows.get(tuple(own[i:i + length]))
                if some:
                    hits.update(range(i, i + length))
                    held |= some
        found.append((key, len(own), sorted(hits), sorted(i for i in held if i is not None)))
    return found


def made_up(seed=8):
    rnd = random.Random(seed)
    prose = lambda n, of=30: " ".join(rnd.choice(["w", "W", "é"]) + str(rnd.randrange(of)) for _ in range(n))
    items = [(i, prose(rnd.choice([1, 3, 4, 5, 7, 9, 10, 11, 40]))) for i in range(60)]
    items += [(100 + i, items[5][1]) for i in range(20)] + [(7, prose(12)), (None, prose(15)), (200, None), (201, " .,;"),
              (202, "same same same same same same same same same same same same")]
    docs = [(i, prose(60)) for i in range(60)]
    for i in range(60, 260):
        text = words(items[rnd.randrange(60)][1])
        start = rnd.randrange(max(1, len(text) - 12))
        docs.append((i, f"{prose(rnd.randrange(20), 900)} - {'. '.join(text[start:start + rnd.choice([8, 10, 14, 40])])}! {prose(5, 900)}"))
    docs += [(260, None), (261, ""), (262, "same " * 500), (263, prose(12) + "\x00same퟿"), (60, docs[60][1]), (60, docs[61][1]),
             (None, docs[70][1]), (264, (items[8][1] + " ") * 300), *((300 + i, docs[80][1]) for i in range(200))]
    return docs, items


@pytest.mark.parametrize("block_characters", [decontamination.BLOCK_CHARACTERS, 1500])
def test_passages_match_trying_every_window(spark, block_characters):
    docs, items = made_up()
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, items string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(table.repartition(5), benchmark, block_characters=block_characters).collect()
    order = lambda row: (row[0] is None, *map(str, row))
    assert sorted((tuple(map(lambda v: list(v) if isinstance(v, list) else v, r)) for r in found), key=order) == sorted(
        plain_passages(docs, items), key=order)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert decontamination.benchmark_passages(docs.limit(0), items).count() == 0
    none = decontamination.benchmark_passages(docs, items.limit(0)).orderBy("doc_id").collect()
    assert [tuple(r) for r in none] == [(1, 3, [], []), (2, 0, [], [])]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_digests_the_items(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs, items = ([tuple(r)[:2] for r in jobs.read_table(spark, data_dir, t).collect()] for t in ("documents", "benchmark"))
    expected = [(key, n, len(hits), len(held), hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest(), bool(hits))
                for key, n, hits, held in plain_passages(docs, items)]
    assert sorted(map(tuple, jobs.benchmark_passages(spark, data_dir).collect()), key=str) == sorted(expected, key=str)
    assert any(row[-1] for row in expected)
