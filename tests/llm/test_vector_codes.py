"""Vector codes against Lloyd's rounds in plain Python, every part compared with every entry."""

import hashlib
import math

import numpy as np
import pytest

from adsight.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, codes int"
ODD = [None, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15]


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """``{key: (codes, error)}`` and the code books, of ``(key, vector)`` pairs."""
    rows = sorted((k, [math.floor(4096 * x) for x in v]) for k, v in vectors)
    width = len(rows[0][1]) // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    rows = [(k, cut(v)) for k, v in rows]
    books = [[v[p] for _, v in rows[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda i: (distance(part, book[i]), i))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in rows:
                groups.setdefault(nearest(v[p], book), []).append(v[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*groups[i])) if i in groups else e for i, e in enumerate(book)]
    codes = {}
    for k, v in rows:
        own = [nearest(v[p], books[p]) for p in range(parts)]
        codes[k] = bytes(own), sum(distance(v[p], books[p][i]) for p, i in enumerate(own))
    return codes, books


def made_up(count, width=16, seed=3):
    """Clustered vectors with copies, and components on a coarse grid so that distances tie."""
    rnd = np.random.default_rng(seed)
    rows = rnd.normal(size=(5, width))[rnd.integers(0, 5, count)] + rnd.normal(size=(count, width)) * 0.3
    rows[::3] = np.round(rows[::3] * 2) / 2
    rows[:count // 3] = rows[0]
    return rows.astype(np.float32).tolist()


def test_codes_match_plain_rounds(spark):
    vectors = list(enumerate(made_up(500)))[::-1]
    table = spark.createDataFrame(
        [(k, v, k % 3 or None, "r", 1) for k, v in [*vectors, *((900 + i, v) for i, v in enumerate(ODD))]], SCHEMA)
    found = vector_codes.encode_vectors(table.repartition(5), ["vec_id", "label"])
    codes, books = plain_codes(vectors)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found.rows.collect()} == codes
    assert found.books[16].tolist() == [[list(e) for e in book] for book in books]


def test_few_rows_repeated_keys_and_other_widths(spark):
    rows = [(7, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0]), (None, [4.0, 5.0, 6.0]), (1, [1.0] * 8), (2, []), (3, [3e38] * 8)]
    table = spark.createDataFrame([(k, v, None, None, None) for k, v in rows], SCHEMA)
    found = vector_codes.encode_vectors(table, ["vec_id"])
    assert sorted(found.books) == [0, 3, 8]
    got = [(r.vec_id, bytes(r.codes).hex(), r.error) for r in found.rows.orderBy("vec_id").collect()]
    # The second copy's entry is never nearer than the first one's, so its number is unused.
    assert got == [(None, "0202020000000000", 0), (1, "00" * 8, 0), (2, "00" * 8, 0), (3, "01" * 8, 0),
                   (7, "00" * 8, 0), (7, "00" * 8, 0)]
    empty = vector_codes.encode_vectors(table.limit(0), ["vec_id"])
    assert empty.rows.count() == 0 and empty.books == {}
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(table, ["vec_id"], entries=257)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_accounts_for_every_embedding(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.read_table(spark, data_dir, "embeddings").collect()
    usable = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, books = plain_codes([(r.vec_id, r.embedding) for r in usable])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for r in usable:
        by_label[r.label] = by_label.get(r.label, 0) + codes[r.vec_id][1]
    expected = {(r.vec_id, codes[r.vec_id][0].hex(), codes[r.vec_id][1], by_label[r.label], digest) for r in usable}
    assert {tuple(r) for r in jobs.embedding_codes(spark, data_dir).collect()} == expected
