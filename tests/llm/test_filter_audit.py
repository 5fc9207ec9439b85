"""Filter audits against applying the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from adsight.llm import filter_audit, jobs


def failures(docs):
    """The letters of the filters that each ``(key, text, source)`` fails."""
    smallest = {}
    for key, text, _ in docs:
        if key is not None:
            smallest[text or ""] = min(key, smallest.get(text or "", key))
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": key is not None and smallest[text] < key}
        yield "".join(letter for letter, failed in fails.items() if failed)


def plain_audit(docs, labels):
    good, toxic = ({k for k, *marks in labels if k is not None and marks[i] == 1} for i in (0, 1))
    parts = {}
    for (key, _, source), fails in zip(docs, failures(docs)):
        parts.setdefault(source or "", Counter())[fails, key in good, key in toxic] += 1
    rows = []
    for part, counts in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = Counter(counts)
            for step, letter in enumerate(order, 1):
                out = {k: n for k, n in left.items() if letter in k[0]}
                gone = sum(n for k, n in counts.items() if letter in k[0]) - sum(out.values())
                left -= Counter(out)
                removed_by[letter] += sum(out.values())
                rows.append([part, "".join(order), step, sum(left.values()), sum(out.values()), gone,
                             sum(n for k, n in counts.items() if k[0] == letter),
                             sum(n for k, n in out.items() if k[1]), sum(n for k, n in out.items() if k[2])])
        for row in rows[-600:]:
            row.append(removed_by[row[1][row[2] - 1]])
    return sorted(map(tuple, rows))


def made_up(seed=2):
    rnd = random.Random(seed)
    header = "Header of many documents, which tells none apart. " * 100
    texts = [" ".join(rnd.choice(["a", "b", "Cc", "é"]) + str(rnd.randrange(rnd.choice([40, 4000]))) for _ in range(rnd.choice([5, 250])))
             for _ in range(80)]
    texts += [header + str(i) for i in range(80)] + ["", None, "#", "x" * 100_000, "x" * 100_000 + "y", "\x00", "\x00\x00", header]
    docs = [(i, rnd.choice(texts), rnd.choice(["s", "t", None, ""])) for i in range(500)]
    docs += [(7, texts[0], "s"), (7, texts[0], "t"), (8, texts[1], "s"), (None, texts[0], "s"), (None, None, "rare")]
    docs += [(1000 + i, texts[3], "s") for i in range(400)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 600, 2)] + [(2, 1, 0), (2, 0, 1), (None, 1, 1)]
    return docs, labels


def test_audit_matches_applying_every_order(spark):
    docs, labels = made_up()
    table = spark.createDataFrame([(*d, True, 1) for d in docs], "doc_id long, text string, source string, good boolean, range int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table.repartition(6), marks)
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(table, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_texts_with_a_long_common_header_are_parted(spark):
    texts = [b"h" * 3000 + bytes([a, b]) for a in range(65, 90) for b in range(65, 90)] + [b"g" * 5000 + str(i).encode() for i in range(600)]
    cuts = filter_audit.range_cuts(spark.createDataFrame([(t,) for t in texts], "text binary"), 8)
    assert cuts == sorted(cuts) and max(map(len, cuts)) <= filter_audit.PREFIX_BYTES
    in_range = Counter(filter_audit.range_of(t, cuts) for t in texts)
    assert len(in_range) == 8 and max(in_range.values()) < len(texts) / 3


def test_shared_length():
    rnd = random.Random(1)
    for _ in range(2000):
        a = bytes(rnd.choices(b"ab", [20, 1], k=rnd.randrange(80)))
        b = a[:rnd.randrange(len(a) + 1)] + bytes(rnd.choices(b"ab", k=rnd.randrange(9)))
        expected = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert filter_audit.shared_length(a, b) == expected


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_audits_every_source(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = jobs.read_table(spark, data_dir, "documents").select("doc_id", "text", "source").collect()
    labels = jobs.read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic").collect()
    assert sorted(map(tuple, jobs.filter_interactions(spark, data_dir).collect())) == plain_audit(docs, labels)
