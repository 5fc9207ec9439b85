"""Segments of users, compared with cosines worked out in plain Python."""

import math
import random
from collections import defaultdict

import pytest

from adsight.operators.segments import segment_users

SCHEMA = "user_id string, tag string, weight long"


def _scaled(tags):
    length = math.sqrt(sum(w * w for w in tags.values()))
    return {tag: w / length for tag, w in tags.items()}


def _cosine(profile, centre):
    return sum(w * centre.get(tag, 0.0) for tag, w in profile.items()) / math.sqrt(sum(w * w for w in centre.values()))


def test_users_are_in_the_segment_nearest_to_them(spark):
    rnd = random.Random(3)
    people = {}
    for i in range(400):
        liked = [f"kind{i % 5}-{j}" for j in range(6)] + ["everyone"]
        people[f"u{i}"] = {tag: rnd.randint(1, 9) for tag in rnd.sample(liked, 4)} | {f"own{i}" if i % 50 == 0 else "phone": 1}
    for i in range(100):  # many users with one profile, of different volume
        people[f"same{i}"] = {"kind0-0": i + 1, "rare": 3 * (i + 1)}
    rows = [(user, tag, w) for user, tags in people.items() for tag, w in tags.items()]
    found, centres = segment_users(spark.createDataFrame(rows, SCHEMA), 6)
    found = {r.user_id: (r.segment, r.similarity) for r in found.collect()}
    assert found.keys() == people.keys() and {s for s, _ in found.values()} == set(range(6))
    assert len({found[f"same{i}"][0] for i in range(100)}) == 1

    members = defaultdict(list)
    for user, (segment, _) in found.items():
        members[segment].append(_scaled(people[user]))
    means = {segment: {tag: sum(p.get(tag, 0.0) for p in own) / len(own) for tag in {t for p in own for t in p}}
             for segment, own in members.items()}
    stored = defaultdict(dict)
    for r in centres.collect():
        stored[r.segment][r.tag] = r.weight
    assert stored == {segment: pytest.approx(mean, abs=1e-9) for segment, mean in means.items()}
    misplaced = 0
    for user, (segment, similarity) in found.items():
        cosines = {s: _cosine(_scaled(people[user]), mean) for s, mean in means.items()}
        assert similarity == pytest.approx(cosines[segment], abs=1e-9)
        misplaced += max(cosines.values()) > cosines[segment] + 1e-6
    assert misplaced <= len(people) / 100


@pytest.mark.parametrize("kinds, used", [(0, 0), (1, 1), (3, 3), (4, 4)])
def test_few_different_profiles(spark, kinds, used):
    rows = [(f"u{i}", tag, 1 + i % kinds) for i in range(12 if kinds else 0) for tag in ("a", f"b{i % kinds}")]
    found = segment_users(spark.createDataFrame(rows, SCHEMA), 4)[0].collect()
    assert len(found) == (12 if kinds else 0) and len({r.segment for r in found}) == used
    assert all(r.similarity == pytest.approx(1.0) for r in found)
