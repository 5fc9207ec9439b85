"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most two bits.

Two fingerprints within two bits of each other have a half (32 bits) in which they differ
by one bit at most. So every distinct fingerprint is indexed under each half with each one
of its bits left open, 64 keys in all; fingerprints that share a key are compared, and
matches become edges whose connected components are the groups. Half as many bits again in
a key than exact thirds would give keep chance meetings rare in large corpora.

Equal fingerprints (copies) count as one throughout. Where more than ``FEW`` fingerprints
share a key they are not compared with each other: each is indexed under all 2,016 ways to
leave two of its 64 bits open instead, and sharing such a key is already proof. That work
grows with the number of fingerprints, never with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.links import group_centres
from adsight.operators.components import connected_components
from adsight.session import materialize

MAX_DISTANCE = 2
SHINGLE_WORDS = 3
SEED = 42
FEW = 1024

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is 1 if it is 1 in over half of the shingles' XXH64.

    A-Z count as a-z; shingles repeat as often as they occur. A text with fewer words than
    a shingle is one shingle, a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            prints = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _half_keys(prints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 keys: which half, which bit is open, the other bits."""
    half = F.when(F.col("place") < 32, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("fingerprint", 32))
    return prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")).select(
        (half.bitwiseOR(F.expr("shiftleft(1L, place % 32)")) + F.expr("shiftleft(bigint(place), 32)")).alias("key"),
        "fingerprint")


def _compare(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges between the fingerprints, sorted by key, that share a key and are close."""
    edges = [(prints[:0], prints[:0])]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for size in (2, 3, 4):  # nearly all groups; every pair at a time over all groups
        first = starts[sizes == size]
        for i in range(size):
            for j in range(i + 1, size):
                a, b = prints[first + i], prints[first + j]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE
                edges.append((a[near], b[near]))
    for start, size in zip(starts[sizes > 4], sizes[sizes > 4]):
        own = prints[start:start + size]
        near = np.bitwise_count((own[:, None] ^ own).view(np.uint64)) <= MAX_DISTANCE
        centre = group_centres(near)[0]
        edges.append((own, own[centre]))
    a, b = (np.concatenate(side) for side in zip(*edges))
    return a[a != b], b[a != b]


def _match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, edges within small groups; members of larger groups come
    out as they stream by, with a NULL partner. Holds one batch and one small group."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    crowded = None  # the key whose members are being passed on

    def table(src, dst):
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        passed = np.repeat((sizes > FEW) | (keys[starts] == crowded), sizes)
        last = keys == keys[-1]
        if passed.any():
            yield table(prints[passed], pa.nulls(int(passed.sum()), pa.int64()))
        crowded = keys[-1] if passed[-1] else None
        ready = ~passed & ~last
        yield table(*_compare(keys[ready], prints[ready]))
        keys, prints = keys[last & ~passed], prints[last & ~passed]
    if len(keys):
        yield table(*_compare(keys, prints))


def _crowded_edges(prints: DataFrame) -> DataFrame:
    """Edges among fingerprints of crowded groups: with two bits left open, equal is close."""
    pairs = F.expr("flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j -> i * 64 + j)))")
    keyed = prints.select("fingerprint", F.explode(pairs).alias("open")).withColumn(
        "rest", F.expr("fingerprint | shiftleft(1L, open div 64) | shiftleft(1L, open % 64)"))
    lowest = keyed.groupBy("open", "rest").agg(F.min("fingerprint").alias("dst"), F.count("*").alias("n"))
    return keyed.join(lowest.where("n > 1"), ["open", "rest"]).select(F.col("fingerprint").alias("src"), "dst")


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``(fingerprint, group)`` of every distinct fingerprint that is near another one;
    ``group`` is the same for all that links connect."""
    keyed = _half_keys(prints.select("fingerprint").distinct())
    found = materialize(
        keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
        .mapInArrow(_match_groups, "src long, dst long").distinct(), "simhash-links")
    crowded = found.where("dst IS NULL").select(F.col("src").alias("fingerprint"))
    edges = found.where("dst IS NOT NULL")
    if not crowded.isEmpty():
        edges = edges.unionByName(_crowded_edges(crowded))
    return connected_components(edges).select(F.col("id").alias("fingerprint"), F.col("component").alias("group"))


def hex_fingerprint(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row; ``component_id`` is the smallest
    key that links can reach, its own for a document without near-duplicates.

    NULL, empty and blank texts all have fingerprint 0 and so form one group. Repeated keys
    keep a row each. Other columns are left out. An empty table gives no rows.
    """
    prints = materialize(with_fingerprints(docs, key, text, shingle_words), "simhash-fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min(key).alias("lowest"))
    groups = link_fingerprints(prints)
    named = lowest.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    component = named.groupBy("group").agg(F.min("lowest").alias("component_id"))
    named = materialize(named.join(component, "group").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the
    smallest key stays. Rows that repeat that key all stay, as do rows with a NULL key."""
    groups = near_duplicate_groups(docs, key, text, shingle_words)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(dropped, key, "left_anti")
