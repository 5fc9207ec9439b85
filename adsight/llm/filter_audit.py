"""What document filters do to each other, in every order in which they could be applied.

Five filters are judged for each document at once, as five bits: too few words, too
repetitive, too many capitals, holding symbols, and a copy of an earlier document. All that
any order of filters removes follows from how many documents have each combination of bits,
so the documents are only counted, never filtered.

Copies are found by tries. Texts are dealt out by range, between prefixes just long enough
to tell sampled neighbours apart, so texts that share a long header are parted behind it.
Each range is sorted and inserted into a compressed trie, whose terminals hold the smallest
id of their text. A branch that the next text has left can't grow any more and is let go, so
a task holds one path of the trie, not its range. Copies that a task meets together are sent
as one text, and the documents of each, without their texts, learn what was found.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.session import materialize

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
SAMPLE_TEXTS = 5000
PREFIX_BYTES = 4096

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATIONS = bytes(range(0x80, 0xC0))  # every byte of a UTF-8 character but its first
COPY = 1 << FILTERS.index("E")


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUATIONS))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(fail << bit for bit, fail in enumerate(fails))


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two texts begin with in common."""
    low, high = 0, min(len(a), len(b))
    step = 16
    while low < high:
        middle = min(high, low + step)
        if a[low:middle] == b[low:middle]:
            low, step = middle, step * 2
        elif step == 1:
            break
        else:
            high, step = middle, max(1, (middle - low) // 2)
    return low


class TextTrie:
    """The last path of a compressed trie into which texts are inserted in order."""

    def __init__(self):
        self._text: bytes = b""
        self._path: list[tuple[int, object]] = []  # length of each text that ends on it, and its id

    def insert(self, text: bytes, key: object) -> object:
        """The id at the terminal of ``text``: ``key``, unless the text is there already."""
        shared = shared_length(self._text, text)
        while self._path and self._path[-1][0] > shared:
            self._path.pop()  # texts are in order, so nothing comes to this branch any more
        if not self._path or self._path[-1][0] < len(text):
            self._path.append((len(text), key))
        self._text = text
        return self._path[-1][1]


def range_cuts(texts: DataFrame, ranges: int) -> list[bytes]:
    """Prefixes that cut the order of texts into about equal ranges, from a sample of
    ``SAMPLE_TEXTS`` rows. A prefix reaches just beyond what two neighbours share, at most
    ``PREFIX_BYTES``; where even that doesn't part them, the same prefix is there repeatedly."""
    sample = materialize(texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=1), "audit-sample")
    size = (sample.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen, cuts = b"", 0, []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text != before and seen >= size * (len(cuts) + 1):
                    cut = text[:min(shared_length(before, text) + 1, PREFIX_BYTES)]
                    cuts += [cut] * (int(seen / size) - len(cuts))
                seen += len(text) + 1
                before = text
        yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.binary())], ["cut"])

    ordered = sample.repartition(1).sortWithinPartitions("text")
    return sorted(ordered.mapInArrow(run, "cut binary").toArrow().column(0).to_pylist())[:ranges - 1]


def range_of(text: bytes, cuts: list[bytes]) -> int:
    """The range of a text. Texts at a prefix that is there repeatedly are dealt out over all
    of its ranges by checksum, so that equal texts still meet."""
    head = text[:PREFIX_BYTES]
    first = bisect_left(cuts, head)
    return first + zlib.crc32(text) % (bisect_right(cuts, head) - first + 1)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``(id, part, fails)`` of every row of ``docs``, which has ``id``, ``part`` and ``text``
    (binary): the filters that it fails, as bits."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = range_cuts(docs.select("text"), ranges)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text of a batch, with its documents."""
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            members: dict[bytes, list[dict]] = {}
            for key, part, text in zip(*(column.to_pylist() for column in batch.columns)):
                members.setdefault(text, []).append({"id": key, "part": part})
            smallest = [min((m["id"] for m in own if m["id"] is not None), default=None) for own in members.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(number, number + len(members)), pa.int64()),
                pa.array([range_of(text, cuts) for text in members], pa.int32()), pa.array(members, pa.binary()),
                pa.array(map(failed_filters, members), pa.int32()), pa.array(smallest, batch.column(0).type),
                pa.array(members.values(), pa.list_(pa.struct([("id", batch.column(0).type), ("part", pa.string())])))],
                ["group", "range", "text", "fails", "smallest", "members"])
            number += len(members)

    def find_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            texts, keys = (batch.column(i).to_pylist() for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(map(trie.insert, texts, keys), batch.column(1).type)], ["group", "first"])

    kind = docs.schema["id"].dataType.simpleString()
    groups = materialize(docs.select("id", "part", "text").mapInArrow(
        judge, f"group long, range int, text binary, fails int, smallest {kind}, members array<struct<id:{kind},part:string>>"),
        "audit-texts")
    texts = groups.where("smallest IS NOT NULL").select("range", "text", "smallest", "group")
    first = texts.repartitionById(ranges, "range").drop("range").sortWithinPartitions("text", "smallest").mapInArrow(
        find_first, f"group long, first {kind}")
    members = groups.select("group", "fails", "members").join(first, "group", "left").select(
        "fails", "first", F.explode("members").alias("of"))
    copy = F.when(F.col("of.id") > F.col("first"), F.lit(COPY)).otherwise(0)
    return members.select("of.id", "of.part", F.col("fails").bitwiseOR(copy).alias("fails"))


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley)``: a row for each part, each of the 120 orders of the five filters
    and each of their steps.

    A document fails A with fewer than 200 words, B if under half of its words are distinct,
    C if over 2% of its characters are A-Z, D if it holds any of ``#$%&*|``, and E if a
    document with a smaller key, anywhere, has the same text. ``removed`` are the part's
    documents that reach the step and fail its filter, ``kept`` those that pass it,
    ``redundant`` those that fail it but were removed before, ``unique_fails`` those that
    fail nothing else; ``good_lost`` and ``toxic_lost`` are the removed ones with such a
    label. ``shapley`` is what the filter removes in all 120 orders together.

    NULL texts count as empty, and NULL parts as the empty string. Rows with the same key
    are documents of their own, but not copies of each other; a NULL key is neither smaller
    nor larger than any, and has no label. Of repeated labels one is enough. Other columns are ignored, and an
    empty table gives no rows.
    """
    marks = labels.groupBy(F.col(key).alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    judged = judge_documents(rows).join(marks, F.col("id") == F.col("labelled"), "left")
    fails = judged.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    fails = fails.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("all"))  # 32 at most

    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    bit = f"shiftleft(1, instr('{FILTERS}', substring(filter_order, {{}}, 1)) - 1)"
    steps = (fails.select("part", "all", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("own", F.expr(bit.format("step")))
             .withColumn("earlier", F.expr(f"aggregate(sequence(1, step), 0, (bits, i) -> bits | {bit.format('i')}) & ~own")))
    total = lambda where, what="n": F.expr(
        f"aggregate(filter(all, f -> {where}), 0L, (total, f) -> total + f.{what})")
    removed = "f.fails & own != 0 AND f.fails & earlier = 0"
    return steps.select(
        "part", "filter_order", "step", total("f.fails & (own | earlier) = 0").alias("kept"), total(removed).alias("removed"),
        total("f.fails & own != 0 AND f.fails & earlier != 0").alias("redundant"), total("f.fails = own").alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        F.expr("aggregate(filter(all, f -> f.fails & own != 0), 0L, (total, f) -> "
               "total + f.n * 120 div bit_count(f.fails))").alias("shapley"))
