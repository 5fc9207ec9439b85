"""Passages of benchmark items inside documents, as a prefix-filtered join of shingle sets.

An item is cut into windows of ``WINDOW_WORDS`` words, and a window into shingles of
``SHINGLE_WORDS``. A document holds a window only if it holds all of its shingles, so it is
enough to look where it has the window's rarest one, the rarest in the documents. From there
the window's place follows; it must lie inside the document, and all of its shingles must
stand there in a row. Words and shingles are numbered by the words themselves, not by
hashes, so what is found is equal.

The documents are read once: what is written of each are the places where it has a shingle
of any item, which are few. Their counts give the order by rarity, and windows are looked up
in them. The items are taken in blocks of a fixed size, each held by every task, so a large
collection of benchmarks takes more passes and not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_CHARACTERS = 8 * 2 ** 20
TEXTS_AT_ONCE = 512

# Lower-case letters, digits and all bytes of non-ASCII characters stay; A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_BASE = 0x9E3779B97F4A7C15


def benchmark_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z."""
    return text.translate(_WORD_BYTES).split()


def _numbered(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, 0 for other words and once after each text; and the
    number of words of each."""
    words = [benchmark_words(text or b"") for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for own in words:
        own.append(b"")
    flat = map(numbers.get, chain.from_iterable(words), repeat(0))
    return np.fromiter(flat, dtype=np.int32, count=int(counts.sum()) + len(words)), counts


def _runs(numbers: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of the ``length`` numbers from each position on."""
    hashes = np.zeros(max(0, len(numbers) - length + 1), dtype=np.uint64)
    for i in range(length):
        hashes = (hashes + numbers[i:i + len(hashes)].astype(np.uint64)) * np.uint64(base)
    return hashes


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``counts`` places from ``starts`` on: which run, and every place."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, starts[run] + np.arange(len(run)) - (np.cumsum(counts) - counts)[run]


@dataclass(frozen=True)
class ShingleTable:
    """Shingles of one length: numbers by hash, and a table that tells most others apart."""

    length: int
    base: int
    hashes: np.ndarray
    numbers: np.ndarray
    known: np.ndarray

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where a shingle has the hash of a known one, and the number of that."""
        hashes = _runs(words, self.length, self.base)
        shift = np.uint64(64 - int(len(self.known)).bit_length() + 1)
        places = np.flatnonzero(self.known[(hashes >> shift).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        equal = self.hashes[at] == hashes[places]
        return places[equal], self.numbers[at[equal]]


class ItemIndex:
    """The distinct windows of a block of items, and their shingles."""

    def __init__(self, texts: list[bytes]):
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
        for text in texts:
            for word in benchmark_words(text):
                numbers[word]
        self.numbers = dict(numbers)
        words, counts = _numbered(texts, self.numbers)
        words = np.concatenate([words, np.zeros(WINDOW_WORDS, np.int32)])
        windows = np.where(counts > 0, np.maximum(counts - WINDOW_WORDS, 0) + 1, 0)
        text, places = _expand(np.cumsum(counts + 1) - counts - 1, windows)
        # A short item is one window, filled up with the 0 after it.
        rows = words[places[:, None] + np.arange(WINDOW_WORDS)]
        rows[np.cumsum(rows == 0, axis=1) > 0] = 0
        self.windows, of_window = np.unique(rows, axis=0, return_inverse=True)
        held = np.unique(np.stack([of_window.ravel(), text]), axis=1)
        self.texts = held[1]
        self.text_starts = np.searchsorted(held[0], np.arange(len(self.windows) + 1))
        self.lengths = (self.windows > 0).sum(axis=1)

        steps = WINDOW_WORDS - SHINGLE_WORDS + 1
        every = np.stack([self.windows[:, i:i + SHINGLE_WORDS] for i in range(steps)], axis=1)
        there = self.lengths[:, None] >= np.arange(steps) + np.minimum(self.lengths, SHINGLE_WORDS)[:, None]
        self.shingles, of_shingle = np.unique(every[there], axis=0, return_inverse=True)
        self.window_shingles = np.full(there.shape, -1)
        self.window_shingles[there] = of_shingle.ravel()
        self.tables = [self._table(length) for length in np.unique((self.shingles > 0).sum(axis=1)).tolist()]

    def _table(self, length: int) -> ShingleTable:
        numbers = np.flatnonzero((self.shingles > 0).sum(axis=1) == length)
        every, base = self.shingles[numbers, :length].ravel(), _BASE
        while len(np.unique(hashes := _runs(every, length, base)[::length])) < len(numbers):
            base += 2  # until no two shingles have the same hash
        order = np.argsort(hashes)
        bits = int(16 * len(numbers)).bit_length()
        known = np.zeros(1 << bits, dtype=bool)
        known[(hashes >> np.uint64(64 - bits)).astype(np.int64)] = True
        return ShingleTable(length, base, hashes[order], numbers[order], known)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where numbered words hold a shingle of the items, and its number; by
        length of the shingle, then by place."""
        found = []
        for table in self.tables:
            places, numbers = table.candidates(words)
            equal = np.ones(len(places), dtype=bool)
            for i in range(table.length):
                equal &= words[places + i] == self.shingles[numbers, i]
            found.append((places[equal], numbers[equal]))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


class RarestShingles:
    """The windows of an index by their rarest shingle, to look them up in documents."""

    def __init__(self, index: ItemIndex, counts: np.ndarray):
        self.windows, self.lengths = index.window_shingles, index.lengths
        often = np.where(self.windows >= 0, counts[self.windows], np.iinfo(np.int64).max)
        self.step = often.argmin(axis=1)
        rarest = self.windows[np.arange(len(self.windows)), self.step]
        self.order = np.argsort(rarest, kind="stable")
        self.starts = np.searchsorted(rarest[self.order], np.arange(len(counts) + 1))

    def match(self, places: np.ndarray, shingles: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, place)`` of every window that stands in documents whose shingles are at
        ``places``, and which reach from ``first`` to ``end``."""
        at, entry = _expand(self.starts[shingles], self.starts[shingles + 1] - self.starts[shingles])
        window = self.order[entry]
        begin = places[at] - self.step[window]
        inside = (begin >= first[at]) & (begin + self.lengths[window] <= end[at])
        at, window, begin = at[inside], window[inside], begin[inside]
        whole = np.ones(len(at), dtype=bool)
        for i in range(self.windows.shape[1]):
            row = np.clip(at - self.step[window] + i, 0, max(0, len(places) - 1))
            whole &= (self.windows[window, i] < 0) | (shingles[row] == self.windows[window, i]) & (places[row] == begin + i)
        return window[whole], begin[whole]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values.astype(np.int32)))


def _shingles_of(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """``(key, text_id, n_words, places, shingles)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                words, counts = _numbered(some.column(2).to_pylist(), index.numbers)
                places, shingles = index.find(words)
                ends = np.cumsum(counts + 1)
                owner = np.searchsorted(ends, places, side="right")
                order = np.argsort(owner, kind="stable")
                held = np.bincount(owner, minlength=len(counts))
                yield pa.RecordBatch.from_arrays([
                    some.column(0), some.column(1), pa.array(counts),
                    _lists((places - (ends - counts - 1)[owner])[order], held), _lists(shingles[order], held)],
                    ["key", "text_id", "n_words", "places", "shingles"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, text_id binary, n_words long, places array<int>, shingles array<int>")


def _shingle_counts(found: DataFrame, shingles: int) -> np.ndarray:
    """How often the documents hold each shingle of a block of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shingles, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=shingles)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["shingle", "n"])

    sums = found.select("shingles").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shingles, dtype=np.int64)
    counts[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return counts


def _matches(found: DataFrame, index: ItemIndex, rarest: RarestShingles, ids: list[list], id_type: pa.DataType, of_id: str) -> DataFrame:
    """``(key, text_id, n_words, hits, items)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                n_words = some.column(2).to_numpy()
                ends = np.cumsum(n_words + 1) - 1
                held = np.diff(some.column(3).offsets.to_numpy())
                owner = np.repeat(np.arange(len(held)), held)
                places = some.column(3).flatten().to_numpy() + (ends - n_words)[owner]
                windows, begins = rarest.match(places, some.column(4).flatten().to_numpy(), (ends - n_words)[owner], ends[owner])
                change = np.zeros(int(ends[-1]) + 2, dtype=np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, begins + index.lengths[windows], -1)
                hits = np.flatnonzero(np.cumsum(change))
                of_hit = np.searchsorted(ends, hits)
                items: list[set] = [set() for _ in range(some.num_rows)]
                pairs = np.unique(np.stack([np.searchsorted(ends, begins), windows]), axis=1)
                which, entry = _expand(index.text_starts[pairs[1]], index.text_starts[pairs[1] + 1] - index.text_starts[pairs[1]])
                for doc, text in np.unique(np.stack([pairs[0][which], index.texts[entry]]), axis=1).T.tolist():
                    items[doc].update(ids[text])
                yield pa.RecordBatch.from_arrays([
                    *some.columns[:3], _lists(hits - (ends - n_words)[of_hit], np.bincount(of_hit, minlength=some.num_rows)),
                    pa.array([sorted(own) for own in items], pa.list_(id_type))], ["key", "text_id", "n_words", "hits", "items"])

    kind = found.schema["key"].dataType.simpleString()
    return found.mapInArrow(run, f"key {kind}, text_id binary, n_words long, hits array<int>, items array<{of_id}>")


def benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``(key, n_words, hits, items)`` of every row of ``docs``.

    ``hits`` numbers, from 0, the words that stand in a window of ``WINDOW_WORDS`` successive
    words of an item, and ``items`` lists the items with such a window. An item with fewer
    words is one window. Words are runs of ASCII letters in either case, digits and non-ASCII
    characters. NULL and empty texts have no words. Repeated rows are looked at each; an item
    with a NULL id marks words but isn't listed. Other columns are left out, and empty tables
    are fine on either side.
    """
    texts = materialize(items.where(F.length(item_text) > 0).groupBy(F.col(item_text).cast("binary").alias("text"))
                        .agg(F.collect_set(item).alias("ids")), "benchmark-items")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_characters))
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("text_id")
                       if blocks > 1 else F.lit(None).cast("binary").alias("text_id"), F.col(text).cast("binary").alias("text"))
    found = []
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()  # of about block_characters
        index = ItemIndex(own.column(0).to_pylist())
        held = materialize(_shingles_of(rows, index), "benchmark-shingles")
        rarest = RarestShingles(index, _shingle_counts(held, len(index.shingles)))
        found.append(_matches(held, index, rarest, own.column(1).to_pylist(), own.schema.field(1).type.value_type,
                              items.schema[item].dataType.simpleString()))
    if blocks == 1:
        return found[0].select(F.col("key").alias(key), "n_words", "hits", "items")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    union = lambda lists: F.sort_array(F.array_distinct(F.flatten(F.collect_set(lists))))
    return every.groupBy("key", "text_id", "n_words").agg(
        union("hits").alias("hits"), union("items").alias("items"), (F.count("*") / blocks).cast("int").alias("rows")
    ).select(F.col("key").alias(key), "n_words", "hits", "items", F.explode(F.sequence(F.lit(1), "rows")).alias("row")).drop("row")
