"""Passages that repeat across documents, by sorting a sparse array of their suffixes.

A suffix is a document from some word on. Of the 16 suffixes that begin in the first words of
a window of ``MIN_WORDS`` words only one is kept, the one whose next eight words have the
smallest hash. The choice depends on the words alone, so a passage that stands in two
documents keeps the same suffixes in both, and successive windows mostly share one.

The suffixes are sorted by their first ``PREFIX_WORDS`` words. Those that agree in them may
still differ in the up to 15 words by which a window reaches further to the left or right.
Each kept suffix carries the hashes of the windows around it, which extend it both ways.
Sorted by them, the suffixes of a shared window are neighbours, and a look at the neighbours
from the two smallest documents tells which windows are shared.

Most prefixes stand in one document or a few, and the task that has them compares them. A
prefix in very many places, or at the edge of a task's range, spreads over tasks. Its suffixes
are kept in pieces, and each piece tells only the two smallest documents of each different window
in it, which are few where documents are copies. From these the two smallest of all pieces
follow, and with them each piece finds what its own suffixes share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.session import materialize

MIN_WORDS = 50
CHOICE = 16
CHOICE_WORDS = 8
PREFIX_WORDS = MIN_WORDS - CHOICE + 1
GROUP_ROWS = 50_000  # more rows with the same prefix are compared across tasks
PIECE_ROWS = 500
BASE = 0x9E3779B97F4A7C15
PARTS = "prefix long, doc long, start int, windows binary"
SPAN = "doc long, start long, end long, partner long"
FOUND = f"{SPAN}, piece long, window long, prefix long, windows binary"


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on: a polynomial modulo 2**64."""
    if length == 1:
        return words
    half = length // 2
    shorter = _run_hashes(words, half)
    runs = shorter[:-half] * np.uint64(pow(BASE, half, 2 ** 64)) + shorter[half:]
    return runs if length % 2 == 0 else runs[:-1] * np.uint64(BASE) + words[length - 1:]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE)


def window_parts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The parts that the windows of a text choose: their hashes, the first window of each
    and how many there are; and 32 bits of hash for every window of the text."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), dtype=np.uint64)
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    prefixes = _run_hashes(words, PREFIX_WORDS)
    order = _mixed(_run_hashes(words, CHOICE_WORDS)[:len(prefixes)])
    choices = np.lib.stride_tricks.sliding_window_view(order, CHOICE)
    places = choices.argmin(axis=1) + np.arange(len(choices))
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    windows = (_mixed(_run_hashes(words, MIN_WORDS)) >> np.uint64(32)).astype(np.uint32)
    return prefixes[places[starts]].view(np.int64), starts, np.diff(np.r_[starts, len(places)]), windows


def _partners(windows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places sorted by window and document: the smallest other document with the window,
    or the own one, and whether the place is the first of the two smallest documents."""
    new_window = np.r_[True, windows[1:] != windows[:-1]][:len(windows)]
    new_doc = np.r_[True, docs[1:] != docs[:-1]][:len(docs)] & ~new_window
    run = np.cumsum(new_window) - 1
    others = np.flatnonzero(new_doc)
    shared, first = np.unique(run[others], return_index=True)
    smallest = docs[new_window]
    second = smallest.copy()
    second[shared] = docs[others[first]]
    leads = new_window.copy()
    leads[others[first]] = True
    return np.where(docs == smallest[run], second[run], smallest[run]), leads


def _windows(prefix: np.ndarray, starts: np.ndarray, data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows around suffixes: the row of each one's suffix, its first word and its hash."""
    counts = np.fromiter(map(len, data), np.int64, len(data)) // 4
    row = np.repeat(np.arange(len(data)), counts)
    at = starts[row].astype(np.int64) + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, at, _mixed(prefix.view(np.uint64)[row] + np.frombuffer(b"".join(data), "<u4")).view(np.int64)


def _joined(docs: np.ndarray, at: np.ndarray, partners: np.ndarray) -> dict[str, np.ndarray]:
    """A span for each stretch of shared windows, which are those whose partner is another document.
    Suffixes whose windows overlap or touch have one together: a run of one word begins a suffix at each."""
    found = np.flatnonzero(partners != docs)
    found = found[np.lexsort((at[found], docs[found]))]
    docs, at, partners = docs[found], at[found], partners[found]
    apart = (docs[1:] != docs[:-1]) | (at[1:] > at[:-1] + MIN_WORDS)
    heads = np.flatnonzero(np.r_[True, apart][:len(found)])
    ends = np.r_[heads[1:], len(found)][:len(heads)] - 1
    partner = np.minimum.reduceat(partners, heads) if len(heads) else partners
    return {"doc": docs[heads], "start": at[heads], "end": at[ends] + MIN_WORDS, "partner": partner}


def _table(columns: dict[str, object], length: int) -> pa.RecordBatch:
    kinds = {name: pa.binary() if kind == "binary" else pa.int64() for name, kind in map(str.split, FOUND.split(", "))}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(length, kind)
                                       for name, kind in kinds.items()], list(kinds))


def _spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """What suffixes sorted by prefix and document share, if they are all there are with their prefixes."""
    prefix, docs, starts = (rows.column(i).to_numpy() for i in range(3))
    if len(prefix):  # most prefixes stand in one document only
        heads = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
        sizes = np.diff(np.r_[heads, len(prefix)])
        kept = np.flatnonzero(np.repeat(docs[heads] != docs[heads + sizes - 1], sizes))
        rows, prefix, docs, starts = rows.take(pa.array(kept)), prefix[kept], docs[kept], starts[kept]
    row, at, hashes = _windows(prefix, starts, rows.column(3).to_pylist())
    docs = docs[row]
    order = np.lexsort((docs, hashes))
    partners = np.empty_like(docs)
    partners[order], _ = _partners(hashes[order], docs[order])
    spans = _joined(docs, at, partners)
    return _table(spans, len(spans["doc"]))


def _pieces(rows: pa.RecordBatch, numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose prefixes other tasks may have too, as they are, and the two smallest documents
    of each window in a piece of them."""
    for i in range(0, rows.num_rows, PIECE_ROWS):
        some, piece = rows.slice(i, PIECE_ROWS), next(numbers)
        prefix, docs, starts = (some.column(i).to_numpy() for i in range(3))
        row, _, hashes = _windows(prefix, starts, some.column(3).to_pylist())
        order = np.lexsort((docs[row], hashes))
        first = order[_partners(hashes[order], docs[row][order])[1]]
        yield _table({"doc": docs[row][first], "piece": np.full(len(first), piece), "window": hashes[first]}, len(first))
        yield _table({"doc": docs, "start": starts, "piece": np.full(len(docs), piece), "prefix": prefix,
                      "windows": some.column(3)}, len(docs))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans from a range of sorted suffixes, and pieces of those to be compared across tasks."""
    context = TaskContext.get()
    numbers = count(context.partitionId() << 32 if context else 0)
    held = spread = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        prefix = rows.column(0).to_numpy()
        if spread is None:
            spread = prefix[0]  # it may have begun in the range before
        begin = int(np.searchsorted(prefix, spread, "right"))
        last = max(begin, int(np.searchsorted(prefix, prefix[-1])))
        yield from _pieces(rows.slice(0, begin), numbers)
        yield _spans(rows.slice(begin, last - begin))
        held = rows.slice(last)
        if held.num_rows > GROUP_ROWS:
            spread = prefix[-1]
    if held is not None:
        yield from _pieces(held, numbers)  # it may go on in the next range


def _settle_piece(suffixes: pa.Table, shared: pa.Table) -> pa.Table:
    """Spans from a piece's ``(doc, start, prefix, windows)``, by the two smallest documents of all
    shared windows in it: ``(window, first, second)``."""
    docs, starts, prefix = (suffixes[name].to_numpy() for name in ("doc", "start", "prefix"))
    row, at, hashes = _windows(prefix, starts, suffixes["windows"].to_pylist())
    docs = docs[row]
    partners = docs.copy()
    if shared.num_rows:
        shared = shared.sort_by("window")
        windows, first, second = (shared[name].to_numpy() for name in ("window", "first", "second"))
        place = np.minimum(np.searchsorted(windows, hashes), len(windows) - 1)
        partners = np.where(windows[place] != hashes, docs, np.where(first[place] == docs, second[place], first[place]))
    return pa.table(_joined(docs, at, partners))


def _settle(found: DataFrame) -> DataFrame:
    """Spans of the suffixes left in pieces. A window has two rows a piece at most."""
    holders = found.where("window IS NOT NULL").groupBy("window").agg(
        F.array_sort(F.collect_set("doc")).alias("docs"), F.collect_set("piece").alias("pieces"))
    shared = holders.where("size(docs) > 1").select(
        F.explode("pieces").alias("piece"), "window", F.col("docs")[0].alias("first"), F.col("docs")[1].alias("second"))
    suffixes = found.where("prefix IS NOT NULL").select("piece", "doc", "start", "prefix", "windows")
    return suffixes.groupBy("piece").cogroup(shared.groupBy("piece")).applyInArrow(_settle_piece, SPAN)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, start, end, partner)``: each maximal stretch of words of a document that is
    covered by passages of at least ``MIN_WORDS`` words standing in other documents too.

    ``start`` and ``end`` number the document's words from 0, the end exclusive; ``partner``
    is the smallest key among the other documents that hold such a passage of it. Words are compared as they are,
    the white space between them isn't. Documents without such a passage have no row, nor
    have NULL and short texts. Keys are longs, and rows with the same key are one document:
    what only they share isn't reported. Rows with a NULL key and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                found = [window_parts(t or b"") for t in some.column(1).to_pylist()]
                prefixes, starts, counts, windows = (np.concatenate(part) for part in zip(*found))
                owners = np.repeat(some.column(0).to_numpy(), [len(p) for p, _, _, _ in found])
                ends = np.cumsum(np.r_[0, 4 * counts]).astype(np.int32)
                windows = pa.Array.from_buffers(
                    pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(windows.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(prefixes), pa.array(owners), pa.array(starts.astype(np.int32)), windows],
                    ["prefix", "doc", "start", "windows"])

    order = ["prefix", "doc", "start"]
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("binary"))
    found = materialize(rows.mapInArrow(run, PARTS).repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_compare, FOUND), "repeated-passages")
    spans = found.where("piece IS NULL").select("doc", "start", "end", "partner").unionByName(_settle(found))
    earlier = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    spans = spans.withColumn("passage", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("doc", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("partner").alias("partner")
    ).select(F.col("doc").alias(key), "start", "end", "partner")
