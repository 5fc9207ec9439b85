"""Near-duplicate embeddings by product quantisation.

A coarse quantiser sorts vectors into inverted lists, and the difference to the list's
centre is stored as one small code per group of four dimensions. A vector looks for
near-duplicates in the lists around it: sums of table entries estimate its cosine to
everything there, and what could reach the threshold is checked with the exact cosine.
Each stored vector carries the error of its code, which bounds the estimate's error, so
the estimate never loses a pair. Only the choice of lists can, see ``_probes``.

The quantiser is fitted on a bounded sample; the index holds every vector. Equal vectors
are one entry with a count. The index is stored in blocks of neighbouring lists, and every two
blocks meet once, read from where they are stored: no vector is copied to the lists it looks
into, so the room taken grows with the number of vectors only. A pair of blocks reports each
vector's number of links and one edge to its group's centre instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.links import group_centres
from adsight.llm.vectors import finite_vectors
from adsight.operators.components import connected_components
from adsight.session import materialize

MIN_COSINE = 0.9
SAMPLE_ROWS = 20_000
PART_DIMENSIONS = 4
PART_CODES = 64
BLOCK_ROWS = 2048
PROBE_DEVIATIONS = 4.0
# More than single precision can change an estimated cosine by.
ROUNDING = 1e-4


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


def _k_means(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _units(matrix: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled by their largest value first, so no square overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    centres: np.ndarray  # lists x dimensions
    parts: tuple[np.ndarray, ...]  # for each group of dimensions, its codes' values

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(list, codes, length of the code's error)`` of each vector."""
        lists = _nearest(units, self.centres)
        rest = units - self.centres[lists]
        codes = np.empty((len(units), len(self.parts)), dtype=np.uint8)
        squares = np.zeros(len(units))
        for i, part in enumerate(self.parts):
            own = rest[:, i * PART_DIMENSIONS:(i + 1) * PART_DIMENSIONS]
            codes[:, i] = _nearest(own, part)
            squares += ((own - part[codes[:, i]]) ** 2).sum(axis=1)
        return lists, codes, np.sqrt(squares)

    def estimate(self, units: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Estimated cosines of the entries of one list (rows) to vectors (columns), by table
        lookup in single precision."""
        across = np.ascontiguousarray(units.T, dtype=np.float32)
        total = np.repeat((self.centres[number].astype(np.float32) @ across)[None], len(codes), axis=0)
        for i, part in enumerate(self.parts):
            table = part.astype(np.float32) @ across[i * PART_DIMENSIONS:(i + 1) * PART_DIMENSIONS]
            total += table[codes[:, i]]
        return total


def _probes(units: np.ndarray, quantiser: Quantiser, lists: np.ndarray, others: np.ndarray, min_cosine: float) -> np.ndarray:
    """For each vector and each of the ``others`` lists, whether it seeks near-duplicates there.

    A near-duplicate lies within a known distance r. It falls into another list if it is
    displaced past the plane midway between the two centres. Along any one of d dimensions
    a displacement of r measures r / sqrt(d) on average, and lists more than
    ``PROBE_DEVIATIONS`` times that away are left out. Of two lists that reach each other
    only one side seeks, by a rule that gives every list its share.
    """
    own, centres = quantiser.centres[lists], quantiser.centres[others]
    reach = PROBE_DEVIATIONS * math.sqrt((2 - 2 * min_cosine) / units.shape[1])
    squares, own_squares = (centres * centres).sum(axis=1), (own * own).sum(axis=1)[:, None]
    gap = squares / 2 - units @ centres.T - (own_squares / 2 - (units * own).sum(axis=1)[:, None])
    apart = np.sqrt(np.maximum(squares + own_squares - 2 * own @ centres.T, 0))
    home = lists[:, None]
    return (home == others) | (gap <= reach * apart) & (((home + others) % 2 == 1) == (others < home))


def fit_quantiser(vectors: DataFrame, rows: int, key: str, vector: str, sample_rows: int = SAMPLE_ROWS) -> Quantiser | None:
    """A quantiser for about ``rows`` vectors from the ``sample_rows`` with the smallest
    hashed keys; its width is the most common one there. None without usable vectors."""
    sample = vectors.orderBy(F.xxhash64(key), key).limit(sample_rows).select(vector).toArrow()
    usable = [m for _, m in finite_vectors(sample.column(0).combine_chunks())] if sample.num_rows else []
    usable = [m[m.any(axis=1)] for m in usable]
    if not any(map(len, usable)):
        return None
    units = _units(max(usable, key=len))
    centres = _k_means(units, min(math.ceil(math.sqrt(rows)), math.ceil(len(units) / 8)))
    rest = units - centres[_nearest(units, centres)]
    return Quantiser(centres, tuple(_k_means(np.ascontiguousarray(rest[:, i:i + PART_DIMENSIONS]), PART_CODES)
                                    for i in range(0, units.shape[1], PART_DIMENSIONS)))


def _index(entries: DataFrame, quantiser: Quantiser) -> DataFrame:
    width, kind = quantiser.centres.shape[1], _value_type(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in finite_vectors(batch.column(2)):
                rows, matrix = rows[matrix.any(axis=1)], matrix[matrix.any(axis=1)]
                if not len(rows) or matrix.shape[1] != width:
                    continue
                lists, codes, errors = quantiser.encode(_units(matrix))
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_pydict({
                    "entry": taken.column(0), "copies": taken.column(1), "list": lists, "error": errors,
                    "codes": [c.tobytes() for c in codes], "values": [v.tobytes() for v in matrix.astype(kind)]})

    return entries.mapInArrow(run, "entry long, copies long, list long, error double, codes binary, values binary")


def _value_type(entries: DataFrame) -> str:
    """The smallest type that holds the vectors' values as they are."""
    return "<f4" if entries.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"


def _blocks(index: DataFrame) -> DataFrame:
    """The index in order of its lists, ``BLOCK_ROWS`` entries to a row, each column as bytes."""
    names = index.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(i, BLOCK_ROWS)
                numbers = [some.column(c).to_numpy().tobytes() for c in range(4)]
                parts = [b"".join(some.column(c).to_pylist()) for c in (4, 5)]
                yield pa.RecordBatch.from_pydict({name: [held] for name, held in zip(names, numbers + parts)})

    ordered = index.repartitionByRange("list", "entry").sortWithinPartitions("list", "entry")
    return ordered.mapInArrow(run, ", ".join(f"{name} binary" for name in names)).select(
        F.monotonically_increasing_id().alias("block"), F.struct(*names).alias("held"))


class Block:
    """Entries of the index in order of their lists."""

    def __init__(self, held: dict[str, bytes], kind: str):
        self.entries, self.copies, self.lists = (np.frombuffer(held[c], np.int64) for c in ("entry", "copies", "list"))
        self.errors = np.frombuffer(held["error"])
        self.codes = np.frombuffer(held["codes"], np.uint8).reshape(len(self.entries), -1)
        self.units = _units(np.frombuffer(held["values"], kind).reshape(len(self.entries), -1).astype(np.float64))

    def seek(self, others: Block, quantiser: Quantiser, min_cosine: float) -> np.ndarray:
        """Which of the ``others`` (columns) each entry finds in the lists that it looks into."""
        found = np.zeros((len(self.entries), len(others.entries)), dtype=bool)
        begins = np.flatnonzero(np.r_[True, np.diff(others.lists) != 0])
        ends = np.r_[begins[1:], len(others.lists)]
        probes = _probes(self.units, quantiser, self.lists, others.lists[begins], min_cosine)
        for begin, end, asks in zip(begins, ends, probes.T):
            seekers = np.flatnonzero(asks)
            if not len(seekers):
                continue
            least = min_cosine - others.errors[begin:end] - ROUNDING
            close = quantiser.estimate(self.units[seekers], int(others.lists[begin]), others.codes[begin:end]) >= least[:, None]
            right, left = np.nonzero(close)
            left, right = seekers[left], right + begin
            for i in range(0, len(left), 65536):
                a, b = left[i:i + 65536], right[i:i + 65536]
                found[a, b] = np.einsum("ij,ij->i", self.units[a], others.units[b]) >= min_cosine
        return found


def link_entries(blocks: DataFrame, quantiser: Quantiser, min_cosine: float, kind: str) -> DataFrame:
    """``(entry, links, centre)``: how many vectors an entry links to in one pair of blocks, and an
    entry that links connect it to."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (Block(batch.column(c)[i].as_py(), kind) for c in (1, 3))
                same = batch.column(0)[i] == batch.column(2)[i]
                near = left.seek(right, quantiser, min_cosine)
                near |= (near if same else right.seek(left, quantiser, min_cosine)).T
                if same:
                    np.fill_diagonal(near, False)
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                near = near[np.ix_(rows, columns)]
                links, met_links = near @ right.copies[columns], left.copies[rows] @ near
                if same:  # links were counted from both ends, and both ends are the same entries
                    np.fill_diagonal(near, True)
                    met_links[:] = 0
                of_rows, of_columns = group_centres(near)
                sides = [(left.entries[rows], links, of_rows), (right.entries[columns], met_links, of_columns)]
                entries, links, centres = (np.concatenate(part) for part in zip(*sides))
                yield pa.RecordBatch.from_pydict({
                    "entry": entries, "links": links, "centre": left.entries[rows][centres]})

    one, other = (blocks.select(F.col("block").alias(f"{side}_block"), F.col("held").alias(side)) for side in ("one", "other"))
    # Each two blocks meet once, in an order that gives every task its share.
    once = F.expr("one_block = other_block OR (((one_block + other_block) % 2 = 1) = (one_block < other_block)"
                  " AND one_block != other_block)")
    return one.join(other.hint("shuffle_replicate_nl"), once).mapInArrow(match, "entry long, links long, centre long")


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other rows within ``min_cosine``, ``component_id`` is the
    smallest key that links reach, and ``kept`` marks the row with that key. Vectors that
    are NULL, zero, empty, of another length than most, or hold NULL or non-finite values
    link with nothing. Keys are longs; a repeated key is a row each, its own duplicate.
    Other columns are ignored. An empty table gives no rows.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    entries = materialize(rows.groupBy("vector").agg(F.min("id").alias("entry"), F.count("*").alias("copies"))
                          .select("entry", "copies", "vector"), "vector-entries")
    quantiser = fit_quantiser(entries, entries.count(), "entry", "vector")
    if quantiser is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    index = materialize(_index(entries, quantiser), "vector-index")
    blocks = materialize(_blocks(index), "vector-blocks")
    found = materialize(link_entries(blocks, quantiser, min_cosine, _value_type(entries)), "vector-links")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("entry").alias("src"), F.col("centre").alias("dst")))
    known = index.select("entry").join(links, "entry", "left").join(
        groups.withColumnRenamed("id", "entry"), "entry", "left")
    known = materialize(entries.join(known, "entry").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "entry").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
