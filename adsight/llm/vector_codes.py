"""Short codes for vectors: each of a vector's parts is replaced by its nearest code book entry.

The code books are found by Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts. All of it is integer arithmetic, so any order of
rows and any number of tasks give the same codes.

After a few rounds most entries stand still. A part therefore keeps its entry and their
exact distance from round to round. If that entry didn't move, only those that did can now
be nearer, and only they are compared; otherwise the part is compared with all. Ties go to
the lower number either way.

Each round is one pass over the table of the round before. Its tasks add up their parts by
entry, so what reaches the driver is the size of the code books, not of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.session import RoundTable, materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 2 ** 24  # of a scaled component: sums of squares stay exact in 64 bits
ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class VectorCodes:
    """``rows``: the columns asked for, ``codes`` (a byte per part) and ``error``.
    ``books``: for each width of vectors, entries by part, number and component."""

    rows: DataFrame
    books: dict[int, np.ndarray]


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & good, F.lit(False))


def scaled_parts(column: pa.Array, width: int, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, by row, part and component. Widths that don't divide into equal
    parts are filled up with zeros, which add nothing to any distance."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -width % parts))).reshape(len(column), parts, -(-width // parts))


def _distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.stack([((rows - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def reassign(values: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` (by row and part) up to date after the entries
    marked in ``moved`` (by part and number) have changed."""
    for part, (book, changed) in enumerate(zip(books, moved)):
        own, code, distance = values[:, part], codes[:, part], distances[:, part]
        stale = changed[code]
        if stale.any():
            every = _distances(own[stale], book)
            code[stale] = every.argmin(axis=1)
            distance[stale] = every.min(axis=1)
        active = np.flatnonzero(changed)
        if len(active) and not stale.all():
            kept = np.flatnonzero(~stale)
            some = _distances(own[kept], book[active])
            number, least = active[some.argmin(axis=1)], some.min(axis=1)
            nearer = (least < distance[kept]) | (least == distance[kept]) & (number < code[kept])
            code[kept[nearer]], distance[kept[nearer]] = number[nearer], least[nearer]


def _totals(values: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """By part and entry, the number of parts assigned and the sum of each component."""
    _, parts, width = values.shape
    totals = np.zeros((parts, entries, 1 + width), dtype=np.int64)
    for part in range(parts):
        np.add.at(totals[part, :, 0], codes[:, part], 1)
        np.add.at(totals[part, :, 1:], codes[:, part], values[:, part])
    return totals


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _assigned(table: DataFrame, width: int, parts: int, scale: int, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The next state of every row, and the totals of each task in a row of their own.

    ``table`` has ``row`` and ``vector``, or is itself such a state.
    """
    fresh = "vector" in table.columns
    state = table.select("row", "vector") if fresh else table.where("codes IS NOT NULL").drop("error", "totals")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, row_type = np.zeros((parts, books.shape[1], 1 + books.shape[2]), dtype=np.int64), None
        for batch in batches:
            row_type = batch.column(0).type
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(i, ROWS_AT_ONCE)
                if fresh:
                    values = scaled_parts(some.column(1), width, parts, scale)
                    codes = np.zeros((len(values), parts), dtype=np.uint8)
                    distances = np.zeros((len(values), parts), dtype=np.int64)
                else:
                    stored = [b"".join(some.column(n).to_pylist()) for n in (1, 2, 3)]
                    values = np.frombuffer(stored[0], "<i4").reshape(some.num_rows, parts, -1).astype(np.int64)
                    codes = np.frombuffer(stored[1], np.uint8).reshape(-1, parts).copy()
                    distances = np.frombuffer(stored[2], "<i8").reshape(-1, parts).copy()
                reassign(values, books, moved, codes, distances)
                totals += _totals(values, codes, books.shape[1])
                yield pa.RecordBatch.from_arrays([
                    some.column(0), _binary(values.astype("<i4")), _binary(codes), _binary(distances),
                    pa.array(distances.sum(axis=1)), pa.nulls(some.num_rows, pa.list_(pa.int64()))], names)
        if row_type is not None:
            yield pa.RecordBatch.from_arrays([
                pa.nulls(1, row_type), *(pa.nulls(1, pa.binary()) for _ in range(3)), pa.nulls(1, pa.int64()),
                pa.array([totals.ravel().tolist()], pa.list_(pa.int64()))], names)

    names = ["row", "parts", "codes", "distances", "error", "totals"]
    of_row = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(run, f"row {of_row}, parts binary, codes binary, distances binary, "
                                 "error bigint, totals array<bigint>")


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    sums = (state.where("totals IS NOT NULL").select(F.posexplode("totals").alias("place", "n"))
            .groupBy("place").agg(F.sum("n").alias("n")).collect())  # a row per number in the code books
    totals = np.zeros(books.shape[0] * books.shape[1] * (1 + books.shape[2]), dtype=np.int64)
    for place, n in sums:
        totals[place] = n
    totals = totals.reshape(*books.shape[:2], -1)
    return np.where(totals[:, :, :1] > 0, totals[:, :, 1:] // np.maximum(totals[:, :, :1], 1), books)


def encode_vectors(vectors: DataFrame, keep: list[str], key: str = "vec_id", vector: str = "embedding",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> VectorCodes:
    """Codes of all usable vectors, with the columns ``keep`` of their rows.

    A component x counts as the integer ``floor(scale * x)``, at most 2**24 in size. Each code book starts
    from the ``entries`` rows with the smallest keys (NULL last, ties by vector), fewer if
    there are no more. Vectors that are NULL or hold NULL or non-finite components have no
    row. Vectors of each width have code books of their own, repeated rows and keys count
    as often as they occur, and an empty table gives no rows and no code books.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so there are 1 to 256 entries")
    spark = vectors.sparkSession
    table = vectors.where(usable(vector)).select(
        F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(key).alias("key"), F.col(vector).alias("vector"))
    books: dict[int, np.ndarray] = {}
    of_row = table.schema["row"].dataType.simpleString()
    coded = spark.createDataFrame([], f"row {of_row}, codes binary, error bigint")
    for (width,) in table.select(F.size("vector").alias("width")).distinct().orderBy("width").collect():
        own = table.where(F.size("vector") == width)
        first = own.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
        book = scaled_parts(first.column(0).combine_chunks(), width, parts, scale).transpose(1, 0, 2)
        state, latest = own, RoundTable(spark, "vector-codes")
        moved = np.ones(book.shape[:2], dtype=bool)
        for _ in range(rounds):
            state = latest.replace(_assigned(state, width, parts, scale, book, moved))
            newer = _moved_entries(state, book)
            moved, book = (newer != book).any(axis=2), newer
        books[width] = book
        last = _assigned(state, width, parts, scale, book, moved).where("codes IS NOT NULL")
        coded = coded.unionByName(last.select("row", "codes", "error"))
    return VectorCodes(materialize(coded, "coded-vectors").select("row.*", "codes", "error"), books)
