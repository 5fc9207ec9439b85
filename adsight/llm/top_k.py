"""Exact top-k search by inner product, by distributed histogram selection.

Vectors are packed into blocks, and every block of queries meets every block of candidates.
A pass scores all pairs and counts the scores in bins, which locates each query's k-th
best score; the next pass looks into that bin only, until bins are one score wide. Then the
k-th values are exact and a last pass keeps what reaches them. A block never reports more
than k bins or rows per query, because what lies below its own k best can't matter, so what
is shuffled doesn't depend on ties or on how many candidates a block holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.vectors import finite_vectors
from adsight.session import materialize

SCALE = 1024
BLOCK_ROWS = 1024
BINS = 2048
EXACT_IN_DOUBLE = 2 ** 53


def _packed(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Blocks of vectors as bytes: ``ids``, ``cells`` (each floor(scale * x) as a long),
    ``width`` and the largest squared length in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, matrix in finite_vectors(batch.column(1)):
                cells = np.floor(matrix * scale)
                for i in range(0, len(rows), BLOCK_ROWS):
                    own = cells[i:i + BLOCK_ROWS]
                    yield pa.RecordBatch.from_pydict({
                        "ids": [ids[rows[i:i + BLOCK_ROWS]].astype(np.int64).tobytes()],
                        "cells": [own.astype(np.int64).tobytes()], "width": [own.shape[1]],
                        "square": [float((own * own).sum(axis=1).max())]})

    return vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), vector).mapInArrow(
        run, "ids binary, cells binary, width long, square double")


def _scores(pair: dict, exact_in_double: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """``(query ids, candidate ids, scores)`` of a pair of blocks, as longs; a query's own
    row has no place among its candidates and gets the lowest long."""
    if pair["width"] != pair["query_width"]:
        return None
    queries, ids = (np.frombuffer(pair[c], np.int64) for c in ("query_ids", "ids"))
    kind = np.float64 if exact_in_double else np.int64
    left, right = (np.frombuffer(pair[c], np.int64).reshape(-1, pair["width"]).astype(kind)
                   for c in ("query_cells", "cells"))
    scores = (left @ right.T).astype(np.int64)
    scores[queries[:, None] == ids] = np.iinfo(np.int64).min
    return queries, ids, scores


def _floors(pair: dict, count: int, lowest: int) -> np.ndarray:
    floors = np.full(count, lowest, dtype=np.int64)
    for found in pair["floors"] or ():
        floors[found["place"]] = found["floor"]
    return floors


def top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id",
          vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, <key>, score)``: for each query the ``k`` candidates with the
    highest inner product of the vectors floor(scale * x), ties to the smaller key.

    Candidates with the query's own key are left out; a query with fewer than ``k`` others
    gets them all. Vectors that are NULL, empty or hold NULL or non-finite values take no
    part, and only vectors of one length are compared. Rows without a key are left out;
    rows that repeat a key each count. Scores must fit a long. Other columns are ignored.
    """
    stored = materialize(_packed(candidates, key, vector, scale), "top-k-candidates")
    asked = materialize(
        _packed(queries.select(key, vector).repartition(key), key, vector, scale)
        .select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"),
                F.col("cells").alias("query_cells"), F.col("width").alias("query_width"), "square"),
        "top-k-queries")
    # By the Cauchy-Schwarz inequality no score exceeds the largest squared length.
    squares = stored.select("square").unionByName(asked.select("square"))
    largest = int(squares.agg(F.max("square")).first()[0] or 0) + 1
    exact_in_double = largest < EXACT_IN_DOUBLE
    asked, stored = asked.drop("square"), stored.drop("square")

    def histogram(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    pair = batch.slice(i, 1).to_pylist()[0]
                    found = _scores(pair, exact_in_double)
                    if found is None:
                        continue
                    scores = found[2]
                    floors = _floors(pair, len(scores), -largest)
                    places, columns = np.nonzero(scores >= floors[:, None])
                    bins = np.minimum((scores[places, columns] - floors[places]) // width, BINS)
                    counts = np.bincount(places * (BINS + 1) + bins, minlength=len(scores) * (BINS + 1))
                    counts = counts.reshape(len(scores), BINS + 1)
                    higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                    places, bins = np.nonzero((counts > 0) & (higher < k))
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(len(places), pair["block"]), "place": places,
                        "floor": floors[places], "bin": bins, "n": counts[places, bins]})
        return run

    def winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                found = _scores(pair, exact_in_double)
                if found is None:
                    continue
                asked_ids, ids, scores = found
                floors = _floors(pair, len(scores), -largest)
                for place, (own, floor) in enumerate(zip(scores, floors)):
                    good = np.flatnonzero(own >= floor)
                    good = good[np.lexsort((ids[good], -own[good]))[:k]]
                    if len(good):
                        yield pa.RecordBatch.from_pydict({
                            "block": np.full(len(good), pair["block"]), "place": np.full(len(good), place),
                            "query_id": np.full(len(good), asked_ids[place]),
                            "found": ids[good], "score": own[good]})

    asked = asked.withColumn("floors", F.lit(None).cast("array<struct<place:long,floor:long>>"))
    width = 2 * largest + 1
    while width > 1:
        width = -(-width // BINS)
        counted = stored.crossJoin(asked).mapInArrow(
            histogram(width), "block long, place long, floor long, bin long, n long")
        counted = counted.groupBy("block", "place", "floor", "bin").agg(F.sum("n").alias("n"))
        best_first = Window.partitionBy("block", "place").orderBy(F.desc("bin"))
        reached = counted.withColumn("reached", F.sum("n").over(best_first) >= k)
        floors = reached.groupBy("block", "place", "floor").agg(
            F.coalesce(F.max(F.when(F.col("reached"), F.col("bin"))), F.lit(0)).alias("bin"))
        floors = floors.groupBy("block").agg(F.collect_list(F.struct(
            "place", (F.col("floor") + F.col("bin") * F.lit(width)).alias("floor"))).alias("floors"))
        asked = materialize(asked.drop("floors").join(floors, "block", "left"), "top-k-floors")
    rows = stored.crossJoin(asked).mapInArrow(
        winners, "block long, place long, query_id long, found long, score long")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "found")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(key), "score")
