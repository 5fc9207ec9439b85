"""Connected components of an undirected graph held as DataFrames.

Uses the alternating large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii: "Connected Components in MapReduce and Beyond", SoCC 2014). Each
round is a few ``groupBy``/``join`` steps over the edge table, and the number of rounds
grows with the logarithm of the component size rather than with its diameter, so long
chains converge quickly. At the fixed point every component is a star whose centre is its
smallest vertex, which becomes the label.

No neighbour lists are ever collected: a vertex's smallest neighbour is a ``min``
aggregate with a map-side partial, so a hub with millions of edges costs one row per task
in the shuffle. The minima are dealt out anew before they are joined back to the edges:
adaptive execution only splits a hot vertex when both sides of a join come straight from a
shuffle made for it. The edge table is written to the session's checkpoint
folder every round, so lineage stays short and a lost executor only redoes the current
round. While it is written its edges are counted and summed up in a checksum: a round that
leaves both as they were has changed nothing, and there is no job to look for the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adsight.session import RoundTable, materialize


class ComponentsDidNotConverge(RuntimeError):
    pass


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct edges ``(big, small)`` without self-loops or NULL ends."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() &
                    (F.col("src") != F.col("dst")))
    return e.select(F.greatest("src", "dst").alias("big"),
                    F.least("src", "dst").alias("small")).distinct()


def _smallest_neighbours(e: DataFrame) -> DataFrame:
    """``(big, m)``: the smallest neighbour of every vertex that has a smaller one."""
    low = e.groupBy("big").agg(F.min("small").alias("m"))
    return low.repartition("m", "big")


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest vertex of ``u``'s closed
    neighbourhood.

    Edges are kept as ``(big, small)``, so the smallest neighbour of ``u`` is the minimum
    over the edges where ``u`` is the larger end (itself when there are none), and each
    edge ``(v, u)`` becomes ``(v, m(u))``: one aggregate and one join per round.
    """
    low = _smallest_neighbours(e).withColumnRenamed("big", "small")
    joined = e.join(low, "small", "left")
    return joined.select("big", F.coalesce(F.col("m"), F.col("small")).alias("small"))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect ``u`` and all its smaller neighbours to the smallest of them."""
    low = _smallest_neighbours(e)
    moved = e.join(low, "big").where(F.col("small") != F.col("m")).select(
        F.col("small").alias("big"), F.col("m").alias("small")
    )
    centre = low.select("big", F.col("m").alias("small"))
    return moved.unionByName(centre).distinct()


def star_edges(edges: DataFrame, max_rounds: int = 128) -> DataFrame:
    """Run large-star / small-star until every component is a star; returns the star edges
    ``(big, small)`` where ``small`` is the smallest vertex of ``big``'s component.

    ``edges`` should be cheap to read (a written table): the first round reads it.
    """
    e = _undirected(edges)
    latest, before = RoundTable(edges.sparkSession, "components-edges"), None
    for _ in range(max_rounds):
        written = Observation()
        e = latest.replace(_small_star(_large_star(e)).observe(
            written, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("big", "small")).alias("checksum")))
        if written.get == before or not written.get["edges"]:
            return e
        before = written.get
    raise ComponentsDidNotConverge(f"no fixed point after {max_rounds} rounds")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = 128) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id reachable from it.

    ``edges`` has columns ``src`` and ``dst`` (direction, repeats and self-loops do not
    matter); ``vertices`` (column ``id``) adds vertices without edges. Ids may be of any
    orderable type; strings compare in code-point order. The input edges are written once
    so the rounds and the final vertex list do not recompute them, and so is the result:
    joining a written table lets adaptive execution split vertices with many rows.
    """
    raw = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    raw = materialize(raw.distinct(), "components-input")
    stars = star_edges(raw, max_rounds)
    ends = raw.select(F.col("src").alias("id")).unionByName(raw.select(F.col("dst").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id").where(F.col("id").isNotNull()))
    ids = ends.distinct()
    labels = stars.select(F.col("big").alias("id"), F.col("small").alias("_label"))
    labelled = ids.join(labels, "id", "left").select(
        "id", F.coalesce("_label", "id").alias("component")
    )
    return materialize(labelled, "components")
