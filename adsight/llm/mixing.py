"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents stand in a shuffled order, pass
after pass, and each finishes at the virtual time at which its source, served in
proportion to its target, has delivered it: words delivered so far divided by the target.
Ordering all documents by that time interleaves the sources at their target rates. The mix
is what stands in this order before the words of all targets are used up. A document that is
being delivered at virtual time 1, when its source has had its target, stands there in two
pieces, so the end cuts every source at its target.

No running total passes through one task. A source's comes from totals over 4096 ranges of
the shuffle key plus a running total inside each range, and that of the whole queue from
totals over as many slots of virtual time plus one inside each slot. So one source holding
most rows still spreads over thousands of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.text import word_count

RANGE_BITS = 12
SLOTS = 4096


def _label(source: str) -> Column:
    """A non-NULL name for a source, so NULL is a source like any other in joins."""
    return F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source)))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...], source: str = "source") -> DataFrame:
    """``(source, weight)``: the sources in code-point order, NULL last, weigh as ``cycle``
    says, over and over. One row per source passes through one task."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return docs.select(source).distinct().select(
        source, F.get(weights, place % len(cycle)).cast("double").alias("weight"))


def source_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    ``share`` times all words is dealt out by weight. No target exceeds ``max_passes``
    times its source; what that frees goes to the others by weight. Filling the sources in
    the order in which they reach their limit gives, at each, the level (words per unit of
    weight) if all before it are full; the highest such level is the one that holds.
    """
    limit = F.col("source_size") * F.lit(max_passes)
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "label").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.where("weight > 0").withColumn("level", left / weight_left)
    target = F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return level.select("label", "source_size", target.alias("target"))


def schedule_mix(docs: DataFrame, weights: DataFrame, size: Column | None = None,
                 share: float = 1.5, max_passes: int = 2, key: str = "doc_id",
                 source: str = "source", text: str = "text") -> DataFrame:
    """Every document once per pass, or in two pieces, in the order of the queue.

    Columns: ``doc`` (the input row as a struct, so its column names never clash), ``row``
    (the same for all passes of one input row), ``pass`` (from 0), ``size`` (words, or the
    given long column), ``source_size``, ``target``, ``finish_time``, ``skipped`` (words of
    the document in its earlier piece) and ``words_taken``, which is 0 for what lies beyond
    the budget. Sources missing from ``weights``, or with a weight of 0 or NULL, take no part.
    NULL is a source like any other; NULL and empty texts have size 0 and are never taken.
    Rows with the same key are documents of their own. An empty table gives no rows. The
    order depends on the keys alone, so a rerun gives the same mix.
    """
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.col(key).alias("key"),
        _label(source).alias("label"), (word_count(text) if size is None else size).alias("size"),
        F.xxhash64(F.col(key).cast("string")).alias("draw"),
    ).withColumn("range", F.shiftrightunsigned("draw", 64 - RANGE_BITS))
    order = Window.partitionBy("label").orderBy("range")
    ranges = rows.groupBy("label", "range").agg(F.sum("size").alias("words")).select(
        "label", "range", (F.sum("words").over(order) - F.col("words")).alias("before_range"),
        F.sum("words").over(Window.partitionBy("label")).alias("source_size"))
    sources = ranges.groupBy("label").agg(F.first("source_size").alias("source_size"))
    sources = sources.join(weights.select(_label(source).alias("label"), "weight"), "label")
    targets = source_targets(sources, share, max_passes).drop("source_size").withColumn(
        "words", F.round("target").cast("long")).withColumn("budget", F.sum("words").over(Window.partitionBy()))
    inside = Window.partitionBy("label", "range").orderBy("draw", "key", "size")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(ranges.join(targets, "label"), ["label", "range"]).withColumns({
        "before": F.col("before_range") + F.coalesce(F.sum("size").over(earlier), F.lit(0)),
        "row": F.struct("label", "range", F.row_number().over(inside).alias("number"))})

    def pieces(turn: Column) -> Column:
        """A document's one or two pieces in a pass."""
        start = turn * F.col("source_size") + F.col("before")
        in_time = F.least(F.col("size"), F.greatest(F.lit(0), F.col("words") - start))
        piece = lambda skipped, end: F.struct(
            turn.alias("pass"), skipped.cast("long").alias("skipped"), (end - skipped).cast("long").alias("length"),
            F.try_divide(start + end, F.col("words")).alias("finish_time"))
        return F.when((in_time > 0) & (in_time < F.col("size")),
                      F.array(piece(F.lit(0), in_time), piece(in_time, F.col("size")))).otherwise(
                      F.array(piece(F.lit(0), F.col("size"))))

    # What finishes late never meets the budget, so it may stand in any of the later slots.
    slot = F.when(F.col("finish_time") <= 1, F.floor(F.col("finish_time") * SLOTS)).otherwise(SLOTS + 1 + F.col("range"))
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), pieces))
    queue = placed.select("*", F.inline(every)).withColumn("slot", slot)
    slots = queue.groupBy("slot").agg(F.sum("length").alias("slot_words")).select(
        "slot", (F.sum("slot_words").over(Window.orderBy("slot")) - F.col("slot_words")).alias("before_slot"))
    turn = ["finish_time", "draw", "row", "pass", "skipped"]
    queued = Window.partitionBy("slot").orderBy(*turn).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_slot") + F.coalesce(F.sum("length").over(queued), F.lit(0))
    taken = F.least(F.col("length"), F.greatest(F.lit(0), F.col("budget") - before))
    return (queue.join(F.broadcast(slots), "slot")  # at most two slots for each range
            .repartitionByRange("slot").withColumn("words_taken", taken.cast("long"))
            .sortWithinPartitions("slot", *turn)
            .select("doc", "row", "pass", "size", "source_size", "target", "finish_time", "skipped", "words_taken"))


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its ``count``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mix_sources(docs: DataFrame, weights: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows that ``schedule_mix`` takes, with the columns of ``docs``,
    in mix order. A document taken twice is there twice; at the end of each source's share
    one document may be cut short."""
    taken = schedule_mix(docs, weights, text=text, **options).where("words_taken > 0")
    cut = F.when(F.col("words_taken") < F.col("size"),
                 first_words(F.col(f"doc.{text}"), F.col("words_taken"))).otherwise(F.col(f"doc.{text}"))
    return taken.select(*[cut.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
