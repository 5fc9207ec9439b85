"""The nine-measure request / impression / bid funnel.

Three rules define the measures; reports name the one they use.

* ``bid``: raw = request with processnode 1-3, valid = 2-3, ad = 3; a win is a billable
  bid with an order (``iswin`` is not read); spend and cost are taken on those wins.
* ``win``: raw / valid / ad = request with processnode >= 1 / 2 / 3; a win is billable,
  ``iswin = 1`` and has an order; spend and cost are taken on billable ``iswin = 1`` rows
  without the order test.
* ``win_exact``: as ``win`` but ad requests need processnode exactly 3.

Billable means ``iseffective = 1 and isbilling = 1``. Impressions are effective
``requestmode = 2`` rows, clicks effective ``requestmode = 3`` rows, bids billable
``isbid = 1`` rows under every rule. ``winprice`` and ``adpayment`` are in thousandths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.numbers import amount_sums, amount_total, money_total

RULES = ("bid", "win", "win_exact")
COUNTS = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins"]
AMOUNTS = ["spend", "cost"]
MEASURES = COUNTS + AMOUNTS
INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "winprice", "adpayment",
]


def condition_sql(rule: str) -> dict[str, str]:
    """SQL text of the condition of each count, and of the rows carrying spend and cost."""
    if rule not in RULES:
        raise ValueError(f"unknown funnel rule {rule!r}; use one of {RULES}")
    billable = "(iseffective = 1 AND isbilling = 1)"
    bid = f"({billable} AND isbid = 1)"
    if rule == "bid":
        raw, valid, ad = "processnode IN (1, 2, 3)", "processnode IN (2, 3)", "processnode = 3"
        win = f"({bid} AND adorderid != 0)"
        paid = win
    else:
        raw, valid = "processnode >= 1", "processnode >= 2"
        ad = "processnode >= 3" if rule == "win" else "processnode = 3"
        won = f"({billable} AND iswin = 1)"
        win = f"({won} AND adorderid != 0)"
        paid = won
    conds = {
        "raw_requests": f"requestmode = 1 AND {raw}",
        "valid_requests": f"requestmode = 1 AND {valid}",
        "ad_requests": f"requestmode = 1 AND {ad}",
        "impressions": "requestmode = 2 AND iseffective = 1",
        "clicks": "requestmode = 3 AND iseffective = 1",
        "bids": bid,
        "wins": win,
        "_paid": paid,
    }
    return {k: f"coalesce(({v}), false)" for k, v in conds.items()}


def conditions(rule: str) -> dict[str, Column]:
    """Boolean condition of each count, and of the rows that carry spend and cost."""
    return {k: F.expr(v) for k, v in condition_sql(rule).items()}


def row_measures(rule: str) -> list[Column]:
    """The nine measures of one row: counts 1/0, spend and cost in units."""
    cond = condition_sql(rule)
    out = [F.expr(f"CAST(CASE WHEN {cond[m]} THEN 1 ELSE 0 END AS BIGINT)").alias(m)
           for m in COUNTS]
    out.append(F.expr(f"CASE WHEN {cond['_paid']} THEN winprice / 1000.0D ELSE 0.0D END").alias("spend"))
    out.append(F.expr(f"CASE WHEN {cond['_paid']} THEN adpayment / 1000.0D ELSE 0.0D END").alias("cost"))
    return out


def aggregate_measures(rule: str) -> list[Column]:
    """Aggregates of the nine measures over a group (sums; empty sums are 0 / 0.0)."""
    cond = condition_sql(rule)
    out = [F.expr(f"CAST(count_if({cond[m]}) AS BIGINT)").alias(m) for m in COUNTS]
    out.append(money_total(F.expr(f"CASE WHEN {cond['_paid']} THEN winprice ELSE 0.0D END")).alias("spend"))
    out.append(money_total(F.expr(f"CASE WHEN {cond['_paid']} THEN adpayment ELSE 0.0D END")).alias("cost"))
    return out


def funnel_report(log: DataFrame, keys: Sequence[Column | str], rule: str = "win") -> DataFrame:
    """Group ``log`` by ``keys`` and compute the nine measures under ``rule``.

    One hash aggregate with a map-side partial: each task ships one row per key it saw,
    so hot keys cost no more shuffle than cold ones.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return log.groupBy(*key_cols).agg(*aggregate_measures(rule))


def with_rates(report: DataFrame) -> DataFrame:
    """Add ``win_rate = wins / bids`` and ``click_rate = clicks / impressions`` (NULL on 0)."""
    return report.withColumn(
        "win_rate", F.try_divide(F.col("wins").cast("double"), F.col("bids").cast("double"))
    ).withColumn(
        "click_rate",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")),
    )


def partial_aggregates(rule: str) -> list[Column]:
    """Mergeable per-group partial state of the nine measures (for incremental reports).

    Counts are plain sums. Each amount keeps its decimal sum and, apart, the double sum of
    values that a decimal cannot hold, so merged partials equal a one-pass aggregate.
    """
    cond = condition_sql(rule)
    out = [F.expr(f"CAST(count_if({cond[m]}) AS BIGINT)").alias(m) for m in COUNTS]
    for name, col in (("spend", "winprice"), ("cost", "adpayment")):
        exact, odd = amount_sums(F.expr(f"CASE WHEN {cond['_paid']} THEN {col} ELSE 0.0D END"))
        out += [exact.cast("decimal(38,6)").alias(f"{name}_exact"), odd.alias(f"{name}_odd")]
    return out


def merge_partials() -> list[Column]:
    """Aggregates that combine ``partial_aggregates`` rows into the nine measures."""
    out = [F.sum(m).cast("long").alias(m) for m in COUNTS]
    for name in AMOUNTS:
        out.append(amount_total(F.sum(f"{name}_exact"), F.sum(f"{name}_odd")).alias(name))
    return out


def join_reports(reports: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of partial reports on ``keys`` (rows with a NULL key drop out).

    Used when measures come from separate aggregates; computing all measures in one
    aggregate (``funnel_report``) gives the same rows with one scan and one shuffle.
    """
    out = reports[0]
    for r in reports[1:]:
        out = out.join(r, list(keys), "inner")
    return out


def combine_partials() -> list[Column]:
    """Aggregates that combine ``partial_aggregates`` rows into one partial row (for
    compacting many partials into one without losing exactness)."""
    out = [F.sum(m).cast("long").alias(m) for m in COUNTS]
    for name in AMOUNTS:
        out += [F.sum(f"{name}_exact").cast("decimal(38,6)").alias(f"{name}_exact"),
                F.sum(f"{name}_odd").alias(f"{name}_odd")]
    return out
