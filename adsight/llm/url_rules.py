"""Allowing or blocking urls by rules on host and path, as a sort-merge range join.

With its labels reversed (``org.example.www.``) a host starts with every domain above it,
so all hosts a rule covers stand in one interval of the sorted hosts, and intervals of
different rules are nested or apart. Urls and rules are sorted together and read once: a
stack holds the rules whose interval is open, innermost on top, and a url takes the first
rule from the top whose path it starts with.

The key space is cut into ranges at quantiles of a bounded sample. A url goes to one range
and a rule to each one its interval touches. A hash of the url's id ends its key, so a host
with most of the rows spreads over many ranges too.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge urls in key order. Each level of the stack is a host with its rules by path."""
    stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []
    range_number = None
    for frame in frames:
        judged = []
        for number, key, path, rule, verdict in zip(frame["range"], frame["key"], frame["path"], frame["rule"], frame["verdict"]):
            if number != range_number:
                stack, range_number = [], number
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                _, rules, lengths = stack[-1]
                rules.setdefault(path, (rule, verdict))
                lengths[:] = sorted({*lengths, len(path)}, reverse=True)
                continue
            judged.append(next((rules[path[:n]] for _, rules, lengths in reversed(stack)
                                for n in lengths if path[:n] in rules), (None, None)))
        urls = frame[frame["rule"].isna()]
        if urls.empty:
            continue
        yield pd.DataFrame({"id": urls["id"], "host": urls["host"], "path": urls["path"],
                            "rule": [r for r, _ in judged], "verdict": [v for _, v in judged]})


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A rule fits its
    host and all subdomains, if the url's path starts with the rule's. Of the rules that
    fit, the one for the longest host wins, then the one with the longest path; of two
    equal rules the verdict first in the alphabet. Without one, ``rule`` is NULL and
    ``verdict`` is ``default``. Repeated rows are judged each; other columns are left out.
    """
    kind = pages.schema[key].dataType.simpleString()
    spread = F.lpad(F.hex(F.xxhash64(F.col(key).cast("string"), F.col(url))), 16, "0")
    urls = pages.select(F.col(key).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        spread.alias("spread"))
    urls = urls.select("id", "host", "path", F.concat(_reversed("host"), F.lit("\x01"), "spread").alias("key"))
    ranges = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sample = sorted(r[0] for r in urls.select("key").orderBy(F.xxhash64("key")).limit(SAMPLE_KEYS).collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, k) for k in keys], dtype="int32")

    host = F.translate("host", UPPER, LOWER)
    spans = rules.select(
        F.lit(None).cast(kind).alias("id"), host.alias("host"), "path", _reversed(host).alias("key"),
        F.concat("host", "path").alias("rule"), "verdict")
    spans = spans.withColumn("range", F.explode(F.sequence(
        range_of("key"), range_of(F.concat("key", F.lit(AFTER_ALL))))))
    both = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string"),
                             "range": range_of("key")}).unionByName(spans)
    judged = both.repartition(ranges, "range").sortWithinPartitions("range", "key", "path", "verdict").mapInPandas(
        _sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.select(F.col("id").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
