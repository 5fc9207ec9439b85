"""Command line: run one job on a data folder and save its outputs.

    python -m adsight JOB --data DATA_DIR --out OUT_DIR [--table NAME] [--day YYYY-MM-DD]
                      [--follow] [--records-per-second N] [--batch-seconds S]
    python -m adsight --list

Jobs whose result is a report are written where the job says (text lines, a SQL table,
JSON folders, a snapshot store, the daily profile store); the rest are written as Parquet
to ``OUT_DIR/JOB``. Jobs that consume the topic keep their offsets and tables in
``OUT_DIR/JOB_state``, so running one again reads only new records. With ``--follow`` they go
on reading until they are stopped. The last two options limit how many records a second of
each partition they deliver, and how often; 0 records a second lifts the limit.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from adsight.operators.funnel import MEASURES
from adsight.plans import audience, campaigns, ingest, nightly, places, reports, topics, users
from adsight.streaming.messages import Pace

JOBS = {
    name: getattr(module, name)
    for module in (reports, ingest, places, audience, users, topics, nightly, campaigns)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and not name.startswith(("save_", "read_"))
    and name not in ("profiles_from_store", "publish_dictionary", "refreshed_area_cache",
                     "area_cache", "tag_profile")
}

TEXT_REPORTS = {
    "region_funnel_report": ["provincename", "cityname"],
    "carrier_funnel_report": ["ispname"],
    "network_funnel_report": ["networkmannername"],
    "device_funnel_report": ["device_class"],
    "os_funnel_report": ["os"],
    "app_funnel_report": ["app"],
    "media_funnel_report": ["app"],
}
# They read the cache that area_cache_refresh keeps in the output folder, if it is there.
AREA_JOBS = {"area_lookup", "uncached_geo_cells", "business_area_counts", "business_area_tags"}
TABLE_REPORTS = {"region_win_funnel_report", "terminal_funnel_report"}


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str, table: str | None,
        day: str, pace: Pace | None = Pace(), follow: bool = False) -> None:
    target = os.path.join(out_dir, job)
    if job in TEXT_REPORTS:
        from adsight.sources.sinks import write_report_text

        write_report_text(JOBS[job](spark, data_dir), TEXT_REPORTS[job], MEASURES, target)
    elif job in TABLE_REPORTS:
        reports.save_to_table(JOBS[job](spark, data_dir), table or job)
    elif job == "region_count_report":
        reports.save_region_count_report(JOBS[job](spark, data_dir), table or job, target)
    elif job in ("log_ingest", "log_ingest_rejects"):
        ingest.save_log_ingest(spark, data_dir, target)
    elif job == "app_dict_publish":
        ingest.publish_dictionary(spark, data_dir, os.path.join(out_dir, "app_names"))
    elif job == "published_dict_profiles":
        store = os.path.join(out_dir, "app_names")
        audience.save_profiles(audience.profiles_from_store(spark, data_dir, store), target)
    elif job in ("daily_id_set_profiles", "profile_store_day_overwrite"):
        rows = audience.daily_id_set_profiles(spark, data_dir, day)
        audience.save_daily_profiles(rows, os.path.join(out_dir, "profile_store"), day)
    elif job == "area_cache_refresh":
        store = os.path.join(out_dir, "area_cache")
        places.save_area_cache(places.refreshed_area_cache(spark, data_dir, store), store)
    elif job in AREA_JOBS:
        JOBS[job](spark, data_dir, os.path.join(out_dir, "area_cache")).write.mode("overwrite").parquet(target)
    elif job == "nightly_profile_run":
        nightly.nightly_profile_run(spark, data_dir, day, out_dir)
    elif job == "advertiser_billing_run":
        campaigns.advertiser_billing_run(spark, data_dir, out_dir)
    elif job in topics.STREAM_JOBS:
        state = os.path.join(out_dir, f"{job}_state")
        JOBS[job](spark, data_dir, state=state, pace=pace, follow=follow).write.mode("overwrite").parquet(target)
    elif job == "unified_user_profiles":
        users.save_unified_profiles(JOBS[job](spark, data_dir), target)
    else:
        JOBS[job](spark, data_dir).write.mode("overwrite").parquet(target)


def main() -> None:
    parser = argparse.ArgumentParser(prog="adsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data")
    parser.add_argument("--out")
    parser.add_argument("--table")
    parser.add_argument("--day", default=audience.DEFAULT_PROFILE_DAY)
    parser.add_argument("--follow", action="store_true")
    parser.add_argument("--records-per-second", type=int, default=Pace().records_per_second)
    parser.add_argument("--batch-seconds", type=float, default=Pace().batch_seconds)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    spark = (
        SparkSession.builder.appName(f"adsight-{args.job}")
        # Adaptive execution re-plans joins from real sizes and splits skewed partitions
        # (one app or placeholder identifier may hold a large share of all rows).
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    pace = Pace(args.records_per_second, args.batch_seconds) if args.records_per_second else None
    run(spark, args.job, args.data, args.out, args.table, args.day, pace, args.follow)


if __name__ == "__main__":
    main()
