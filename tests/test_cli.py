import os

import pytest

from adsight.__main__ import run


@pytest.mark.parametrize("job", ["region_funnel_report", "region_count_report",
                                 "terminal_funnel_report", "log_ingest",
                                 "daily_id_set_profiles", "area_cache_refresh"])
def test_job_outputs_are_written(spark, sf_small, tmp_path, job):
    out = str(tmp_path)
    run(spark, job, sf_small, out, table=f"t_{job}", day="2026-11-08")
    if job == "region_funnel_report":
        lines = spark.read.text(os.path.join(out, job)).collect()
        assert lines and all(r.value.startswith("((") and ",List(" in r.value for r in lines)
    elif job in ("region_count_report", "terminal_funnel_report"):
        assert spark.table(f"t_{job}").count() > 0
        if job == "region_count_report":
            assert spark.read.json(os.path.join(out, job)).count() > 0
    elif job == "log_ingest":
        assert spark.read.parquet(os.path.join(out, job, "log")).count() > 0
        assert spark.read.parquet(os.path.join(out, job, "rejects")).count() > 0
    elif job == "daily_id_set_profiles":
        days = spark.read.parquet(os.path.join(out, "profile_store")).select("day").distinct().collect()
        assert [str(r.day) for r in days] == ["2026-11-08"]
    else:
        assert spark.read.parquet(os.path.join(out, "area_cache")).count() > 0
