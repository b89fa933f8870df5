"""Results are instants and UTC dates, whatever the session time zone."""

import pytest

from cellpulse.plans import jobs

JOBS = ["silver_events", "tower_kpi", "tower_daily_summary", "performance_trend",
        "tower_hourly_kpi", "synthetic_events", "local_peak_vs_offpeak"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_another_session_zone(spark, sf0001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, sf0001).toPandas()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        local = getattr(jobs, name)(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # toPandas renders instants in the session zone; compare them as UTC.
    for df, zone in ((utc, "UTC"), (local, "Asia/Ho_Chi_Minh")):
        for c in df.columns:
            if str(df[c].dtype).startswith("datetime64"):
                df[c] = df[c].dt.tz_localize(zone).dt.tz_convert("UTC")
    key = list(utc.columns)
    a = utc.sort_values(key).reset_index(drop=True)
    b = local[key].sort_values(key).reset_index(drop=True)
    assert a.equals(b)
