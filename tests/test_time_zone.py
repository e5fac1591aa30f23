"""Days are UTC days whatever the session's time zone."""

import pytest

from harvestry import jobs
from harvestry.operators import reference_sql as R
from tests import oracle


@pytest.mark.parametrize("name, sql", [
    ("daily_stats", R.DAILY_STATS_SQL), ("regional_summary", R.REGIONAL_SUMMARY_SQL),
    ("weather_status_counts", R.WEATHER_STATUS_COUNTS_SQL), ("clean_readings", R.CLEAN_READINGS_SQL),
])
def test_results_ignore_session_time_zone(spark, sf001, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        oracle.assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
