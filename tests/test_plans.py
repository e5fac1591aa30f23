"""Physical plans: filters and pruning reach the scan, hot keys are limited
before the shuffle, bounded tables are broadcast, and Python runs only where
an outside service is called."""

import contextlib
import io

import pytest

from harvestry import jobs
from harvestry.operators import clean
from harvestry.plans import incremental

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filters_reach_the_scan(spark, sf001):
    text = plan(clean.clean_readings(jobs.readings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(N), IsNotNull(P), IsNotNull(K), IsNotNull(ph), GreaterThanOrEqual(ph,0.0)" in text


def test_daily_batches_push_their_delivery_range(spark, sf001):
    _, _, batch = next(incremental.day_batches(jobs.readings(spark, sf001)))
    text = plan(batch)
    assert "GreaterThanOrEqual(sent_at" in text and "LessThan(sent_at" in text


def test_projection_prunes_scan_columns(spark, sf001):
    text = plan(jobs.crop_counts(spark, sf001))
    assert "ReadSchema: struct<label:string>" in text


def test_latest_status_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan(jobs.latest_status(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_daily_stats_aggregates_before_the_shuffle(spark, sf001):
    text = plan(jobs.daily_stats(spark, sf001))
    assert "partial_avg" in text


def test_cell_weather_is_broadcast(spark, sf001):
    text = plan(jobs.attach_weather(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("name", [
    "clean_readings", "daily_stats", "latest_status", "regional_summary", "map_points", "attach_weather",
    "advisory_prompt", "farm_lookup", "request_match_report", "weather_fields", "column_profile",
    "approx_measure_quantiles", "weather_request", "label_variants",
])
def test_no_python_in_the_plan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
