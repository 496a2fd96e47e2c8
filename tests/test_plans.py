"""Plan checks: no Cartesian products, no nested-loop joins, no Python rows in the query plans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from airledger.operators import cleaning
from airledger.plans import analytics, dashboard, jobs, warehouse
from airledger.sources.tables import KNOWN_SCHEMAS, read_table
from tests.compare import data_dir

PLANNED = [
    "clean_stations", "sensor_map", "clean_readings", "dedupe_readings", "transform_readings", "stage_counts",
    "orphan_readings", "units_conflicts", "latest_reading_per_sensor", "late_readings", "daily_measurements",
    "top_polluted_cities", "pm25_by_state", "pollutant_trends", "daily_averages", "monthly_averages",
    "top_polluted_locations", "national_avg_pm25", "date_range", "air_quality_flat", "city_monthly_summary",
    "state_ranking", "city_ranking", "kpi_cards", "aqi_trend_daily", "aqi_trend_monthly", "pm_deep_dive",
    "pollutant_distribution", "state_pollutant_matrix", "drill_through", "seasonal_trend", "hourly_profile",
    "weekday_weekend_contrast", "station_completeness", "exceedance_days", "approx_daily_reporting_stations",
    "approx_pm25_percentiles", "reporting_gaps", "pollutant_correlation", "state_by_keyword",
    "state_by_keyword_whole_word", "state_by_city", "state_by_boundary", "geocode_points", "state_counts",
    "unnest_pages", "paged_fetch", "station_rows", "sensor_rows", "failed_stations", "reading_rows_deduplicated",
    "reading_anomaly_flags",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cartesian_nested_loop_or_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan], plan


@pytest.mark.parametrize("name", ["clean_readings", "dedupe_readings"])
def test_repeats_are_removed_after_a_single_shuffle(spark, capsys, name):
    getattr(jobs, name)(spark, data_dir("sf0.001")).explain()
    after, _, before = capsys.readouterr().out.partition("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before and "Exchange" not in before


def test_partitions_grow_with_the_readings(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_READINGS_PER_PARTITION", 10)
    rows = [(i, "pm25", "c", "1.5", f"2024-01-01T00:00:{i % 60:02}Z", None, None, None) for i in range(300)]
    readings = spark.createDataFrame(rows, KNOWN_SCHEMAS["readings"])
    sizes = cleaning.copies_together(readings).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 20 and sum(r["count"] for r in sizes) == 300


def test_anomaly_flags_go_over_the_readings_twice(spark, capsys):
    jobs.reading_anomaly_flags(spark, data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("readings.parquet") == 2  # once for the usual units


def test_date_slice_prunes_fact_partitions(spark, tmp_path):
    d = data_dir("sf0.001")
    root = str(tmp_path / "star")
    warehouse.build_star_schema(spark, read_table(spark, d, "stations"), read_table(spark, d, "readings"), root)
    facts = warehouse.read_facts(spark, f"{root}/measurements")
    dim = spark.read.schema(warehouse.DIMENSION_SCHEMA).parquet(f"{root}/locations")
    sliced = dashboard.slice_readings(analytics.air_quality_flat(facts, dim), date_from="2024-03-01",
                                      date_to="2024-04-15", pollutant_displays=["PM2.5"])
    plan = plan_of(sliced)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(measurement_date,2024-03-01)" in plan
