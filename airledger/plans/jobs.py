"""Jobs that read a data folder of Parquet tables and return one result each.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet file
per input table (``stations.parquet``, ``readings.parquet`` and so on). The
jobs are thin: they read the tables and compose the operators; all the work
is planned by Spark over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import anomalies as _anomalies
from airledger.operators import cleaning, rollup
from airledger.operators import graph as _graph
from airledger.operators import pages as _pages
from airledger.operators import states as _states
from airledger.plans import analytics, dashboard
from airledger.plans import catalog as _catalog
from airledger.plans import forecast as _forecast
from airledger.plans import health as _health
from airledger.plans import history as _history
from airledger.plans import network as _network
from airledger.plans import pipelines as _pipelines
from airledger.plans import publishing as _publishing
from airledger.plans import warehouse as _warehouse
from airledger.session import new_run_dir, shared_root
from airledger.sources.tables import read_table
from airledger.streaming import readings as _stream


# --- Shared inputs ---------------------------------------------------------

def _stations(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "stations")


def _readings(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "readings")


def _transformed(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.transform_readings(_stations(spark, d), _readings(spark, d))


def _facts(spark: SparkSession, d: str) -> DataFrame:
    return rollup.daily_measurements(_transformed(spark, d))


def _dimension(spark: SparkSession, d: str) -> DataFrame:
    return rollup.location_dimension(cleaning.clean_stations(_stations(spark, d)))


# --- Cleaning and enrichment ------------------------------------------------

def clean_stations(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_stations(_stations(spark, d))


def sensor_map(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sensor_map(cleaning.clean_stations(_stations(spark, d)))


def sensor_map_stats(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sensor_map_stats(sensor_map(spark, d))


def shared_sensors(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.shared_sensors(sensor_map(spark, d))


def station_ids_to_fetch(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.station_ids_to_fetch(_stations(spark, d))


def sensor_ids_to_fetch(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sensor_ids_to_fetch(_stations(spark, d))


def clean_readings(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_readings(_readings(spark, d))


def dedupe_readings(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dedupe_readings(_readings(spark, d))


def readings_in_window(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.readings_in_window(clean_readings(spark, d))


def readings_with_station(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.readings_with_station(clean_readings(spark, d), sensor_map(spark, d))


def reading_calendar(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.reading_calendar(clean_readings(spark, d))


def transform_readings(spark: SparkSession, d: str) -> DataFrame:
    return _transformed(spark, d)


def stage_counts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.stage_counts(_stations(spark, d), _readings(spark, d))


def orphan_readings(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.orphan_readings(clean_readings(spark, d), sensor_map(spark, d))


def units_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.units_conflicts(clean_readings(spark, d))


def latest_reading_per_sensor(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.latest_reading_per_sensor(clean_readings(spark, d))


def late_readings(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.late_readings(_readings(spark, d))


# --- Star schema ----------------------------------------------------------------

def daily_measurements(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d)


def location_dimension(spark: SparkSession, d: str) -> DataFrame:
    return _dimension(spark, d)


def assign_fact_ids(spark: SparkSession, d: str) -> DataFrame:
    return rollup.assign_fact_ids(_facts(spark, d))


# --- Analytics ----------------------------------------------------------------------

def top_polluted_cities(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_polluted_cities(_facts(spark, d), _dimension(spark, d))


def most_polluted_city(spark: SparkSession, d: str) -> DataFrame:
    return analytics.most_polluted_city(_facts(spark, d), _dimension(spark, d))


def pm25_by_state(spark: SparkSession, d: str) -> DataFrame:
    return analytics.pm25_by_state(_facts(spark, d), _dimension(spark, d))


def pollutant_trends(spark: SparkSession, d: str) -> DataFrame:
    return analytics.pollutant_trends(_facts(spark, d))


def daily_averages(spark: SparkSession, d: str) -> DataFrame:
    return analytics.daily_averages(_facts(spark, d))


def monthly_averages(spark: SparkSession, d: str) -> DataFrame:
    return analytics.monthly_averages(_facts(spark, d))


def top_polluted_locations(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_polluted_locations(_facts(spark, d), _dimension(spark, d))


def national_avg_pm25(spark: SparkSession, d: str) -> DataFrame:
    return analytics.national_avg_pm25(_facts(spark, d))


def national_avg_pm10(spark: SparkSession, d: str) -> DataFrame:
    return analytics.national_avg_pm10(_facts(spark, d))


def total_stations(spark: SparkSession, d: str) -> DataFrame:
    return analytics.total_stations(_dimension(spark, d))


def date_range(spark: SparkSession, d: str) -> DataFrame:
    return analytics.date_range(_facts(spark, d))


def air_quality_flat(spark: SparkSession, d: str) -> DataFrame:
    return analytics.air_quality_flat(_facts(spark, d), _dimension(spark, d))


def city_monthly_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.city_monthly_summary(_facts(spark, d), _dimension(spark, d))


def state_ranking(spark: SparkSession, d: str) -> DataFrame:
    return analytics.state_ranking(_facts(spark, d), _dimension(spark, d))


def city_ranking(spark: SparkSession, d: str) -> DataFrame:
    return analytics.city_ranking(_facts(spark, d), _dimension(spark, d))


# --- Dashboard datasets ---------------------------------------------------------------

def kpi_cards(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.kpi_cards(_facts(spark, d), _dimension(spark, d))


def aqi_trend_daily(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.aqi_trend_daily(_facts(spark, d), read_table(spark, d, "aqi_breakpoints"))


def aqi_trend_monthly(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.aqi_trend_monthly(_facts(spark, d), read_table(spark, d, "aqi_breakpoints"))


def pm_deep_dive(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.pm_deep_dive(_facts(spark, d), _dimension(spark, d))


def pollutant_distribution(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.pollutant_distribution(_facts(spark, d))


def state_pollutant_matrix(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.state_pollutant_matrix(_facts(spark, d), _dimension(spark, d))


def slice_readings(spark: SparkSession, d: str) -> DataFrame:
    """The slicer with nothing set: the whole flat view (parameters are on the operator)."""
    return dashboard.slice_readings(air_quality_flat(spark, d))


def drill_through(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.drill_through(_facts(spark, d), _dimension(spark, d))


def seasonal_trend(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.seasonal_trend(_facts(spark, d))


def hourly_profile(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.hourly_profile(_transformed(spark, d))


def weekday_weekend_contrast(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.weekday_weekend_contrast(_transformed(spark, d))


def station_completeness(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.station_completeness(_facts(spark, d))


def exceedance_days(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.exceedance_days(_facts(spark, d), _dimension(spark, d))


def active_stations(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.active_stations(_facts(spark, d))


def approx_daily_reporting_stations(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.approx_daily_reporting_stations(_facts(spark, d))


def approx_pm25_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.approx_pm25_percentiles(_facts(spark, d), _dimension(spark, d))


# --- State resolution -------------------------------------------------------------------


def state_by_keyword(spark: SparkSession, d: str) -> DataFrame:
    return _states.state_by_keyword(_stations(spark, d), read_table(spark, d, "keyword_rules"))


def state_by_keyword_whole_word(spark: SparkSession, d: str) -> DataFrame:
    return _states.state_by_keyword_whole_word(_stations(spark, d), read_table(spark, d, "keyword_rules"))


def state_by_city(spark: SparkSession, d: str) -> DataFrame:
    return _states.state_by_city(_stations(spark, d), read_table(spark, d, "city_states"))


def state_by_boundary(spark: SparkSession, d: str) -> DataFrame:
    return _states.state_by_boundary(_stations(spark, d), read_table(spark, d, "boundaries"))


def geocode_points(spark: SparkSession, d: str) -> DataFrame:
    return _states.geocode_points(_stations(spark, d), read_table(spark, d, "geocode_cache"),
                                  read_table(spark, d, "boundaries"))


def _assigned(spark: SparkSession, d: str) -> DataFrame:
    return _states.assign_states(_stations(spark, d), read_table(spark, d, "keyword_rules"),
                                 read_table(spark, d, "geocode_cache"), read_table(spark, d, "boundaries"))


def state_counts(spark: SparkSession, d: str) -> DataFrame:
    return _states.state_counts(_assigned(spark, d))


def assign_states_frame(spark: SparkSession, d: str) -> DataFrame:
    """Station lines with their assigned state (no side outputs)."""
    return _assigned(spark, d)


# --- Logged API pages ---------------------------------------------------------------------


PAGE_TABLES = ("station_pages", "sensor_pages", "reading_pages")


def unnest_pages(spark: SparkSession, d: str) -> DataFrame:
    """Results of every 200 response of all three page tables."""
    return reduce(DataFrame.unionByName, [_pages.unnest_pages(read_table(spark, d, t)) for t in PAGE_TABLES])


def paged_fetch(spark: SparkSession, d: str) -> DataFrame:
    """The paging walk over each of the page tables; equal request keys of two tables stay apart."""
    return reduce(DataFrame.unionByName, [_pages.paged_fetch(read_table(spark, d, t)) for t in PAGE_TABLES])


def station_rows(spark: SparkSession, d: str) -> DataFrame:
    return _pages.station_rows(read_table(spark, d, "station_pages"))


def sensor_rows(spark: SparkSession, d: str) -> DataFrame:
    return _pages.sensor_rows(read_table(spark, d, "sensor_pages"))


def failed_stations(spark: SparkSession, d: str) -> DataFrame:
    return _pages.failed_stations(read_table(spark, d, "sensor_pages"))


def reading_rows_deduplicated(spark: SparkSession, d: str) -> DataFrame:
    return _pages.extract_readings(read_table(spark, d, "reading_pages"))


# --- Jobs with side outputs; they write below a fresh folder in the shared root ---------------


def extract_stations(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.extract_stations(spark, read_table(spark, d, "station_pages"),
                                       new_run_dir(spark, "extract-stations"))


def extract_sensors(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.extract_sensors(spark, read_table(spark, d, "sensor_pages"),
                                      new_run_dir(spark, "extract-sensors"))


def extract_readings(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.extract_readings(spark, read_table(spark, d, "reading_pages"),
                                       new_run_dir(spark, "extract-readings"))


def assign_states(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.assign_states(
        spark, _stations(spark, d), read_table(spark, d, "keyword_rules"), read_table(spark, d, "geocode_cache"),
        read_table(spark, d, "boundaries"), new_run_dir(spark, "assign-states"))


def transform_readings_job(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.transform(spark, _stations(spark, d), _readings(spark, d), new_run_dir(spark, "transform"))


def constraint_violations(spark: SparkSession, d: str) -> DataFrame:
    """Checks run several passes over the facts, so the facts are checkpointed once first."""
    shared_root(spark)
    return _warehouse.constraint_violations(_dimension(spark, d), _facts(spark, d).checkpoint())


def build_star_schema(spark: SparkSession, d: str) -> DataFrame:
    return _warehouse.build_star_schema(spark, _stations(spark, d), _readings(spark, d),
                                        new_run_dir(spark, "star"))


def publish_sql_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Load the star schema and make it answer SQL by name."""
    root = new_run_dir(spark, "published")
    _warehouse.build_star_schema(spark, _stations(spark, d), _readings(spark, d), root)
    return _catalog.publish_sql_catalog(spark, root)


def publish_open_data(spark: SparkSession, d: str) -> DataFrame:
    """Publish the daily facts as packages for each state and city; the result is their manifest."""
    root = new_run_dir(spark, "open-data")
    air_quality_flat(spark, d).write.parquet(f"{root}/flat")
    return _publishing.publish_open_data(spark, spark.read.parquet(f"{root}/flat"), f"{root}/published")


def load_wide_table(spark: SparkSession, d: str) -> DataFrame:
    return _warehouse.load_wide_from_csv(spark, _transformed(spark, d), new_run_dir(spark, "wide"))


def upsert_daily_facts(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "upsert")
    _warehouse.build_star_schema(spark, _stations(spark, d), _readings(spark, d), root)
    incoming = _warehouse.facts_from_fetched(_pages.extract_readings(read_table(spark, d, "reading_pages")),
                                             _stations(spark, d))
    return _warehouse.upsert_daily_facts(spark, f"{root}/measurements", incoming)


def retire_stations(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "retire")
    _warehouse.build_star_schema(spark, _stations(spark, d), _readings(spark, d), root)
    return _warehouse.retire_stations(spark, root, read_table(spark, d, "retired_stations"))


def nightly_refresh(spark: SparkSession, d: str) -> DataFrame:
    return _pipelines.nightly_refresh(spark, d, new_run_dir(spark, "nightly"))


# --- Streaming jobs: stream the whole readings table through, then read the result -----------


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_reading_ingest(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "stream-ingest")
    _drain(_stream.stream_reading_ingest(spark, f"{d}::readings.parquet", root))
    return _stream.read_cleaned(spark, root)


def stream_daily_rollup(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "stream-rollup")
    _drain(_stream.stream_daily_rollup(spark, f"{d}::readings.parquet", _stations(spark, d), root))
    return _stream.read_rollup(spark, root)


def stream_latest_per_sensor(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "stream-latest")
    _drain(_stream.stream_latest_per_sensor(spark, f"{d}::readings.parquet", root))
    return _stream.read_latest(spark, root)


def stream_pm25_alerts(spark: SparkSession, d: str) -> DataFrame:
    root = new_run_dir(spark, "stream-alerts")
    _drain(_stream.stream_pm25_alerts(spark, f"{d}::readings.parquet", _stations(spark, d), root))
    _stream.close_remaining(spark, root)
    return _stream.read_alerts(spark, root)


def sensor_sharing_components(spark: SparkSession, d: str) -> DataFrame:
    return _graph.sensor_sharing_components(sensor_map(spark, d))


def forecast_next_day_pm25(spark: SparkSession, d: str) -> DataFrame:
    return _forecast.forecast_next_day_pm25(_facts(spark, d))


def reading_anomaly_flags(spark: SparkSession, d: str) -> DataFrame:
    return _anomalies.reading_anomaly_flags(_transformed(spark, d))


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.reporting_gaps(_facts(spark, d))


def pollutant_correlation(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.pollutant_correlation(_facts(spark, d), _dimension(spark, d))


# --- Public health ------------------------------------------------------------------------------


def exceedance_streaks(spark: SparkSession, d: str) -> DataFrame:
    return _health.exceedance_streaks(_facts(spark, d))


def station_aqi_hourly(spark: SparkSession, d: str) -> DataFrame:
    return _health.station_aqi_hourly(_transformed(spark, d), read_table(spark, d, "aqi_breakpoints"))


def harmonized_facts(spark: SparkSession, d: str) -> DataFrame:
    """Facts in µg/m³; the readings left out are counted in the table ``left_out`` of the job's folder."""
    root = new_run_dir(spark, "harmonized")
    _health.unit_totals(_transformed(spark, d)).write.parquet(f"{root}/unit_totals")
    totals = spark.read.parquet(f"{root}/unit_totals")
    _health.left_out_readings(totals).write.parquet(f"{root}/left_out")
    return _health.harmonized_facts(totals)


def neighbour_disagreement(spark: SparkSession, d: str) -> DataFrame:
    return _health.neighbour_disagreement(cleaning.clean_stations(_stations(spark, d)), _facts(spark, d))


def _network_inputs(spark: SparkSession, d: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Fixed stations and the daily PM2.5 of all stations, written once since the jobs read them several times."""
    _health.station_days(_facts(spark, d)).write.parquet(f"{root}/station_days")
    _health.fixed_stations(cleaning.clean_stations(_stations(spark, d))).write.parquet(f"{root}/stations")
    return spark.read.parquet(f"{root}/stations"), spark.read.parquet(f"{root}/station_days")


def calibrate_stations(spark: SparkSession, d: str) -> DataFrame:
    """The corrected daily values are in the table ``corrected_days`` of the job's folder."""
    root = new_run_dir(spark, "calibration")
    stations, days = _network_inputs(spark, d, root)
    _network.calibrate_stations(_network.monitor_pairs(stations, days)).write.parquet(f"{root}/corrections")
    corrections = spark.read.parquet(f"{root}/corrections")
    _network.corrected_days(days, corrections).write.parquet(f"{root}/corrected_days")
    return corrections


def smog_episodes(spark: SparkSession, d: str) -> DataFrame:
    return _network.smog_episodes(*_network_inputs(spark, d, new_run_dir(spark, "smog")))


def pollution_map(spark: SparkSession, d: str) -> DataFrame:
    return _network.pollution_map(*_network_inputs(spark, d, new_run_dir(spark, "map")))


def keyword_rule_audit(spark: SparkSession, d: str) -> DataFrame:
    return _states.keyword_rule_audit(_stations(spark, d), read_table(spark, d, "keyword_rules"),
                                      read_table(spark, d, "boundaries"))


# --- What was known when --------------------------------------------------------------------------


def fact_history(spark: SparkSession, d: str) -> DataFrame:
    return _history.fact_history(_stations(spark, d), _readings(spark, d))


def plan_next_fetch(spark: SparkSession, d: str) -> DataFrame:
    """Readings at hand are the landed ones and those of the logged pages."""
    times = ["sensor_id", "datetime_utc"]
    fetched = _readings(spark, d).select(*times).unionByName(
        _pages.reading_rows(read_table(spark, d, "reading_pages")).select(*times))
    return _history.plan_next_fetch(sensor_rows(spark, d), fetched)
