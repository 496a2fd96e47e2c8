"""Each query against DuckDB SQL that states the same result, on the small and the odd tables."""

import pytest

from airledger.operators import cleaning, rollup, states
from airledger.plans import dashboard, history, jobs
from airledger.sources.tables import read_table
from tests.compare import data_dir, diff, duck

_connections = {}


def connection(folder):
    if folder not in _connections:
        _connections[folder] = duck(data_dir(folder))
    return _connections[folder]


@pytest.mark.parametrize("name,sql", [
    ("stream_reading_ingest", cleaning.CLEAN_READINGS_SQL),
    ("stream_latest_per_sensor", cleaning.LATEST_READING_PER_SENSOR_SQL),
])
def test_stream_final_result_matches_sql(spark, name, sql):
    problems = diff(getattr(jobs, name)(spark, data_dir("odd")), connection("odd"), sql)
    assert not problems, problems


def test_fact_tables_match_sql_without_ids(spark):
    d = data_dir("odd")
    cols = [c for c in rollup.FACT_COLUMNS if c != "id"]
    sql = f"WITH {rollup.FACTS_CTE}\nSELECT {', '.join(cols)} FROM daily_measurements"
    assert not diff(jobs.daily_measurements(spark, d).select(*cols), connection("odd"), sql)
    assert not diff(jobs.build_star_schema(spark, d).select(*cols), connection("odd"), sql)
    flat_sql = f"WITH {rollup.FACTS_CTE}\nSELECT {dashboard.AIR_QUALITY_FLAT_COLUMNS} FROM flat"
    flat_cols = [c.strip() for c in dashboard.AIR_QUALITY_FLAT_COLUMNS.split(",")]
    assert not diff(jobs.air_quality_flat(spark, d).select(*flat_cols), connection("odd"), flat_sql)
    assert not diff(jobs.slice_readings(spark, d).select(*flat_cols), connection("odd"), flat_sql)


def test_facts_as_of_a_date_are_those_of_the_readings_landed_by_then(spark):
    d = data_dir("odd")
    stations, readings = read_table(spark, d, "stations"), read_table(spark, d, "readings")
    versions = history.fact_history(stations, readings)
    for date in ("2024-06-30", "2030-01-01"):
        by_then = readings.where(f"landed_at < timestamp'{date} 00:00:00' + interval 1 day")
        facts = rollup.daily_measurements(cleaning.transform_readings(stations, by_then))
        found, expected = ({tuple(r)[:4]: r.value for r in x.select(*rollup.FACT_KEY, "value").collect()}
                           for x in (history.facts_as_of(versions, date), facts))
        assert found == pytest.approx(expected)
