"""Queries without an exact SQL twin, checked against brute-force answers."""

import json

from pyspark.sql import functions as F

from airledger.operators import cleaning, rollup
from airledger.plans import dashboard, jobs
from airledger.sources.tables import read_table
from tests.compare import data_dir, duck


def test_approximate_station_counts_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {(r.measurement_date, r.pollutant_display): r.approx_stations
              for r in jobs.approx_daily_reporting_stations(spark, d).collect()}
    exact = {(r.measurement_date, r.pollutant_display): r.reporting_stations
             for r in jobs.daily_averages(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_percentiles_are_group_values_near_the_exact_rank(spark):
    d = data_dir("odd")
    facts = jobs.daily_measurements(spark, d)
    dim = jobs.location_dimension(spark, d)
    got = {(r.city, r.state): r for r in dashboard.approx_pm25_percentiles(facts, dim).collect()}
    values = {}
    for r in (facts.where("pollutant = 'pm25'").join(dim, "location_id")
              .select("city", "state", "value").collect()):
        values.setdefault((r.city, r.state), []).append(r.value)
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].facts == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90), (0.98, got[key].p98)):
            assert est in vs
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, q, est)


def test_unnested_items_equal_the_parsed_results(spark):
    d = data_dir("odd")
    got = sorted((r.page_id, r.pos, json.dumps(json.loads(r.item), sort_keys=True))
                 for r in jobs.unnest_pages(spark, d).collect())
    con = duck(d)
    expected = []
    for table in ("station_pages", "sensor_pages", "reading_pages"):
        for page_id, body in con.sql(f"SELECT page_id, body FROM {table} WHERE http_status = 200").fetchall():
            try:
                results = json.loads(body).get("results") if body else None
            except ValueError:
                results = None
            for pos, item in enumerate(results or []):
                expected.append((page_id, pos, json.dumps(item, sort_keys=True)))
    assert got == sorted(expected)


def test_fact_ids_depend_only_on_the_key(spark):
    d = data_dir("sf0.001")
    st, rd = read_table(spark, d, "stations"), read_table(spark, d, "readings")
    a = rollup.assign_fact_ids(rollup.daily_measurements(cleaning.transform_readings(st, rd)))
    b = rollup.assign_fact_ids(rollup.daily_measurements(
        cleaning.transform_readings(st.repartition(3), rd.repartition(7).orderBy(F.rand(3)))))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("id").distinct().count() == a.count()
