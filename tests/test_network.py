"""Stations that are judged together, on small made-up networks."""

import datetime
import math

import pytest

from airledger.plans import network

STATIONS = "location_id bigint, latitude double, longitude double, is_monitor boolean"
DAYS = "location_id bigint, measurement_date date, value double"


def day(n):
    return datetime.date(2023, 12, 25) + datetime.timedelta(days=n)


def test_correction_finds_the_line_and_needs_days_that_differ(spark):
    stations = spark.createDataFrame(
        [(1, 10.0, 20.0, False), (2, 10.01, 20.0, True), (3, 10.0, 20.01, True), (4, 10.0, 20.02, False),
         (5, 50.0, 20.0, False), (6, 10.02, 20.0, None)], STATIONS)
    rows = [(1, day(n), float(n)) for n in range(12)]
    rows += [(2, day(n), 3.0 * n + 4) for n in range(12)] + [(3, day(n), 3.0 * n + 6) for n in range(12)]
    rows += [(4, day(n), 7.0) for n in range(12)] + [(5, day(n), float(n)) for n in range(12)]
    days = spark.createDataFrame(rows, DAYS)
    pairs = network.monitor_pairs(stations, days)
    found = network.calibrate_stations(pairs)
    row, = found.collect()
    assert (row.location_id, row.days) == (1, 12)
    assert (row.intercept, row.slope) == pytest.approx((5, 3))
    assert row.corrected_error < 1e-9 < row.raw_error
    corrected = network.corrected_days(days, found).collect()
    assert len(corrected) == 12
    assert all(r.corrected_value == pytest.approx(3 * r.value + 5) for r in corrected)
    assert network.calibrate_stations(pairs, min_days=13).count() == 0


def test_episode_moves_on_from_station_to_station_over_new_year(spark):
    stations = spark.createDataFrame([(i, 10.0, 20.0 + i / 5, False) for i in range(1, 6)], STATIONS)
    high = [(3, 0), (3, 1), (2, 1), (2, 2), (1, 2), (1, 9), (1, 10), (5, 2), (5, 4)]
    days = spark.createDataFrame([(i, day(n), 121.0 + i) for i, n in high] + [(4, day(2), 120.0), (9, day(2), 999.0)],
                                 DAYS)
    found = {tuple(r) for r in network.smog_episodes(stations, days).collect()}
    assert found == {(day(0), 3, day(2), 3, 5, 124.0), (day(9), 1, day(10), 1, 2, 122.0),
                     (day(2), 5, day(2), 1, 1, 126.0), (day(4), 5, day(4), 1, 1, 126.0)}


def distance(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    cosine = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


@pytest.mark.parametrize("lat,lon", [(10.03, 20.07), (-45.0, 179.98), (0.0, -180.0), (89.7, 12.3), (-90.0, 0.0)])
def test_cells_in_reach_are_those_of_a_full_search(spark, lat, lon):
    stations = spark.createDataFrame([(1, lat, lon, True), (2, 91.0, 0.0, True)], STATIONS)
    rows = network.cells_in_reach(stations, 50).collect()
    found = [(r.cell_lat, r.cell_lon) for r in rows]
    expected = {(y, x) for y in range(max(-900, int(lat * 10) - 6), min(900, int(lat * 10) + 6) + 1)
                for x in range(-1800, 1800) if distance(lat, lon, y / 10, x / 10) <= 50}
    assert len(found) == len(set(found)) and set(found) == expected


def test_near_stations_count_more_on_the_map(spark):
    stations = spark.createDataFrame([(1, 10.0, 20.0, True), (2, 10.0, 20.2, True)], STATIONS)
    days = spark.createDataFrame([(1, day(0), 10.0), (2, day(0), 30.0), (2, day(1), 30.0)], DAYS)
    found = {(r.cell_lon, r.measurement_date): (r.value, r.stations)
             for r in network.pollution_map(stations, days).where("cell_lat = 100").collect()}
    assert found[201, day(0)] == (pytest.approx(20), 2)
    assert 10 < found[200, day(0)][0] < 10.1 and found[200, day(1)] == (30, 1)
