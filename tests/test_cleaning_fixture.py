from datetime import date, datetime

from pyspark.sql import functions as F

from airledger.operators import cleaning, rollup
from airledger.plans import analytics
from tests.fixtures import fixture_readings, fixture_stations


def test_clean_stations_keeps_first_line_and_strips(spark):
    rows = {r.location_id: r for r in cleaning.clean_stations(fixture_stations(spark)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].location_name == "Alpha"
    assert rows[2].locality == "Unknown" and rows[2].latitude is None and rows[2].longitude == 85.1
    assert rows[1].state == "Delhi"


def test_sensor_map_from_first_lines_only(spark):
    smap = cleaning.sensor_map(cleaning.clean_stations(fixture_stations(spark)))
    assert sorted(tuple(r) for r in smap.collect()) == [(10, 1), (11, 1), (20, 2)]


def test_transform_keeps_five_readings(spark):
    out = cleaning.transform_readings(fixture_stations(spark), fixture_readings(spark))
    rows = sorted(out.collect(), key=lambda r: (r.sensor_id, r.value))
    assert [(r.sensor_id, r.value) for r in rows] == [(10, 40.0), (10, 60.0), (20, -5.0), (20, 7.0), (99, 9.0)]
    by_value = {r.value: r for r in rows}
    assert by_value[40.0].day_name == "Saturday" and by_value[40.0].is_weekend == 1
    assert by_value[60.0].coverage is None
    assert by_value[-5.0].datetime_local == datetime(2024, 1, 1, 0, 30) and by_value[-5.0].is_weekend == 0
    assert by_value[7.0].datetime_local is None and by_value[7.0].is_weekend == 0
    assert by_value[9.0].location_id is None and by_value[9.0].location_name is None
    assert by_value[-5.0].locality == "Unknown"


def test_daily_facts_and_headlines(spark):
    st, rd = fixture_stations(spark), fixture_readings(spark)
    facts = rollup.daily_measurements(cleaning.transform_readings(st, rd))
    rows = {r.location_id: r for r in facts.collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one.measurement_date, one.value, one.min_value, one.max_value) == (date(2024, 1, 6), 50.0, 40.0, 60.0)
    assert abs(one.coverage_percent - 100 * 2 / 24) < 1e-9
    assert (two.measurement_date, two.value) == (date(2024, 1, 1), -5.0)
    assert one.pollutant_display == "PM2.5" and one.weekday == "Saturday"
    dim = rollup.location_dimension(cleaning.clean_stations(st))
    assert analytics.national_avg_pm25(facts).first()[0] == 22.5
    assert analytics.total_stations(dim).first()[0] == 3
    assert analytics.top_polluted_cities(facts, dim).count() == 0
    assert analytics.date_range(facts.where(F.lit(False))).collect()[0] == (None, None)


def test_cleaning_is_idempotent(spark):
    rd = fixture_readings(spark)
    once = cleaning.clean_readings(rd)
    again = cleaning.clean_readings(once.select(
        "sensor_id", "parameter", "units", F.col("value").cast("string").alias("value"),
        F.date_format("datetime_utc", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("datetime_utc"),
        F.date_format("datetime_local", "yyyy-MM-dd'T'HH:mm:ss").alias("datetime_local"),
        F.col("coverage").cast("string").alias("coverage")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_shared_sensor_doubles_its_readings(spark):
    st = fixture_stations(spark).union(spark.createDataFrame(
        [(4, "Delta", "Agra", "UP", "India", "27.1", "78.0", "10", 5)],
        "location_id bigint, location_name string, locality string, state string, country_name string, "
        "latitude string, longitude string, sensor_ids string, line_no bigint").select(
        "location_id", "location_name", "locality", F.lit("Asia/Kolkata").alias("timezone"),
        F.lit("IN").alias("country_code"), "country_name", "latitude", "longitude", F.lit(1).cast("bigint"),
        F.lit("Board"), F.lit(False), F.lit(True), F.lit(None).cast("string"), F.lit(None).cast("string"),
        "sensor_ids", F.lit(None).cast("string"), "state", "line_no"))
    out = cleaning.transform_readings(st, fixture_readings(spark))
    assert out.where("sensor_id = 10").count() == 4
    shared = cleaning.shared_sensors(cleaning.sensor_map(cleaning.clean_stations(st))).collect()
    assert [(r.sensor_id, r.stations, r.location_ids) for r in shared] == [(10, 2, [1, 4])]


def test_results_do_not_depend_on_partitioning(spark):
    st, rd = fixture_stations(spark), fixture_readings(spark)
    a = rollup.daily_measurements(cleaning.transform_readings(st, rd))
    b = rollup.daily_measurements(cleaning.transform_readings(st.repartition(3), rd.repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
