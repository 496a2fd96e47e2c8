from datetime import date

from pyspark.sql import functions as F

from airledger.operators import cleaning
from airledger.plans import dashboard
from tests.fixtures import fixture_readings, fixture_stations


def test_n_smallest_sensor_ids(spark):
    st = fixture_stations(spark)
    assert [r.sensor_id for r in cleaning.sensor_ids_to_fetch(st).collect()] == [10, 11, 20, 99]
    assert [r.sensor_id for r in cleaning.sensor_ids_to_fetch(st, n=2).collect()] == [10, 11]


def test_window_bounds_are_inclusive_and_null_times_drop(spark):
    cleaned = cleaning.clean_readings(fixture_readings(spark))
    inside = cleaning.readings_in_window(cleaned, lo="2024-01-05T19:00:00Z", hi="2024-01-05T20:00:00Z")
    assert sorted(r.value for r in inside.collect()) == [40.0, 60.0]
    assert cleaning.readings_in_window(cleaned).count() == 3


def test_slicers_unset_keep_all_empty_keep_nothing_null_fails(spark):
    flat = spark.createDataFrame(
        [(1, "Delhi", "DL", "PM2.5", date(2024, 1, 5), 2024, 1), (2, None, None, "PM10", date(2024, 2, 5), 2024, 2)],
        "location_id bigint, city string, state string, pollutant_display string, measurement_date date, "
        "year int, month int")
    assert dashboard.slice_readings(flat).count() == 2
    assert dashboard.slice_readings(flat, states=[]).count() == 0
    assert [r.location_id for r in dashboard.slice_readings(flat, cities=["Delhi"]).collect()] == [1]
    assert [r.location_id for r in dashboard.slice_readings(flat, date_from="2024-02-01").collect()] == [2]
    assert dashboard.slice_readings(flat, date_from="2024-01-05", date_to="2024-01-05").count() == 1
    assert dashboard.slice_readings(flat.withColumn("state", F.lit(None).cast("string")), states=["DL"]).count() == 0
