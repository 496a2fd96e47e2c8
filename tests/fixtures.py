"""Small hand-made inputs with known answers (made up for the tests)."""

from datetime import datetime

from pyspark.sql import SparkSession

STATION_DDL = ("location_id bigint, location_name string, locality string, timezone string, country_code string, "
               "country_name string, latitude string, longitude string, provider_id bigint, provider_name string, "
               "is_mobile boolean, is_monitor boolean, datetime_first string, datetime_last string, "
               "sensor_ids string, parameters string, state string, line_no bigint")

READING_DDL = ("sensor_id bigint, parameter string, units string, value string, datetime_utc string, "
               "datetime_local string, coverage string, landed_at timestamp")


def station(location_id, name, locality, state, country, lat, lon, sensor_ids, line_no):
    return (location_id, name, locality, "Asia/Kolkata", "IN", country, lat, lon, 1, "Board", False, True,
            None, None, sensor_ids, None, state, line_no)


def fixture_stations(spark: SparkSession):
    rows = [
        station(1, " Alpha ", "Delhi", "Delhi", "India", "28.6", "77.2", "10; 11;x;", 1),
        station(1, "Alpha duplicate", "Delhi", "Delhi", "India", "28.6", "77.2", "99", 2),
        station(2, "Beta", None, "Bihar", "India", "bad", "85.1", "20", 3),
        station(3, "Gamma", "Pune", "Maharashtra", "India", "18.5", "73.8", None, 4),
    ]
    return spark.createDataFrame(rows, STATION_DDL)


def fixture_readings(spark: SparkSession):
    t = datetime(2024, 2, 1)
    rows = [
        (10, "pm25", "ug/m3", "40", "2024-01-05T19:00:00Z", "2024-01-06T00:30:00+05:30", "100", t),
        (10, "pm25", "ug/m3", "40", "2024-01-05T19:00:00Z", "2024-01-06T00:30:00+05:30", "100", t),
        (10, "pm25", "ug/m3", "60", "2024-01-05T20:00:00Z", "2024-01-06T01:30:00+05:30", "n/a", t),
        (11, "pm10", "ug/m3", "abc", "2024-01-05T20:00:00Z", "2024-01-06T01:30:00+05:30", "100", t),
        (11, "pm10", "ug/m3", "NaN", "2024-01-05T21:00:00Z", "2024-01-06T02:30:00+05:30", "100", t),
        (20, "pm25", "ug/m3", "-5", "2023-12-31T19:00:00Z", "2024-01-01T00:30:00+05:30", "50", t),
        (20, "pm25", "ug/m3", "7", "bad", "bad", "50", t),
        (99, "pm25", "ug/m3", "9", "2024-01-02T00:00:00Z", "2024-01-02T05:30:00+05:30", "100", t),
    ]
    return spark.createDataFrame(rows, READING_DDL)
