from datetime import date, timedelta

from pyspark.sql import functions as F

from airledger.operators import graph
from airledger.plans import forecast
from tests.test_warehouse import fact, facts_frame


def test_components_follow_shared_sensors(spark):
    smap = spark.createDataFrame([(10, 5), (10, 3), (11, 3), (11, 9), (12, 7), (12, 7), (13, 8)],
                                 "sensor_id bigint, location_id bigint")
    got = {r.location_id: (r.component_id, r.stations, r.sensors)
           for r in graph.sensor_sharing_components(smap).collect()}
    assert got == {3: (3, 3, 2), 5: (3, 3, 2), 9: (3, 3, 2), 7: (7, 1, 1), 8: (8, 1, 1)}


def test_long_chain_converges(spark):
    rows = [(s, loc) for loc in range(40) for s in (loc, loc + 1)]
    smap = spark.createDataFrame(rows, "sensor_id bigint, location_id bigint")
    comps = graph.sensor_sharing_components(smap)
    assert comps.select("component_id").distinct().collect()[0][0] == 0
    assert comps.where("stations = 40 AND sensors = 41").count() == 40


def test_forecast_uses_only_the_past_and_beats_persistence(spark):
    start = date(2024, 1, 1)
    rows = []
    for station in (1, 2):
        for i in range(120):
            d = start + timedelta(days=i)
            noise = ((i * 7919 + station * 104729) % 23) - 11.0
            rows.append(fact(len(rows), station, station * 10, "pm25", 50.0 + 10 * station + noise, d))
    facts = facts_frame(spark, rows)
    out = forecast.forecast_next_day_pm25(facts)
    dates = {r.measurement_date for r in out.collect()}
    assert len(dates) == 30 and max(dates) == start + timedelta(days=119)
    scored = out.join(forecast._features(forecast.daily_pm25(facts)).select("location_id", "measurement_date", "prev"),
                      ["location_id", "measurement_date"])
    mae = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))),
                     F.avg(F.abs(F.col("prev") - F.col("actual")))).first()
    assert mae[0] <= mae[1]
    shifted = facts.where(F.col("measurement_date") < start + timedelta(days=110))
    changed = facts.where(F.col("measurement_date") >= start + timedelta(days=110)).withColumn("value", F.lit(1e6))
    again = forecast.forecast_next_day_pm25(shifted.unionByName(changed))
    early = {(r.location_id, r.measurement_date): r.predicted for r in again.collect()
             if r.measurement_date <= start + timedelta(days=110)}
    before = {(r.location_id, r.measurement_date): r.predicted for r in out.collect()
              if r.measurement_date <= start + timedelta(days=110)}
    assert early == before


def test_long_chain_of_stations_is_one_cluster(spark):
    from airledger.operators.graph import sensor_sharing_components
    order = [1, *range(150, 1, -1)]  # the smallest id must travel past all the others
    links = [(s, n) for n, pair in enumerate(zip(order, order[1:])) for s in pair]
    found = sensor_sharing_components(spark.createDataFrame(links, "location_id long, sensor_id long")).collect()
    assert {r.component_id for r in found} == {1} and len(found) == 150
