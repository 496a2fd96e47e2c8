import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.operators.rollup import FACT_COLUMNS
from airledger.plans import analytics, catalog, warehouse
from tests.fixtures import fixture_readings, fixture_stations


def fact(id_, loc, sensor, pollutant, value, d):
    return (id_, loc, sensor, pollutant, pollutant.upper(), value, "ug/m3", value, value, 100.0, d,
            d.year, d.month, d.strftime("%B"), d.day, d.strftime("%A"))


def facts_frame(spark, rows):
    return spark.createDataFrame(rows, warehouse.FACT_SCHEMA)


def test_star_load_is_repeatable(spark, tmp_path):
    root = str(tmp_path / "star")
    st, rd = fixture_stations(spark), fixture_readings(spark)
    first = sorted(map(tuple, warehouse.build_star_schema(spark, st, rd, root).collect()))
    second = sorted(map(tuple, warehouse.build_star_schema(spark, st, rd, root).collect()))
    assert first == second and len(first) == 2
    assert sorted(os.listdir(f"{root}/measurements/year=2024")) == ["month=1"]
    assert spark.read.parquet(f"{root}/locations").count() == 3


def test_upsert_replaces_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "facts")
    facts_frame(spark, [fact(1, 1, 10, "pm25", 5.0, date(2024, 1, 5)), fact(2, 1, 10, "pm25", 6.0, date(2024, 2, 5))]) \
        .write.partitionBy("year", "month").parquet(path)
    incoming = facts_frame(spark, [fact(1, 1, 10, "pm25", 50.0, date(2024, 1, 5)),
                                   fact(3, 2, 20, "pm10", 7.0, date(2024, 3, 1))])
    once = sorted(map(tuple, warehouse.upsert_daily_facts(spark, path, incoming).collect()))
    twice = sorted(map(tuple, warehouse.upsert_daily_facts(spark, path, incoming).collect()))
    assert once == twice
    values = {(r[1], r[10]): r[5] for r in once}
    assert values == {(1, date(2024, 1, 5)): 50.0, (1, date(2024, 2, 5)): 6.0, (2, date(2024, 3, 1)): 7.0}


def test_merge_stopped_while_moving_partitions_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "facts")
    facts_frame(spark, [fact(1, 1, 10, "pm25", 5.0, date(2024, 1, 5)), fact(2, 1, 10, "pm25", 6.0, date(2024, 1, 6))]) \
        .write.partitionBy("year", "month").parquet(path)
    incoming = facts_frame(spark, [fact(1, 1, 10, "pm25", 50.0, date(2024, 1, 5))])
    write = warehouse._write_facts

    def stop(facts, to, mode):
        if mode == "dynamic":  # the old partition is gone, the new one not yet in place
            shutil.rmtree(f"{path}/year=2024/month=1")
            raise KeyboardInterrupt
        write(facts, to, mode)

    monkeypatch.setattr(warehouse, "_write_facts", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.upsert_daily_facts(spark, path, incoming)
    monkeypatch.undo()
    merged = warehouse.upsert_daily_facts(spark, path, incoming).collect()
    assert sorted((r.id, r.value) for r in merged) == [(1, 50.0), (2, 6.0)]


class Stopped(BaseException):
    """Ends a change in the middle."""


def test_published_names_follow_merges(spark, tmp_path):
    root = str(tmp_path / "star")
    facts = warehouse.build_star_schema(spark, fixture_stations(spark), fixture_readings(spark), root)
    dim = spark.read.parquet(f"{root}/locations")
    for _ in range(2):
        found = {r.relation_name: r for r in catalog.publish_sql_catalog(spark, root).collect()}
    assert [found[t].row_count for t in ("locations", "measurements")] == [3, 2]

    def same():
        for view, job in (("vw_air_quality_flat", analytics.air_quality_flat), ("vw_state_ranking", analytics.state_ranking),
                          ("vw_city_monthly_summary", analytics.city_monthly_summary)):
            expected = job(warehouse.read_facts(spark, f"{root}/measurements"), dim)
            assert spark.table(view).columns == expected.columns
            assert sorted(map(tuple, spark.table(view).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)

    same()
    station = facts.first().location_id
    warehouse.upsert_daily_facts(spark, f"{root}/measurements",
                                 facts_frame(spark, [fact(9, station, 10, "pm25", 7.0, date(2024, 5, 5))]))
    assert spark.table("measurements").count() == 3
    same()
    warehouse.retire_stations(spark, root, spark.createDataFrame([(station,)], "location_id bigint"))
    assert spark.table("measurements").where(f"location_id = {station}").count() == 0


def test_retire_cascades_and_drops_empty_partitions(spark, tmp_path):
    root = str(tmp_path / "star")
    paths = warehouse.star_paths(root)
    spark.createDataFrame([(1, "A", "C", "S", "X", 1.0, 1.0), (2, "B", "C", "S", "X", 1.0, 1.0)],
                          warehouse.DIMENSION_SCHEMA).write.parquet(paths["locations"])
    facts_frame(spark, [fact(1, 1, 10, "pm25", 5.0, date(2024, 1, 5)), fact(2, 2, 20, "pm25", 6.0, date(2024, 1, 6)),
                        fact(3, 2, 20, "pm25", 7.0, date(2024, 2, 5))]) \
        .write.partitionBy("year", "month").parquet(paths["measurements"])
    retired = spark.createDataFrame([(2,), (2,), (99,)], "location_id bigint")
    once = sorted(map(tuple, warehouse.retire_stations(spark, root, retired).collect()))
    assert [r[1] for r in once] == [1]
    assert sorted(os.listdir(f"{paths['measurements']}/year=2024")) == ["month=1"]
    twice = sorted(map(tuple, warehouse.retire_stations(spark, root, retired).collect()))
    assert once == twice
    assert [r.location_id for r in spark.read.parquet(paths["locations"]).collect()] == [1]


def test_constraint_violations_report_each_broken_rule(spark):
    dim = spark.createDataFrame([(1, "A", "C", "S", "X", 1.0, 1.0)], warehouse.DIMENSION_SCHEMA)
    rows = [fact(1, 1, 10, "pm25", 5.0, date(2024, 1, 5)), fact(2, 1, 10, "pm25", 6.0, date(2024, 1, 5)),
            fact(3, 7, 10, "pm25", 5.0, date(2024, 1, 6)), fact(4, 1, 11, "pm10", None, date(2024, 1, 7)),
            fact(5, 1, 12, "x" * 51, 1.0, date(2024, 1, 8))]
    rows[4] = rows[4][:4] + ("X",) + rows[4][5:]
    got = sorted((r.rule, r.column_name) for r in warehouse.constraint_violations(dim, facts_frame(spark, rows)).collect())
    assert got == [("duplicate_key", "location_id,sensor_id,measurement_date,pollutant")] * 2 + [
        ("foreign_key", "location_id"), ("length", "pollutant"), ("not_null", "value")]


def test_one_row_cleaned_csv_load(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_text(
        "location_id,location_name,locality,state,country_name,latitude,longitude,sensor_id,parameter,units,"
        "value,coverage,datetime_utc,datetime_local,is_weekend\n"
        "803,Quarry Gate,Oldmere,Vessland,Quinland,-3.25,101.5,77,no2,ppm,0.021,88.0,2024-03-09T21:15:00Z,"
        "2024-03-10T02:45:00+05:30,1\n", encoding="utf-8")
    row = warehouse.prepare_for_load(warehouse.read_cleaned_csv(spark, str(path))).first()
    assert row.datetime_utc is not None and row.datetime_local == datetime(2024, 3, 10, 2, 45)
    assert row.is_weekend is True and row.year is None


def test_wide_load_compresses_its_extract(spark, tmp_path):
    from airledger.operators.cleaning import transform_readings
    cleaned = transform_readings(fixture_stations(spark), fixture_readings(spark))
    loaded = warehouse.load_wide_from_csv(spark, cleaned, str(tmp_path))
    files = list((tmp_path / "cleaned_csv").glob("part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)
    assert loaded.count() == cleaned.count()


def test_wide_table_files_are_small(spark, tmp_path):
    from airledger.operators.cleaning import transform_readings
    warehouse.load_wide_table(spark, transform_readings(fixture_stations(spark), fixture_readings(spark)), str(tmp_path / "wide"))
    files = [f for f in (tmp_path / "wide").glob("part-*") if spark.read.parquet(str(f)).count()]
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_wide_table_append_doubles_and_evolve_adds_column(spark, tmp_path):
    from airledger.operators.cleaning import transform_readings
    transformed = transform_readings(fixture_stations(spark), fixture_readings(spark))
    table = str(tmp_path / "wide")
    warehouse.load_wide_table(spark, transformed, table)
    both = warehouse.load_wide_table(spark, transformed, table)
    assert both.count() == 10 and both.select("id").distinct().count() == 10
    assert both.where("is_weekend").count() == 4
    older = str(tmp_path / "older")
    both.drop("is_weekend").write.parquet(older)
    files_before = sorted(os.listdir(older))
    spark.sql(f"CREATE TABLE older_wide USING parquet LOCATION '{older}'")
    evolved = warehouse.evolve_wide_schema(spark, "older_wide")
    assert evolved.columns[-1] == "is_weekend" and evolved.where(F.col("is_weekend").isNotNull()).count() == 0
    assert sorted(os.listdir(older)) == files_before
    assert spark.table("older_wide").columns == evolved.columns
    assert warehouse.evolve_wide_schema(spark, "older_wide").columns == evolved.columns
    assert [f.name for f in warehouse.FACT_SCHEMA.fields] == FACT_COLUMNS


def test_wide_ids_stay_unique_over_thousands_of_loads(spark, tmp_path):
    from airledger.operators.cleaning import transform_readings
    cleaned, path = transform_readings(fixture_stations(spark), fixture_readings(spark)), str(tmp_path / "wide")
    rows = warehouse.load_wide_table(spark, cleaned, path).count()
    largest = spark.read.parquet(path).limit(1).withColumn("id", F.lit(5000 * 200 * 2**33))  # after 5000 loads of 200 tasks
    largest.write.mode("append").parquet(path)
    table = warehouse.load_wide_table(spark, cleaned, path)
    assert table.select("id").distinct().count() == table.count() == 2 * rows + 1


def test_one_station_lies_in_few_row_groups(spark, tmp_path):
    from pyarrow import parquet

    rows = [fact(100 * s + d, s, s, "pm25", 1.0, date(2024, m, d)) for s in range(60) for m in (1, 2) for d in range(1, 21)]
    facts = facts_frame(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each part were large
    try:
        warehouse.change_star(spark, str(tmp_path / "measurements"), facts, None)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = total = 0
    for file in (tmp_path / "measurements").rglob("*.parquet"):
        meta = parquet.ParquetFile(file).metadata
        column = meta.schema.names.index("location_id")
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            total += group.num_rows
            stats = group.column(column).statistics
            read += group.num_rows * (stats.min <= 17 <= stats.max)
    assert total == len(rows) and read <= 0.3 * total
