"""Open-data packages: what they hold, and what publishing again leaves alone."""

import os
from datetime import date

from pyspark.sql import functions as F

from airledger.plans import jobs, publishing
from tests.compare import data_dir, diff, duck


def row(station, state, city, day, value, sensor=7):
    d = date(2024, 1, day)
    return (day, station, f"Station {station}", city, state, "India", 10.0, 20.0, sensor, "pm25", "PM2.5", value,
            "ug/m3", value, value, 50.0, d, 2024, 1, "January", day, d.strftime("%A"))


def frame(spark, rows):
    return spark.createDataFrame(rows, publishing.FLAT_SCHEMA)


def content(manifest):
    return {(r.state, r.city): r.content_id for r in manifest.collect()}


def files(root):
    found = {}
    for folder, _, names in os.walk(f"{root}/packages"):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns
                  for n in names if n.endswith(".parquet")}
    return found


def test_names_are_compared_exactly_and_packages_come_back_unchanged(spark, tmp_path):
    root = str(tmp_path / "open")
    names = [(None, "Pune"), ("", "Pune"), (" ", "Pune"), ("Goa", None), ("goa", None), ("Goa", "a/b=c ü"), (None, None)]
    rows = [row(i, *name, day, None if day == 3 else day / 3) for i, name in enumerate(names) for day in (1, 2, 2, 3)]
    manifest = publishing.publish_open_data(spark, frame(spark, rows), root)
    assert len(set(content(manifest).values())) == len(names)
    assert {(r.facts, r.stations, r.first_date, r.last_date) for r in manifest.collect()} == {
        (4, 1, date(2024, 1, 1), date(2024, 1, 3))}
    for i, name in enumerate(names):
        mine = sorted(map(repr, (r for r in rows if r[1] == i)))
        assert sorted(repr(tuple(r)) for r in publishing.read_city(spark, root, *name).collect()) == mine
        one = publishing.read_station(spark, root, i)
        assert sorted(repr(tuple(r)) for r in one.collect()) == mine
        assert len(one.inputFiles()) == 1 < len(files(root))
    assert publishing.read_city(spark, root, "Goa", "Pune").count() == 0


def test_content_differs_where_a_value_moves_to_another_column_or_becomes_null(spark):
    base = frame(spark, [row(1, "Goa", "Panaji", 1, 5.0)])
    variants = [base, base.withColumn("units", F.lit(None).cast("string")), base.withColumn("units", F.lit("")),
                base.withColumn("value", F.lit(5.000001)), base.unionByName(base)]
    assert len({publishing.manifest_of(v).first().content_id for v in variants}) == len(variants)
    same = base.withColumn("id", F.lit(99)).withColumn("value", F.lit(5.0 + 1e-12))
    assert publishing.manifest_of(same).first() == publishing.manifest_of(base).first()


def test_manifest_matches_sql_and_nothing_can_be_published(spark, tmp_path):
    d = data_dir("odd")
    found = jobs.publish_open_data(spark, d).drop("content_id")
    assert not diff(found, duck(d), publishing.PACKAGE_MANIFEST_SQL)
    assert publishing.publish_open_data(spark, frame(spark, []), str(tmp_path / "none")).count() == 0
    assert publishing.read_station(spark, str(tmp_path / "none"), 1).count() == 0
