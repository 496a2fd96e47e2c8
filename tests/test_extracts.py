"""Landed CSV extracts and JSON dumps: nothing is lost, and profiles equal a plain count."""

import itertools
import json

import pytest

from airledger.plans.extracts import profile_columns, profile_csv_extracts, reconcile_raw_dumps
from airledger.sources.raw import read_dumped_items, read_dumped_lists
from airledger.sources.tables import read_landed_csv, write_csv

# Made-up cells that break careless CSV code.
CELLS = [None, "", " ", "\t", "#x", "\\", '\\"', '"', '""', 'a"b', "a,b", "a\nb", "a\r\nb", "\r", "x\r", " a ", "NA",
         "é漢🙂", "a\\", "﻿a", '","', ' "a" ', "12.5", " 1e3", "nan"]


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(str(i), a, b) for i, (a, b) in enumerate(itertools.product(CELLS, CELLS))]
    write_csv(spark.createDataFrame(rows, "i string, a string, b string"), str(tmp_path / "x"))
    back = read_landed_csv(spark, str(tmp_path / "x"), missing=())
    assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == rows


def test_missing_texts_are_null_and_others_stay(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\nNA,1\n" NA",\nNone,""\n-1.#IND,none\n')
    found = read_landed_csv(spark, str(tmp_path / "x.csv"), ["b", "a", "absent"]).collect()
    assert [tuple(r) for r in found] == [("1", None, None), (None, " NA", None), (None, None, None), ("none", None, None)]


def test_profile_counts_cells(spark, tmp_path):
    write_csv(spark.createDataFrame([(c, "7") for c in CELLS * 2], "a string, b string"), str(tmp_path / "x"))
    write_csv(spark.createDataFrame([], "a string"), str(tmp_path / "none"))
    found = profile_csv_extracts(spark, {"x": str(tmp_path / "x"), "none": str(tmp_path / "none")}).collect()
    size = 2 * len(CELLS)
    assert sorted(map(tuple, found)) == [
        ("none", "a", 0, 0, 0, 0, None), ("x", "a", size, 8, 4, len(CELLS) - 4, 5), ("x", "b", size, 0, size, 1, 1)]
    assert profile_columns(spark.createDataFrame([], "a string")).count() == 1


ITEM = "struct<id: bigint, tags: array<struct<n: string>>>"
# Made-up elements whose texts look like the ends of elements.
ITEMS = [{"id": 1, "tags": [{"n": "\n  },\n  {"}]}, {}, {"id": None, "tags": []}, None, {"tags": [None, {"n": "] "}], "x": {}}, {"id": 5}]


def plain(item):
    return item and (item.id, item.tags and [t and t.n for t in item.tags])


def expected(item):
    return None if item is None else (item.get("id"), item.get("tags") and [t and t["n"] for t in item["tags"]])


@pytest.mark.parametrize("indent, written", [(2, 2), (4, 4), (2, 4), (2, None)])
def test_dumps_of_any_layout(spark, tmp_path, indent, written):
    lists = {"7": ITEMS, 'a"\n  ],': ITEMS[:2], "none": [], "8": ITEMS[3:]}
    for name, value in (("items", ITEMS), ("lists", lists), ("empty", []), ("no_lists", {})):
        (tmp_path / name).write_text(json.dumps(value, indent=written, ensure_ascii=False), encoding="utf-8")
    items = read_dumped_items(spark, str(tmp_path / "items"), ITEM, indent).collect()
    assert [plain(r.item) or None for r in items] == [expected(i) for i in ITEMS]
    found = {(r.key, r.pos): plain(r.item) for r in read_dumped_lists(spark, str(tmp_path / "lists"), ITEM, indent).collect()}
    assert found == {(key, pos): expected(i) for key, own in lists.items() for pos, i in enumerate(own)}
    assert read_dumped_items(spark, str(tmp_path / "empty"), ITEM, indent).count() == 0
    assert read_dumped_lists(spark, str(tmp_path / "no_lists"), ITEM, indent).count() == 0


def test_a_dump_is_read_by_many_tasks(spark, tmp_path):
    values = [{"id": i, "tags": [{"n": "x" * (i % 97)}]} for i in range(20_000)]
    (tmp_path / "big").write_text(json.dumps(values, indent=2))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        items = read_dumped_items(spark, str(tmp_path / "big"), ITEM)
        assert items.rdd.getNumPartitions() > 10
        assert sorted((r.item.id, len(r.item.tags[0].n)) for r in items.collect()) == [(i, i % 97) for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_dumps_are_compared_by_sensor(spark, tmp_path):
    reading = dict(parameter="pm25", units="c", value=1.0, datetime_local=None, coverage=None)
    dumps = {
        "stations": [{"id": 1, "sensors": [{"id": 10}, {"id": 11}, {"id": 10}]}, {"id": 1, "sensors": [{"id": 10}]},
                     {"id": 2, "sensors": [{"id": 10}, None, {"id": None}]}],
        "sensors": {"1": [{"id": 10}, {"id": 10}], "x": [{"id": 12}, {"id": None}]},
        "readings": [dict(reading, sensor_id=s, datetime_utc=t) for s, t in [(10, "b"), (10, "a"), (10, "a"), (13, None), (None, "c")]],
    }
    for name, value in dumps.items():
        (tmp_path / name).write_text(json.dumps(value, indent=2))
    found = reconcile_raw_dumps(spark, *[str(tmp_path / name) for name in dumps], str(tmp_path / "rebuilt"))
    assert sorted(map(tuple, found.collect())) == [
        (10, 2, 1, 3, "a", "b"), (11, 1, 0, 0, None, None), (12, 0, 1, 0, None, None), (13, 0, 0, 1, None, None)]
    assert read_landed_csv(spark, str(tmp_path / "rebuilt/sensors_csv")).count() == 3
    assert read_landed_csv(spark, str(tmp_path / "rebuilt/readings_csv")).count() == 4
