import math
import random

import pytest
from pyspark.sql import functions as F

from airledger.operators import states
from airledger.plans import pipelines

RULES_DDL = "priority int, keyword string, state string"
# Made-up rules and places for the tests.
RULES = [(1, "quellmoor", "Northmark"), (2, "dravik", "Eastmark"), (3, "sorrenby", "Northmark"),
         (4, "tolva", "Fenland"), (5, "harktolvanest", "Southmark"), (6, "rgle", "Eastmark"),
         (7, "nit", "Other"), (8, "ranpur", "A"), (9, "vistaranpur", "B")]


def stations(spark, rows):
    ddl = "line_no bigint, location_id bigint, location_name string, latitude string, longitude string, state string"
    df = spark.createDataFrame(rows, ddl)
    for c in ["locality", "timezone", "country_code", "country_name", "provider_name", "datetime_first",
              "datetime_last", "sensor_ids", "parameters"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return (df.withColumn("provider_id", F.lit(None).cast("bigint"))
            .withColumn("is_mobile", F.lit(False)).withColumn("is_monitor", F.lit(True)))


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def boundaries(spark):
    ddl = ("boundary_id bigint, priority int, state string, union_territory string, state_district string, "
           "region string, rings array<array<struct<lon: double, lat: double>>>")
    rows = [
        (1, 1, "", "UT", None, None, [square(10, 10, 20, 20)]),
        (2, 2, "Ring", None, None, None, [square(30, 10, 40, 20), square(33, 13, 37, 17)]),
        (3, 5, "Low", None, None, None, [square(9, 9, 21, 21)]),
        (4, 1, "Triangle", None, None, None, [[{"lon": 50.0, "lat": 10.0}, {"lon": 60.0, "lat": 10.0},
                                               {"lon": 50.0, "lat": 20.0}, {"lon": 50.0, "lat": 10.0}]]),
    ]
    return spark.createDataFrame(rows, ddl)


def test_keyword_rules_first_by_priority(spark):
    st = stations(spark, [(1, 1, "Quellmoor Road, Dravik", None, None, None), (2, 2, "GVM Harktolvanest", None, None, None),
                          (3, 3, "Burgle Tower", None, None, None), (4, 4, "Site 7", None, None, None),
                          (5, 5, "Mobile Unit 3", None, None, None), (6, 6, "VISTARANPUR gate", None, None, None),
                          (7, 7, None, None, None, None)])
    rules = spark.createDataFrame(RULES, RULES_DDL)
    sub = {r.line_no: r.matched_state for r in states.state_by_keyword(st, rules).collect()}
    assert sub == {1: "Northmark", 2: "Fenland", 3: "Eastmark", 4: None, 5: "Other", 6: "A", 7: None}
    whole = {r.line_no: r.matched_state for r in states.state_by_keyword_whole_word(st, rules).collect()}
    assert whole == {1: "Northmark", 2: "Southmark", 3: None, 4: None, 5: None, 6: "B", 7: None}


def test_many_rules_and_an_empty_keyword(spark):
    st = stations(spark, [(1, 1, "Quellmoor Road", None, None, None), (2, 2, "", None, None, None),
                          (3, 3, None, None, None, None)])
    many = [(10 + i, f"unused{i}", "X") for i in range(1000)]
    rules = spark.createDataFrame([*RULES, *many, (5000, "", "Rest")], RULES_DDL)
    assert {r.line_no: r.matched_state for r in states.state_by_keyword(st, rules).collect()} == {
        1: "Northmark", 2: "Rest", 3: None}
    none = states.state_by_keyword(st, rules.limit(0)).collect()
    assert [r.matched_state for r in none] == [None] * 3


def test_cached_point_without_a_state_is_a_hit(spark):
    st = stations(spark, [(1, 1, "A", "15", "15", None)])
    cache = spark.createDataFrame([(15.0, 15.0, None)], "lat_key double, lon_key double, state string").withColumn(
        "resolved_at", F.lit("2024-01-01").cast("timestamp"))
    row = states.geocode_points(st, cache, boundaries(spark)).first()
    assert row.cached and row.state is None


def brute_force_contains(point, rings):
    def inside(ring):
        x, y = point
        hit = False
        for i in range(len(ring)):
            a, b = ring[i], ring[(i + 1) % len(ring)]
            if (a["lat"] > y) != (b["lat"] > y):
                if x < (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]:
                    hit = not hit
        return hit
    return inside(rings[0]) and not any(inside(h) for h in rings[1:])


@pytest.mark.parametrize("grid", [0.01, 0.25, 7.0])
def test_jagged_boundaries_match_brute_force(spark, grid):
    rng = random.Random(4)

    def jagged(x, y, size, corners):  # a star of made-up corners around (x, y)
        turns = [2 * math.pi * i / corners for i in range(corners)]
        return [{"lon": x + size * rng.uniform(0.4, 1) * math.cos(t), "lat": y + size * rng.uniform(0.4, 1) * math.sin(t)}
                for t in turns]

    polygons = {i: [jagged(i % 3, i // 3, 0.8, 150), jagged(i % 3, i // 3, 0.3, 40), jagged(i % 3 + 0.2, i // 3, 0.3, 5)]
                for i in range(9)}
    table = spark.createDataFrame([(i, -i, f"S{i}", None, None, None, rings) for i, rings in polygons.items()],
                                  boundaries(spark).schema)
    points = [(rng.uniform(-1, 3), rng.uniform(-1, 3)) for _ in range(400)]
    st = stations(spark, [(i, i, "Site", str(y), str(x), None) for i, (x, y) in enumerate(points)])
    expected = {i: max((k for k, rings in polygons.items() if brute_force_contains(p, rings)), default=None)
                for i, p in enumerate(points)}
    assert {r.line_no: r.boundary_id for r in states.state_by_boundary(st, table, grid).collect()} == expected


def test_boundary_lookup_matches_brute_force(spark):
    pts = [(15, 15), (35, 15), (31, 11), (9.5, 9.5), (25, 25), (52, 12), (58, 18), (-5, -5)]
    st = stations(spark, [(i, i, f"Site {i}", str(y), str(x), None) for i, (x, y) in enumerate(pts)]
                  + [(100, 100, "No point", None, "1", None)])
    b = boundaries(spark)
    got = {r.line_no: (r.boundary_id, r.resolved_state) for r in states.state_by_boundary(st, b, grid=3.0).collect()}
    polys = {r.boundary_id: r for r in b.collect()}
    for i, p in enumerate(pts):
        containing = [pid for pid, poly in polys.items()
                      if brute_force_contains(p, [[dict(q.asDict()) for q in ring] for ring in poly.rings])]
        expected = min(containing, key=lambda pid: (polys[pid].priority, pid)) if containing else None
        assert got[i][0] == expected, (p, got[i], containing)
    assert got[0] == (1, "UT")
    assert got[1] == (None, "Unknown")
    assert got[2] == (2, "Ring")
    assert got[3] == (3, "Low")
    assert got[100] == (None, "Unknown")


def test_assign_states_branches_and_single_lookup_per_point(spark):
    st = stations(spark, [
        (1, 1, "Sorrenby Central", "15", "15", "Goa"),
        (2, 2, "Sorrenby Central", "15", "15", " UNKNOWN "),
        (3, 3, "Site 7", None, None, None),
        (4, 4, "Site 8", "15.000001", "15.000001", "nan"),
        (5, 5, "Site 9", "15.0000012", "15.0000012", None),
        (6, 6, "Site 10", "35", "35", None),
        (7, 7, "Site 11", "44.5", "44.5", None),
    ])
    rules = spark.createDataFrame(RULES, RULES_DDL)
    cache = spark.createDataFrame([(44.5, 44.5, "Cached", None)], "lat_key double, lon_key double, state string, "
                                  "resolved_at timestamp").withColumn("resolved_at", F.current_timestamp())
    out = {r.line_no: (r.state, r.state_source) for r in
           states.assign_states(st, rules, cache, boundaries(spark)).collect()}
    assert out[1] == ("Goa", "existing")
    assert out[2] == ("Northmark", "keyword")
    assert out[3] == ("Unknown", "no_point")
    assert out[4] == ("UT", "boundary") and out[5] == ("UT", "boundary")
    assert out[6] == ("Unknown", "boundary")
    assert out[7] == ("Cached", "cache")
    points = states.geocode_points(st, cache, boundaries(spark)).collect()
    keys = [(p.lat_key, p.lon_key) for p in points]
    assert len(keys) == len(set(keys))
    assert {(p.lat_key, p.n_lines) for p in points if p.lat_key == 15.0} == {(15.0, 4)}


def test_boundary_lookups_are_remembered_between_runs(spark, tmp_path):
    st = stations(spark, [(1, 1, "A", "5", "5", None), (2, 2, "B", "80", "80", None), (3, 3, "C", "5.000001", "5", None)])
    rules = spark.createDataFrame([], RULES_DDL)
    cache = spark.createDataFrame([], "lat_key double, lon_key double, state string, resolved_at timestamp")
    answers = str(tmp_path / "answers")
    first, second = ({r.line_no: (r.state, r.state_source) for r in pipelines.assign_states(
        spark, st, rules, cache, boundaries(spark), str(tmp_path / run), answers).collect()} for run in "ab")
    assert {source for _, source in first.values()} == {"boundary"} and first[2][0] == states.UNKNOWN
    assert second == {line: (state, "cache") for line, (state, _) in first.items()}
    assert spark.read.parquet(answers).count() == 2
